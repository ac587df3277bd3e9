"""Test tree operators and connected components against a pure Python reference on deep chains and wide star graphs."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerspark.operators import trees
from ledgerspark.operators.components import connected_components
from tests.comparing import rows

CHAIN = {node: node - 1 for node in range(2, 71)}
STAR = {node: 100 for node in range(101, 200)}
PARENTS = {1: None, **CHAIN, 100: 5, **STAR, 300: None, 301: 999, 302: 301}


def path(node):
    return [node, *path(PARENTS[node])] if node in PARENTS else []


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(PARENTS.items(), "node bigint, parent bigint").cache()


def test_finds_ancestors_at_any_depth_and_stops_at_missing_parent(links):
    expected = [
        (ancestor, node, hops, ancestor == path(node)[-1])
        for node in PARENTS
        for hops, ancestor in enumerate(path(node))
    ]
    assert rows(trees.find_ancestors(links)) == sorted(expected)


def test_below_returns_given_nodes_and_their_descendants(links):
    assert rows(trees.below(links, [60, 301])) == [
        (node,) for node in sorted(PARENTS) if {60, 301} & set(path(node))
    ]


def test_find_roots_returns_root_and_depth(links):
    expected = [(node, path(node)[-1], len(path(node)) - 1) for node in sorted(PARENTS)]
    assert rows(trees.find_roots(links), "node", "root.node", "hops") == expected


def test_subtree_totals_count_each_node_once(spark, links):
    node_amounts = {node: node * node for node in [*PARENTS, 999] if node % 3 != 1}
    expected = Counter()
    for node, amount in node_amounts.items():
        expected.update(dict.fromkeys(path(node), amount))
    values = spark.createDataFrame(node_amounts.items(), "node bigint, amount bigint")
    assert rows(trees.compute_subtree_totals(links, values)) == sorted(expected.items())


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        trees.find_roots(
            spark.createDataFrame(
                [(1, 2), (2, 3), (3, 1), (4, None)], "node bigint, parent bigint"
            )
        )


def partition(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return sorted(map(sorted, nodes_by_label.values()))


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    spark,
):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(-1, node) for node in range(1000, 1200)] + [
        (5000, 5000),
        (6000, 6001),
        (6001, 6000),
    ]
    edges += [
        (rng.randrange(2**62, 2**62 + 300), rng.randrange(2**62, 2**62 + 300))
        for _ in range(170)
    ]
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges:
        old_label, new_label = labels[a], labels[b]
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }

    actual = rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    assert len(actual) == len(labels)
    assert partition(actual) == partition(labels.items())
