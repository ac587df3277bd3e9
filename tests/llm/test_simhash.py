"""Test SimHash groups against an all-pairs comparison, and the pigeonhole search helpers."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from ledgerspark.llm import pigeonhole, queries, simhash
from tests.llm.texts import (
    row_multiset,
    make_df,
    edge_case_rows,
    generate_text,
    read_rows,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to its connected component, a set shared by all of its members."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in product(set(fingerprints), repeat=2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in read_rows(corpus_dir)]
    fingerprints = [bits for _, bits in rows]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 1
    expected = [
        (
            doc_id,
            f"{bits:016x}",
            min(
                (
                    n
                    for n, other_bits in rows
                    if other_bits in components[bits] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, bits in rows
    ]
    assert row_multiset(queries.simhash_groups(spark, corpus_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    "distance, parts, tile_size", [(4, 3, 8), (4, 2, 2048), (0, 3, 2048), (7, 5, 16)]
)
def test_edges_preserve_connectivity_of_chains_and_dense_clusters(
    cluster_like, distance, parts, tile_size
):
    rng = random.Random(distance)

    def flip_bits(value, num_flips, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_bits(value, distance + n % 2) for n, value in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(1, 9), range(0, 64, 3))
        for _ in range(200)
    ]
    for _ in range(30):
        fingerprints.append(flip_bits(fingerprints[-1], distance))
    fingerprints = {value - 2**63 for value in fingerprints}
    edges = simhash.find_near_duplicate_edges(
        make_df(cluster_like, zip(fingerprints), "fingerprint bigint"),
        distance,
        tile_size,
        parts,
    )
    assert connected_components(fingerprints, edges.collect()) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 50, 4)) ** 3, axis=2
    )
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs, distance=4).T):
        feasible = (
            choice
            for choice in product(range(-1, 3), repeat=3)
            if sum(choice) == 4 - 3 + 1
        )
        assert tuple(thresholds) == min(
            feasible, key=lambda choice: costs[range(3), i, np.add(choice, 1)].sum()
        )


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(0).integers(0, 2, (5000, 64))
    bits[:, ::8] = bits[:, :1]
    parts = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(parts, [])) == list(range(64))
    assert any(set(range(0, 64, 8)) <= set(part) for part in parts)


def test_deduplication_keeps_one_row_per_group(cluster_like):
    original = generate_text("original", 2000)
    rows = [
        *edge_case_rows(),
        (21, original + " more"),
        (20, original),
        (None, original.replace(" ", "\t")),
    ]
    docs = make_df(cluster_like, rows).withColumns(
        dict.fromkeys(["fingerprint", "key_id", "doc"], lit("x"))
    )
    duplicates = [
        (2, ""),
        (3, " \t\n\v\f\r "),
        (None, None),
        *[rows[6]] * 2,
        (2**62, rows[12][1]),
        rows[-3],
        rows[-1],
    ]
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated.select("doc_id", "text")) == row_multiset(
        rows
    ) - row_multiset(duplicates)
