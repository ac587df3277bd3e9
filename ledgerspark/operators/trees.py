"""Traversals and rollups for trees of any depth, given as `edges`: rows of `node` and `parent`.

A node whose parent is null or not in the table is a root. Traversal uses pointer doubling (Wyllie,
1979): each iteration merges a node's accumulated value with that of its current ancestor, so a depth of d
takes about log2(d) joins.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.money import zero_if_null
from ledgerspark.joins import union_all
from ledgerspark.workspace import materialize


class _TraversalResult(NamedTuple):
    """`nodes` holds each node's value accumulated to its root; `jumps[k]` maps nodes to the ancestor 2**k levels up."""

    nodes: DataFrame
    jumps: list[DataFrame]


def _traverse_to_roots(
    edges: DataFrame, node_value: Column, merge: Callable[[Column, Column], Column]
) -> _TraversalResult:
    """Fold `node_value` over each node's path to its root, where `merge(lower, upper)` combines two path segments."""
    nodes = edges.withColumn("found", node_value).withColumnRenamed("parent", "above")
    finished, jumps, active_count = [], [], None
    while True:
        finished.append(nodes.where(col("above").isNull()))
        active = nodes.where(col("above").isNotNull())
        previous_count = active_count
        active_count = active.count()
        if active_count == 0:
            return _TraversalResult(union_all(*finished).drop("above"), jumps)
        if active_count == previous_count:
            raise ValueError(
                f"The parent links of {active_count} nodes run in a cycle."
            )
        jumps.append(active.select("node", "above"))
        ancestors = union_all(*finished, active).select(
            col("node").alias("upper_node"),
            col("found").alias("upper_found"),
            col("above").alias("beyond"),
        )
        merged_value = when(
            col("upper_node").isNotNull(), merge(col("found"), col("upper_found"))
        )
        updated = active.join(
            ancestors, col("above") == col("upper_node"), "left"
        ).withColumns(
            {"found": merged_value.otherwise(col("found")), "above": col("beyond")}
        )
        nodes = materialize(updated.select(active.columns))


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Build the closure table: one row per `node` and `ancestor` (including itself), with `hops` and `is_root`."""
    paths = _traverse_to_roots(
        edges.select("node", "parent"), array("node"), concat
    ).nodes
    pairs = paths.select(
        "node",
        array_size("found").alias("length"),
        posexplode("found").alias("hops", "ancestor"),
    )
    return pairs.select(
        "ancestor", "node", "hops", (col("hops") + 1 == col("length")).alias("is_root")
    )


def find_roots(edges: DataFrame, inherit: Sequence[str] = ()) -> DataFrame:
    """Return each node with the `hops` to its root and a `root` struct of the root's `node` and `inherit` columns."""

    def build_segment(hops: Column, root: Column) -> Column:
        return struct(hops.alias("hops"), root.alias("root"))

    def merge(lower: Column, upper: Column) -> Column:
        return build_segment(lower["hops"] + 1 + upper["hops"], upper["root"])

    nodes = _traverse_to_roots(
        edges, build_segment(lit(0), struct("node", *inherit)), merge
    ).nodes
    return nodes.select("*", "found.hops", "found.root").drop("found")


def below(edges: DataFrame, subtree_roots: Sequence[object]) -> DataFrame:
    """Return the nodes in `subtree_roots` and all their descendants."""
    traversal = _traverse_to_roots(
        edges.select("node", "parent"),
        col("node").isin(list(subtree_roots)),
        operator.or_,
    )
    return traversal.nodes.where("found").select("node")


def compute_subtree_totals(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Sum every column of `values` except `node` over each node and its descendants.

    Nodes without any values in their subtree are omitted.
    """
    traversal = _traverse_to_roots(
        edges.select("node", "parent"), lit(True), lambda lower, upper: lower
    )
    return _propagate_sums_up(values, traversal).join(edges, "node", "left_semi")


def compute_signed_totals(
    edges: DataFrame, values: DataFrame, signed_columns: Sequence[str]
) -> DataFrame:
    """Return each node with its `depth` and subtree totals of `values` (0 if none). Nodes need a `sign` of 1 or -1.

    In `signed_columns`, a node's total is its sign times the sum of its own value and its children's totals. The
    sign product between two nodes equals the product of the signs on their two root paths, so plain sums suffice.
    """

    def build_segment(length: Column, sign: Column) -> Column:
        return struct(length.alias("length"), sign.alias("sign"))

    def merge(lower: Column, upper: Column) -> Column:
        return build_segment(
            lower["length"] + upper["length"], lower["sign"] * upper["sign"]
        )

    traversal = _traverse_to_roots(edges, build_segment(lit(1), col("sign")), merge)
    sign_adjustments = {name: col(name) * col("found.sign") for name in signed_columns}
    signed_values = (
        values.join(traversal.nodes, "node")
        .withColumns(sign_adjustments)
        .select(values.columns)
    )
    totals = traversal.nodes.join(
        _propagate_sums_up(signed_values, traversal), "node", "left"
    ).withColumns(sign_adjustments)
    measures = (name for name in values.columns if name != "node")
    return totals.select(
        *(name for name in edges.columns if name != "parent"),
        (col("found.length") - 1).alias("depth"),
        *(
            zero_if_null(
                col(name) * col("sign") if name in signed_columns else name
            ).alias(name)
            for name in measures
        ),
    )


def _propagate_sums_up(values: DataFrame, traversal: _TraversalResult) -> DataFrame:
    """Roll up partial sums, doubling the distance each iteration to avoid joining nodes to all their ancestors."""
    measures = [name for name in values.columns if name != "node"]
    for jump in traversal.jumps:
        target_nodes = explode(array("node", "above")).alias("node")
        contributions = (
            values.join(jump, "node", "left")
            .select(target_nodes, *measures)
            .where(col("node").isNotNull())
        )
        values = contributions.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    return values
