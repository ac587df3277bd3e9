"""Connected components for graphs that may contain long paths and very high-degree nodes.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the lowest-hash node
among itself and its neighbours. Each iteration removes a constant fraction of the nodes regardless of their
IDs, and a component that has contracted to a single node is excluded from later iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from ledgerspark.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`. `edges` has bigint columns `a` and `b`."""
    merge_mappings: list[DataFrame] = []
    while not merge_mappings or not edges.isEmpty():
        merge_mappings.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))

    labels = merge_mappings.pop()
    for merge_mapping in reversed(merge_mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = merge_mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("target"),
        least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("target", "rank").alias("component"))


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        targets = merge_mapping.select(
            col("node").alias(endpoint), col("component").alias(f"merged_{endpoint}")
        )
        edges = edges.join(targets, endpoint)
    endpoints = ("merged_a", "merged_b")
    remaining_edges = edges.where(col("merged_a") != col("merged_b"))
    return remaining_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
