"""Test Hilbert curve properties, shard balance and file pruning."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgerspark.llm import hilbert, queries
from tests.llm.texts import row_multiset, make_df, read_rows


def assert_balanced_contiguous_shards(rows, num_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert (
        max(len(slots[shard]) for shard in range(num_shards))
        - min(len(slots[shard]) for shard in range(num_shards))
        <= 1
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    grid = make_df(
        spark,
        [(cell,) for cell in product(range(1 << bits), repeat=dimensions)],
        "cell array<int>",
    )
    path = sorted(grid.select(hilbert.curve_index(col("cell"), bits), "cell").collect())
    assert [index for index, _ in path] == list(range(1 << bits * dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )
    corner_cells = [cell for _, cell in path[: len(path) >> dimensions]]
    assert all(value < 1 << bits - 1 for cell in corner_cells for value in cell)


def test_assigns_one_slot_per_document(cluster_like, corpus_dir):
    actual = queries.hilbert_shards(cluster_like, corpus_dir).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus_dir)]
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        (n, len(data) + 8, zlib.crc32(data), "rows") for n, data in texts
    )
    assert_balanced_contiguous_shards(actual, 24)


@pytest.mark.parametrize("count", [3, 500])
def test_handles_duplicate_rows_null_dimensions_and_column_collisions(
    cluster_like, count
):
    schema = "doc_id int, a string, b date, shard string, doc int"
    df = make_df(cluster_like, [(1, "hot", None, "x", 2)] * count, schema)
    sharded = hilbert.assign_shards(df, ["a", "b"], 7)
    assert sharded.columns == [
        "doc_id",
        "a",
        "b",
        "doc",
        "curve_index",
        "shard",
        "slot",
    ]
    assert sharded.count() == count
    assert_balanced_contiguous_shards(sharded.collect(), 7)


def test_filter_on_either_dimension_prunes_most_files(spark, output):
    rng = random.Random(1)
    points = [
        (n, f"site-{rng.randrange(1000):03}", rng.lognormvariate(0, 2))
        for n in range(4000)
    ]
    df = make_df(spark, points, "doc_id int, site string, size double")
    hilbert.write_shards(hilbert.assign_shards(df, ["site", "size"], 64), output)
    assert row_multiset(spark.read.parquet(output).select(df.columns)) == row_multiset(
        points
    )

    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in Path(output).glob("shard=*/*.parquet")
    ]
    for column, value in ((1, "site-300"), (2, 2.0)):
        column_stats = [row_group.column(column).statistics for row_group in row_groups]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            <= len(row_groups) / 3
        )
