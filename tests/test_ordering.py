"""Tests for running totals and pagination on skewed data, checked against a pure Python reference."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from ledgerspark.operators.ordering import SortedGroups, paginate
from tests.comparing import rows

SCHEMA = "team string, place int, amount bigint"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(7)
    teams = ["hot"] * 12 + [None] * 5 + ["a", "m", "z"]
    return [
        (rng.choice(teams), place, rng.randint(-50, 50))
        for place in rng.sample(range(9000), 2000)
    ]


def sort_and_group(records):
    sorted_records = sorted(records, key=lambda record: (record[0] or "", record[1]))
    return [
        list(group)
        for _, group in groupby(sorted_records, key=lambda record: record[0])
    ]


def test_running_aggregates_span_partitions_and_preserve_order(cluster_like, records):
    expected = []
    for group in sort_and_group(records):
        amounts = [amount for *_, amount in group]
        running = zip(group, accumulate(amounts), accumulate(amounts, max))
        expected += [
            (*record, running_sum, running_max, sum(amounts))
            for record, running_sum, running_max in running
        ]

    groups = SortedGroups(
        cluster_like.createDataFrame(records, SCHEMA), ["team"], ["place"]
    )
    amount = col("amount")
    result = groups.running(
        sums={"so_far": amount}, maxima={"highest": amount}, totals={"whole": amount}
    )
    actual = result.select(
        "team", "place", "amount", "so_far", "highest", "whole"
    ).collect()
    assert list(map(tuple, actual)) == expected


def test_skewed_group_is_split_across_balanced_partitions(cluster_like, records):
    partitioned_df = SortedGroups(
        cluster_like.createDataFrame(records, SCHEMA), ["team"], ["place"]
    ).rows
    assert (
        max(size for _, size in rows(partitioned_df.groupBy("slice_no").count()))
        < len(records) / 3
    )
    assert (
        partitioned_df.where("team = 'hot'").select("slice_no").distinct().count() >= 3
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        SortedGroups(spark.createDataFrame([], SCHEMA), ["team"], ["place"])
        .numbered("line_no")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("offset", "limit"), [(0, 3), (95, 20), (1100, 50), (490, None)]
)
def test_paginate_with_small_and_large_offsets(cluster_like, records, offset, limit):
    expected = [
        (*record, line_no)
        for group in sort_and_group(records)
        for line_no, record in list(enumerate(group, start=1))[offset:][:limit]
    ]
    assert (
        rows(
            paginate(
                cluster_like.createDataFrame(records, SCHEMA),
                ["team"],
                ["place"],
                offset,
                limit,
            )
        )
        == expected
    )


def test_row_numbers_and_dense_ranks_continue_across_partitions(cluster_like, records):
    ranked = [
        (*record, rank)
        for rank, team in enumerate(sort_and_group(records), start=1)
        for record in team
    ]
    expected = [(position, *record) for position, record in enumerate(ranked, start=1)]
    groups = SortedGroups(
        cluster_like.createDataFrame(records, SCHEMA), [], ["team", "place"]
    )
    result = groups.ranked("position", "rank", ["team"])
    assert rows(result, "position", "team", "place", "amount", "rank") == expected
