"""Tests for the optimizations that limit query plan and broadcast size in a large period close."""

import re
import time
from functools import partial
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.functions import col

from ledgerspark import Books, Scope, Store
from ledgerspark.joins import MAX_BLOOM_FILTER_WORDS, bloom_filter_by_keys
from ledgerspark.operators import closing, selection
from ledgerspark.plans.bookkeeping.closing import (
    MAX_CONCURRENT_TABLES,
    _CloseCheckpoint,
)
from ledgerspark.plans.bookkeeping.postings import Postings
from ledgerspark.session import create_low_memory_session, clone_session
from ledgerspark.workspace import materialize
from tests.builders import entry, ledger, line
from tests.comparing import rows


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def make_amended_postings(spark, books_dir, output) -> Postings:
    """Build postings where entry 1 is posted, entry 3 is a draft, and draft 2 is posted with amended amounts."""
    states = {1: "posted", 2: "draft", 3: "draft"}
    entries = (
        entry(n, line("bank", n), line("sales", -n), entry_state=state)
        for n, state in states.items()
    )
    books = Books.open(spark, books_dir(**ledger(*entries)))
    postings = Postings(books, Store(spark, output))
    postings.write_lines(
        changed=books.items.where("entry_id = 2").withColumn(
            "balance", col("balance") * 10
        )
    )
    postings.change_entries(
        books.entries.where("entry_id = 2").withColumn("entry_state", lit("posted"))
    )
    return postings


def test_large_bloom_filter_has_bounded_broadcast_and_no_false_negatives(spark):
    df = spark.range(600_000)
    with patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        filtered_df = bloom_filter_by_keys(df, df.where("id % 3 = 0"), "id")
    assert broadcast_spy.call_args.args[0].count() <= MAX_BLOOM_FILTER_WORDS // 64
    counts = dict(rows(filtered_df.groupBy(col("id") % 3 == 0).count()))
    assert counts[True] == 200_000 and counts.get(False, 0) < 400


def test_low_memory_session_does_not_broadcast_highly_compressed_table(spark):
    def get_join_plan(session, num_rows):
        compressed_df = materialize(
            session.range(0, num_rows, numPartitions=1).select(
                (col("id") % 2).alias("id")
            )
        )
        return get_final_plan(
            session.range(2, 200_000).join(compressed_df, "id", "left_semi")
        )

    base_session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    assert "BroadcastHashJoin" in get_join_plan(base_session, 100_000)
    assert "BroadcastHashJoin" not in get_join_plan(
        create_low_memory_session(base_session), 100_000
    )
    assert base_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "20k"


def test_close_limits_concurrent_table_builds(spark, output):
    running, concurrency_samples = set(), []

    def build_table(index):
        running.add(index)
        concurrency_samples.append(len(running))
        time.sleep(0.3)
        running.remove(index)
        return spark.range(index, index + 1)

    tables = _CloseCheckpoint(Store(spark, output)).make(
        "statements", **{f"t{n}": partial(build_table, n) for n in range(8)}
    )
    assert [rows(table) for table in tables] == [[(n,)] for n in range(8)]
    assert max(concurrency_samples) <= MAX_CONCURRENT_TABLES < 8


def test_statements_read_amended_items_without_join(cluster_like, books_dir, output):
    books = closing.materialize_for_statements(
        make_amended_postings(cluster_like, books_dir, output).books()
    )
    posted_df = selection.journal_items(books, Scope()).select("entry_id", "balance")
    assert rows(posted_df) == [(1, -1), (1, 1), (2, -20), (2, 20)]
    assert "Join" not in get_final_plan(posted_df)


def test_lookup_filters_source_items_before_applying_amendments(
    cluster_like, books_dir, output
):
    keys_df = cluster_like.range(1, 3).toDF("entry_id")
    items = make_amended_postings(cluster_like, books_dir, output).items_near(
        keys_df, "entry_id"
    )
    assert rows(items, "entry_id", "balance") == [(1, -1), (1, 1), (2, -20), (2, 20)]
    assert re.search(
        r"Exchange hashpartitioning\(item_id.*\n(.*\n)?.*BroadcastHashJoin",
        get_final_plan(items),
    )
