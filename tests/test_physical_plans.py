"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import (
    input_file_name,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from ledgerspark import Books, Period, Scope
from ledgerspark.joins import left_join_salting_nulls, rebalance_for_skew_join
from ledgerspark.operators import (
    cash_flow,
    currency,
    feed,
    ledger,
    selection,
    statements,
    trees,
)
from ledgerspark.plans.bookkeeping.loading import load_ledger
from ledgerspark.session import apply_defaults
from ledgerspark.sources.setup import Setup
from ledgerspark.sources.tables import Store
from tests.comparing import rows

QUARTER = Period.quarter(2024, 2)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled and a 10 KB skewed partition threshold."""
    session = spark.newSession()
    apply_defaults(session)
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "maxMetadataStringLength": "10000",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scan(df, table: str) -> str | None:
    return next(
        (
            line
            for line in get_physical_plan(df).splitlines()
            if "FileScan" in line and f"/{table}" in line
        ),
        None,
    )


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def test_report_prunes_columns_and_pushes_filters_to_both_scans(session, messy_dir):
    report = ledger.trial_balance(
        Books.open(session, messy_dir), Scope(companies=["C01"]), QUARTER
    )
    items_scan = find_file_scan(report, "journal_items")
    entries_scan = find_file_scan(report, "journal_entries")
    read_columns = set(re.findall(r"(\w+):", items_scan.partition("ReadSchema: ")[2]))
    assert read_columns == {
        "entry_id",
        "posting_date",
        "company_key",
        "branch_key",
        "unit_key",
        "account_key",
        "balance",
    }
    for pushed_filter in (
        "LessThanOrEqual(posting_date,2024-06-30)",
        "EqualTo(company_key,C01)",
    ):
        assert pushed_filter in items_scan and pushed_filter in entries_scan
    assert "EqualTo(entry_state,posted)" in entries_scan
    assert get_shuffle_keys(report) == ["company_key", "entry_id", "entry_id"]


def test_reports_on_loaded_ledger_prune_partitions_and_shuffle_only_aggregates(
    session, messy_dir, output
):
    load_ledger(session, messy_dir, output=output)
    loaded_books = Books.open(session, [output, messy_dir])
    report = statements.profit_and_loss(loaded_books, Scope(companies=["C01"]), QUARTER)
    assert find_file_scan(
        report, "journal_entries"
    ) is None and "entry_id" not in get_shuffle_keys(report)
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)\]", find_file_scan(report, "journal_items")
    )[1]
    assert "posting_year" in partition_filters and "company_key" in partition_filters

    normalized_books = loaded_books.with_tables(
        journal_items=loaded_books.items.drop(
            "entry_state", "account_class", "posting_year"
        )
    )
    assert rows(report) == rows(
        statements.profit_and_loss(normalized_books, Scope(companies=["C01"]), QUARTER)
    )


def test_cash_flow_statement_scans_cash_items_once(session, messy_dir, monkeypatch):
    captured_dfs = []
    original_materialize = cash_flow.materialize
    monkeypatch.setattr(
        cash_flow,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    details = cash_flow.build_statement_details(
        Books.open(session, messy_dir), Scope(), QUARTER, language=None
    )
    scans = [
        line
        for df in (*captured_dfs, details)
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line
    ]
    assert sum("/journal_entries" in scan for scan in scans) == 1
    assert sum("/journal_items" in scan for scan in scans) == 4


def test_skewed_company_year_partition_is_written_by_multiple_tasks(session, output):
    company = (
        when(col("id") % 3 == 0, "large")
        .otherwise((col("id") % 8).cast("string"))
        .alias("company_key")
    )
    date_columns = lit(2024).alias("posting_year"), lit(date(2024, 5, 1)).alias(
        "posting_date"
    )
    table = Store(session, output).ledger("lines", "item_id")
    table.replace(
        session.range(0, 60_000, numPartitions=8).select(
            xxhash64("id").alias("item_id"), company, *date_columns
        )
    )
    files = (
        table.read()
        .where("company_key = 'large'")
        .select(input_file_name().alias("file"))
    )
    rows_per_file = [count for _, count in rows(files.groupBy("file").count())]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) <= 5000


def test_feed_validation_joins_only_referenced_stock_moves(session, messy_dir):
    books = Books.open(session, messy_dir)
    move_id = books.feed.join(books.moves, "move_id", "left_semi").first()["move_id"]
    with patch.object(
        feed.tagging, "with_move_branch", wraps=feed.tagging.with_move_branch
    ) as lookup_spy:
        feed.validate(books.feed.where(col("move_id") == move_id), books)
    assert rows(lookup_spy.call_args.args[1].select("move_id")) == [(move_id,)]


def test_setup_above_size_limit_is_not_broadcast(session, messy_dir):
    small_books = Books.open(session, messy_dir)
    large_books = Books.open(session, messy_dir)
    large_books.setup = Setup(large_books.load, broadcast_limit=1000)
    broadcast_df, shuffled_df = (
        currency.converted_at_entry_date(books.items, books.setup)
        for books in (small_books, large_books)
    )
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert rows(broadcast_df) == rows(shuffled_df)


def test_pagination_limit_is_applied_before_shuffle(session, messy_dir):
    items = selection.journal_items(Books.open(session, messy_dir), Scope())
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_physical_plan(ledger.paginate_items(items, "account_key", 20, 80)),
    )


def test_null_join_keys_are_salted_across_partitions_and_stay_unmatched(session):
    lines = session.range(8000).select(
        "id", when(col("id") < 100, col("id")).alias("partner_id")
    )
    partners = session.range(8000).select(
        col("id").alias("partner_id"), lit("found").alias("name")
    )
    joined_df = left_join_salting_nulls(lines, partners, "partner_id", "id")
    assert (
        max(size for _, size in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 1500
    )
    assert dict(rows(joined_df.groupBy("name").count())) == {None: 7900, "found": 100}


def test_joining_hot_key_to_its_aggregate_uses_skew_join(session):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    lines = session.range(0, 60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    joined_df = lines.join(rebalance_for_skew_join(lines.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def lopsided_tree(session):
    """Return a skewed hierarchy of 60,000 nodes: a third are children of node 0 and the rest are roots."""
    parent = when((col("id") % 3 == 0) & (col("id") > 0), 0).cast("bigint")
    return session.range(0, 60_000, numPartitions=8).select(
        col("id").alias("node"), parent.alias("parent")
    )


def test_find_roots_uses_skew_join_for_high_fanout_parent(lopsided_tree, monkeypatch):
    captured_dfs = []
    original_materialize = trees.materialize
    monkeypatch.setattr(
        trees,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    assert dict(rows(trees.find_roots(lopsided_tree).groupBy("hops").count())) == {
        0: 40_001,
        1: 19_999,
    }
    assert len(captured_dfs[0].collect()) == 19_999
    assert "skew=true" in get_physical_plan(captured_dfs[0])


def test_subtree_totals_are_partially_aggregated_before_shuffle(lopsided_tree):
    totals = trees.compute_subtree_totals(
        lopsided_tree, lopsided_tree.select("node", lit(1).alias("size"))
    )
    assert dict(totals.collect())[0] == 20_000
    assert re.search(
        r"Exchange hashpartitioning\(node.*\n.*partial_sum", get_physical_plan(totals)
    )
