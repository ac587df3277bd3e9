"""Check that streams match their SQL definitions regardless of batching or crashes during and after a write."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark import Store, Table
from ledgerspark.plans import sql_definition
from ledgerspark.plans.bookkeeping.loading import (
    merge_entry_feed,
    refresh_monthly_balances,
)
from ledgerspark.session import apply_defaults
from ledgerspark.streaming.balances import (
    stream_account_balances,
    stream_budget_overruns,
    stream_open_residuals,
)
from ledgerspark.streaming.entries import post_entry_stream, stream_entry_faults
from ledgerspark.streaming.runner import TriggerConfig
from tests.builders import add_file, company, entry, ledger, line, message
from tests.comparing import assert_same_rows, query_duckdb, rows
from tests.stopping import SimulatedCrash

VALID_LINES = ("bank", "main", 5), ("sales", "main", -5)
CROSS_UNIT_LINES = ("bank", "trade", 7), ("sales", "main", -7)
UNKNOWN_ACCOUNT_LINES = ("BANK", "main", 5), ("sales", "main", -5)


@pytest.mark.parametrize(
    ("job", "source", "last_written"),
    [
        (post_entry_stream, "entry_feed", "feed_versions"),
        (stream_entry_faults, "entry_feed", "entry_fault_counts"),
        (stream_account_balances, "journal_items", "account_balances"),
        (stream_budget_overruns, "journal_items", "budget_overruns"),
        (stream_open_residuals, "settlements", "open_residuals"),
    ],
)
def test_out_of_order_stream_is_exactly_once_across_restarts(
    cluster_like,
    messy_dir,
    messy_tables,
    tmp_path,
    output,
    stops,
    job,
    source,
    last_written,
):
    shuffled_records = random.Random(2).sample(
        messy_tables[source], len(messy_tables[source])
    )
    input_dirs = [str(tmp_path), messy_dir]
    trigger = TriggerConfig(files_per_batch=1, compact_above=2)
    add_file(tmp_path, source, shuffled_records[0::3])
    add_file(tmp_path, source, shuffled_records[1::3])
    stops.add(f"{output}/{last_written}/commit=2/")
    with pytest.raises(StreamingQueryException, match="stopped at"):
        job(cluster_like, input_dirs, pace=trigger, output=output)

    with patch.object(
        Table, "compact", side_effect=SimulatedCrash("stopped after a batch was stored")
    ):
        with pytest.raises(StreamingQueryException, match="stopped after"):
            job(cluster_like, input_dirs, pace=trigger, output=output)

    add_file(tmp_path, source, shuffled_records[2::3])
    result = job(cluster_like, input_dirs, pace=trigger, output=output)
    assert_same_rows(result.collect(), query_duckdb(messy_dir, sql_definition(job))[1])


def test_stream_without_source_files_returns_empty_table(spark, messy_dir, tmp_path):
    (tmp_path / "settlements.parquet").mkdir()
    assert stream_open_residuals(spark, [str(tmp_path), messy_dir]).isEmpty()


def test_state_partitions_match_default_parallelism_and_session_conf_is_unchanged(
    spark, messy_dir, output
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    stream_open_residuals(session, messy_dir, output=output)
    state_partitions = Path(output, "open_residuals/_checkpoint/state/0").glob("[0-9]*")
    assert len(list(state_partitions)) == spark.sparkContext.defaultParallelism
    assert session.conf.getAll == original_conf


def test_running_stream_processes_entries_added_after_start(spark, books_dir, output):
    def wait_for_balance(expected):
        deadline = time.monotonic() + 120
        while not (table.exists() and rows(table.read(), "balance") == [(expected,)]):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    session = spark.newSession()
    table = Store(spark, output).table("account_balances")
    apply_defaults(session)
    input_dir = books_dir(**ledger(entry(1, line("bank", 1))))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_account_balances,
            session,
            input_dir,
            pace=TriggerConfig(every_seconds=1),
            output=output,
        )
        try:
            wait_for_balance(1)
            for name, records in ledger(entry(2, line("bank", 10))).items():
                add_file(input_dir, name, records)
            wait_for_balance(11)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result(), "balance") == [(11,)]


@pytest.fixture
def revised_feed(books_dir):
    """Return an input directory with initial messages and a callback that adds revisions and replays the originals."""
    initial_messages = [
        message(1, "shortened", 1, *CROSS_UNIT_LINES, posting_date="2023-01-01"),
        message(2, "spoilt", 1, *VALID_LINES),
        message(3, "mended", 1, *UNKNOWN_ACCOUNT_LINES),
        message(4, "overtaken", 2, *VALID_LINES),
    ]
    revisions = [
        message(5, "shortened", 2, *VALID_LINES),
        message(6, "spoilt", 2, *UNKNOWN_ACCOUNT_LINES, posting_date=None),
        message(7, "mended", 1, *CROSS_UNIT_LINES),
        message(8, "overtaken", 1, *UNKNOWN_ACCOUNT_LINES),
    ]
    input_dir = books_dir(entry_feed=initial_messages)
    return input_dir, lambda: add_file(
        input_dir, "entry_feed", [*revisions, *initial_messages]
    )


def test_newer_revision_replaces_or_deletes_document_lines(spark, revised_feed, output):
    input_dir, send_revisions = revised_feed
    before = (
        post_entry_stream(spark, input_dir, output=output)
        .groupBy("document_key")
        .count()
    )
    send_revisions()
    after = (
        post_entry_stream(spark, input_dir, output=output)
        .groupBy("document_key")
        .count()
    )
    assert dict(rows(before)) == {"shortened": 4, "spoilt": 2, "overtaken": 2}
    assert dict(rows(after)) == {"shortened": 2, "mended": 4, "overtaken": 2}
    rejected = Store(spark, output).read("rejected_documents")
    assert rows(rejected, "document_key", "reasons") == [
        ("spoilt", ["no_posting_date", "unknown_account"])
    ]


def test_draft_quarantine_reflects_latest_revision(spark, revised_feed, output):
    input_dir, send_revisions = revised_feed
    merge_entry_feed(spark, input_dir, output=output)
    assert rows(Store(spark, output).read("feed_quarantine"), "document_key") == [
        ("mended",)
    ]
    send_revisions()
    drafts = merge_entry_feed(spark, input_dir, output=output)
    assert dict(rows(drafts, "document_key", "message_id")) == {
        "shortened": 5,
        "spoilt": 6,
        "mended": 7,
        "overtaken": 4,
    }
    assert rows(Store(spark, output).read("feed_quarantine"), "document_key") == [
        ("spoilt",)
    ]


def test_budget_overrun_is_deleted_after_offsetting_credit(spark, books_dir, output):
    def make_cost_items(entry_id, amount):
        analytic_line = {
            "analytic_key": "a",
            "line_date": "2024-05-10",
            "amount": -amount,
        }
        return ledger(
            entry(entry_id, line("costs", amount, analytic_lines=[analytic_line]))
        )["journal_items"]

    budget_line = {
        "line_no": 1,
        "position_key": "p",
        "analytic_key": "a",
        "date_from": "2024-01-01",
        "date_to": "2024-12-31",
    }
    input_dir = books_dir(
        journal_items=make_cost_items(1, 120),
        budgets=[
            {
                "budget_id": 1,
                "budget_state": "validate",
                "budget_lines": [{**budget_line, "planned_amount": -100}],
            }
        ],
        companies=[
            company(
                positions=[
                    {
                        "position_key": "p",
                        "position_name": "Costs",
                        "account_keys": ["costs"],
                    }
                ]
            )
        ],
    )
    assert rows(stream_budget_overruns(spark, input_dir, output=output), "overrun") == [
        (20,)
    ]
    add_file(input_dir, "journal_items", make_cost_items(2, -20))
    assert stream_budget_overruns(spark, input_dir, output=output).isEmpty()

    lower_budget = {
        "budget_id": 2,
        "budget_state": "done",
        "budget_lines": [{**budget_line, "planned_amount": -70}],
    }
    add_file(input_dir, "budgets", [lower_budget])
    add_file(
        input_dir, "journal_items", ledger(entry(3, line("bank", 1)))["journal_items"]
    )
    assert rows(
        stream_budget_overruns(spark, input_dir, output=output), "budget_id", "overrun"
    ) == [(2, 30)]
    assert spark.read.parquet(
        Store(spark, output).table("daily_actuals").commits()[0].path
    ).isEmpty()


def test_late_posted_draft_updates_subsequent_monthly_balances(
    spark, books_dir, output
):
    def write_input(entry_state):
        return books_dir(
            **ledger(
                entry(1, line("bank", 1), posting_date="2024-01-05"),
                entry(
                    2,
                    line("bank", 10),
                    posting_date="2024-02-05",
                    entry_state=entry_state,
                ),
                entry(3, line("bank", 100), posting_date="2024-03-05"),
            )
        )

    columns = ("closing", "late_item_count")
    assert rows(
        refresh_monthly_balances(spark, write_input("draft"), output=output), *columns
    ) == [(1, 0), (101, 0)]
    assert rows(
        refresh_monthly_balances(spark, write_input("posted"), output=output), *columns
    ) == [(1, 0), (11, 1), (111, 0)]
    rewritten = spark.read.parquet(
        Store(spark, output).table("monthly_balances").commits()[0].path
    )
    assert rows(rewritten, "closing") == [(11,), (111,)]
