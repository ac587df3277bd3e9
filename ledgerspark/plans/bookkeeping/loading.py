"""Jobs that ingest the ledger and the draft feed, and incrementally update the monthly balances."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.functions import col

from ledgerspark.functions.dates import start_of_day
from ledgerspark.operators import balances, feed, loading, selection
from ledgerspark.plans.defaults import NEXT_QUARTER_START, TAGGED_SCOPE, YEAR
from ledgerspark.scope import Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store
from ledgerspark.workspace import run_concurrently, materialize


def load_ledger(
    spark: SparkSession,
    data_dir: DataDir,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Validate the ledger files, write their items partitioned by company and year, and quarantine invalid entries.

    Fails before writing if a column is missing or has the wrong type. Writes `journal_items` and
    `quarantined_items`, and returns control totals read back from both. Reports given the output folder
    before the input folder read the stored items, which avoids a join to the entries.
    """
    books = Books.open(spark, data_dir, file_format, check=True)
    store = Store(spark, output)
    for name in ("journal_items", "journal_entries", "accounts"):
        books.load(name)
    valid_items, quarantined_items = loading.split(
        books, materialize(loading.find_invalid_entries(books))
    )
    ledger = store.ledger("journal_items", "item_id")
    quarantine = store.table("quarantined_items", "item_id")
    run_concurrently(
        spark,
        lambda: ledger.replace(valid_items),
        lambda: quarantine.replace(quarantined_items),
    )
    return loading.compute_control_totals(ledger.read(), quarantine.read())


def merge_messages(messages: DataFrame, books: Books, store: Store) -> None:
    """Upsert feed messages into `feed_drafts`, replacing a stored document only if the message is newer.

    `feed_quarantine` holds invalid documents and their reasons until a valid revision arrives. It is written
    first because new messages are detected against `feed_drafts`, so a run that fails between the writes can be retried.
    """
    drafts = store.table("feed_drafts", "document_key")
    quarantine = store.table("feed_quarantine", "document_key")
    updates = materialize(
        feed.to_drafts(
            feed.get_latest_versions(messages, drafts.read_if_exists()), books.setup
        )
    )
    is_valid = col("reasons").isNull()
    quarantine.upsert(
        updates.where(~is_valid).drop("supersedes"),
        withdraw=updates.where(is_valid & col("supersedes")),
    )
    drafts.upsert(
        updates.withColumn("is_valid", is_valid).drop("supersedes", "reasons")
    )


def merge_entry_feed(
    spark: SparkSession,
    data_dir: DataDir,
    backlog_before: date = YEAR.start,
    output: str | None = None,
) -> DataFrame:
    """Upsert the feed into `feed_drafts`, keeping the latest revision of each document. The backlog is merged first.

    Drafts default to their user's branch and unit, and are validated for completeness.
    """
    books = Books.open(spark, data_dir)
    store = Store(spark, output)
    is_backlog = col("sent_at") < start_of_day(backlog_before)
    for batch_filter in (is_backlog, ~is_backlog):
        merge_messages(books.feed.where(batch_filter), books, store)
    return store.read("feed_drafts").select(
        "document_key",
        "message_id",
        "revision",
        "branch_key",
        "unit_key",
        "line_count",
        "debit",
        "credit",
        "is_valid",
    )


def merge_into_monthly_balances(
    entries: DataFrame,
    books: Books,
    scope: Scope,
    store: Store,
    closed_before: date = date.min,
) -> None:
    """Merge the entries' items into `monthly_balances`, skipping entries that were already processed.

    Entries are first logged in `balanced_entries` under the next run number, then the balances are written with that
    number. If a run fails between the two writes, the next run reuses the number and picks up the pending entries.
    """
    balances_table = store.table(
        "monthly_balances", *balances.ACCOUNT_KEYS, "month_start"
    )
    entry_log = store.table("balanced_entries", "entry_id")
    existing = balances_table.read_if_exists()
    run_no = (
        1 if existing is None else (existing.agg(F.max("run_no")).first()[0] or 0) + 1
    )
    entry_log.insert(
        entries.select(
            "entry_id", "journal_key", "posting_date", lit(run_no).alias("run_no")
        )
    )

    pending_entries = entry_log.read().where(col("run_no") == run_no)
    items = selection.journal_items(books, replace(scope, state="all"))
    items = selection.prefilter_by_entries(items, pending_entries).join(
        pending_entries, "entry_id", "left_semi"
    )
    balances_table.upsert(
        balances.get_monthly_balance_updates(existing, items, closed_before).withColumn(
            "run_no", lit(run_no)
        )
    )


def refresh_monthly_balances(
    spark: SparkSession,
    data_dir: DataDir,
    closed_on: date = NEXT_QUARTER_START,
    scope: Scope = TAGGED_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored monthly account balances, showing which closed months have changed.

    The initial load uses entries created before `closed_on`. Later entries are merged incrementally, and
    their items in closed months are counted as late-arriving.
    """
    books = Books.open(spark, data_dir)
    store = Store(spark, output)
    entries = selection.journal_entries(books, scope)
    is_before_close = col("created_at") < start_of_day(closed_on)
    if store.table("monthly_balances").exists():
        entries_to_merge = entries
    else:
        merge_into_monthly_balances(entries.where(is_before_close), books, scope, store)
        entries_to_merge = entries.where(~is_before_close)
    merge_into_monthly_balances(
        entries_to_merge, books, scope, store, closed_before=closed_on.replace(day=1)
    )
    return store.read("monthly_balances").drop("run_no")
