"""Streaming jobs that consume the journal entry feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.operators import feed
from ledgerspark.sources.books import Books, DataDir, read_stream
from ledgerspark.sources.tables import Store
from ledgerspark.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from ledgerspark.workspace import run_concurrently, materialized


def post_entry_stream(
    spark: SparkSession,
    data_dir: DataDir,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Post entries as they arrive: assign unit and branch, validate, and add clearing lines.

    Each document goes to either `feed_ledger_lines` or, with its rejection reasons, `rejected_documents`. A newer
    revision is upserted into one table and deletes the document from the other. `feed_versions` tracks processed
    revisions. It is written last, so an interrupted micro-batch is reprocessed in full.
    """
    store = Store(spark, output)
    ledger = store.ledger("feed_ledger_lines", "document_key")
    rejects = store.table("rejected_documents", "document_key")
    versions = store.table("feed_versions", "document_key")
    messages_df = read_stream(spark, data_dir, "entry_feed", pace.files_per_batch)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = feed.get_latest_versions(
            batch_df, versions.read_if_exists(near=batch_df)
        )
        with materialized(
            feed.validate(latest_df, Books.open(spark, data_dir)), spark
        ) as validated_df:
            accepted_df = validated_df.where(col("reasons").isNull())
            rejected_df = validated_df.where(col("reasons").isNotNull())
            lines_df = feed.build_posted_lines(accepted_df)
            reasons_df = rejected_df.select(*messages_df.columns, "reasons")
            run_concurrently(
                spark,
                lambda: ledger.upsert(
                    lines_df, withdraw=rejected_df.where("supersedes")
                ),
                lambda: rejects.upsert(
                    reasons_df, withdraw=accepted_df.where("supersedes")
                ),
            )
            versions.upsert(validated_df.select("document_key", *feed.VERSION_COLUMNS))

    posted_df = run_stream(
        messages_df, "append", process_batch, [ledger, rejects, versions], pace
    )
    return posted_df.select(
        "document_key", "line_no", "account_key", "unit_key", "balance", "branch_key"
    )


def stream_entry_faults(
    spark: SparkSession,
    data_dir: DataDir,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain `entry_fault_counts`, the number of messages violating each posting rule per company and day.

    Duplicates can arrive arbitrarily late, so ids in `counted_messages` never expire. That table is written last
    and the counts record their batch id, so an interrupted micro-batch is counted exactly once.
    """
    store = Store(spark, output)
    counts = store.table("entry_fault_counts", *feed.COMPANY_DAY_KEYS)
    seen_ids = store.table("counted_messages", "message_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            feed.flag_violations(batch_df, Books.open(spark, data_dir).setup), spark
        ) as flags_df:
            new_df = (
                flags_df.join(seen_ids.read(near=flags_df), "message_id", "left_anti")
                if seen_ids.exists()
                else flags_df
            )
            counts.upsert(
                feed.get_violation_count_updates(
                    counts.read_if_exists(near=flags_df), new_df, batch_id
                )
            )
            seen_ids.upsert(new_df.select("message_id"))

    messages_df = read_stream(spark, data_dir, "entry_feed", pace.files_per_batch)
    return run_stream(
        messages_df, "append", process_batch, [counts, seen_ids], pace
    ).drop("batch_id")
