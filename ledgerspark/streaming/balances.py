"""Streaming jobs that maintain balances. None uses a watermark, since postings can be backdated arbitrarily."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import balances, budgets, selection, settlements
from ledgerspark.plans.defaults import TAGGED_SCOPE
from ledgerspark.scope import Scope
from ledgerspark.session import get_stateful_session
from ledgerspark.sources.books import Books, DataDir, read_stream
from ledgerspark.sources.tables import Store
from ledgerspark.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from ledgerspark.workspace import materialized


def stream_account_balances(
    spark: SparkSession,
    data_dir: DataDir,
    scope: Scope = TAGGED_SCOPE,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update `account_balances` per branch, unit and year as journal items arrive.

    An item is included if its entry is in scope when its micro-batch runs; entries are reloaded for each batch.
    The stored balances are the only state.
    """
    table = Store(spark, output).table(
        "account_balances", *balances.ACCOUNT_KEYS, "posting_year"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = balances.yearly_balances(
            Books.open(spark, data_dir).with_tables(journal_items=batch_df), scope
        )
        table.upsert(
            balances.get_yearly_balance_updates(
                table.read_if_exists(), deltas_df, batch_id
            )
        )

    items_df = read_stream(spark, data_dir, "journal_items", pace.files_per_batch)
    # Spark cannot prune columns through foreachBatch, so select the required ones here to narrow the scan.
    projected_df = items_df.select(*selection.FILTER_COLUMNS, "balance")
    return run_stream(projected_df, "append", process_batch, [table], pace).drop(
        "batch_id"
    )


def stream_open_residuals(
    spark: SparkSession,
    data_dir: DataDir,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update `open_residuals`, the outstanding amount of each settled item, as settlements arrive.

    The state holds each item's settled total. Only items affected by a micro-batch are looked up and upserted.
    """
    table = Store(spark, output).table("open_residuals", "item_id")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df, spark) as updated_totals_df:
            table.upsert(
                settlements.compute_settlement_states(
                    Books.open(spark, data_dir).items, updated_totals_df
                )
            )

    source_df = read_stream(
        get_stateful_session(spark), data_dir, "settlements", pace.files_per_batch
    )
    totals_df = settlements.aggregate_per_item(source_df).select(
        "item_id", "effect", "settlement_count", "last_settled_date"
    )
    return run_stream(totals_df, "update", process_batch, [table], pace)


def stream_budget_overruns(
    spark: SparkSession,
    data_dir: DataDir,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update `budget_overruns`, the approved cost budgets that are overspent, as actuals arrive.

    The state holds actuals per account, cost centre and day; each micro-batch upserts the changed rows into
    `daily_actuals`. Only cost centres with new actuals or changed budgets are recomputed. An overrun is therefore
    deleted when a credit offsets it, and a newly approved budget is checked against historical actuals.
    """
    store = Store(spark, output)
    overruns = store.table("budget_overruns", "analytic_key")
    plans = store.table("watched_plans", "analytic_key")
    actuals = store.table("daily_actuals", "analytic_key", "account_key", "line_date")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        books = Books.open(spark, data_dir)
        costs_df = budgets.get_approved_cost_lines(books.budgets)
        with materialized(batch_df, spark) as daily_df:
            actuals.upsert(daily_df)
            with materialized(
                budgets.find_centres_to_review(
                    costs_df, daily_df, plans.read_if_exists()
                ),
                spark,
            ) as centres_df:
                affected_df = costs_df.join(centres_df, "analytic_key", "left_semi")
                overruns_df = budgets.find_overruns(
                    affected_df,
                    actuals.read(near=centres_df.select("analytic_key")),
                    books.setup,
                )
                overruns.upsert(overruns_df, withdraw=centres_df)
                plans.upsert(centres_df)

    items_df = read_stream(
        get_stateful_session(spark), data_dir, "journal_items", pace.files_per_batch
    )
    return run_stream(
        budgets.daily_actuals(items_df),
        "update",
        process_batch,
        [overruns, actuals, plans],
        pace,
    )
