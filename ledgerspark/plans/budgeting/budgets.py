"""Budget vs. actuals reports and budget state transitions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.functions import col

from ledgerspark.operators import budgets
from ledgerspark.plans.defaults import NOW
from ledgerspark.scope import Period
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store
from ledgerspark.workspace import run_concurrently

REVIEW_WINDOW = Period(date(2024, 2, 15), date(2024, 5, 15))


def _get_lines_with_actuals(books: Books, as_of: datetime) -> DataFrame:
    return budgets.compare_to_actuals(
        budgets.lines(books.budgets),
        budgets.daily_actuals(books.items),
        books.setup,
        as_of,
    )


def budget_vs_actuals(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Write each budget line's planned, actual and theoretical (expected by `as_of`) amounts, and its achievement."""
    report = _get_lines_with_actuals(Books.open(spark, data_dir), as_of).select(
        "budget_id",
        "line_no",
        "planned_amount",
        "actual_amount",
        "theoretical_amount",
        "achievement",
    )
    return Store(spark, output).publish("budget_vs_actuals", report)


def budget_totals(
    spark: SparkSession, data_dir: DataDir, as_of: datetime = NOW
) -> DataFrame:
    """Sum planned, actual and theoretical amounts per budget and per cost centre."""
    return budgets.roll_up_budgets(
        _get_lines_with_actuals(Books.open(spark, data_dir), as_of)
    )


def budget_window(
    spark: SparkSession,
    data_dir: DataDir,
    window: Period = REVIEW_WINDOW,
    position_name: str = "cost",
    analytic_accounts: Sequence[str] = (),
) -> DataFrame:
    """Compare budget to actuals within a date window, for positions whose name contains `position_name`."""
    books = Books.open(spark, data_dir)
    lines = budgets.filter_by_position_name(
        budgets.lines(books.budgets), books.setup, position_name
    )
    if analytic_accounts:
        lines = lines.where(col("analytic_key").isin(*analytic_accounts))
    window_amounts = budgets.with_window_amounts(
        lines, budgets.daily_actuals(books.items), books.setup, window
    )
    return window_amounts.select(
        "budget_id", "line_no", "position_name", "actual_amount", "theoretical_amount"
    )


def apply_budget_actions(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Apply the requested state transitions that the workflow allows, and reject the rest.

    Upserts `budgets` with new states and applied requests cleared, and writes rejections to `refused_budget_actions`.
    """
    source_df = Books.open(spark, data_dir).budgets
    store = Store(spark, output)
    outcomes_df = budgets.apply_workflow_actions(source_df)
    pending_state = when(col("outcome") == "refused", col("requested_state"))
    updated_df = outcomes_df.withColumns(
        {"budget_state": col("new_state"), "requested_state": pending_state}
    ).select(source_df.columns)
    rejected_df = outcomes_df.where(col("outcome") == "refused").select(
        "budget_id", "budget_state", "requested_state"
    )
    run_concurrently(
        spark,
        lambda: store.table("budgets", "budget_id").merge(updated_df),
        lambda: store.table("refused_budget_actions").replace(rejected_df),
    )
    return outcomes_df.select(
        "budget_id", col("budget_state").alias("old_state"), "new_state", "outcome"
    )
