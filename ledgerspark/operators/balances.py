"""Account balances, updated incrementally as entries arrive rather than fully recomputed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, lit, when
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_true
from ledgerspark.functions.dates import day, month_start, posting_year
from ledgerspark.functions.money import sum_columns
from ledgerspark.joins import union_all
from ledgerspark.operators import selection
from ledgerspark.operators.currency import translated
from ledgerspark.scope import Scope
from ledgerspark.sources.books import Books

ACCOUNT_KEYS = ("account_key", "branch_key", "unit_key")


def yearly_balances(books: Books, scope: Scope) -> DataFrame:
    """Aggregate currency-translated amounts by account, branch, unit and year."""
    items = translated(selection.journal_items(books, scope), books.setup)
    return items.groupBy(*ACCOUNT_KEYS, posting_year()).agg(
        count("*").alias("item_count"),
        *sum_columns("debit", "credit", "balance"),
        F.max("posting_date").alias("max_date"),
    )


def get_yearly_balance_updates(
    stored_balances: DataFrame | None, batch_balances: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's `yearly_balances` to the stored balances and return the rows to upsert.

    Each balance records the last `batch_id` applied to it, so replaying a batch is idempotent.
    """
    if stored_balances is None:
        return batch_balances.withColumn("batch_id", lit(batch_id).cast("bigint"))
    is_in_batch = bool_or(col("batch_id").isNull())
    is_applied = is_true(F.max("batch_id") >= batch_id)
    return (
        union_all(batch_balances, stored_balances)
        .groupBy(*ACCOUNT_KEYS, "posting_year")
        .agg(
            F.sum("item_count").alias("item_count"),
            *sum_columns("debit", "credit", "balance"),
            F.max("max_date").alias("max_date"),
            when(is_in_batch & ~is_applied, batch_id).cast("bigint").alias("batch_id"),
        )
        .where(col("batch_id").isNotNull())
    )


def get_monthly_balance_updates(
    stored_balances: DataFrame | None,
    new_items: DataFrame,
    closed_before: date = date.min,
) -> DataFrame:
    """Return the monthly balances to upsert: months with new items, and all later months with `closing` recomputed.

    New items dated before `closed_before` are also counted as late-arriving.
    """
    monthly_totals = new_items.groupBy(*ACCOUNT_KEYS, month_start()).agg(
        count("*").alias("item_count"),
        *sum_columns("debit", "credit"),
        count_if(col("posting_date") < day(closed_before)).alias("late_item_count"),
        lit(True).alias("has_new_items"),
    )
    if stored_balances is not None:
        monthly_totals = (
            union_all(monthly_totals, stored_balances)
            .groupBy(*ACCOUNT_KEYS, "month_start")
            .agg(
                F.sum("item_count").alias("item_count"),
                *sum_columns("debit", "credit"),
                F.sum("late_item_count").alias("late_item_count"),
                bool_or("has_new_items").alias("has_new_items"),
            )
        )
    cumulative_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("month_start")
    return (
        monthly_totals.withColumn(
            "closing", F.sum(col("debit") - col("credit")).over(cumulative_window)
        )
        .withColumn("is_changed", bool_or("has_new_items").over(cumulative_window))
        .where("is_changed")
        .select(
            *ACCOUNT_KEYS,
            "month_start",
            "item_count",
            "debit",
            "credit",
            "closing",
            "late_item_count",
        )
    )
