"""Budget-versus-actual comparison and the budget workflow. Income is positive and costs are negative."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import any_of, is_distinct_from
from ledgerspark.functions.dates import day
from ledgerspark.functions.money import TOTAL_TYPE, zero_if_null, total, sum_columns
from ledgerspark.joins import rebalance_for_skew_join, union_all
from ledgerspark.operators.levels import aggregate_with_subtotals
from ledgerspark.scope import Period
from ledgerspark.sources.setup import Setup

# Allowed target states for each budget state.
STATE_TRANSITIONS = {
    "draft": ("confirm",),
    "confirm": ("validate", "cancel"),
    "validate": ("done", "cancel"),
    "cancel": ("draft",),
}
APPROVED_STATES = ("validate", "done")
SECONDS_PER_DAY = 24 * 60 * 60

_BUDGET_DIMENSIONS = ["position_key", "analytic_key"]


def lines(budgets: DataFrame) -> DataFrame:
    """Explode budgets into one row per budget line."""
    return budgets.select("budget_id", "budget_state", inline("budget_lines"))


def filter_by_position_name(
    budget_lines: DataFrame, setup: Setup, search_text: str
) -> DataFrame:
    """Return the lines whose `position_name` contains `search_text`, ignoring case."""
    matching_positions = setup.positions.where(
        lower("position_name").contains(lower(lit(search_text)))
    )
    return setup.join(
        budget_lines,
        matching_positions.select("position_key", "position_name"),
        "position_key",
        "inner",
    )


def daily_actuals(items: DataFrame) -> DataFrame:
    """Sum analytic lines by account, cost centre and day. `items` may be a streaming DataFrame."""
    analytic_lines = items.select("account_key", inline("analytic_lines"))
    return analytic_lines.groupBy("account_key", "analytic_key", "line_date").agg(
        F.sum("amount").alias("amount")
    )


def _map_accounts_to_positions(daily_totals: DataFrame, setup: Setup) -> DataFrame:
    position_accounts = setup.positions.select(
        "position_key", explode("account_keys").alias("account_key")
    )
    return setup.join(daily_totals, position_accounts, "account_key", "inner").drop(
        "account_key"
    )


def with_actuals(
    budget_lines: DataFrame, daily_totals: DataFrame, setup: Setup
) -> DataFrame:
    """Add `actual_amount`, the sum of daily actuals for each line's position, cost centre and date range.

    Budget periods overlap, so a range join would match every line to every day it covers. Instead, compute
    running totals by date and take the difference between each line's two boundaries. The number of running
    totals is bounded by positions, cost centres and days, regardless of the number of lines and items.
    """
    boundaries = {"before": date_sub("date_from", 1), "through": col("date_to")}
    boundary_dates = budget_lines.where(col("analytic_key").isNotNull()).select(
        *_BUDGET_DIMENSIONS,
        explode(array(*boundaries.values())).alias("line_date"),
        lit(True).alias("is_wanted"),
    )
    amounts_by_date = (
        union_all(_map_accounts_to_positions(daily_totals, setup), boundary_dates)
        .groupBy(*_BUDGET_DIMENSIONS, "line_date")
        .agg(F.sum("amount").alias("amount"), bool_or("is_wanted").alias("is_wanted"))
    )
    running_total = F.sum("amount").over(
        Window.partitionBy(*_BUDGET_DIMENSIONS).orderBy("line_date")
    )
    boundary_totals = (
        amounts_by_date.withColumn("amount", running_total)
        .where("is_wanted")
        .drop("is_wanted")
    )

    joined = budget_lines.withColumns(
        {f"{name}_date": boundary for name, boundary in boundaries.items()}
    )
    for name in boundaries:
        joined = joined.join(
            boundary_totals.toDF(*_BUDGET_DIMENSIONS, f"{name}_date", name),
            [*_BUDGET_DIMENSIONS, f"{name}_date"],
            "left",
        )
    actual = when(
        col("date_from") <= col("date_to"),
        zero_if_null("through") - zero_if_null("before"),
    )
    return joined.select(
        *budget_lines.columns,
        zero_if_null(actual).cast(TOTAL_TYPE).alias("actual_amount"),
    )


def theoretical_amount(now: datetime) -> Column:
    """Return the planned amount prorated by the time elapsed as of `now`.

    A line with a paid date is not prorated: it yields zero if paid on or after its end date, and the full
    planned amount otherwise.
    """
    seconds_since_midnight = (
        now - datetime.combine(now.date(), time.min, now.tzinfo)
    ).total_seconds()
    elapsed_days = (
        datediff(day(now.date()), "date_from")
        + seconds_since_midnight / SECONDS_PER_DAY
    )
    duration_days = datediff("date_to", "date_from")
    planned_amount = col("planned_amount").cast("double")
    return (
        when(col("date_to") <= col("paid_date"), 0.0)
        .when(col("paid_date").isNotNull(), planned_amount)
        .when(elapsed_days < 0, 0.0)
        .when(
            elapsed_days < duration_days, planned_amount * elapsed_days / duration_days
        )
        .otherwise(planned_amount)
    )


def compare_to_actuals(
    budget_lines: DataFrame, daily_totals: DataFrame, setup: Setup, now: datetime
) -> DataFrame:
    """Add each line's actual and theoretical amounts, and `achievement` (actual as a percentage of theoretical)."""
    comparison = with_actuals(budget_lines, daily_totals, setup).withColumn(
        "theoretical_amount", theoretical_amount(now)
    )
    achievement_pct = try_divide(
        100 * col("actual_amount").cast("double"), "theoretical_amount"
    )
    return comparison.withColumn("achievement", zero_if_null(achievement_pct))


def roll_up_budgets(comparison: DataFrame) -> DataFrame:
    """Aggregate the output of `compare_to_actuals` by budget, with subtotals for each non-null cost centre."""
    # Sum as decimals so the total does not depend on task completion order.
    theoretical_total = F.sum(col("theoretical_amount").cast("decimal(38,12)")).cast(
        "double"
    )
    measures = [
        count("*").alias("line_count"),
        *sum_columns("planned_amount", "actual_amount"),
        theoretical_total.alias("theoretical_amount"),
    ]
    totals = aggregate_with_subtotals(
        comparison,
        {"budget": ["budget_id"], "analytic_account": ["analytic_key"]},
        measures,
    )
    return totals.where(
        (col("row_level") == "budget") | col("analytic_key").isNotNull()
    )


def with_window_amounts(
    budget_lines: DataFrame, daily_totals: DataFrame, setup: Setup, period: Period
) -> DataFrame:
    """Add the actuals for the whole period, and the planned amount prorated by each line's overlap with it."""
    actuals = _map_accounts_to_positions(
        daily_totals.where(period.contains("line_date")), setup
    )
    actuals = actuals.groupBy(*_BUDGET_DIMENSIONS).agg(
        total("amount").alias("actual_amount")
    )
    overlap_days = datediff(
        least("date_to", day(period.end)), greatest("date_from", day(period.start))
    )
    prorated = (
        col("planned_amount").cast("double")
        * overlap_days
        / datediff("date_to", "date_from")
    )
    return budget_lines.join(
        rebalance_for_skew_join(actuals), _BUDGET_DIMENSIONS, "left"
    ).withColumns(
        {
            "actual_amount": zero_if_null("actual_amount"),
            "theoretical_amount": when(overlap_days > 0, prorated).otherwise(0.0),
        }
    )


def get_approved_cost_lines(budgets: DataFrame) -> DataFrame:
    """Return the lines of approved budgets that have a cost centre and a negative planned amount."""
    approved_lines = lines(budgets.where(col("budget_state").isin(*APPROVED_STATES)))
    return approved_lines.where(
        col("analytic_key").isNotNull() & (col("planned_amount") < 0)
    )


def find_centres_to_review(
    cost_lines: DataFrame, new_actuals: DataFrame, reviewed: DataFrame | None
) -> DataFrame:
    """Return the cost centres that have new actuals or whose `plan_digest` differs from the one in `reviewed`."""
    digests = cost_lines.groupBy("analytic_key").agg(
        bit_xor(xxhash64(*cost_lines.columns)).alias("plan_digest")
    )
    previous_digests = digests.limit(0) if reviewed is None else reviewed
    joined = digests.join(
        previous_digests.withColumnRenamed("plan_digest", "known_digest"),
        "analytic_key",
        "full",
    )
    updated_centres = new_actuals.groupBy("analytic_key").agg(
        lit(True).alias("has_actuals")
    )
    needs_review = col("has_actuals") | is_distinct_from("plan_digest", "known_digest")
    return (
        joined.join(updated_centres, "analytic_key", "left")
        .where(needs_review)
        .select("analytic_key", "plan_digest")
    )


def find_overruns(
    cost_lines: DataFrame, daily_totals: DataFrame, setup: Setup
) -> DataFrame:
    """Return the lines from `get_approved_cost_lines` whose actual costs exceed the planned costs."""
    comparison = with_actuals(cost_lines, daily_totals, setup).withColumn(
        "overrun", col("planned_amount") - col("actual_amount")
    )
    return comparison.where(col("overrun") > 0).select(
        "budget_id",
        "line_no",
        "analytic_key",
        "planned_amount",
        "actual_amount",
        "overrun",
    )


def apply_workflow_actions(budgets: DataFrame) -> DataFrame:
    """Add each budget's `new_state` and `outcome` (none, applied or refused) according to `STATE_TRANSITIONS`."""
    is_allowed = any_of(
        (col("budget_state") == state) & col("requested_state").isin(*targets)
        for state, targets in STATE_TRANSITIONS.items()
    )
    return budgets.withColumns(
        {
            "new_state": when(is_allowed, col("requested_state")).otherwise(
                col("budget_state")
            ),
            "outcome": when(col("requested_state").isNull(), "none")
            .when(is_allowed, "applied")
            .otherwise("refused"),
        }
    )
