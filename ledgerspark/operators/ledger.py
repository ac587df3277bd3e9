"""General ledger and trial balance reports.

Accounts that do not carry forward start each fiscal year at zero. Their prior-year balances are
reported as the company's unaffected earnings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_true
from ledgerspark.functions.dates import day
from ledgerspark.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    total,
    sum_columns,
)
from ledgerspark.joins import null_safe_join, left_join_salting_nulls, union_all
from ledgerspark.operators import ordering, selection
from ledgerspark.operators.currency import translated
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books

UNAFFECTED_EARNINGS = "unaffected_earnings"
DATE_ORDER = ("posting_date", "item_id")
LINE_SORT_ORDERS = {
    "date": DATE_ORDER,
    "journal_partner": ("journal_code", "partner_name", *DATE_ORDER),
}
DISPLAY_MODES = ("with_items", "not_zero", "all")

_MEASURES = ("amount_currency", "debit", "credit", "balance")


def _is_reported_on_own_account(period: Period) -> Column:
    """Return whether an item is still reported under its own account in the period's fiscal year."""
    return is_true("carries_forward") | (
        col("posting_date") >= day(period.fiscal_year_start)
    )


def general_ledger(books: Books, scope: Scope, periods: Sequence[Period]) -> DataFrame:
    """Compute currency-translated totals per `period_number`, `section` and `group_key`.

    Section `sum` holds an account's closing balance and `initial_balance` its opening balance. Section
    `unaffected_earnings` is per company, and is reported for the earliest period only.

    The ledger is scanned once regardless of the number of periods. Items are pre-aggregated into date buckets
    between consecutive period boundaries, and only that small result is exploded into sections.
    """
    items = selection.journal_items(
        books, scope, Period(end=max(period.end for period in periods))
    )
    bucket_totals = (
        translated(items, books.setup)
        .groupBy("company_key", "account_key", _period_bucket_index(periods))
        .agg(F.max("posting_date").alias("posting_date"), *sum_columns(*_MEASURES))
    )
    max_date = F.max(when(col("section") == "sum", col("posting_date")))
    return (
        books.setup.with_account(bucket_totals, "carries_forward")
        .select(inline(_section_array(periods)), "posting_date", *_MEASURES)
        .where(col("section").isNotNull())
        .groupBy("period_number", "section", "group_key")
        .agg(max_date.alias("max_date"), *sum_columns(*_MEASURES))
    )


def _period_bucket_index(periods: Sequence[Period]) -> Column:
    """Count the period boundaries preceding an item. Items with the same count fall into the same sections."""
    starts = {
        start
        for period in periods
        for start in (period.fiscal_year_start, period.start)
    }
    boundary_checks = [col("posting_date") >= day(start) for start in sorted(starts)]
    boundary_checks += [col("posting_date") > day(period.end) for period in periods]
    return sum(check.cast("int") for check in boundary_checks)


def _section_array(periods: Sequence[Period]) -> Column:
    """Build an array with one struct per section, null where the row does not belong to that section."""

    def build_section(
        period_number: int, name: str, key_col: str, condition: Column
    ) -> Column:
        fields = (
            lit(period_number).alias("period_number"),
            lit(name).alias("section"),
            col(key_col).alias("group_key"),
        )
        return when(condition, struct(*fields))

    earliest = min(range(len(periods)), key=lambda i: periods[i].start)
    sections = [
        build_section(
            earliest,
            UNAFFECTED_EARNINGS,
            "company_key",
            ~_is_reported_on_own_account(periods[earliest]),
        )
    ]
    for i, period in enumerate(periods):
        is_included = (
            _is_reported_on_own_account(period) & period.with_history.contains()
        )
        sections.append(build_section(i, "sum", "account_key", is_included))
        sections.append(
            build_section(
                i, "initial_balance", "account_key", is_included & period.starts_after()
            )
        )
    return array(*sections)


def trial_balance(
    books: Books,
    scope: Scope,
    period: Period,
    by: Sequence[str] = ("branch_key", "unit_key"),
    display: str = "with_items",
) -> DataFrame:
    """Compute currency-translated opening, debit, credit and closing amounts per company, `by` columns and account.

    `display` selects accounts with items (`with_items`), with a non-zero closing balance (`not_zero`),
    or the full chart of accounts (`all`).
    """
    if display not in DISPLAY_MODES:
        raise ValueError(
            f"Unknown display {display!r}; use one of {', '.join(DISPLAY_MODES)}."
        )
    items = translated(
        selection.journal_items(books, scope, period.with_history), books.setup
    )
    reporting_account = when(
        _is_reported_on_own_account(period), col("account_key")
    ).otherwise(UNAFFECTED_EARNINGS)
    amounts = {
        "opening": total("balance", period.starts_after()),
        "debit": total("debit", period.contains()),
        "credit": total("credit", period.contains()),
    }
    balances = (
        books.setup.with_account(items, "carries_forward")
        .groupBy("company_key", *by, reporting_account.alias("account_key"))
        .agg(*(amount.alias(name) for name, amount in amounts.items()))
    )
    if display == "all":
        chart = selection.chart_of_accounts(books.setup, scope).select(
            "company_key", "account_key"
        )
        balances = balances.join(chart, ["company_key", "account_key"], "full")
        balances = balances.select(
            "company_key",
            *by,
            "account_key",
            *(zero_if_null(n).alias(n) for n in amounts),
        )
    balances = balances.withColumn(
        "closing", col("opening") + col("debit") - col("credit")
    )
    return balances.where(col("closing") != 0) if display == "not_zero" else balances


def with_names(items: DataFrame, books: Books, *name_cols: str) -> DataFrame:
    """Add any of `partner_name`, `account_code`, `account_name`, `journal_code` and `company_name`."""
    if "partner_name" in name_cols:
        items = left_join_salting_nulls(
            items,
            books.partners.select("partner_id", "partner_name"),
            "partner_id",
            "item_id",
        )
    if account_cols := [
        name for name in name_cols if name in ("account_code", "account_name")
    ]:
        items = books.setup.with_account(items, *account_cols)
    if "journal_code" in name_cols:
        items = books.setup.with_journal(items, "journal_code")
    return (
        books.setup.with_company(items, "company_name")
        if "company_name" in name_cols
        else items
    )


def add_running_balance(
    lines: DataFrame, prior_items: DataFrame, by: str, order: Sequence[str] = DATE_ORDER
) -> DataFrame:
    """Sort `lines` and add the running balance per account or partner.

    `prior_items` are aggregated into one opening balance row per group, which sorts first because its ordering
    columns are null. This avoids a skewed join, as a single key can account for a third of the lines.
    """
    opening_balances = prior_items.groupBy(by).agg(F.sum("balance").alias("opening"))
    movement = coalesce("opening", col("debit") - col("credit"))
    running_balances = ordering.SortedGroups(
        union_all(lines, opening_balances), [by], order
    ).running({"running_balance": movement})
    amounts = {name: col(name).cast(MONEY_TYPE) for name in ("debit", "credit")}
    amounts["running_balance"] = col("running_balance").cast(TOTAL_TYPE)
    return (
        running_balances.where(col("opening").isNull())
        .withColumns(amounts)
        .drop("opening")
    )


def general_ledger_lines(
    books: Books, scope: Scope, period: Period, sort: str = "date"
) -> DataFrame:
    """List the period's items with names and running balances, sorted by account and one of `LINE_SORT_ORDERS`."""
    if sort not in LINE_SORT_ORDERS:
        raise ValueError(
            f"Unknown sort order {sort!r}; use one of {', '.join(LINE_SORT_ORDERS)}."
        )
    setup = books.setup
    items = selection.journal_items(books, scope, period, header=["entry_name"])
    name_cols = ("journal_code", "account_name", "partner_name")
    lines = translated(with_names(items, books, *name_cols), setup).select(
        "item_id",
        "account_key",
        "posting_date",
        "memo",
        "entry_name",
        *name_cols,
        "debit",
        "credit",
    )
    history = selection.journal_items(books, scope, period.with_history).where(
        period.starts_after()
    )
    prior_items = setup.with_account(history, "carries_forward").where(
        _is_reported_on_own_account(period)
    )
    return add_running_balance(
        lines, translated(prior_items, setup), "account_key", LINE_SORT_ORDERS[sort]
    )


def paginate_items(
    items: DataFrame, by: str, offset: int, limit: int | None
) -> DataFrame:
    """Return one page of items per account or partner in date order, with the count of remaining items."""
    lines = items.select(by, "item_id", "posting_date", "balance")
    line_counts = lines.groupBy(by).agg(count("*").alias("line_count"))
    remaining = (
        greatest(col("line_count") - offset - limit, lit(0)) if limit else lit(0)
    )
    page_lines = null_safe_join(
        ordering.paginate(lines, [by], DATE_ORDER, offset, limit),
        line_counts,
        [by],
        "inner",
    )
    return page_lines.select(
        by,
        "line_no",
        "item_id",
        "posting_date",
        "balance",
        remaining.cast("bigint").alias("remaining_count"),
    )
