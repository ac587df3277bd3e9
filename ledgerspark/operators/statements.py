"""Balance sheet, profit and loss, and company-defined financial statements.

Every statement aggregates the ledger first, so window functions and tree rollups only process a few rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    count,
    inline,
    left,
    lit,
    sequence,
    struct,
    transform,
    when,
    year,
)
from pyspark.sql.functions import col

from ledgerspark.functions.dates import day, month_start
from ledgerspark.functions.money import TOTAL_TYPE, zero_if_null, total, sum_columns
from ledgerspark.joins import union_all
from ledgerspark.operators import selection, trees, visibility
from ledgerspark.operators.currency import translated
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup

PROFIT_AND_LOSS_CLASSES = ("income", "expense")


def balance_sheet(
    books: Books,
    scope: Scope,
    as_of: date,
    by: Sequence[str] = ("unit_key",),
    first_fiscal_month: int = 1,
) -> DataFrame:
    """Compute assets, liabilities, equity, earnings and their `imbalance`, grouped by company and the `by` columns."""
    is_current_year = col("posting_date") >= day(
        Period(as_of, as_of, first_fiscal_month).fiscal_year_start
    )
    is_profit_and_loss = col("account_class").isin(*PROFIT_AND_LOSS_CLASSES)
    credit_sections = {
        "liabilities": col("account_class") == "liability",
        "equity": col("account_class") == "equity",
        "prior_earnings": is_profit_and_loss & ~is_current_year,
        "current_earnings": is_profit_and_loss & is_current_year,
    }
    items = translated(
        selection.journal_items(books, scope, Period(end=as_of)), books.setup
    )
    return (
        books.setup.with_account(items, "account_class")
        .groupBy("company_key", *by)
        .agg(
            total("balance", col("account_class") == "asset").alias("assets"),
            *(
                (-total("balance", condition)).alias(name)
                for name, condition in credit_sections.items()
            ),
        )
        .withColumn(
            "imbalance", col("assets") - sum(col(name) for name in credit_sections)
        )
    )


def _aggregate_profit_and_loss(
    books: Books, scope: Scope, period: Period, *by: Column | str
) -> DataFrame:
    """Sum currency-translated income and expense per group. Both are normally positive."""
    items = selection.journal_items(
        books,
        scope,
        period,
        accounts=col("account_class").isin(*PROFIT_AND_LOSS_CLASSES),
    )
    return (
        books.setup.with_account(translated(items, books.setup), "account_class")
        .groupBy(*by)
        .agg(
            count("*").alias("item_count"),
            (-total("balance", col("account_class") == "income")).alias("income"),
            total("balance", col("account_class") == "expense").alias("expense"),
        )
    )


def profit_and_loss(
    books: Books,
    scope: Scope,
    period: Period,
    by: Sequence[str] = ("branch_key", "unit_key"),
) -> DataFrame:
    """Compute monthly income, expense and net result, grouped by company and the `by` columns.

    Monthly amounts include only dates within the period, even for partial months. `year_to_date` always
    accumulates from the start of the fiscal year.
    """
    group_keys = (
        "company_key",
        *by,
        month_start(),
        period.contains().alias("in_period"),
    )
    monthly_totals = _aggregate_profit_and_loss(
        books, scope, Period(period.fiscal_year_start, period.end), *group_keys
    )
    fiscal_year = year(add_months("month_start", 1 - period.first_fiscal_month))
    ytd_window = Window.partitionBy("company_key", *by, fiscal_year).orderBy(
        "month_start"
    )
    return (
        monthly_totals.drop("item_count")
        .withColumn("net_result", col("income") - col("expense"))
        .withColumn("year_to_date", F.sum("net_result").over(ytd_window))
        .where("in_period")
        .drop("in_period")
    )


def compute_profit_and_loss_per_user(
    books: Books, scope: Scope, period: Period
) -> DataFrame:
    """Compute profit and loss over the branches and units visible to each user, in a single ledger scan."""
    setup = books.setup
    visible_totals = (
        _aggregate_profit_and_loss(books, scope, period, "branch_key", "unit_key")
        .join(visibility.branches(setup), "branch_key")
        .join(visibility.units(setup), ["user_key", "unit_key"], "left_semi")
    )
    return (
        union_all(visible_totals, setup.staff.select("user_key"))
        .groupBy("user_key")
        .agg(
            zero_if_null(F.sum("item_count")).alias("item_count"),
            *sum_columns("income", "expense"),
        )
        .withColumn("net_result", col("income") - col("expense"))
    )


def compute_inter_unit_positions(books: Books, scope: Scope) -> DataFrame:
    """Compute each unit's untranslated monthly movement and closing position on its company's clearing account."""
    clearing_accounts = books.setup.companies.select(
        "company_key", col("clearing_account").alias("account_key")
    )
    clearing_items = books.setup.join(
        books.items, clearing_accounts, ("company_key", "account_key"), "left_semi"
    )
    monthly_totals = (
        selection.journal_items(books.with_tables(journal_items=clearing_items), scope)
        .groupBy("company_key", "unit_key", month_start())
        .agg(total("balance").alias("movement"))
    )

    def running_total(*by: str) -> Column:
        return F.sum("movement").over(Window.partitionBy(*by).orderBy("month_start"))

    return monthly_totals.withColumns(
        {
            "closing_position": running_total("company_key", "unit_key"),
            "company_gap": running_total("company_key"),
        }
    )


def financial_statement(
    books: Books,
    scope: Scope,
    periods: Mapping[str, Period],
    conditions: Mapping[str, Column] | None = None,
    exigible_only: bool = False,
    sides_of: Period | None = None,
) -> DataFrame:
    """Compute each company's report lines, with one currency-translated amount column per named period.

    A line's value is its sign times the sum of its own items and its child lines. Its own items are those on
    accounts whose code starts with one of its prefixes.

    Args:
        conditions: Item predicates by line key, which replace prefix matching for those lines.
        exigible_only: Include only items whose tax is due, as in a tax statement.
        sides_of: One of the periods, for which to add `debit` and `credit`. Line signs do not apply to these.
    """
    setup, conditions = books.setup, conditions or {}
    items = translated(selection.journal_items(books, scope, *periods.values()), setup)
    if exigible_only:
        items = items.where("tax_exigible")
    matched_lines = array(
        *(when(condition, key) for key, condition in conditions.items())
    ).cast("array<string>")
    sides = ["debit", "credit"] if sides_of else []
    account_totals = items.groupBy(
        "company_key", "account_key", matched_lines.alias("matched_lines")
    ).agg(
        *(
            total("balance", period.contains()).alias(name)
            for name, period in periods.items()
        ),
        *(total(side, sides_of.contains()).alias(side) for side in sides),
    )

    lines = selection.filter_by_companies(setup.nested, scope).select(
        "company_key", inline("report_lines")
    )
    measures = [*sides, *periods]
    matches = _match_accounts_to_lines(
        setup.with_account(account_totals, "account_code"),
        lines,
        list(conditions),
        setup,
    )
    line_totals = matches.groupBy(col("line_key").alias("node")).agg(
        *sum_columns(*measures)
    )
    edges = lines.withColumnsRenamed(
        {"line_key": "node", "parent_key": "parent", "line_sign": "sign"}
    )
    return trees.compute_signed_totals(edges, line_totals, list(periods)).select(
        "company_key",
        col("node").alias("line_key"),
        "title",
        col("depth").alias("line_depth"),
        *(col(name).cast(TOTAL_TYPE) for name in measures),
    )


def _match_accounts_to_lines(
    account_totals: DataFrame,
    lines: DataFrame,
    conditional_keys: Sequence[str],
    setup: Setup,
) -> DataFrame:
    """Return each account's totals once per `line_key` that matches them by condition or account code prefix.

    Each account code is exploded into all its prefixes, which turns the prefix match into an equi-join.
    """

    def build_join_key(is_condition: bool, text: Column) -> Column:
        return struct(lit(is_condition).alias("is_condition"), text.alias("text"))

    prefixes = transform(
        sequence(lit(0), F.length("account_code")),
        lambda length: left("account_code", length),
    )
    account_join_keys = concat(
        transform(prefixes, lambda prefix: build_join_key(False, prefix)),
        transform("matched_lines", lambda key: build_join_key(True, key)),
    )
    line_join_keys = when(
        col("line_key").isin(conditional_keys),
        array(build_join_key(True, col("line_key"))),
    ).otherwise(
        transform("code_prefixes", lambda prefix: build_join_key(False, prefix))
    )
    selectors = lines.select("company_key", "line_key", inline(line_join_keys))
    matches = account_totals.select("*", inline(account_join_keys)).join(
        setup.small(selectors), ["company_key", "is_condition", "text"]
    )
    return matches.drop("is_condition", "text").distinct()
