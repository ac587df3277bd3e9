"""Jobs that build financial statements."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import conditional, statements
from ledgerspark.operators.conditional import Line
from ledgerspark.plans.defaults import (
    ALL_DATES,
    AS_OF,
    POSTED_SCOPE,
    QUARTER,
    TAGGED_SCOPE,
    YEAR,
)
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store

_IS_SALE = "entry.entry_type IN ('out_invoice', 'out_refund')"
_IS_PURCHASE = "entry.entry_type IN ('in_invoice', 'in_refund')"
_IS_INCOME = "account.account_class = 'income'"
_IS_TAXED = "coalesce(array_size(tax_keys), 0) > 0"
TAX_RETURN = (
    Line("taxed_sales", -1, f"{_IS_SALE} AND {_IS_TAXED}"),
    Line("untaxed_income", -1, f"{_IS_INCOME} AND NOT {_IS_TAXED}"),
    Line(
        "foreign_income", -1, f"{_IS_INCOME} AND currency != company.company_currency"
    ),
    Line("output_tax", -1, f"{_IS_SALE} AND tax_line_key IS NOT NULL"),
    Line("taxed_purchases", 1, f"{_IS_PURCHASE} AND {_IS_TAXED}"),
    Line(
        "goods_bought", 1, f"{_IS_PURCHASE} AND startswith(product_category, 'goods/')"
    ),
    Line("input_tax", 1, f"{_IS_PURCHASE} AND tax_line_key IS NOT NULL"),
    Line("tax_payable", total_of={"output_tax": 1, "input_tax": -1}),
)


def balance_sheet(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = TAGGED_SCOPE,
    by: Sequence[str] = ("unit_key",),
    first_fiscal_month: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Write a balance sheet for each unit or branch, including its out-of-balance amount."""
    report = statements.balance_sheet(
        Books.open(spark, data_dir), scope, as_of, by, first_fiscal_month
    )
    return Store(spark, output).publish("balance_sheet", report)


def profit_and_loss(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = ALL_DATES,
    scope: Scope = TAGGED_SCOPE,
    by: Sequence[str] = ("branch_key", "unit_key"),
    output: str | None = None,
) -> DataFrame:
    """Write monthly income, expense and net profit per branch and unit, with year-to-date net profit."""
    report = statements.profit_and_loss(Books.open(spark, data_dir), scope, period, by)
    return Store(spark, output).publish("profit_and_loss", report)


def profit_and_loss_per_user(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Return profit and loss per user, restricted to the branches and units that the user can access."""
    return statements.compute_profit_and_loss_per_user(
        Books.open(spark, data_dir), scope, period
    )


def financial_statement(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    comparison: Period | None = None,
    debit_credit: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write a statement in each company's layout, with a comparison period that defaults to one year earlier."""
    column_periods = {
        "amount": period,
        "comparison_amount": comparison or period.year_earlier(),
    }
    sides_period = period if debit_credit else None
    report = statements.financial_statement(
        Books.open(spark, data_dir), scope, column_periods, sides_of=sides_period
    )
    return Store(spark, output).publish("financial_statement", report)


def conditional_statement(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    lines: Sequence[Line] = TAX_RETURN,
    output: str | None = None,
) -> DataFrame:
    """Write a statement whose lines select items by SQL predicate, with and without the tax-due filter.

    Defaults to a tax return. On the command line each line is a JSON object, such as
    {"key": "rent", "condition": "account.account_code = '6100'"} or {"key": "all", "total_of": {"rent": 1}}.
    """
    report = conditional.build_statement(
        Books.open(spark, data_dir), scope, period, lines
    )
    return Store(spark, output).publish("conditional_statement", report)


def inter_unit_positions(
    spark: SparkSession, data_dir: DataDir, scope: Scope = POSTED_SCOPE
) -> DataFrame:
    """Return each unit's month-end balances due from other units, and whether the positions net to zero."""
    return statements.compute_inter_unit_positions(Books.open(spark, data_dir), scope)
