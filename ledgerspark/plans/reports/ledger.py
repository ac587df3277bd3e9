"""The general ledger, the trial balance, and journal item queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import currency, ledger, pages, selection
from ledgerspark.plans.defaults import UNFILTERED_SCOPE, QUARTER, TAGGED_SCOPE, YEAR
from ledgerspark.plans.receivables.settlements import load_matching_numbers
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store

DRILLDOWN_ACCOUNTS = Scope(account_types=("receivable", "payable", "liquidity"))
TRADE_REVIEW = Scope(
    companies=("C01", "C02", "C05"),
    branches=("C01-B1", "C01-B2", "C02-B1", "C03-B1", "C05-B1"),
    active_units_only=True,
    journal_types=("sale", "purchase", "general"),
    account_tags=("trade", "audited"),
)


def general_ledger(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write each account's totals and opening balance, and each company's earnings from prior years."""
    report = ledger.general_ledger(Books.open(spark, data_dir), scope, [period])
    return Store(spark, output).publish("general_ledger", report.drop("period_number"))


def general_ledger_comparison(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    earlier_periods: int = 3,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Compare the general ledger for a period (`period_number` 0) with the immediately preceding periods."""
    periods = [period.previous(offset) for offset in range(earlier_periods + 1)]
    return ledger.general_ledger(Books.open(spark, data_dir), scope, periods).drop(
        "max_date", "amount_currency"
    )


def general_ledger_lines(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    sort: str = "date",
    output: str | None = None,
) -> DataFrame:
    """Write every item in a period with display names and a running balance per account.

    When the files are read in filename order, rows are sorted by account, then by `date` or `journal_partner`.
    """
    lines = ledger.general_ledger_lines(
        Books.open(spark, data_dir), scope, period, sort
    )
    return Store(spark, output).publish("general_ledger_lines", lines)


def ledger_page(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = DRILLDOWN_ACCOUNTS,
    offset: int = 20,
    limit: int = 80,
) -> DataFrame:
    """Return one page of lines per account in scope, with the number of remaining lines."""
    items = selection.journal_items(Books.open(spark, data_dir), scope, period)
    return ledger.paginate_items(items, "account_key", offset, limit)


def ledger_detail_pages(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = TAGGED_SCOPE,
    listings: Sequence[str] = pages.LISTINGS,
    page_size: int = 80,
    page_no: int | None = None,
    matching_dir: str | None = None,
) -> DataFrame:
    """Paginate ledger detail lines and partner-attributed lines, with display names, due date and matching number.

    Returns all pages if `page_no` is omitted. The scope determines which accounts and partners are paginated.
    """
    books = Books.open(spark, data_dir)
    paginated_lines = pages.paginate_lines(
        books, scope, period, listings, page_size, page_no
    )
    return pages.with_line_details(
        paginated_lines, books, load_matching_numbers(books, matching_dir)
    )


def trial_balance(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    by: Sequence[str] = ("branch_key", "unit_key"),
    display: str = "with_items",
    output: str | None = None,
) -> DataFrame:
    """Write the opening balance, debit, credit and closing balance per company, branch, unit and account."""
    report = ledger.trial_balance(
        Books.open(spark, data_dir), scope, period, by, display
    )
    return Store(spark, output).publish("trial_balance", report)


def chart_balances(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Return the trial balance for each company's full chart of accounts, including unused accounts."""
    return ledger.trial_balance(
        Books.open(spark, data_dir), scope, period, by=(), display="all"
    )


def select_journal_items(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TRADE_REVIEW,
    date_modes: Sequence[str] = selection.DATE_MODES,
) -> DataFrame:
    """List the items that match a report's filters, for each date mode."""
    items = selection.select_by_date_modes(
        Books.open(spark, data_dir), scope, period, date_modes
    )
    return items.select(
        "date_mode",
        "item_id",
        "account_key",
        "account_class",
        "branch_key",
        "unit_key",
        "balance",
    )


def select_analytic_items(
    spark: SparkSession,
    data_dir: DataDir,
    tags: Sequence[str] = ("grant", "pilot"),
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """List the items that have any of the given analytic tags, either directly or through their cost centre."""
    books = Books.open(spark, data_dir)
    items = selection.filter_by_analytic_tags(
        selection.journal_items(books, scope), books.setup, tags
    )
    return items.select(
        "item_id", "analytic_key", "account_key", "balance", "matched_on"
    )


def convert_at_entry_date(
    spark: SparkSession, data_dir: DataDir, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Convert foreign-currency amounts at their posting-date rates, to detect items booked at a different rate."""
    books = Books.open(spark, data_dir)
    return currency.converted_at_entry_date(
        selection.journal_items(books, scope), books.setup
    )
