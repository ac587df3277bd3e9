"""Select the open documents due in a period close and prepare the books for its statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_true, single_distinct_value
from ledgerspark.functions.dates import day
from ledgerspark.joins import rebalance_for_skew_join
from ledgerspark.operators import bank
from ledgerspark.operators.ledger_lines import source_key
from ledgerspark.scope import Period
from ledgerspark.sources.books import Books
from ledgerspark.workspace import materialize

# Item columns that are not used by the audit or by any period-close statement.
_NON_REPORTING_COLUMNS = (
    "memo",
    "analytic_lines",
    "product_key",
    "product_category",
    "quantity",
    "bank_line_id",
)


def get_due_bank_lines(books: Books, period: Period) -> DataFrame:
    """Return bank lines dated on or before the period end that are not yet linked to a journal item."""
    lines_to_date = books.bank_lines.where(period.with_history.contains("value_date"))
    return lines_to_date.join(
        bank.get_booked_bank_line_ids(books.items), "bank_line_id", "left_anti"
    )


def get_due_sheet_expenses(
    sheet_expenses: DataFrame, books: Books, period: Period
) -> DataFrame:
    """Return the expenses of sheets that are not yet booked and have no expense dated after the period end.

    Each sheet is posted as one entry, so all its expenses take the sheet's latest date and single company.
    An expense without a company defaults to its account's company.
    """
    account_companies = books.setup.accounts.select(
        "account_key", col("company_key").alias("account_company")
    )
    sheets = (
        books.setup.join(sheet_expenses, account_companies, "account_key")
        .groupBy("sheet_id")
        .agg(
            F.max("expense_date").alias("expense_date"),
            single_distinct_value(coalesce("company_key", "account_company")).alias(
                "company_key"
            ),
        )
        .where(~is_true(col("expense_date") > day(period.end)))
    )
    if "entry_key" in books.entries.columns:
        is_booked = source_key("sheet", "sheet_id") == col("entry_key")
        sheets = sheets.join(books.entries.select("entry_key"), is_booked, "left_anti")
    return sheet_expenses.drop("expense_date", "company_key").join(
        rebalance_for_skew_join(sheets), "sheet_id"
    )


def _awaits_bank_reconciliation() -> Column:
    return col("payment_type").isNotNull() & is_true("post_at_bank_rec")


def get_due_drafts(books: Books, period: Period, bank_links: DataFrame) -> DataFrame:
    """Return draft entries dated on or before the period end.

    Payments awaiting bank reconciliation are instead due once `bank_links` releases them.
    """
    released_payments = bank.get_released_payments(bank_links).withColumnRenamed(
        "posting_date", "released_date"
    )
    drafts = books.entries.where(col("entry_state") == "draft").join(
        released_payments, "entry_id", "left"
    )
    is_due = col("released_date").isNotNull() | (
        period.with_history.contains() & ~_awaits_bank_reconciliation()
    )
    return (
        books.setup.with_journal(drafts, "post_at_bank_rec")
        .where(is_due)
        .withColumn("posting_date", coalesce("released_date", "posting_date"))
        .select(books.entries.columns)
    )


def materialize_for_statements(books: Books) -> Books:
    """Materialize entries and items with postings applied and `entry_state` denormalized onto each item.

    Otherwise, every statement would plan and run the same joins against the changed items and the entries.
    """
    entries = materialize(books.entries)
    entry_states = entries.groupBy("entry_id").agg(
        F.max("entry_state").alias("entry_state")
    )
    items = books.items.drop(*_NON_REPORTING_COLUMNS)
    if "entry_state" not in items.columns:
        items = items.join(rebalance_for_skew_join(entry_states), "entry_id", "left")
    return books.with_tables(journal_entries=entries, journal_items=materialize(items))
