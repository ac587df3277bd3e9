"""Settlement and open item reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import selection, settlements
from ledgerspark.plans.defaults import AS_OF, POSTED_SCOPE
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store


def open_items_at_date(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = POSTED_SCOPE,
) -> DataFrame:
    """List the receivable and payable items that were open as of a date."""
    books = Books.open(spark, data_dir)
    items = settlements.filter_open_as_of(
        selection.select_partner_items(books, scope, Period(end=as_of)),
        books.settlements,
        as_of,
    )
    return items.select(
        "item_id", "account_key", "partner_id", "balance", "last_settled_date"
    )


def settled_as_of(
    spark: SparkSession, data_dir: DataDir, as_of: date = AS_OF
) -> DataFrame:
    """Return each item's settled debit and credit amounts as of a date."""
    books = Books.open(spark, data_dir)
    return settlements.aggregate_per_side(
        books.items, settlements.filter_effective(books.settlements, as_of)
    )


def settlement_counterparts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pair each settled item with its counterpart, and flag cross-branch and cross-unit pairs."""
    books = Books.open(spark, data_dir)
    return settlements.get_counterparts(books.items, books.settlements)


def reconciliation_groups(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Assign one matching number to items linked by settlements, and classify each reconciliation as full or partial.

    Pass the output directory to reports as `matching_dir` to reuse the stored numbers instead of recomputing them.
    """
    return Store(spark, output).publish(
        "reconciliation_groups", load_matching_numbers(Books.open(spark, data_dir))
    )


def load_matching_numbers(books: Books, matching_dir: str | None = None) -> DataFrame:
    """Read the reconciliation groups from `matching_dir` if provided, otherwise compute them from the books."""
    if matching_dir is None:
        return settlements.reconciliation_groups(books.items, books.settlements)
    return Store(books.items.sparkSession, matching_dir).read("reconciliation_groups")
