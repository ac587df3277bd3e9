"""Per-user record visibility and selectable dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.functions import col

from ledgerspark.functions.money import zero_if_null
from ledgerspark.joins import union_all
from ledgerspark.operators import visibility
from ledgerspark.sources.books import Books, DataDir


def visible_dimensions(
    spark: SparkSession, data_dir: DataDir, selected: Sequence[str] | None = None
) -> DataFrame:
    """List each user's filter options: their visible branches, units and cost centres, ordered by name.

    The user's defaults are marked as selected, unless `selected` provides the keys of a previous selection.
    """
    options = visibility.get_dimension_options(Books.open(spark, data_dir).setup)
    return (
        options
        if selected is None
        else options.withColumn("selected", col("dimension_key").isin(list(selected)))
    )


def visible_record_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the items, entries, expenses, orders and budgets visible to each user, for access reviews."""
    return visibility.count_records_by_visibility(Books.open(spark, data_dir))


def visible_records(
    spark: SparkSession, data_dir: DataDir, user: str = "C02-S02"
) -> DataFrame:
    """List the items, entries, expenses, orders and budgets visible to `user`."""
    return visibility.get_visible_records(Books.open(spark, data_dir), user)


def eligible_analytic_accounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the eligible cost centres for each draft entry."""
    books = Books.open(spark, data_dir)
    drafts = books.entries.where(col("entry_state") == "draft")
    eligible_df = visibility.get_eligible_analytic_accounts(drafts, books.setup)
    return eligible_df.select("entry_id", "analytic_key", "analytic_name")


def eligible_units(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the units the user can select for each draft entry and each expense not assigned to a sheet."""
    books = Books.open(spark, data_dir)
    drafts = books.entries.where(col("entry_state") == "draft")
    unassigned_expenses = books.expenses.where(col("sheet_id").isNull())
    documents = union_all(
        drafts.withColumns({"record_kind": lit("entry"), "record_id": col("entry_id")}),
        unassigned_expenses.withColumns(
            {"record_kind": lit("expense"), "record_id": col("expense_id")}
        ),
    )
    eligible_df = visibility.get_eligible_units(documents, books.setup)
    return eligible_df.select("record_kind", "record_id", "unit_key", "is_current")


def search_units(
    spark: SparkSession, data_dir: DataDir, text: str = "ret", limit: int = 100
) -> DataFrame:
    """Search active units by name substring or code prefix, and count their items."""
    books = Books.open(spark, data_dir)
    matched_units = visibility.search_units(books.setup, text, limit)
    units_with_counts = matched_units.join(
        books.items.groupBy("unit_key").count(), "unit_key", "left"
    )
    return units_with_counts.select(
        *matched_units.columns, zero_if_null("count").alias("item_count")
    )
