"""Jobs that backfill and correct branches, units and journals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.operators import branch_model, tagging
from ledgerspark.plans.defaults import NEXT_QUARTER_START
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store
from ledgerspark.workspace import run_concurrently, materialize


def default_dimensions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the entries, orders and expenses whose missing branch or unit can be filled from user defaults."""
    return tagging.get_defaulted_tags(Books.open(spark, data_dir))


def propagate_dimensions(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Propagate unit and branch from entries to their items, and branch from stock moves to their entries.

    Merges the changes into a stored copy of `journal_items` and returns them.
    """
    books = Books.open(spark, data_dir)
    items_table = Store(spark, output).table("journal_items", "item_id")
    changes, _ = run_concurrently(
        spark,
        lambda: materialize(tagging.propagate_tags(books)),
        lambda: items_table.insert(books.items),
    )
    items_table.update(
        changes.select(
            "item_id", *(col(f"new_{tag}").alias(tag) for tag in tagging.TAG_COLUMNS)
        )
    )
    return changes


def route_journals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Route each draft entry to a journal of its unit, and flag entries with no matching journal."""
    books = Books.open(spark, data_dir)
    return tagging.route_to_unit_journals(
        books.entries.where(col("entry_state") == "draft"), books.setup
    )


def unit_from_journal(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Assign the journal's unit to draft entries, payments and their items.

    Writes the drafts to `retagged_entries` and the changed items to `retagged_items`.
    """
    books = Books.open(spark, data_dir)
    store = Store(spark, output)
    entries = tagging.apply_journal_unit(
        books.entries.where(col("entry_state") == "draft"), books.setup
    )
    stored_entries, stored_items = run_concurrently(
        spark,
        lambda: store.publish("retagged_entries", entries),
        lambda: store.publish(
            "retagged_items", tagging.propagate_unit_to_items(entries, books.items)
        ),
    )
    return tagging.summarize_unit_changes(stored_entries, stored_items)


def suggest_missing_branch(
    spark: SparkSession, data_dir: DataDir, train_before: date = NEXT_QUARTER_START
) -> DataFrame:
    """Predict a branch for untagged entries, which reports would drop, from tagged entries before `train_before`.

    Tagged entries on or after that date are also scored, and returned with their actual branch for evaluation.
    """
    books = Books.open(spark, data_dir)
    return branch_model.suggest_branches(books.entries, books.setup, train_before)
