"""Validate raw journal items and split them into ledger and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_distinct,
    length,
    lit,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import first_failed_rule
from ledgerspark.functions.dates import posting_year
from ledgerspark.functions.money import zero_if_null, sum_columns
from ledgerspark.joins import bloom_filter_by_keys, rebalance_for_skew_join, union_all
from ledgerspark.sources import schemas
from ledgerspark.sources.books import Books


def find_invalid_entries(books: Books) -> DataFrame:
    """Return entries with items to quarantine, with their state. `reason` is set only for entry-level failures."""
    entry_totals = (
        books.setup.with_account(books.items, "account_class")
        .groupBy("entry_id")
        .agg(
            F.sum("balance").alias("balance"),
            bool_or(col("account_class").isNull()).alias("lacks_account"),
        )
    )
    rules = {
        "missing_entry": col("entry_state").isNull(),
        "unbalanced_entry": col("balance") != 0,
    }
    entries = entry_totals.join(
        books.entries.select("entry_id", "entry_state"), "entry_id", "left"
    )
    invalid_entries = entries.withColumn("reason", first_failed_rule(rules)).where(
        col("reason").isNotNull() | col("lacks_account")
    )
    return invalid_entries.select("entry_id", "entry_state", "reason")


def split(books: Books, invalid_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid items and quarantined items with a `reason`. Both include entry state, account class and year.

    The few quarantine candidates are selected with a Bloom filter first, so the full ledger is joined only once.
    """
    items = books.setup.with_account(
        books.items.select(schemas.JOURNAL_ITEMS.names), "account_class"
    )
    entry_states = books.entries.select("entry_id", "entry_state")
    columns = [
        *schemas.JOURNAL_ITEMS.names,
        "entry_state",
        "account_class",
        posting_year(),
    ]
    has_account = col("account_class").isNotNull()

    loadable_entries = entry_states.join(
        invalid_entries.where(col("reason").isNotNull()), "entry_id", "left_anti"
    )
    valid_items = items.where(has_account).join(
        rebalance_for_skew_join(loadable_entries), "entry_id"
    )
    quarantined_items = (
        bloom_filter_by_keys(items, invalid_entries, "entry_id")
        .join(invalid_entries, "entry_id")
        .withColumn("reason", coalesce("reason", when(~has_account, "missing_account")))
        .where(col("reason").isNotNull())
    )
    return valid_items.select(columns), quarantined_items.select(*columns, "reason")


def compute_control_totals(ledger: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count and sum the stored items per company, year and outcome, for reconciliation against the source."""
    stored_items = union_all(
        ledger.withColumn("outcome", lit("loaded")),
        quarantine.withColumn("outcome", lit("quarantined")),
    )
    return stored_items.groupBy("company_key", "posting_year", "outcome").agg(
        count("*").alias("item_count"),
        count_distinct("entry_id").alias("entry_count"),
        *sum_columns("debit", "credit"),
        zero_if_null(F.sum(length("memo"))).alias("memo_chars"),
    )
