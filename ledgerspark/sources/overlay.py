"""Merge-on-read of postings into their base tables.

A posting job never rewrites the base tables. Its output folder contains only inserted and updated records,
which override base records with the same ids at read time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least
from pyspark.sql.functions import col

from ledgerspark.functions.dates import day
from ledgerspark.joins import filter_by_keys, union_all

# Maps each base table to the job output table that holds its amendments.
AMENDMENT_TABLES = {
    "journal_items": "ledger_lines",
    "journal_entries": "ledger_entries",
    "settlements": "ledger_settlements",
}
# Offset for generated ids, high enough to avoid collisions with current or future source system ids.
GENERATED_ID_START = 10**18


def apply_amendments(
    name: str, base: DataFrame, changes: DataFrame, get_entries: Callable[[], DataFrame]
) -> DataFrame:
    """Return a base table with its changes applied. `get_entries` loads the amended headers if the items need them."""
    if name == "journal_items":
        return _apply_item_amendments(base.drop("account_class"), changes, get_entries)
    if name == "journal_entries":
        return union_all(base.join(changes, "entry_id", "left_anti"), changes)
    is_generated = col("settlement_id") > GENERATED_ID_START
    return union_all(
        base.where(~is_generated),
        base.where(is_generated).join(changes, "settlement_id", "left_anti"),
        changes,
    )


def _apply_item_amendments(
    base: DataFrame, lines: DataFrame, get_entries: Callable[[], DataFrame]
) -> DataFrame:
    """Merge amended lines into the journal items. Items dated before the earliest affected date skip the join."""
    min_date = lines.agg(F.min(least("posting_date", "former_date"))).first()[0]
    if min_date is None:
        return base
    is_recent = col("posting_date") >= day(min_date)
    older_items = base.where(~is_recent)
    recent_items = base.where(is_recent)
    if "posting_year" in base.columns:
        older_items = older_items.where(col("posting_year") <= min_date.year)
        recent_items = recent_items.where(col("posting_year") >= min_date.year)
    unchanged_items = recent_items.join(lines, "item_id", "left_anti")
    if "entry_state" in base.columns:
        lines = lines.join(
            filter_by_keys(
                get_entries().select("entry_id", "entry_state"), lines, "entry_id"
            ),
            "entry_id",
        )
    return union_all(older_items, unchanged_items, lines.select(base.columns))
