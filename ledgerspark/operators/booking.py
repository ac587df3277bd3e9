"""Convert ledger lines and matches to accounting records by assigning ids, headers and entry numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, when, year
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerspark.functions.conditions import (
    first_failed_rule,
    is_not_in_array,
    single_distinct_value,
)
from ledgerspark.joins import union_all
from ledgerspark.operators.journals import PLACEHOLDER_ENTRY_NAMES
from ledgerspark.operators.ledger_lines import align_columns_to_schema
from ledgerspark.operators.ordering import SortedGroups
from ledgerspark.sources import schemas
from ledgerspark.sources.overlay import GENERATED_ID_START
from ledgerspark.sources.setup import Setup
from ledgerspark.workspace import run_concurrently

_DOCUMENT_KEYS = ["posting_date", "entry_key", "company_key", "journal_key"]


def get_id_high_water_mark(id_column: str, *tables: DataFrame) -> int:
    """Return the highest generated id, or `GENERATED_ID_START` if none. Files with only source ids are skipped."""
    generated_ids = union_all(
        *(
            table.select(id_column).where(col(id_column) > GENERATED_ID_START)
            for table in tables
        )
    )
    return generated_ids.agg(F.max(id_column)).first()[0] or GENERATED_ID_START


def with_item_ids(lines: DataFrame, existing_tables: Sequence[DataFrame]) -> DataFrame:
    """Assign each new ledger line a unique `item_id` that is not used in `existing_tables`."""
    return _with_sequential_ids(
        lines, "item_id", existing_tables, ["entry_id", "line_key"]
    ).select(lines.columns)


def with_entry_ids(
    lines: DataFrame,
    entry_tables: Sequence[DataFrame],
    item_tables: Sequence[DataFrame],
) -> DataFrame:
    """Assign a new `entry_id` per document, company, journal and date, and a new `item_id` per ledger line.

    Ids continue from those in `entry_tables` and `item_tables`. Both use the same ordering, so one sort is enough.
    """
    sorted_lines, max_entry_id, max_item_id = run_concurrently(
        lines.sparkSession,
        lambda: SortedGroups(
            lines.drop("entry_id", "item_id"), [], [*_DOCUMENT_KEYS, "line_key"]
        ),
        lambda: get_id_high_water_mark("entry_id", *entry_tables),
        lambda: get_id_high_water_mark("item_id", *item_tables),
    )
    ids = {
        "entry_id": col("entry_id") + max_entry_id,
        "item_id": col("item_id") + max_item_id,
    }
    return (
        sorted_lines.ranked("item_id", "entry_id", _DOCUMENT_KEYS)
        .withColumns(ids)
        .select(lines.columns)
    )


def to_settlements(
    matches: DataFrame, existing_tables: Sequence[DataFrame]
) -> DataFrame:
    """Convert matched item pairs to settlements. `created_at` is `max_date`, since no job reads the system clock."""
    numbered = _with_sequential_ids(
        matches, "settlement_id", existing_tables, ["debit_item_id", "credit_item_id"]
    )
    timestamped = numbered.withColumn("created_at", col("max_date"))
    return timestamped.select(align_columns_to_schema(timestamped, schemas.SETTLEMENTS))


def to_headers(entries: DataFrame) -> DataFrame:
    """Align entries to the storage schema. `entry_key` references the source expense sheet or bank line, if any."""
    return entries.select(
        align_columns_to_schema(
            entries, StructType([*schemas.JOURNAL_ENTRIES]).add("entry_key", "string")
        )
    )


def posted(
    entries: DataFrame, setup: Setup, skip_condition: Column | None = None
) -> DataFrame:
    """Mark entries as posted and assign missing entry numbers. Entries matching `skip_condition` are unchanged."""
    should_post = lit(True) if skip_condition is None else ~skip_condition
    generated_number = concat(lit("A"), col("entry_id") - GENERATED_ID_START)
    number = when(col("entry_id") > GENERATED_ID_START, generated_number).otherwise(
        col("entry_id").cast("string")
    )
    entry_name = concat_ws("/", "journal_code", year("posting_date"), number)
    needs_name = should_post & coalesce("entry_name", lit("")).isin(
        *PLACEHOLDER_ENTRY_NAMES
    )
    return setup.with_journal(entries, "journal_code").withColumns(
        {
            "entry_state": when(should_post, "posted").otherwise(col("entry_state")),
            "entry_name": when(needs_name, entry_name).otherwise(col("entry_name")),
        }
    )


def build_document_headers(lines: DataFrame, setup: Setup) -> DataFrame:
    """Build one header per entry, setting the partner and branch where its lines have a single distinct value.

    The entry is posted, or cancelled if any line fails validation (see `find_unbookable_entries`).
    """
    shared_values = (
        single_distinct_value(name).alias(name) for name in ("partner_id", "branch_key")
    )
    headers = (
        _with_rejection_reason(lines, setup)
        .groupBy("entry_id", *_DOCUMENT_KEYS)
        .agg(*shared_values, F.min("reason").alias("reason"))
    )
    defaults = {
        "entry_type": lit("entry"),
        "entry_state": lit("cancel"),
        "entry_name": lit("/"),
    }
    return posted(
        headers.withColumns(defaults | {"created_at": col("posting_date")}),
        setup,
        col("reason").isNotNull(),
    )


def find_unbookable_entries(lines: DataFrame, setup: Setup) -> DataFrame:
    """Return the `entry_key` and rejection `reason` for each ledger line that would not be a valid journal item."""
    return (
        _with_rejection_reason(lines, setup)
        .select("entry_key", "reason")
        .where(col("reason").isNotNull())
    )


def _with_rejection_reason(lines: DataFrame, setup: Setup) -> DataFrame:
    known_accounts = setup.accounts.select(
        "company_key", "account_key", lit(True).alias("is_known")
    )
    rules = {
        "no_company": col("company_key").isNull(),
        "no_posting_date": col("posting_date").isNull(),
        "no_journal": col("journal_key").isNull(),
        "unknown_account": col("is_known").isNull(),
        "foreign_unit": is_not_in_array("unit_key", "company_units"),
        "missing_unit": col("self_balanced") & col("unit_key").isNull(),
    }
    joined = setup.join(lines, known_accounts, ("company_key", "account_key"))
    return setup.with_company(joined, "self_balanced", "company_units").withColumn(
        "reason", first_failed_rule(rules)
    )


def _with_sequential_ids(
    df: DataFrame,
    id_column: str,
    existing_tables: Sequence[DataFrame],
    order_by: Sequence[str],
) -> DataFrame:
    """Assign consecutive ids in `order_by` order, starting after the high-water mark of `existing_tables`."""
    sorted_rows, max_id = run_concurrently(
        df.sparkSession,
        lambda: SortedGroups(df.drop(id_column), [], order_by),
        lambda: get_id_high_water_mark(id_column, *existing_tables),
    )
    return sorted_rows.numbered(id_column).withColumn(
        id_column, col(id_column) + max_id
    )
