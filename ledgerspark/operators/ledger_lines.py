"""Common schema for the journal lines written by posting jobs.

A line has the journal item columns, `posting_year`, `origin`, and two string keys: `entry_key` and
`line_key`. The keys are derived deterministically from the source document, so they are stable across task
retries and reruns. An item whose posting date has been changed keeps its previous date in `former_date`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    least,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from ledgerspark.functions import ColumnOrName, column
from ledgerspark.functions.dates import posting_year
from ledgerspark.functions.money import credit_amount, debit_of
from ledgerspark.sources import schemas


def source_key(kind: str, source_id: ColumnOrName) -> Column:
    """Build the key of a source document, such as `entry/17` or `bank_line/4`."""
    return concat(lit(f"{kind}/"), column(source_id).cast("string"))


def align_columns_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    """Return columns ordered and cast to match `schema`, using null for those missing from `df`."""
    existing_cols = set(df.columns)
    exprs = {name: name if name in existing_cols else "NULL" for name in schema.names}
    return [
        expr(f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}")
        for f in schema
    ]


def from_items(items: DataFrame, stored_lines: DataFrame | None = None) -> DataFrame:
    """Convert existing journal items to ledger lines, preserving the lineage of those in `stored_lines`."""
    lines = _select_ledger_columns(
        items, "item", source_key("entry", "entry_id"), source_key("item", "item_id")
    )
    if stored_lines is None:
        return lines
    lineage_cols = ("entry_key", "line_key", "origin")
    stored_lineage = stored_lines.select(
        "item_id", struct(*lineage_cols, "former_date").alias("earlier")
    )
    merged_cols = {name: coalesce(f"earlier.{name}", name) for name in lineage_cols}
    merged_cols["former_date"] = least("earlier.former_date", "former_date")
    return (
        lines.join(stored_lineage, "item_id", "left")
        .withColumns(merged_cols)
        .select(lines.columns)
    )


def is_generated() -> Column:
    """Return whether a line was generated by a job, as opposed to being an update to an existing journal item."""
    return col("origin") != "item"


def generated_line_key(entry_key: Column, origin: str, label: ColumnOrName) -> Column:
    """Build the key of a generated line. `label` distinguishes lines with the same entry and origin."""
    return concat_ws("/", entry_key, lit(origin), column(label).cast("string"))


def build_generated_lines(
    df: DataFrame,
    origin: str,
    entry_key: Column,
    label: ColumnOrName,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build new ledger lines from rows with a `balance`, appending the pass-through columns in `keep`."""
    with_debit_credit = df.drop("item_id").withColumns(
        {"debit": debit_of("balance"), "credit": credit_amount("balance")}
    )
    return _select_ledger_columns(
        with_debit_credit,
        origin,
        entry_key,
        generated_line_key(entry_key, origin, label),
        keep,
    )


def _select_ledger_columns(
    df: DataFrame,
    origin: str,
    entry_key: Column,
    line_key: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    lineage_cols = (
        entry_key.alias("entry_key"),
        line_key.alias("line_key"),
        lit(origin).alias("origin"),
    )
    item_cols = align_columns_to_schema(
        df, StructType([*schemas.JOURNAL_ITEMS]).add("former_date", "date")
    )
    return df.select(*lineage_cols, *item_cols, posting_year(), *keep)
