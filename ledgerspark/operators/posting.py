"""Posting validation rules and inter-unit clearing lines.

In a self-balanced company, every entry must sum to zero within each unit. Each unbalanced unit gets one
offsetting line on the company's clearing account.

The rules are evaluated on one row per entry, with its `entry_balance` and `unit_totals`: an array of
(`unit_key`, `balance`) structs sorted by unit. The array has one element per unit, regardless of item count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    concat_ws,
    count,
    exists,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import first_failed_rule, is_not_in_array, size_of
from ledgerspark.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    credit_amount,
    debit_of,
    sum_array,
    total,
)
from ledgerspark.joins import bloom_filter_by_keys
from ledgerspark.operators import ledger_lines
from ledgerspark.sources.setup import Setup

CLEARING_MEMO = "Inter-unit clearing"

_HEADER_COLUMNS = (
    "entry_id",
    "company_key",
    "journal_key",
    "posting_date",
    "partner_id",
    "branch_key",
)


def compute_unit_balances(items: DataFrame) -> DataFrame:
    """Aggregate `balance`, `debit` and `item_count` by entry and unit."""
    return items.groupBy("entry_id", "unit_key").agg(
        F.sum("balance").alias("balance"),
        F.sum("debit").alias("debit"),
        count("*").alias("item_count"),
    )


def with_unit_totals(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Add `unit_totals`, `entry_balance`, `entry_debit` and `item_count`, dropping entries without items."""
    unit_total = struct("unit_key", col("balance").cast(TOTAL_TYPE).alias("balance"))
    return (
        compute_unit_balances(bloom_filter_by_keys(items, entries, "entry_id"))
        .select("entry_id", "debit", "item_count", unit_total.alias("unit"))
        .join(entries, "entry_id")
        .groupBy(entries.columns)
        .agg(
            sort_array(collect_list("unit")).alias("unit_totals"),
            total("unit.balance").alias("entry_balance"),
            total("debit").alias("entry_debit"),
            F.sum("item_count").alias("item_count"),
        )
    )


def with_rule_settings(entries: DataFrame, setup: Setup) -> DataFrame:
    """Add the company and journal settings used by the validation rules."""
    entries = setup.with_company(
        entries, "self_balanced", "clearing_account", "company_units"
    )
    return setup.with_journal(entries, "journal_unit")


def apply_header_unit(entries: DataFrame) -> DataFrame:
    """Collapse `unit_totals` to the header's unit, if set, since it overrides the unit of every line."""
    collapsed_totals = array(struct("unit_key", col("entry_balance").alias("balance")))
    should_collapse = col("unit_key").isNotNull() & (size_of("unit_totals") > 0)
    return entries.withColumn(
        "unit_totals",
        when(should_collapse, collapsed_totals).otherwise(col("unit_totals")),
    )


def required_clearing_lines() -> Column:
    """Return an entry's required clearing lines as an array of (`unit_key`, `balance`) structs."""
    spans_units = size_of(array_compact("unit_totals.unit_key")) >= 2
    unbalanced_units = F.filter("unit_totals", lambda unit: unit["balance"] != 0)
    offsetting_lines = transform(
        unbalanced_units, lambda unit: unit.withField("balance", -unit["balance"])
    )
    return when(col("self_balanced") & spans_units, offsetting_lines)


def rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to the condition that blocks posting, most severe first."""
    units = col("unit_totals.unit_key")
    return {
        "unbalanced": col("entry_balance") != 0,
        "foreign_unit": exists(
            units, lambda unit: is_not_in_array(unit, "company_units")
        ),
        "journal_unit": col("unit_key") != col("journal_unit"),
        "missing_unit": col("self_balanced")
        & exists(units, lambda unit: unit.isNull()),
        "no_clearing_account": col("clearing_account").isNull()
        & (size_of(required_clearing_lines()) > 0),
    }


def validate(drafts: DataFrame, items: DataFrame, setup: Setup) -> DataFrame:
    """Validate the drafts that have items, adding an `outcome` and, for those that pass, `clearing` lines."""
    entries = apply_header_unit(
        with_rule_settings(with_unit_totals(drafts, items), setup)
    )
    validated_drafts = entries.withColumn(
        "outcome", coalesce(first_failed_rule(rejection_rules()), lit("posted"))
    )
    clearing_lines = when(col("outcome") == "posted", required_clearing_lines()).alias(
        "clearing"
    )
    return validated_drafts.select(
        *drafts.columns,
        "outcome",
        "entry_debit",
        "item_count",
        "clearing_account",
        clearing_lines
    )


def summarize_outcomes(validated_drafts: DataFrame) -> DataFrame:
    """Return the outcome, clearing line count, clearing debit and total debit of each validated draft."""
    clearing_debit = sum_array(transform("clearing.balance", debit_of))
    return validated_drafts.select(
        "entry_id",
        "outcome",
        size_of("clearing").cast("bigint").alias("clearing_count"),
        clearing_debit.alias("clearing_debit"),
        (col("entry_debit") + clearing_debit).alias("total_debit"),
    )


def build_posted_items(accepted_drafts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items of accepted drafts, updated with the header's posting date and, if set, its unit."""
    headers = accepted_drafts.select(
        "entry_id", struct("unit_key", "posting_date").alias("header")
    )
    updates = {
        "unit_key": coalesce("header.unit_key", "unit_key"),
        "former_date": nullif("posting_date", "header.posting_date"),
        "posting_date": col("header.posting_date"),
    }
    return (
        bloom_filter_by_keys(items, accepted_drafts, "entry_id")
        .join(headers, "entry_id")
        .withColumns(updates)
        .drop("header")
    )


def build_clearing_rows(validated_drafts: DataFrame) -> DataFrame:
    """Explode validated drafts into one row per clearing line, with the header's journal, date, partner and branch."""
    return validated_drafts.select(
        *_HEADER_COLUMNS,
        "item_count",
        col("clearing_account").alias("account_key"),
        inline("clearing")
    )


def find_missing_clearing_rows(
    entries: DataFrame, items: DataFrame, setup: Setup
) -> DataFrame:
    """Find the clearing rows (see `build_clearing_rows`) missing from stored entries.

    Uses the items as is and applies no other posting rules. Avoids building `unit_totals`, since this may
    run over an entire ledger in which few entries need clearing.
    """
    entry_window = Window.partitionBy("entry_id")
    offsetting_balances = (
        compute_unit_balances(items)
        .withColumns(
            {
                "unit_count": count("unit_key").over(entry_window),
                "item_count": F.sum("item_count").over(entry_window),
            }
        )
        .where((col("unit_count") >= 2) & (col("balance") != 0))
        .select(
            "entry_id",
            "unit_key",
            "item_count",
            (-col("balance")).cast(MONEY_TYPE).alias("balance"),
        )
    )
    eligible_entries = setup.with_company(
        entries, "self_balanced", "clearing_account"
    ).where(col("self_balanced") & col("clearing_account").isNotNull())
    lines = eligible_entries.select(
        *_HEADER_COLUMNS, col("clearing_account").alias("account_key")
    ).join(offsetting_balances, "entry_id")
    return lines.withColumns(
        {"debit": debit_of("balance"), "credit": credit_amount("balance")}
    )


def to_ledger_lines(clearing_rows: DataFrame) -> DataFrame:
    """Convert clearing rows (see `build_clearing_rows`) to ledger lines.

    Line keys depend on the item count, so an entry that gains items can be cleared again under new keys.
    """
    rows_with_memo = clearing_rows.withColumn("memo", lit(CLEARING_MEMO))
    key_label = concat_ws("/", "item_count", "unit_key")
    return ledger_lines.build_generated_lines(
        rows_with_memo,
        "clearing",
        ledger_lines.source_key("entry", "entry_id"),
        key_label,
    )
