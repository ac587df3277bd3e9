"""Convert staff expense batches into expense sheets, and sheets into journal lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import (
    first_failed_rule,
    is_not_in_array,
    single_distinct_value,
)
from ledgerspark.functions.money import MONEY_TYPE, total
from ledgerspark.operators import ledger_lines
from ledgerspark.sources.setup import Setup


def _expense_amount() -> Column:
    return F.round(col("unit_amount") * col("quantity"), 2)


def sheets_from_batches(expenses: DataFrame) -> DataFrame:
    """Return each batch's totals and `outcome`. A sheet is created only if all its expenses have the same unit."""
    rejection_reason = first_failed_rule(
        {
            "missing_unit": count("unit_key") < count("*"),
            "mixed_units": single_distinct_value("unit_key").isNull(),
        }
    )
    return (
        expenses.where(col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            coalesce(rejection_reason, lit("created")).alias("outcome"),
            when(rejection_reason.isNull(), single_distinct_value("unit_key")).alias(
                "unit_key"
            ),
            count("*").alias("expense_count"),
            total(_expense_amount()).alias("total_amount"),
        )
    )


def get_sheet_expenses(expenses: DataFrame) -> DataFrame:
    """Return expenses assigned to a sheet, overriding `unit_key` with the sheet's unit when it is set."""
    return expenses.where(col("sheet_id").isNotNull()).withColumn(
        "unit_key", coalesce("sheet_unit_key", "unit_key")
    )


def rejected_sheets(sheet_expenses: DataFrame, setup: Setup) -> DataFrame:
    """Return the distinct `sheet_id` and `reason` pairs for expenses that cannot be posted."""
    rules = {
        "foreign_unit": is_not_in_array("unit_key", "company_units"),
        "missing_unit": col("self_balanced") & col("unit_key").isNull(),
    }
    enriched = setup.with_company(
        sheet_expenses.where(col("company_key").isNotNull()),
        "company_units",
        "self_balanced",
    )
    return (
        enriched.select("sheet_id", first_failed_rule(rules).alias("reason"))
        .where(col("reason").isNotNull())
        .distinct()
    )


def lines(sheet_expenses: DataFrame) -> DataFrame:
    """Generate an expense line and an offsetting payable line for each expense."""

    def build_line(kind: str, account_column: str, balance: Column) -> Column:
        return struct(
            lit(kind).alias("line_kind"),
            col(account_column).alias("account_key"),
            balance.alias("balance"),
        )

    amount = _expense_amount().cast(MONEY_TYPE)
    line_pair = array(
        build_line("expense", "account_key", amount),
        build_line("payable", "payable_account", -amount),
    )
    passthrough_columns = (
        "expense_id",
        "sheet_id",
        "company_key",
        "unit_key",
        "user_key",
        "memo",
    )
    return sheet_expenses.select(
        *passthrough_columns,
        col("expense_date").alias("posting_date"),
        inline(line_pair)
    )


def as_ledger_lines(expense_lines: DataFrame, setup: Setup) -> DataFrame:
    """Convert the output of `lines` to ledger lines, using the company's expense journal and the claimant's branch."""
    with_journal = setup.join(expense_lines, get_expense_journals(setup), "company_key")
    with_branch = setup.join(
        with_journal, setup.staff.select("user_key", "branch_key"), "user_key"
    )
    label = concat_ws("/", "expense_id", "line_kind")
    return ledger_lines.build_generated_lines(
        with_branch, "expense", ledger_lines.source_key("sheet", "sheet_id"), label
    )


def get_expense_journals(setup: Setup) -> DataFrame:
    """Return each company's expense journal: its first purchase journal by key, preferring those without a unit."""
    preferred_journal = min_by(
        "journal_key", struct(col("journal_unit").isNotNull(), "journal_key")
    )
    purchase_journals = setup.journals.where(col("journal_type") == "purchase")
    return purchase_journals.groupBy("company_key").agg(
        preferred_journal.alias("journal_key")
    )
