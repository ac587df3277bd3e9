"""Journal listings, tax reports, and branch item exports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from ledgerspark.joins import union_all
from ledgerspark.operators import journals, selection, taxes
from ledgerspark.plans.defaults import (
    UNFILTERED_SCOPE,
    QUARTER,
    TAGGED_SCOPE,
    YEAR,
    YEAR_TO_DATE,
)
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Layout, Store
from ledgerspark.workspace import run_concurrently, materialize

TRADE_JOURNALS = Scope(journal_types=("sale", "purchase"))


def consolidated_journals(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = TAGGED_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write the totals per journal, account and month, and each company's totals per month."""
    report = journals.consolidated_journals(Books.open(spark, data_dir), scope, period)
    return Store(spark, output).publish("consolidated_journals", report)


def journal_audit(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = UNFILTERED_SCOPE,
    sort: str = "entry_name",
    output: str | None = None,
) -> DataFrame:
    """Write the journal audit report, partitioned by journal and sorted by `entry_name` or `date`."""
    report = journals.journal_audit(Books.open(spark, data_dir), scope, period, sort)
    sorted_report = report.sortWithinPartitions("journal_key", "line_no")
    return Store(spark, output).publish(
        "journal_audit", sorted_report, Layout(partition_by=["journal_key"])
    )


def journal_tax_declaration(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TRADE_JOURNALS,
) -> DataFrame:
    """Return the base and tax amounts per tax for the summary printed under each sale and purchase journal."""
    return taxes.build_journal_tax_declaration(
        Books.open(spark, data_dir), scope, period
    )


def tax_report(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    comparisons: Sequence[Period] | None = None,
    by_account: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Write net and tax amounts per tax and account, by default with prior-period and prior-year comparisons."""
    if comparisons is None:
        comparisons = [period.previous(), period.year_earlier()]
    report = taxes.tax_report(
        Books.open(spark, data_dir), scope, [period, *comparisons], by_account
    )
    return Store(spark, output).publish("tax_report", report)


def export_branch_report(
    spark: SparkSession,
    data_dir: DataDir,
    branch_name: str = "Harbour Gate",
    unit_name: str = "",
    state: str = "All",
    period: Period = YEAR_TO_DATE,
    file_formats: Sequence[str] = ("csv", "json", "parquet"),
    output: str | None = None,
) -> DataFrame:
    """Export items filtered by branch and unit name, and return the rows read back from each format.

    A blank name disables that filter. Each format is written to `branch_report_<format>`, which a rerun overwrites.
    """
    books = Books.open(spark, data_dir)
    store = Store(spark, output)
    filtered_items = selection.filter_by_dimension_names(
        books.items, books.setup, branch_name, unit_name
    )
    scope = Scope(state=state, include_untagged=True)
    items = selection.journal_items(
        books.with_tables(journal_items=filtered_items),
        scope,
        period,
        header=["entry_name"],
    )
    memo = coalesce("memo", lit("")).alias("memo")
    report = items.select(
        "item_id",
        "entry_name",
        "posting_date",
        "account_key",
        "unit_key",
        "debit",
        "credit",
        memo,
    )
    if len(file_formats) > 1:
        report = materialize(report)

    def export(file_format: str) -> DataFrame:
        exported_df = store.publish(
            f"branch_report_{file_format}", report, Layout(file_format)
        )
        return exported_df.select(lit(file_format).alias("file_format"), "*")

    return union_all(
        *run_concurrently(
            spark, *(partial(export, fmt) for fmt in dict.fromkeys(file_formats))
        )
    )
