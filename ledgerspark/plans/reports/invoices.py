"""Invoice analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import invoices
from ledgerspark.operators.invoices import InvoiceFilter
from ledgerspark.plans.defaults import ALL_DATES, UNFILTERED_SCOPE, POSTED_SCOPE
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store

CUSTOMER_INVOICES = InvoiceFilter(entry_types=invoices.CUSTOMER_TYPES)


def invoice_analysis(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = ALL_DATES,
    scope: Scope = POSTED_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write invoice metrics per company, type and month, broken down by branch and unit with subtotals."""
    report = invoices.invoice_analysis(Books.open(spark, data_dir), scope, period)
    return Store(spark, output).publish("invoice_analysis", report)


def invoice_breakdown(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = ALL_DATES,
    scope: Scope = POSTED_SCOPE,
    chosen: InvoiceFilter = CUSTOMER_INVOICES,
    by: Sequence[str] = ("user_key", "due_month"),
) -> DataFrame:
    """Aggregate the filtered invoices by the given columns. Defaults to sales by salesperson and due month."""
    return invoices.invoice_breakdown(
        Books.open(spark, data_dir), scope, period, chosen, by
    )


def invoice_category_rollup(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = ALL_DATES,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Roll up each salesperson's invoiced and draft sales through the product category hierarchy."""
    return invoices.category_rollup(Books.open(spark, data_dir), scope, period)


def partner_tree_invoicing(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = ALL_DATES,
    scope: Scope = POSTED_SCOPE,
) -> DataFrame:
    """Return each customer's turnover, both standalone and including its subsidiaries and contacts."""
    return invoices.partner_tree_turnover(Books.open(spark, data_dir), scope, period)


def approx_invoice_reach(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = ALL_DATES,
    scope: Scope = POSTED_SCOPE,
) -> DataFrame:
    """Estimate yearly distinct counts of partners, products and invoices for each branch and company."""
    return invoices.estimate_distinct_counts(Books.open(spark, data_dir), scope, period)


def totals_by_unit(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = ALL_DATES,
    state: str = "posted",
    companies: Sequence[str] | None = None,
) -> DataFrame:
    """Return counts and totals of items, invoices and payments per unit."""
    return invoices.totals_by_unit(
        Books.open(spark, data_dir), Scope(state, companies), period
    )
