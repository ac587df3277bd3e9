"""Invoice analysis. Invoice lines are the journal items of an invoice that reference a product."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    split,
    struct,
    transform,
    trunc,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import any_of
from ledgerspark.functions.dates import month_start, posting_year
from ledgerspark.functions.money import negate_unless, zero_if_null, total, sum_columns
from ledgerspark.joins import union_all
from ledgerspark.operators import selection, trees
from ledgerspark.operators.currency import translated
from ledgerspark.operators.levels import aggregate_with_subtotals
from ledgerspark.operators.partners import get_partner_edges
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books
from ledgerspark.workspace import materialize

CUSTOMER_TYPES = ("out_invoice", "out_refund")
VENDOR_TYPES = ("in_invoice", "in_refund")
REFUND_TYPES = ("out_refund", "in_refund")

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8 percent.
SKETCH_BITS = 14


def get_invoice_lines(
    books: Books,
    scope: Scope,
    period: Period,
    invoices: DataFrame | None = None,
    header: Sequence[str] = (),
) -> DataFrame:
    """Return the in-scope lines of `invoices` (default: all invoices) with `entry_type` and the `header` columns."""
    if invoices is None:
        invoices = books.entries.where(col("entry_type") != "entry")
    books = books.with_tables(journal_entries=invoices)
    items = selection.journal_items(
        books, scope, period, header=["entry_type", *header]
    )
    return items.where(col("product_key").isNotNull() & col("entry_type").isNotNull())


def _aggregate_by_invoice(lines: DataFrame, *by: Column | str) -> DataFrame:
    """Pre-aggregate lines per invoice and group, so that counting invoices processes fewer rows."""
    return lines.groupBy("entry_id", *by).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("balance").alias("balance"),
    )


def _measures(invoice_count: Column) -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        invoice_count.alias("invoice_count"),
        zero_if_null(F.sum("quantity")).cast("decimal(38,4)").alias("quantity"),
        (-total("balance")).alias("untaxed_amount"),
    ]


def invoice_analysis(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Aggregate measures in company currency per company, type and month, cubed over branch and unit.

    Distinct invoice counts are not additive across branches and units. While the data is partitioned by invoice,
    one row per invoice and group is flagged at each level. The flags are additive, so later shuffles move only sums.
    """
    base_keys = ("company_key", "entry_type", "month_start")
    level_keys = {
        "all": (),
        "branch": ("branch_key",),
        "unit": ("unit_key",),
        "branch_unit": ("branch_key", "unit_key"),
    }
    detail_keys = (*base_keys, *level_keys["branch_unit"])
    flagged = _aggregate_by_invoice(
        get_invoice_lines(books, scope, period).withColumn(
            "month_start", month_start()
        ),
        *detail_keys,
    )
    for level in ("all", "branch", "unit"):
        row_number = F.row_number().over(
            Window.partitionBy("entry_id", *level_keys[level]).orderBy("entry_id")
        )
        flagged = flagged.withColumn(f"in_{level}", (row_number == 1).cast("int"))
    additive_cols = (
        "line_count",
        "quantity",
        "balance",
        "in_all",
        "in_branch",
        "in_unit",
    )
    sums = flagged.groupBy(*detail_keys).agg(
        F.count("*").alias("in_branch_unit"),
        *(F.sum(n).alias(n) for n in additive_cols),
    )

    counts = struct(*(F.sum(f"in_{level}").alias(level) for level in level_keys))
    cube = aggregate_with_subtotals(
        sums,
        {level: (*base_keys, *keys) for level, keys in level_keys.items()},
        _measures(counts),
    )
    invoice_count = coalesce(
        *(
            when(col("row_level") == level, col("invoice_count")[level])
            for level in level_keys
        )
    )
    return cube.withColumn("invoice_count", invoice_count).select(
        *base_keys, *(n for n in cube.columns if n not in base_keys)
    )


@dataclass(frozen=True)
class InvoiceFilter:
    """Filters for the invoices and lines to analyse. Conditions are combined with AND; unset ones are ignored.

    Attributes:
        salesperson: The user on the invoice header.
        entry_types: Entry types to include, such as `CUSTOMER_TYPES`, `VENDOR_TYPES` or `REFUND_TYPES`.
        partner_trees: Partner IDs to match on the invoice header, including their descendants.
        categories: Product category paths to match on the line, including their subcategories.
    """

    salesperson: str | None = None
    entry_types: Sequence[str] = ()
    partner_trees: Sequence[int] = ()
    categories: Sequence[str] = ()


def invoice_breakdown(
    books: Books, scope: Scope, period: Period, chosen: InvoiceFilter, by: Sequence[str]
) -> DataFrame:
    """Aggregate the invoices matching `chosen` per company and the `by` columns, in company currency.

    `by` accepts any journal item column, `entry_type`, `entry_state`, `user_key`, `billed_partner_id`,
    `month_start`, and `due_month` (the month in which the invoice's last instalment is due).
    """
    invoices = books.entries.where(col("entry_type") != "entry").withColumnRenamed(
        "partner_id", "billed_partner_id"
    )
    if chosen.salesperson is not None:
        invoices = invoices.where(col("user_key") == chosen.salesperson)
    if chosen.entry_types:
        invoices = invoices.where(col("entry_type").isin(*chosen.entry_types))
    if chosen.partner_trees:
        subtree_nodes = trees.below(
            get_partner_edges(books.partners), chosen.partner_trees
        )
        invoices = invoices.join(
            subtree_nodes, col("billed_partner_id") == col("node"), "left_semi"
        )

    lines = get_invoice_lines(
        books, scope, period, invoices, ["entry_state", "user_key", "billed_partner_id"]
    )
    if chosen.categories:
        path = concat("product_category", lit("/"))
        lines = lines.where(
            any_of(path.startswith(f"{category}/") for category in chosen.categories)
        )
    line_keys = [name for name in by if name != "due_month"]
    invoice_totals = _aggregate_by_invoice(
        lines.withColumn("month_start", month_start()), "company_key", *line_keys
    )
    if "due_month" in by:
        instalments = books.items.where(
            period.contains() & col("maturity_date").isNotNull()
        )
        due_months = instalments.groupBy("entry_id").agg(
            trunc(F.max("maturity_date"), "month").alias("due_month")
        )
        invoice_totals = invoice_totals.join(due_months, "entry_id", "left")
    return invoice_totals.groupBy("company_key", *by).agg(
        *_measures(count_distinct("entry_id"))
    )


def category_rollup(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Roll up posted and draft customer turnover per salesperson and product category, including subcategories."""
    invoices = books.entries.where(
        col("entry_type").isin(*CUSTOMER_TYPES)
        & col("entry_state").isin("draft", "posted")
    )
    category_totals = (
        get_invoice_lines(books, scope, period, invoices, ["entry_state", "user_key"])
        .where(col("product_category").isNotNull())
        .groupBy("company_key", "user_key", "product_category")
        .agg(
            F.count("*").alias("line_count"),
            (-total("balance", col("entry_state") == "posted")).alias("invoiced"),
            (-total("balance", col("entry_state") == "draft")).alias("to_invoice"),
        )
    )
    segments = split("product_category", "/")
    path_prefixes = transform(
        segments, lambda _, index: array_join(F.slice(segments, 1, index + 1), "/")
    )
    return (
        category_totals.withColumn("category", explode(path_prefixes))
        .groupBy("company_key", "user_key", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            *sum_columns("invoiced", "to_invoice"),
        )
    )


def partner_tree_turnover(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Compute currency-translated customer turnover per billed partner, with and without its descendants."""
    invoices = books.entries.where(
        col("entry_type").isin(*CUSTOMER_TYPES) & col("partner_id").isNotNull()
    )
    lines = get_invoice_lines(
        books, scope, period, invoices.withColumnRenamed("partner_id", "node"), ["node"]
    )
    partner_totals = materialize(
        translated(lines, books.setup)
        .groupBy("node")
        .agg(
            (-total("balance")).alias("amount"),
            count_distinct("entry_id").alias("invoice_count"),
        )
    )
    # Each invoice has one partner, so distinct invoice counts are additive across a subtree.
    subtree_totals = trees.compute_subtree_totals(
        get_partner_edges(books.partners), partner_totals
    )
    return subtree_totals.join(
        partner_totals.select("node", col("amount").alias("own_amount")), "node", "left"
    ).select(
        col("node").alias("partner_id"),
        zero_if_null("own_amount").alias("own_amount"),
        col("amount").alias("tree_amount"),
        col("invoice_count").alias("tree_invoice_count"),
    )


def estimate_distinct_counts(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Estimate distinct partner, product and invoice counts per year, at branch and company level.

    HyperLogLog sketches are built per branch, then merged to get the company estimates.
    """
    source_cols = {
        "approx_partners": "partner_id",
        "approx_products": "product_key",
        "approx_invoices": "entry_id",
    }
    branch_sketches = (
        get_invoice_lines(books, scope, period)
        .groupBy("company_key", posting_year(), "branch_key")
        .agg(
            F.count("*").alias("line_count"),
            *(
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in source_cols.items()
            ),
        )
    )
    levels = {
        "branch": ("company_key", "posting_year", "branch_key"),
        "company": ("company_key", "posting_year"),
    }
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in source_cols
    ]
    return aggregate_with_subtotals(
        branch_sketches, levels, [F.sum("line_count").alias("line_count"), *estimates]
    )


def totals_by_unit(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Compute counts and sums for the in-scope entries per company and unit, in company currency.

    Items are grouped by their own unit, invoices by their header's unit and payments by their journal's unit.
    """

    def build_record(kind: str, unit_col: str, count: Column, amount: Column) -> Column:
        return struct(
            lit(kind).alias("record_kind"),
            col(unit_col).alias("unit_key"),
            count.cast("bigint").alias("record_count"),
            amount.cast("decimal(28,2)").alias("amount"),
        )

    entries = selection.journal_entries(books, scope, period).withColumnRenamed(
        "unit_key", "header_unit"
    )
    is_invoice = col("entry_type") != "entry"
    is_payment = col("payment_type").isNotNull()
    entry_unit_totals = (
        selection.filter_by_companies(books.items.where(period.contains()), scope)
        .groupBy("entry_id", "unit_key")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("balance").alias("balance"),
            F.sum(when(col("product_key").isNotNull(), -col("balance"))).alias(
                "untaxed"
            ),
        )
    )
    item_records = array(
        build_record("item", "unit_key", col("item_count"), col("balance")),
        when(
            is_invoice, build_record("invoice", "header_unit", lit(0), col("untaxed"))
        ),
    )
    signed_payment = negate_unless(col("payment_type") == "inbound", "payment_amount")
    header_records = array(
        when(is_invoice, build_record("invoice", "header_unit", lit(1), lit(0))),
        when(
            is_payment, build_record("payment", "journal_unit", lit(1), signed_payment)
        ),
    )
    records = union_all(
        entry_unit_totals.join(entries, "entry_id").select(
            "company_key", inline(item_records)
        ),
        books.setup.with_journal(entries, "journal_unit").select(
            "company_key", inline(header_records)
        ),
    )
    return (
        records.where(col("record_kind").isNotNull())
        .groupBy("record_kind", "company_key", "unit_key")
        .agg(F.sum("record_count").alias("record_count"), *sum_columns("amount"))
    )
