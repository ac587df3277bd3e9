"""Journal reports. Amounts are reported in each company's own currency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, substring, when
from pyspark.sql.functions import col

from ledgerspark.functions.dates import month_start
from ledgerspark.functions.money import TOTAL_TYPE, sum_columns
from ledgerspark.operators import selection
from ledgerspark.operators.ledger import DATE_ORDER, with_names
from ledgerspark.operators.levels import aggregate_with_subtotals
from ledgerspark.operators.ordering import SortedGroups
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books

AUDIT_SORT_ORDERS = {"entry_name": ("entry_name", "item_id"), "date": DATE_ORDER}

# Placeholder names for entries that have not been assigned a number yet.
PLACEHOLDER_ENTRY_NAMES = ("", "/")

# The widths, in characters, of the partner and memo columns of the printed listing.
PARTNER_LABEL_WIDTH = 23
MEMO_LABEL_WIDTH = 35


def consolidated_journals(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Roll up totals by journal, account and month, and add monthly totals per company."""
    sums = sum_columns("debit", "credit", "balance")
    items = selection.journal_items(books, scope, period)
    monthly_totals = items.groupBy(
        "company_key", "journal_key", "account_key", month_start()
    ).agg(*sums)
    levels = {
        "journal": ("company_key", "journal_key"),
        "account": ("company_key", "journal_key", "account_key"),
        "month": ("company_key", "journal_key", "account_key", "month_start"),
        "company_month": ("company_key", "month_start"),
    }
    return aggregate_with_subtotals(monthly_totals, levels, sums)


def journal_audit(
    books: Books, scope: Scope, period: Period, sort: str = "entry_name"
) -> DataFrame:
    """List each journal's items, numbered in one of the `AUDIT_SORT_ORDERS`, with print labels and journal totals."""
    if sort not in AUDIT_SORT_ORDERS:
        raise ValueError(
            f"Unknown sort order {sort!r}; use one of {', '.join(AUDIT_SORT_ORDERS)}."
        )
    items = selection.journal_items(books, scope, period, header=["entry_name"])
    items = with_names(items, books, "partner_name", "account_code")
    is_numbered = ~col("entry_name").isin(*PLACEHOLDER_ENTRY_NAMES)
    labels = {
        "entry_label": when(is_numbered, col("entry_name")).otherwise(
            concat(lit("*"), "entry_id")
        ),
        "account_code": col("account_code"),
        "partner_label": coalesce(
            substring("partner_name", 1, PARTNER_LABEL_WIDTH), lit("")
        ),
        "memo_label": coalesce(substring("memo", 1, MEMO_LABEL_WIDTH), lit("")),
    }
    lines = items.withColumns(labels).select(
        "journal_key", *AUDIT_SORT_ORDERS[sort], *labels, "debit", "credit"
    )
    listing = SortedGroups(lines, ["journal_key"], AUDIT_SORT_ORDERS[sort]).running(
        sums={"line_no": lit(1)},
        totals={"journal_debit": col("debit"), "journal_credit": col("credit")},
    )
    total_cols = (
        col(name).cast(TOTAL_TYPE) for name in ("journal_debit", "journal_credit")
    )
    return listing.select(
        "item_id", "journal_key", "line_no", *labels, "debit", "credit", *total_cols
    )
