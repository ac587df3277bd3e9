"""Paginated line-level ledger listings, enriched with details for display."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, lit
from pyspark.sql.functions import col

from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.joins import filter_by_keys, rebalance_for_skew_join, union_all
from ledgerspark.operators import ordering, partners, selection
from ledgerspark.operators.currency import translated
from ledgerspark.operators.ledger import DATE_ORDER, with_names
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books
from ledgerspark.workspace import materialize

LISTINGS = ("account", "attributed")
FOREIGN_AMOUNT_COLUMNS = ("currency", "amount_currency")


def paginate_lines(
    books: Books,
    scope: Scope,
    period: Period,
    listings: Sequence[str],
    page_size: int,
    page_no: int | None,
) -> DataFrame:
    """Return the lines of one page, or of all pages, with `listing`, `group_key`, `line_no` and `page_no`.

    The `account` listing contains each account's currency-translated items. The `attributed` listing contains,
    for each partner, the settlements of items that were booked without a partner.
    """
    if (
        not listings
        or set(listings) - set(LISTINGS)
        or page_size < 1
        or (page_no is not None and page_no < 1)
    ):
        raise ValueError(
            f"Pages need a size and number of at least 1, and listings among {', '.join(LISTINGS)}."
        )
    sources = {
        "account": lambda: translated(
            selection.journal_items(books, scope, period), books.setup
        ).withColumns(
            {"group_key": col("account_key"), "settlement_id": lit(None).cast("bigint")}
        ),
        "attributed": lambda: partners.get_attributed_lines(
            books, scope, period
        ).withColumn("group_key", col("partner_id").cast("string")),
    }
    order = [*DATE_ORDER, "settlement_id"]
    columns = ["group_key", *order, "partner_id", col("balance").cast(MONEY_TYPE)]
    lines = union_all(
        *(
            sources[name]().select(lit(name).alias("listing"), *columns)
            for name in set(listings)
        )
    )
    offset, limit = ((page_no - 1) * page_size, page_size) if page_no else (0, None)
    page_lines = ordering.paginate(
        lines, ["listing", "group_key"], order, offset, limit
    )
    return page_lines.withColumn(
        "page_no", call_function("div", col("line_no") - 1, lit(page_size)) + 1
    )


def with_line_details(
    page_lines: DataFrame, books: Books, reconciliation_groups: DataFrame
) -> DataFrame:
    """Add names, maturity date, foreign amount and reconciliation group. Lookups are limited to `page_lines`."""
    page_lines = materialize(page_lines)
    items = books.items.select(
        "item_id",
        "entry_id",
        "company_key",
        "journal_key",
        "account_key",
        "maturity_date",
        "memo",
        *FOREIGN_AMOUNT_COLUMNS,
    )
    detailed_lines = materialize(
        page_lines.join(filter_by_keys(items, page_lines, "item_id"), "item_id")
    )
    entries = filter_by_keys(
        books.entries.select("entry_id", "entry_name"), detailed_lines, "entry_id"
    )
    name_cols = ("journal_code", "account_name", "partner_name")
    enriched_lines = with_names(
        detailed_lines.join(entries, "entry_id", "left"), books, *name_cols
    )
    key_cols = (
        "listing",
        "group_key",
        "line_no",
        "page_no",
        "item_id",
        "settlement_id",
    )
    display_cols = (
        "posting_date",
        "maturity_date",
        "memo",
        "entry_name",
        *name_cols,
        *FOREIGN_AMOUNT_COLUMNS,
        "balance",
    )
    return enriched_lines.join(
        rebalance_for_skew_join(reconciliation_groups), "item_id", "left"
    ).select(*key_cols, *display_cols, "matching_id", "is_full")
