"""Jobs for order procurement, order routing and till order settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.operators import orders, tagging, tills
from ledgerspark.plans.bookkeeping.postings import Postings
from ledgerspark.sources import schemas
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store
from ledgerspark.workspace import run_concurrently, materialize


def purchase_shortfall(
    spark: SparkSession,
    data_dir: DataDir,
    keep_line_measure: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Find purchased quantities not yet covered by a stock move, and create a draft move for each.

    The moves are upserted into `draft_moves`, keyed by order line, so reruns create no duplicates.
    """
    books = Books.open(spark, data_dir)
    shortfall = materialize(orders.purchase_shortfall(books.orders, books.moves))
    moves = orders.draft_moves(shortfall, keep_line_measure)
    Store(spark, output).table("draft_moves", "order_id", "line_no").merge(moves)
    return shortfall.select(
        "order_id",
        "line_no",
        "product_key",
        "branch_key",
        "covered",
        "stock_uom",
        "move_quantity",
    )


def sale_procurement_demand(
    spark: SparkSession,
    data_dir: DataDir,
    keep_line_measure: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Find sold quantities not yet procured, and create a procurement request for each in the order's branch.

    The requests are upserted into `procurement_requests`, keyed by order line, so reruns create no duplicates.
    """
    books = Books.open(spark, data_dir)
    demand = materialize(orders.compute_sale_demand(books.orders, books.moves))
    requests = orders.procurement_requests(demand, keep_line_measure)
    Store(spark, output).table("procurement_requests", "order_id", "line_no").merge(
        requests
    )
    return demand.select(
        "order_id",
        "line_no",
        "product_key",
        "branch_key",
        "shipping_partner_id",
        "procured",
        "stock_uom",
        "demand",
    )


def procurement_groups(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Create missing procurement groups for confirmed orders, and update stale ones.

    Returns the changes, which are upserted into `procurement_groups`, the table of all existing groups.
    """
    source_orders = Books.open(spark, data_dir).orders
    changes = orders.get_procurement_group_changes(source_orders)
    groups_table = Store(spark, output).table("procurement_groups", "order_id")
    groups_table.insert(orders.get_procurement_groups(source_orders))
    groups_table.merge(changes.drop("change_kind"))
    return changes


def route_sale_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich each open sale order with its branch's warehouse, terms and tax number."""
    books = Books.open(spark, data_dir)
    return orders.route_sales(books.orders, books.setup)


def route_purchase_receipts(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Create a goods receipt for each confirmed purchase in its branch's warehouse.

    Writes receipt headers to `goods_receipts`, and orders that cannot be routed to `unrouted_purchases`.
    """
    books = Books.open(spark, data_dir)
    store = Store(spark, output)
    route_columns = (
        "order_id",
        "branch_key",
        "receipt_type",
        "vendor_location",
        "terms",
    )
    order_columns = ("order_name", "company_key", "partner_id", "ordered_at")
    purchases = orders.route_purchases(books.orders, books.partners, books.setup)
    purchases = materialize(purchases.select(*route_columns, *order_columns, "outcome"))
    is_routed = col("outcome") == "routed"
    unrouted = purchases.where(~is_routed).select(
        "order_id", "branch_key", col("outcome").alias("reason")
    )
    run_concurrently(
        spark,
        lambda: store.table("goods_receipts", "order_id").insert(
            purchases.where(is_routed).drop("outcome")
        ),
        lambda: store.table("unrouted_purchases").replace(unrouted),
    )
    return purchases.select(*route_columns, "outcome")


def inherit_order_branches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Propagate each order's or till's branch to its downstream records, and return those whose branch changes."""
    return tagging.propagate_order_branches(Books.open(spark, data_dir))


def inherit_move_branches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Propagate each order's branch through its chains of downstream stock moves."""
    return tagging.propagate_move_branches(Books.open(spark, data_dir))


def settle_till_orders(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Close till orders by settling each order's open receivables against each other, oldest first.

    Upserts `till_entries` and `till_items` with the till's branch, and inserts new `till_settlements`, which include
    each side's currency and foreign amount. The books in the output folder are amended with the settlements and
    the till's branch, if any. Item reconciliation status and invoice payment state are tracked only in the books.
    """
    store = Store(spark, output)
    postings = Postings(Books.open(spark, data_dir), store)
    books = postings.books()
    settlements_table = store.table(
        "till_settlements", "debit_item_id", "credit_item_id"
    )
    entries = materialize(tills.till_entries(books))
    items = materialize(tills.till_items(entries, books))
    headers = entries.select(schemas.JOURNAL_ENTRIES.names).drop("payment_state")
    lines = items.select(schemas.JOURNAL_ITEMS.names).drop("reconciled")

    def write_settlements() -> None:
        settlements_table.insert(
            tills.till_settlements(items, books, settlements_table.read_if_exists())
        )
        postings.add_settlements(
            tills.filter_unbooked_matches(settlements_table.read(), books)
        )

    run_concurrently(
        spark,
        write_settlements,
        lambda: store.table("till_entries", "entry_id").merge(headers),
        lambda: store.table("till_items", "item_id").merge(lines),
        lambda: postings.write_lines(changed=items.where("moved")),
        lambda: postings.change_entries(entries.where("moved")),
    )
    postings.follow_settlements()
    return settlements_table.read().select(
        *settlements_table.key, "order_id", "amount", "max_date", "branch_key"
    )
