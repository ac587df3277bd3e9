"""Sale and purchase orders: outstanding quantities and routing to branch warehouses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, lit, when
from pyspark.sql.functions import col

from ledgerspark.functions import ColumnOrName, column
from ledgerspark.functions.conditions import (
    is_distinct_from,
    first_failed_rule,
    null_if_empty,
)
from ledgerspark.functions.money import QUANTITY_TYPE, zero_if_null, prorate
from ledgerspark.joins import left_join_salting_nulls
from ledgerspark.sources.setup import Setup

STOCKED_TYPES = ("product", "consu")

_ORDER_LINE_KEY = ["order_id", "line_no"]


def convert_quantity(
    quantity: ColumnOrName,
    source_factor: ColumnOrName,
    target_factor: ColumnOrName,
    target_step: ColumnOrName,
) -> Column:
    """Convert a quantity to another unit of measure (UoM), rounding once to a multiple of `target_step`."""
    return prorate(
        column(quantity).cast(QUANTITY_TYPE), target_factor, source_factor, target_step
    ).cast(QUANTITY_TYPE)


def _to_stock_uom(quantity: Column) -> Column:
    return convert_quantity(quantity, "uom_factor", "stock_factor", "stock_step")


def confirmed(orders: DataFrame, *kinds: str) -> DataFrame:
    """Return the confirmed orders of the given kinds."""
    return orders.where(
        (col("order_state") == "confirmed") & col("order_kind").isin(*kinds)
    )


def _get_stocked_lines(orders: DataFrame, moves: DataFrame, sign: Column) -> DataFrame:
    """Return stocked order lines with `moved`: the sum of non-cancelled moves in the line's UoM, each times `sign`."""
    lines = orders.select(
        "order_id",
        "company_key",
        "branch_key",
        "shipping_partner_id",
        inline("order_lines"),
    )
    lines = lines.where(col("product_type").isin(*STOCKED_TYPES))
    active_moves = moves.where(col("move_state") != "cancel").withColumnRenamed(
        "uom_factor", "move_factor"
    )
    move_qty = convert_quantity("quantity", "move_factor", "uom_factor", "uom_step")
    move_totals = (
        active_moves.join(
            lines.select(*_ORDER_LINE_KEY, "uom_factor", "uom_step"), _ORDER_LINE_KEY
        )
        .groupBy(*_ORDER_LINE_KEY)
        .agg(F.sum(move_qty * sign).alias("moved"))
    )
    return lines.join(move_totals, _ORDER_LINE_KEY, "left").withColumn(
        "moved", zero_if_null("moved").cast(QUANTITY_TYPE)
    )


def purchase_shortfall(orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Return purchase lines whose moves fall short by at least half a rounding step. Supplier returns are ignored.

    `gap` is the shortfall in the line's UoM, and `move_quantity` is the same quantity in the stock UoM.
    """
    incoming_moves = moves.where(col("destination") != "supplier")
    lines = _get_stocked_lines(confirmed(orders, "purchase"), incoming_moves, lit(1))
    open_qty = (col("quantity") - col("moved")).cast(QUANTITY_TYPE)
    stock_uom_qty = when(col("uom") == col("stock_uom"), open_qty).otherwise(
        _to_stock_uom(open_qty)
    )
    shortfall = lines.where(open_qty * 2 >= col("uom_step"))
    return shortfall.withColumns(
        {"covered": col("moved"), "gap": open_qty, "move_quantity": stock_uom_qty}
    )


def draft_moves(shortfall: DataFrame, keep_line_uom: bool = False) -> DataFrame:
    """Build draft moves to cover a `purchase_shortfall`, in the stock UoM unless `keep_line_uom` is set."""
    source_cols = (
        ("gap", "uom", "uom_factor")
        if keep_line_uom
        else ("move_quantity", "stock_uom", "stock_factor")
    )
    return shortfall.select(
        *_ORDER_LINE_KEY,
        "product_key",
        lit("draft").alias("move_state"),
        lit("internal").alias("destination"),
        *(
            col(source).alias(name)
            for source, name in zip(source_cols, ("quantity", "uom", "uom_factor"))
        ),
        "branch_key",
    )


def compute_sale_demand(orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Return sale lines not yet covered by deliveries net of returns, with `demand` in the stock UoM."""
    sign = when(col("destination") == "customer", 1).otherwise(-1)
    lines = _get_stocked_lines(confirmed(orders, "sale"), moves, sign)
    open_qty = (col("quantity") - col("moved")).cast(QUANTITY_TYPE)
    return lines.where(open_qty > 0).withColumns(
        {"procured": col("moved"), "gap": open_qty, "demand": _to_stock_uom(open_qty)}
    )


def procurement_requests(demand: DataFrame, keep_line_uom: bool = False) -> DataFrame:
    """Build procurement requests from `compute_sale_demand`, in the stock UoM unless `keep_line_uom` is set."""
    quantity_col, uom_col = ("gap", "uom") if keep_line_uom else ("demand", "stock_uom")
    delivery_cols = ("product_key", "company_key", "branch_key", "shipping_partner_id")
    return demand.select(
        *_ORDER_LINE_KEY,
        *delivery_cols,
        col(quantity_col).alias("quantity"),
        col(uom_col).alias("uom"),
    )


def get_procurement_groups(orders: DataFrame) -> DataFrame:
    """Return the procurement group of each order that has one."""
    return orders.where(col("group_name").isNotNull()).select(
        "order_id", "group_name", "group_partner_id", "group_policy"
    )


def get_procurement_group_changes(orders: DataFrame) -> DataFrame:
    """Return procurement group upserts for confirmed orders: create missing groups and update outdated sale groups."""
    is_sale = col("order_kind") == "sale"
    is_missing = col("group_name").isNull()
    partner = when(is_sale, col("shipping_partner_id")).otherwise(col("partner_id"))
    policy = when(is_sale, col("picking_policy"))
    is_outdated = is_sale & (
        is_distinct_from("group_partner_id", partner)
        | is_distinct_from("group_policy", policy)
    )
    return (
        confirmed(orders, "sale", "purchase")
        .where(is_missing | is_outdated)
        .select(
            "order_id",
            when(is_missing, "create").otherwise("update").alias("change_kind"),
            coalesce("group_name", "order_name").alias("group_name"),
            partner.alias("group_partner_id"),
            policy.alias("group_policy"),
        )
    )


def _with_warehouse_default(orders: DataFrame, setup: Setup, name: str) -> DataFrame:
    return setup.join(
        orders,
        setup.warehouses.groupBy("branch_key").agg(F.min(name).alias(name)),
        "branch_key",
    )


def route_sales(orders: DataFrame, setup: Setup) -> DataFrame:
    """Assign each open sale to its branch's first warehouse, adding the branch's terms and tax number if set."""
    sales = orders.where(
        (col("order_kind") == "sale") & col("order_state").isin("draft", "confirmed")
    )
    sales = _with_warehouse_default(sales, setup, "warehouse_key")
    return setup.with_branch(sales, "sale_terms", "tax_number").select(
        "order_id",
        "branch_key",
        "warehouse_key",
        coalesce(null_if_empty("sale_terms"), "terms").alias("terms"),
        null_if_empty("tax_number").alias("tax_number"),
    )


def route_purchases(orders: DataFrame, partners: DataFrame, setup: Setup) -> DataFrame:
    """Return confirmed purchases with their `receipt_type`, `vendor_location`, terms and routing `outcome`."""
    vendors = partners.select("partner_id", "vendor_location")
    purchases = left_join_salting_nulls(
        confirmed(orders, "purchase"), vendors, "partner_id", "order_id"
    )
    purchases = setup.with_branch(
        _with_warehouse_default(purchases, setup, "receipt_type"), "purchase_terms"
    )
    rules = {
        "no_branch": col("branch_key").isNull(),
        "no_warehouse": col("receipt_type").isNull(),
        "no_vendor_location": col("vendor_location").isNull(),
    }
    return purchases.withColumns(
        {
            "terms": coalesce(null_if_empty("purchase_terms"), "terms"),
            "outcome": coalesce(first_failed_rule(rules), lit("routed")),
        }
    )
