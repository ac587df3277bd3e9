"""Settlement operators: per-item residuals and the links between settled items."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    count,
    greatest,
    inline,
    lit,
    signum,
    struct,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import (
    is_distinct_from,
    is_true,
    single_distinct_value,
)
from ledgerspark.functions.dates import day
from ledgerspark.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    prorate,
    sum_columns,
)
from ledgerspark.joins import (
    filter_by_keys,
    bloom_filter_by_keys,
    rebalance_for_skew_join,
)
from ledgerspark.operators.components import connected_components
from ledgerspark.workspace import materialize

SIDES = (("debit", "credit"), ("credit", "debit"))


def filter_effective(settlements: DataFrame, as_of: date) -> DataFrame:
    """Return the settlements effective on or before `as_of`."""
    return settlements.where(col("max_date") <= day(as_of))


def ends(settlements: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Unpivot each settlement into one row per `side`, so matching on either side becomes an equi-join.

    `effect` and `foreign_effect` are the signed changes to the open amount of `item_id`. If `near` is given, rows
    are Bloom-filtered by its item ids to reduce the shuffle; some false positives may remain.
    """

    def build_side_struct(side: str, other_side: str) -> Column:
        amount = col("amount")
        foreign_amount = col(f"{side}_amount_currency")
        return struct(
            lit(side).alias("side"),
            col(f"{side}_item_id").alias("item_id"),
            col(f"{other_side}_item_id").alias("other_item_id"),
            col(f"{side}_currency").alias("settled_currency"),
            foreign_amount.alias("foreign_amount"),
            (-amount if side == "debit" else amount).alias("effect"),
            (-foreign_amount if side == "debit" else foreign_amount).alias(
                "foreign_effect"
            ),
        )

    side_structs = array(
        *(build_side_struct(side, other_side) for side, other_side in SIDES)
    )
    unpivoted = settlements.select(
        "settlement_id", "amount", "max_date", inline(side_structs)
    )
    return (
        unpivoted if near is None else bloom_filter_by_keys(unpivoted, near, "item_id")
    )


def _common_currency() -> Column:
    """Aggregate to the currency shared by all settlements in the group, or null if any differs or is missing."""
    return when(
        count("settled_currency") == count("*"),
        single_distinct_value("settled_currency"),
    )


def aggregate_per_item(
    settlements: DataFrame, near: DataFrame | None = None
) -> DataFrame:
    """Aggregate both settlement sides from `ends` into one row per item, for a one-to-one join."""
    return (
        ends(settlements, near)
        .groupBy("item_id")
        .agg(
            F.sum("effect").alias("effect"),
            F.sum("foreign_effect").alias("foreign_effect"),
            count("*").alias("settlement_count"),
            F.max("max_date").alias("last_settled_date"),
            _common_currency().alias("settled_currency"),
        )
    )


def with_residuals(
    items: DataFrame, settlements: DataFrame, near: DataFrame | None = None
) -> DataFrame:
    """Add each item's unsettled balance as `residual`, along with the `aggregate_per_item` columns.

    When the items are a small subset of the ledger, pass a cheap-to-scan table containing all their ids as `near`.
    """
    joined = items.join(aggregate_per_item(settlements, near), "item_id", "left")
    return joined.withColumn("residual", col("balance") + zero_if_null("effect"))


def open_amount() -> Column:
    """Return the absolute residual, or 0 if the item is overpaid. Requires the `with_residuals` columns."""
    return greatest(signum("balance").cast("int") * col("residual"), lit(0)).cast(
        MONEY_TYPE
    )


def open_item_columns() -> list[Column]:
    """Return the columns needed to settle an item. Requires the `with_residuals` columns and `company_currency`.

    The columns are `item_id`, `currency`, and the absolute open amounts `size` and `foreign_size`. If previous
    settlements used another currency, the foreign residual is computed at the item's original exchange rate.
    """
    is_foreign = (col("currency") != col("company_currency")) & (col("balance") != 0)
    is_same_currency = col("settlement_count").isNull() | (
        col("settled_currency") == col("currency")
    )
    residual = col("residual").cast(MONEY_TYPE)
    foreign_balance = zero_if_null("amount_currency")
    foreign_residual = when(
        is_same_currency, foreign_balance + zero_if_null("foreign_effect")
    ).otherwise(prorate(residual, foreign_balance, "balance"))
    return [
        col("item_id"),
        coalesce("currency", "company_currency").alias("currency"),
        F.abs(residual).alias("size"),
        F.abs(when(is_foreign, foreign_residual).otherwise(residual))
        .cast(MONEY_TYPE)
        .alias("foreign_size"),
    ]


def settled_portion(item: Column, remaining: Column, amount: Column) -> Column:
    """Add the prorated `amount_currency` for settling `amount` out of `remaining` to an `open_item_columns` struct.

    It is computed as a difference of rounded totals, so an item's portions sum to exactly its foreign amount.
    """
    before, after = (
        prorate(residual.cast(MONEY_TYPE), item["foreign_size"], item["size"])
        for residual in (remaining, remaining - amount)
    )
    return item.withField("amount_currency", (before - after).cast(MONEY_TYPE))


def side_columns(left: Column, right: Column, left_is_debit: Column) -> list[Column]:
    """Build the debit and credit item, currency and foreign amount columns from two `settled_portion` structs."""
    portions = {"debit": (left, right), "credit": (right, left)}
    return [
        when(left_is_debit, if_left_debit[field])
        .otherwise(if_left_credit[field])
        .alias(f"{side}_{field}")
        for side, (if_left_debit, if_left_credit) in portions.items()
        for field in ("item_id", "currency", "amount_currency")
    ]


def aggregate_per_side(items: DataFrame, settlements: DataFrame) -> DataFrame:
    """Count and sum settlements per item and side, and flag whether all of them use the item's currency."""
    side_totals = (
        ends(settlements)
        .withColumnRenamed("foreign_amount", "amount_currency")
        .groupBy("item_id", "side")
        .agg(
            count("*").alias("settlement_count"),
            *sum_columns("amount", "amount_currency"),
            _common_currency().alias("settled_currency"),
        )
    )
    currencies = items.where(col("currency").isNotNull()).select("item_id", "currency")
    return (
        side_totals.join(currencies, "item_id", "left")
        .withColumn(
            "same_currency", is_true(col("settled_currency") == col("currency"))
        )
        .drop("settled_currency", "currency")
    )


def filter_open_as_of(
    items: DataFrame, settlements: DataFrame, as_of: date
) -> DataFrame:
    """Return the items that are not marked reconciled or whose `last_settled_date` is after `as_of`."""
    was_open = ~is_true("reconciled") | (col("last_settled_date") > day(as_of))
    return with_residuals(items, settlements).where(was_open)


def with_items(settlements: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Inner join settlements to both of their items, adding `columns` as `debit_item` and `credit_item` structs."""
    items = filter_by_keys(
        items.select("item_id", *columns), ends(settlements), "item_id"
    )
    for side, _ in SIDES:
        side_items = items.select(
            col("item_id").alias(f"{side}_item_id"),
            struct(*columns).alias(f"{side}_item"),
        )
        settlements = settlements.join(side_items, f"{side}_item_id")
    return settlements


def get_linked_entries(items: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return one (`entry_id`, `other_entry_id`) pair per settlement side."""
    side_structs = [
        struct(
            f"{side}_item.entry_id",
            col(f"{other_side}_item.entry_id").alias("other_entry_id"),
        )
        for side, other_side in SIDES
    ]
    return with_items(settlements, items, "entry_id").select(
        inline(array(*side_structs))
    )


def get_counterparts(items: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return one row per settlement side, with the counterpart item and cross-branch and cross-unit flags."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"{side}_item_id").alias("item_id"),
            col(f"{other_side}_item_id").alias("other_item_id"),
            col(f"{other_side}_item.entry_id").alias("other_entry_id"),
            col(f"{other_side}_item.partner_id").alias("other_partner_id"),
        )
        for side, other_side in SIDES
    ]
    return with_items(
        settlements, items, "entry_id", "partner_id", "branch_key", "unit_key"
    ).select(
        "settlement_id",
        inline(array(*side_structs)),
        "amount",
        "max_date",
        is_distinct_from("debit_item.branch_key", "credit_item.branch_key").alias(
            "crosses_branch"
        ),
        is_distinct_from("debit_item.unit_key", "credit_item.unit_key").alias(
            "crosses_unit"
        ),
    )


def compute_settlement_states(items: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Compute the residual and state (settled, open or overpaid) of each item with `aggregate_per_item` totals."""
    residual = (col("balance") + col("effect")).cast(TOTAL_TYPE)
    has_same_sign = signum(residual) == signum("balance")
    state = (
        when(residual == 0, "settled").when(has_same_sign, "open").otherwise("overpaid")
    )
    return item_totals.join(
        filter_by_keys(items.select("item_id", "balance"), item_totals, "item_id"),
        "item_id",
    ).select(
        "item_id",
        residual.alias("residual"),
        "settlement_count",
        "last_settled_date",
        state.alias("settle_state"),
    )


def reconciliation_groups(items: DataFrame, settlements: DataFrame) -> DataFrame:
    """Assign each settled item to a reconciliation group: its connected component in the settlement graph.

    `matching_id` is the group's smallest item id, and `is_full` is true if all its items have a zero residual.
    """
    edges = settlements.select(
        col("debit_item_id").alias("a"), col("credit_item_id").alias("b")
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "item_id")
    )
    balances = filter_by_keys(items.select("item_id", "balance"), members, "item_id")
    item_totals = aggregate_per_item(settlements).join(balances, "item_id", "left")
    groups = (
        members.join(item_totals, "item_id")
        .groupBy("component")
        .agg(
            F.min("item_id").alias("matching_id"),
            count("*").alias("group_size"),
            bool_and(is_true(col("balance") + col("effect") == 0)).alias("is_full"),
            F.max("last_settled_date").alias("last_settled_date"),
        )
    )
    return members.join(rebalance_for_skew_join(groups), "component").drop("component")
