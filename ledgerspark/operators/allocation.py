"""Allocate payments to eligible items, with the same result as processing the payments sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit
from pyspark.sql.functions import col

from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.operators.ordering import SortedGroups


def allocate_in_order(pairs: DataFrame) -> DataFrame:
    """Allocate payments in priority order and return the (`payment`, `item`) pairs with a positive `amount`.

    Both columns are structs that sort in priority order and have an `item_id` and a positive `size`.
    `payment_left` and `item_left` are the remaining balances on each side just before the pair is allocated.

    A payment's remaining balance is what its earlier items did not consume, and an item's is what its earlier
    payments did not cover. Each depends on a running sum of the other, so all pairs are updated in parallel until
    they converge. That takes one iteration each time an earlier payment displaces a payment to a later item,
    regardless of the number of payments per invoice or invoices per payment.
    """
    pairs = pairs.withColumn("item_left", col("item.size"))
    while True:
        payment_balances = _with_remainder(
            pairs.withColumn("assumed", col("item_left")), "payment", "item"
        )
        pairs = _with_remainder(payment_balances, "item", "payment")
        if pairs.where(col("item_left") != col("assumed")).isEmpty():
            return (
                pairs.drop("assumed")
                .withColumn("amount", least("payment_left", "item_left"))
                .where("amount > 0")
            )


def _with_remainder(pairs: DataFrame, side: str, other_side: str) -> DataFrame:
    groups = SortedGroups(
        pairs.withColumn("queue", col(f"{side}.item_id")), ["queue"], [other_side]
    )
    remainder = col(f"{side}.size") - (col("taken") - col(f"{other_side}_left"))
    running_totals = groups.running({"taken": col(f"{other_side}_left")})
    return running_totals.withColumn(
        f"{side}_left", greatest(remainder, lit(0)).cast(MONEY_TYPE)
    ).drop("queue", "taken")
