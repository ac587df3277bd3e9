"""Close till (point-of-sale) orders by settling each order's open receivables against each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit, struct, when
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_distinct_from, is_true
from ledgerspark.functions.dates import due_date
from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.joins import left_join_salting_nulls, union_all
from ledgerspark.operators import selection, settlements, tagging
from ledgerspark.operators.ordering import SortedGroups
from ledgerspark.sources.books import Books


def till_entries(books: Books) -> DataFrame:
    """Return the entries of till orders, assigned to the till's branch, with the order's `billed_partner_id`.

    `moved` is true if the till has a branch and the record's original branch was different or null.
    """
    orders = tagging.with_order_branch(
        books.orders.where(col("order_kind") == "pos"), books.setup
    )
    billed_partners = books.partners.select(
        "partner_id", col("commercial_partner_id").alias("billed_partner_id")
    )
    orders = left_join_salting_nulls(orders, billed_partners, "partner_id", "order_id")
    entries = books.entries.join(
        orders.select("order_id", "order_branch", "billed_partner_id"), "order_id"
    )
    return _assign_branch(entries, col("order_branch")).select(
        *books.entries.columns, "billed_partner_id", "moved"
    )


def _assign_branch(records: DataFrame, branch: Column) -> DataFrame:
    return records.withColumns(
        {
            "moved": branch.isNotNull() & is_distinct_from(branch, "branch_key"),
            "branch_key": branch,
        }
    )


def till_items(entries: DataFrame, books: Books) -> DataFrame:
    """Return the items of `till_entries`, assigned to the till's branch, with `order_id`, `moved` and `billed`.

    `billed` is true if the item is posted and its partner matches the order's billed partner (null-safe).
    """
    header = struct("order_id", "branch_key", "entry_state", "billed_partner_id").alias(
        "header"
    )
    is_posted = col("header.entry_state") == "posted"
    is_billed = is_posted & col("partner_id").eqNullSafe(
        col("header.billed_partner_id")
    )
    return (
        selection.prefilter_by_entries(books.items, entries)
        .join(entries.select("entry_id", header), "entry_id")
        .transform(_assign_branch, col("header.branch_key"))
        .select(
            *books.items.columns, "header.order_id", "moved", is_billed.alias("billed")
        )
    )


def till_settlements(
    items: DataFrame, books: Books, previous_matches: DataFrame | None = None
) -> DataFrame:
    """Compute the settlements needed to close the open receivables in `till_items`.

    Any `previous_matches` that are not yet booked are returned unchanged, and only the remainder is matched.
    """
    pending = (
        []
        if previous_matches is None
        else [filter_unbooked_matches(previous_matches, books)]
    )
    receivable_accounts = books.setup.accounts.where(
        col("internal_type") == "receivable"
    )
    receivables = books.setup.on_accounts(
        items.where(col("billed") & ~is_true("reconciled")), receivable_accounts
    )
    open_items = settlements.with_residuals(
        receivables, union_all(books.settlements, *pending)
    )
    open_items = books.setup.with_company(open_items, "company_currency")
    new_matches = match_oldest_first(
        open_items, ["order_id", "account_key", "branch_key"]
    )
    return union_all(new_matches.drop("account_key"), *pending)


def filter_unbooked_matches(matches: DataFrame, books: Books) -> DataFrame:
    """Return the matches that are not yet in `books.settlements`."""
    return matches.join(
        books.settlements, ["debit_item_id", "credit_item_id", "amount"], "left_anti"
    )


def match_oldest_first(items: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Match positive and negative `residual`s within each group, FIFO by due date.

    Running totals map each side's amounts to consecutive intervals from zero, and two items settle where their
    intervals overlap. Every overlap begins at an interval start, so a sweep line pairs each interval with the
    latest one on the opposite side. This yields one candidate per item instead of one per pair.
    """
    is_debit = (col("residual") > 0).alias("is_debit")
    item_columns = settlements.open_item_columns()
    open_items = items.where(col("residual") != 0).select(
        *group_keys, *item_columns, "posting_date", due_date(), is_debit
    )
    intervals = (
        SortedGroups(open_items, [*group_keys, "is_debit"], ["due_date", "item_id"])
        .running(sums={"end": col("size")})
        .withColumn("start", col("end") - col("size"))
        .drop("due_date")
    )

    interval = struct(
        "end", "item_id", "posting_date", "currency", "size", "foreign_size"
    )
    side_intervals = {
        "debit": when(col("is_debit"), interval),
        "credit": when(~col("is_debit"), interval),
    }
    candidates = SortedGroups(intervals, group_keys, ["start", "is_debit"]).running(
        maxima=side_intervals
    )
    overlaps = candidates.where(
        (col("debit.end") > col("start")) & (col("credit.end") > col("start"))
    )
    amount = (least("debit.end", "credit.end") - col("start")).cast(MONEY_TYPE)
    portions = {
        side: settlements.settled_portion(
            col(side), col(f"{side}.end") - col("start"), amount
        )
        for side in side_intervals
    }
    return overlaps.withColumns(portions).select(
        *group_keys,
        *settlements.side_columns(col("debit"), col("credit"), lit(True)),
        amount.alias("amount"),
        greatest("debit.posting_date", "credit.posting_date").alias("max_date"),
    )
