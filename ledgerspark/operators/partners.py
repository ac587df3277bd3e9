"""Partner ledger for receivable and payable accounts. Balances carry forward across years."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, lit, when
from pyspark.sql.functions import col

from ledgerspark.functions.money import MONEY_TYPE, negate_unless, total
from ledgerspark.joins import union_all
from ledgerspark.operators import selection, settlements, trees
from ledgerspark.operators.currency import translated
from ledgerspark.operators.ledger import with_names, add_running_balance
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books


def get_attributed_lines(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Attribute items without a partner to the partner whose item they settled in the period.

    Returns one row per settlement, without currency translation. The amount is a credit if the partner's
    item is a debit and vice versa. If that item has a zero balance, both debit and credit are set.
    """
    unassigned_items = selection.select_partner_items(
        books, replace(scope, partners=())
    ).where(col("partner_id").isNull())
    partner_filter = (
        col("partner_id").isin(*scope.partners)
        if scope.partners
        else col("partner_id").isNotNull()
    )
    assigned_items = books.items.where(partner_filter).select(
        col("item_id").alias("other_item_id"),
        "partner_id",
        col("balance").alias("partner_balance"),
    )
    partner_balance = col("partner_balance")
    amount = col("amount")
    return (
        settlements.ends(books.settlements.where(period.contains("max_date")))
        .join(
            unassigned_items.select("item_id", "posting_date", "account_key"), "item_id"
        )
        .join(assigned_items, "other_item_id")
        .select(
            "settlement_id",
            "item_id",
            "partner_id",
            "posting_date",
            "account_key",
            "max_date",
            when(partner_balance > 0, 0).otherwise(amount).alias("debit"),
            when(partner_balance < 0, 0).otherwise(amount).alias("credit"),
            negate_unless(partner_balance <= 0, amount).alias("balance"),
        )
    )


def partner_ledger(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Return each partner's currency-translated opening balance, debit and credit, plus attributed amounts."""
    partner_items = translated(
        selection.select_partner_items(books, scope, period.with_history), books.setup
    )
    attributed_lines = get_attributed_lines(books, scope, period.with_history)
    movements = union_all(
        partner_items.select(
            "partner_id", "posting_date", "debit", "credit", "balance"
        ),
        attributed_lines.select(
            "partner_id",
            col("max_date").alias("posting_date"),
            col("balance").alias("attributed"),
        ),
    )
    partner_totals = movements.groupBy("partner_id").agg(
        total("balance", period.starts_after()).alias("opening"),
        total("debit", period.contains()).alias("debit"),
        total("credit", period.contains()).alias("credit"),
        total("attributed", period.starts_after()).alias("attributed_opening"),
        total("attributed", period.contains()).alias("attributed_period"),
    )
    booked_balance = col("opening") + col("debit") - col("credit")
    return partner_totals.withColumn(
        "closing", booked_balance + col("attributed_opening") + col("attributed_period")
    )


def build_partner_ledger_lines(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Return the period's currency-translated items with a running balance per partner.

    Items with a null partner form a single group.
    """
    items = translated(
        selection.select_partner_items(books, scope, period, header=["entry_name"]),
        books.setup,
    )
    lines = items.select(
        "item_id",
        "partner_id",
        "posting_date",
        "maturity_date",
        "account_key",
        "entry_name",
        "debit",
        "credit",
    )
    opening_items = selection.select_partner_items(
        books, scope, period.with_history
    ).where(period.starts_after())
    return add_running_balance(
        lines, translated(opening_items, books.setup), "partner_id"
    )


def matched_lines(
    books: Books, scope: Scope, period: Period, reconciliation_groups: DataFrame
) -> DataFrame:
    """Return the period's currency-translated partner items with display names and a `matching_number`.

    The matching number is the group ID for a full reconciliation, "P" for a partial one, and null otherwise.
    """
    name_columns = (
        "company_name",
        "journal_code",
        "account_code",
        "account_name",
        "partner_name",
    )
    items = translated(
        selection.select_partner_items(books, scope, period, header=["entry_name"]),
        books.setup,
    )
    matching_number = when(col("is_full"), col("matching_id").cast("string")).when(
        ~col("is_full"), "P"
    )
    return (
        with_names(items, books, *name_columns)
        .join(reconciliation_groups, "item_id", "left")
        .withColumns(
            {
                "balance": col("balance").cast(MONEY_TYPE),
                "matching_number": matching_number,
            }
        )
        .select(
            "item_id",
            "partner_id",
            "posting_date",
            "entry_name",
            *name_columns,
            "balance",
            "matching_number"
        )
    )


def get_partner_edges(partners: DataFrame) -> DataFrame:
    """Return the partner hierarchy as (`node`, `parent`) edges."""
    return partners.select(
        col("partner_id").alias("node"), col("parent_id").alias("parent")
    )


def build_hierarchy(partners: DataFrame) -> DataFrame:
    """Build a closure table that pairs each partner with itself and all of its ancestors."""
    ancestor_pairs = trees.find_ancestors(get_partner_edges(partners))
    return ancestor_pairs.withColumnsRenamed(
        {"ancestor": "ancestor_id", "node": "partner_id"}
    )


def with_trust(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the `trust` rating for each row's partner and company, defaulting to "normal"."""
    trust_overrides = partners.select("partner_id", inline("trusts")).where(
        col("trust") != "normal"
    )
    joined = df.join(trust_overrides, ["partner_id", "company_key"], "left")
    return joined.withColumn("trust", coalesce("trust", lit("normal")))
