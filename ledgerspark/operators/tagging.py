"""Derive a record's branch and unit tags from its user, header, journal, order, till or stock move."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_distinct_from, is_true
from ledgerspark.functions.money import zero_if_null
from ledgerspark.joins import left_join_salting_nulls, union_all
from ledgerspark.operators import selection, trees
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup

TAG_COLUMNS = ("branch_key", "unit_key")


def with_user_defaults(documents: DataFrame, setup: Setup) -> DataFrame:
    """Fill a missing branch or unit from the user's defaults. A plain journal entry gets no default unit."""
    defaults = setup.staff.select("user_key", struct(*TAG_COLUMNS).alias("default"))
    default_tags = {
        key: col(f"default.{key}") for key in TAG_COLUMNS if key in documents.columns
    }
    if "entry_type" in documents.columns:
        default_tags["unit_key"] = when(
            col("entry_type") != "entry", default_tags["unit_key"]
        )
    filled_tags = {key: coalesce(key, default) for key, default in default_tags.items()}
    return (
        setup.join(documents, defaults, "user_key")
        .withColumns(filled_tags)
        .select(documents.columns)
    )


def get_defaulted_tags(books: Books) -> DataFrame:
    """Return the entries, orders and expenses that get a `new_branch_key` or `new_unit_key` from user defaults."""
    documents_by_kind = {
        "entry": books.entries,
        "order": books.orders,
        "expense": books.expenses,
    }
    return union_all(
        *(
            _get_filled_tags(kind, documents, books.setup)
            for kind, documents in documents_by_kind.items()
        )
    )


def _get_filled_tags(kind: str, documents: DataFrame, setup: Setup) -> DataFrame:
    tags = [key for key in TAG_COLUMNS if key in documents.columns]
    new_tags = {
        f"new_{key}": when(col(f"given.{key}").isNull(), col(key)) for key in tags
    }
    return (
        with_user_defaults(documents.withColumn("given", struct(*tags)), setup)
        .withColumns(new_tags)
        .where(coalesce(*new_tags).isNotNull())
        .select(
            lit(kind).alias("record_kind"),
            col(f"{kind}_id").alias("record_id"),
            "user_key",
            *new_tags,
        )
    )


def with_move_branch(headers: DataFrame, moves: DataFrame, id_column: str) -> DataFrame:
    """Overwrite the branch of each header created from a stock move with that move's branch, even if null."""
    move_branches = moves.select("move_id", struct("branch_key").alias("move"))
    branch = when(col("move").isNotNull(), col("move.branch_key")).otherwise(
        col("branch_key")
    )
    return (
        left_join_salting_nulls(headers, move_branches, "move_id", id_column)
        .withColumn("branch_key", branch)
        .drop("move")
    )


def propagate_tags(books: Books) -> DataFrame:
    """Return the items whose tags change when they inherit their entry's branch and, if not null, its unit."""
    headers = with_move_branch(books.entries, books.moves, "entry_id").select(
        "entry_id",
        col("unit_key").alias("header_unit"),
        col("branch_key").alias("new_branch_key"),
    )
    return (
        books.items.join(headers, "entry_id")
        .select(
            "item_id",
            "entry_id",
            col("unit_key").alias("old_unit_key"),
            coalesce("header_unit", "unit_key").alias("new_unit_key"),
            col("branch_key").alias("old_branch_key"),
            "new_branch_key",
        )
        .where(
            is_distinct_from("old_unit_key", "new_unit_key")
            | is_distinct_from("old_branch_key", "new_branch_key")
        )
    )


def route_to_unit_journals(entries: DataFrame, setup: Setup) -> DataFrame:
    """Select a new journal for each entry whose unit differs from its journal's unit.

    Prefer the company's first journal of the same type in the entry's unit, falling back to the first of that type.
    A journal not listed for the company has no type, so its entries get a null journal and `still_conflicts` is true.
    """
    type_keys = ["company_key", "journal_type"]
    first_journal = F.min(struct("journal_key", "journal_unit"))
    journals = setup.journals.select(
        *type_keys,
        "journal_key",
        "journal_unit",
        first_journal.over(Window.partitionBy(*type_keys)).alias("fallback"),
    )
    unit_journals = setup.journals.groupBy(
        *type_keys, col("journal_unit").alias("unit_key")
    ).agg(first_journal.alias("own"))
    mismatched = setup.join(
        entries.where(col("unit_key").isNotNull()),
        journals,
        ("company_key", "journal_key"),
    )
    mismatched = mismatched.where(is_distinct_from("unit_key", "journal_unit"))
    target_journal = coalesce("own", "fallback")
    return setup.join(mismatched, unit_journals, (*type_keys, "unit_key")).select(
        "entry_id",
        "unit_key",
        col("journal_key").alias("old_journal_key"),
        target_journal["journal_key"].alias("new_journal_key"),
        (
            target_journal.isNull()
            | is_true(target_journal["journal_unit"] != col("unit_key"))
        ).alias("still_conflicts"),
    )


def reroute_order_entries(entries: DataFrame, setup: Setup) -> DataFrame:
    """Return the draft order entries that are in another unit's journal, reassigned by `route_to_unit_journals`."""
    drafts = entries.where(
        (col("entry_state") == "draft") & col("order_id").isNotNull()
    )
    mismatched = setup.with_journal(drafts, "journal_unit").where(
        col("unit_key") != col("journal_unit")
    )
    routes = route_to_unit_journals(mismatched.select(entries.columns), setup).where(
        "new_journal_key != old_journal_key"
    )
    journals = routes.select("entry_id", col("new_journal_key").alias("journal_key"))
    return drafts.drop("journal_key").join(journals, "entry_id").select(entries.columns)


def apply_journal_unit(entries: DataFrame, setup: Setup) -> DataFrame:
    """Set each entry's unit from its journal and add `old_unit_key`. Only payments inherit a null unit."""
    inherits_unit = col("journal_unit").isNotNull() | col("payment_type").isNotNull()
    unit = when(inherits_unit, col("journal_unit")).otherwise(col("unit_key"))
    return (
        setup.with_journal(entries, "journal_unit")
        .withColumns({"old_unit_key": col("unit_key"), "unit_key": unit})
        .select(*entries.columns, "old_unit_key")
    )


def propagate_unit_to_items(retagged_entries: DataFrame, items: DataFrame) -> DataFrame:
    """Propagate each entry's newly assigned unit to its items and return only the items that change."""
    changed_entries = retagged_entries.where(
        col("unit_key").isNotNull() & is_distinct_from("unit_key", "old_unit_key")
    )
    items = selection.prefilter_by_entries(items, changed_entries)
    entry_items = items.join(
        changed_entries.select("entry_id", col("unit_key").alias("new_unit")),
        "entry_id",
    )
    changed_items = entry_items.where(is_distinct_from("unit_key", "new_unit"))
    return changed_items.withColumn("unit_key", col("new_unit")).select(items.columns)


def summarize_unit_changes(
    retagged_entries: DataFrame, changed_items: DataFrame
) -> DataFrame:
    """Return each entry's old unit, new unit and number of changed items."""
    counts = changed_items.groupBy("entry_id").count()
    return retagged_entries.join(counts, "entry_id", "left").select(
        "entry_id",
        "old_unit_key",
        col("unit_key").alias("new_unit_key"),
        zero_if_null("count").alias("changed_item_count"),
    )


def with_order_branch(orders: DataFrame, setup: Setup) -> DataFrame:
    """Add `order_branch`, the branch to propagate: the till's branch for till orders, otherwise the order's own."""
    tills = setup.tills.select("till_key", col("branch_key").alias("till_branch"))
    branch = when(col("order_kind") == "pos", col("till_branch")).otherwise(
        col("branch_key")
    )
    return setup.join(orders, tills, "till_key").select(
        *orders.columns, branch.alias("order_branch")
    )


def propagate_order_branches(books: Books) -> DataFrame:
    """Return the orders and related entries, items and stock moves whose branch differs from `order_branch`."""

    def get_branch_changes(
        kind: str, records: DataFrame, record_id: Column
    ) -> DataFrame:
        return records.where(is_distinct_from("branch_key", "order_branch")).select(
            lit(kind).alias("record_kind"),
            record_id.alias("record_id"),
            "order_id",
            col("branch_key").alias("old_branch_key"),
            col("order_branch").alias("new_branch_key"),
        )

    orders = with_order_branch(books.orders, books.setup)
    order_branches = orders.select("order_id", "order_branch")
    entries = books.entries.join(order_branches, "order_id")
    items = books.items.join(
        entries.select("entry_id", "order_id", "order_branch"), "entry_id"
    )
    return union_all(
        get_branch_changes("order", orders, col("order_id")),
        get_branch_changes("entry", entries, col("entry_id")),
        get_branch_changes("item", items, col("item_id")),
        get_branch_changes(
            "move", books.moves.join(order_branches, "order_id"), col("move_id")
        ),
    )


def propagate_move_branches(books: Books) -> DataFrame:
    """Resolve each stock move's root and assign the branch of the root's order, or of the root if it has no order."""
    edges = books.moves.select(
        col("move_id").alias("node"),
        col("parent_move_id").alias("parent"),
        "order_id",
        "branch_key",
    )
    moves_with_root = trees.find_roots(
        edges, inherit=["order_id", "branch_key"]
    ).withColumn("order_id", col("root.order_id"))
    orders = with_order_branch(books.orders, books.setup).select(
        "order_id", struct("order_branch").alias("order")
    )
    branch = when(col("order").isNotNull(), col("order.order_branch")).otherwise(
        col("root.branch_key")
    )
    return left_join_salting_nulls(moves_with_root, orders, "order_id", "node").select(
        col("node").alias("move_id"),
        col("root.node").alias("root_move_id"),
        "hops",
        branch.alias("branch_key"),
        is_distinct_from(branch, "branch_key").alias("changed"),
    )
