"""Visibility rules for the branches, units, cost centres and records each user can view or select.

These are data filters for reports and reviews, not a security boundary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    explode,
    explode_outer,
    lit,
    lower,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_distinct_from, is_in_array, is_true
from ledgerspark.functions.money import zero_if_null
from ledgerspark.joins import null_safe_join, union_all
from ledgerspark.operators import trees
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup

UNIT_RESTRICTED_KINDS = ("item", "entry", "expense")
BRANCH_RESTRICTED_ORDER_KINDS = ("sale", "purchase")
RECORD_KINDS = (*UNIT_RESTRICTED_KINDS, "order", "budget")


def build_company_tree(setup: Setup) -> DataFrame:
    """Pair each `company_key` with itself and each of its descendants as `member_key`."""
    edges = setup.companies.select(
        col("company_key").alias("node"), col("parent_key").alias("parent")
    )
    return trees.find_ancestors(edges).select(
        col("ancestor").alias("company_key"), col("node").alias("member_key")
    )


def companies(setup: Setup) -> DataFrame:
    """Pair each `user_key` with the user's company and each of its descendants."""
    user_companies = setup.join(
        setup.staff, build_company_tree(setup), "company_key", "inner"
    )
    return user_companies.drop("company_key").withColumnRenamed(
        "member_key", "company_key"
    )


def branches(setup: Setup) -> DataFrame:
    """Return the branches directly under each user's company. Members get only their allowed branches."""
    return _get_permitted_options(setup.staff, setup.branches, setup, "branch")


def units(setup: Setup) -> DataFrame:
    """Return the active units of each user's company and its descendants. Members get only their allowed units."""
    return _get_permitted_options(
        companies(setup), setup.units.where("active"), setup, "unit"
    )


def _get_permitted_options(
    users: DataFrame, dimension_df: DataFrame, setup: Setup, kind: str
) -> DataFrame:
    key = f"{kind}_key"
    candidates = setup.join(
        users.withColumnRenamed(key, "default_key"),
        dimension_df,
        "company_key",
        "inner",
    )
    allowed = candidates.where(
        is_distinct_from(f"{kind}_role", lit("member"))
        | is_in_array(key, f"{kind}_keys")
    )
    return allowed.select(
        "user_key",
        key,
        f"{kind}_name",
        is_true(col(key) == col("default_key")).alias("selected"),
    )


def analytic_accounts(setup: Setup) -> DataFrame:
    """Return, per user, the cost centres that have no unit restriction or share a unit with the user."""
    cost_centres = setup.analytic_accounts.select(
        "analytic_key", "analytic_name", explode_outer("unit_keys").alias("unit_key")
    )
    allowed = null_safe_join(
        _get_unit_grants(setup), setup.small(cost_centres), ["unit_key"], "inner"
    )
    return allowed.select("user_key", "analytic_key", "analytic_name").distinct()


def _get_unit_grants(setup: Setup) -> DataFrame:
    """Return each user's allowed units, plus a null unit that grants access to records without one."""
    granted_units = concat(
        coalesce("unit_keys", array()), array(lit(None).cast("string"))
    )
    return setup.staff.select("user_key", explode(granted_units).alias("unit_key"))


def get_dimension_options(setup: Setup) -> DataFrame:
    """Return each user's filter options per dimension, numbered in name order, with their defaults selected."""
    options_by_kind = {
        "branch": branches(setup),
        "unit": units(setup),
        "analytic_account": analytic_accounts(setup).withColumn("selected", lit(False)),
    }
    option_dfs = (
        df.toDF("user_key", "dimension_key", "dimension_name", "selected").withColumn(
            "dimension_kind", lit(kind)
        )
        for kind, df in options_by_kind.items()
    )
    name_window = Window.partitionBy("user_key", "dimension_kind").orderBy(
        "dimension_name", "dimension_key"
    )
    return union_all(*option_dfs).select(
        "user_key",
        "dimension_kind",
        "dimension_key",
        "dimension_name",
        row_number().over(name_window).alias("list_position"),
        "selected",
    )


def filter_by_unit(df: DataFrame, setup: Setup, user_key: str) -> DataFrame:
    """Keep the items, entries, payments, journals or expenses whose unit is null or granted to the user."""
    granted_units = (
        _get_unit_grants(setup).where(col("user_key") == user_key).select("unit_key")
    )
    return null_safe_join(df, setup.small(granted_units), ["unit_key"], "left_semi")


def filter_by_current_branch(
    orders: DataFrame, setup: Setup, user_key: str
) -> DataFrame:
    """Keep the sale and purchase orders visible to the user. Members see only their default branch; others see all."""
    user_access = setup.staff.where(col("user_key") == user_key).select(
        explode(lit(list(BRANCH_RESTRICTED_ORDER_KINDS))).alias("seen_kind"),
        col("branch_key").alias("current_branch"),
        is_distinct_from("branch_role", lit("member")).alias("sees_all"),
    )
    conditions = [
        col("order_kind") == col("seen_kind"),
        col("sees_all") | (col("branch_key") == col("current_branch")),
    ]
    return orders.join(setup.small(user_access), conditions, "left_semi")


def filter_by_company(df: DataFrame, setup: Setup, user_key: str) -> DataFrame:
    """Keep the budgets or positions whose company is null, the user's company or one of its descendants."""
    grants = (
        companies(setup)
        .where(col("user_key") == user_key)
        .select("company_key", lit(True).alias("allowed"))
    )
    return (
        setup.join(df, grants, "company_key")
        .where(col("allowed") | col("company_key").isNull())
        .drop("allowed")
    )


def get_visible_records(books: Books, user_key: str) -> DataFrame:
    """Return the `record_kind`, `record_id` and `company_key` of every record visible to the user."""
    visible_by_kind = {
        "item": filter_by_unit(books.items, books.setup, user_key),
        "entry": filter_by_unit(books.entries, books.setup, user_key),
        "expense": filter_by_unit(books.expenses, books.setup, user_key),
        "order": filter_by_current_branch(books.orders, books.setup, user_key),
        "budget": filter_by_company(books.budgets, books.setup, user_key),
    }
    return union_all(
        *(
            records.select(
                lit(kind).alias("record_kind"),
                col(f"{kind}_id").alias("record_id"),
                "company_key",
            )
            for kind, records in visible_by_kind.items()
        )
    )


def count_records_by_visibility(books: Books) -> DataFrame:
    """Count the visible and hidden records per user and record kind.

    Records are pre-aggregated by visibility tag (unit, branch or company) to avoid joining users to individual records.
    """
    setup = books.setup
    tags_by_kind = {
        "item": books.items.select("unit_key"),
        "entry": books.entries.select("unit_key"),
        "expense": books.expenses.select("unit_key"),
        "order": books.orders.where(
            col("order_kind").isin(*BRANCH_RESTRICTED_ORDER_KINDS)
        ).select("branch_key"),
        "budget": books.budgets.select("company_key"),
    }
    records = union_all(
        *(
            df.toDF("tag").withColumn("record_kind", lit(kind))
            for kind, df in tags_by_kind.items()
        )
    )
    tag_counts = records.groupBy("record_kind", "tag").count()
    granted_counts = null_safe_join(
        _get_tag_grants(setup), setup.small(tag_counts), ["record_kind", "tag"], "inner"
    )
    granted_counts = granted_counts.groupBy("user_key", "record_kind").agg(
        F.sum("count").alias("granted")
    )
    total_counts = tag_counts.groupBy("record_kind").agg(
        F.sum("count").alias("overall")
    )

    summary = setup.staff.select(
        "user_key", "branch_role", explode(lit(list(RECORD_KINDS))).alias("record_kind")
    )
    summary = setup.join(
        setup.join(summary, total_counts, "record_kind"),
        granted_counts,
        ("user_key", "record_kind"),
    )
    is_unrestricted = (col("record_kind") == "order") & is_distinct_from(
        "branch_role", lit("member")
    )
    visible = zero_if_null(
        when(is_unrestricted, col("overall")).otherwise(col("granted"))
    )
    return summary.select(
        "user_key",
        "record_kind",
        visible.alias("visible_count"),
        (zero_if_null("overall") - visible).alias("hidden_count"),
    )


def _get_tag_grants(setup: Setup) -> DataFrame:
    """Return the tag values that make a record visible, per user and record kind."""

    def select_grants(users: DataFrame, kind: Column, tag_column: str) -> DataFrame:
        return users.select(
            "user_key", kind.alias("record_kind"), col(tag_column).alias("tag")
        )

    return union_all(
        select_grants(
            _get_unit_grants(setup),
            explode(lit(list(UNIT_RESTRICTED_KINDS))),
            "unit_key",
        ),
        select_grants(
            setup.staff.where(col("branch_key").isNotNull()), lit("order"), "branch_key"
        ),
        select_grants(companies(setup), lit("budget"), "company_key"),
    )


def get_eligible_analytic_accounts(documents: DataFrame, setup: Setup) -> DataFrame:
    """Join each document to every cost centre available to both its company and its unit.

    Cost centres are keyed by owning company and unit, with null as a wildcard. Each document is exploded over its
    company and null, and over its unit and null, which turns two OR conditions into an equi-join.
    """
    cost_centres = setup.analytic_accounts.select(
        "analytic_key",
        "analytic_name",
        when(~is_true("shared"), col("company_key")).alias("open_to_company"),
        explode_outer("unit_keys").alias("open_to_unit"),
    )
    for source_column, join_key in (
        ("company_key", "open_to_company"),
        ("unit_key", "open_to_unit"),
    ):
        documents = documents.withColumn(
            join_key, explode(array_distinct(array(source_column, lit(None))))
        )
    join_keys = ["open_to_company", "open_to_unit"]
    return null_safe_join(
        documents, setup.small(cost_centres), join_keys, "inner"
    ).drop(*join_keys)


def get_eligible_units(documents: DataFrame, setup: Setup) -> DataFrame:
    """Join each document to its company's active units granted to its user, flagging its own unit as `is_current`."""
    grants = setup.staff.select("user_key", explode("unit_keys").alias("unit_key"))
    active_grants = setup.join(
        grants,
        setup.units.where("active").select("unit_key", "company_key"),
        "unit_key",
        "inner",
    )
    documents = documents.withColumnRenamed("unit_key", "current_unit")
    eligible = setup.join(
        documents, active_grants, ("user_key", "company_key"), "inner"
    )
    return eligible.withColumn(
        "is_current", is_true(col("unit_key") == col("current_unit"))
    ).drop("current_unit")


def search_units(setup: Setup, query: str, limit: int = 100) -> DataFrame:
    """Return the first `limit` active units, by name, matching `query` as a name substring or code prefix (any case)."""
    search_term = lower(lit(query))
    is_match = lower("unit_name").contains(search_term) | lower("unit_code").startswith(
        search_term
    )
    matches = (
        setup.units.where(col("active") & is_match)
        .orderBy("unit_name", "unit_key")
        .limit(limit)
    )
    collected = matches.agg(
        sort_array(collect_list(struct("unit_name", "unit_key", "unit_code"))).alias(
            "units"
        )
    )
    numbered = collected.select(posexplode("units").alias("index", "unit"))
    return numbered.select(
        "unit.unit_key",
        (col("index") + 1).alias("list_position"),
        "unit.unit_code",
        "unit.unit_name",
    )
