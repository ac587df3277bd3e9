"""Filter journal items and entries by report scope and period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import any_of, contains_any, is_true
from ledgerspark.functions.dates import day
from ledgerspark.joins import bloom_filter_by_keys
from ledgerspark.operators import visibility
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup

PARTNER_ACCOUNT_TYPES = ("receivable", "payable")
# Item columns that `journal_items` may filter or join on.
FILTER_COLUMNS = (
    "entry_id",
    "posting_date",
    "company_key",
    "journal_key",
    "account_key",
    "branch_key",
    "unit_key",
    "partner_id",
    "analytic_key",
    "tag_keys",
)
DATE_MODES = ("strict", "opening", "carry", "maturity")


def journal_entries(books: Books, scope: Scope, *periods: Period) -> DataFrame:
    """Return the entry headers that match the scope's state, companies and journals and fall in any of the periods."""
    return _filter_by_state(
        _filter_by_header_columns(books.entries, scope, periods), scope
    )


def journal_items(
    books: Books,
    scope: Scope,
    *periods: Period,
    accounts: Column | None = None,
    header: Sequence[str] = (),
) -> DataFrame:
    """Return the in-scope items dated in any of the periods, or on any date if no period is given.

    All other filters are applied before the header join, which is the only step that shuffles. The join is
    skipped if the items already have `entry_state`, as in a loaded ledger, and all requested header columns.

    Args:
        accounts: Additional filter condition on the chart of accounts.
        header: Entry columns to add to each item.
    """
    items = _filter_by_header_columns(books.items, scope, periods)
    items = _filter_by_tags(items, books, scope)
    items = _filter_by_keys(
        items, {"partner_id": scope.partners, "analytic_key": scope.analytic_accounts}
    )
    items = _filter_by_accounts(items, books, scope, accounts)
    if scope.journal_types:
        journals = _filter_by_keys(
            books.setup.journals, {"journal_type": scope.journal_types}
        )
        items = books.setup.join(items, journals, "journal_key", "left_semi")
    if scope.analytic_tags:
        items = filter_by_analytic_tags(items, books.setup, scope.analytic_tags).drop(
            "matched_on"
        )

    has_state = "entry_state" in items.columns
    if has_state:
        items = _filter_by_state(items, scope)
    if missing_columns := [name for name in header if name not in items.columns]:
        entries = journal_entries(books, scope, *periods).select(
            "entry_id", *missing_columns
        )
        return items.join(entries, "entry_id", "left" if scope.any_state else "inner")
    if has_state or scope.any_state:
        return items
    return items.join(journal_entries(books, scope, *periods), "entry_id", "left_semi")


def select_partner_items(
    books: Books, scope: Scope, *periods: Period, header: Sequence[str] = ()
) -> DataFrame:
    """Return the `journal_items` on receivable and payable accounts."""
    is_partner_account = col("internal_type").isin(*PARTNER_ACCOUNT_TYPES)
    return journal_items(
        books, scope, *periods, accounts=is_partner_account, header=header
    )


def prefilter_by_entries(items: DataFrame, entries: DataFrame) -> DataFrame:
    """Prefilter items to the given entries without shuffling the items. May include false positives.

    Files outside the entries' date range are skipped. Use this before a join on `entry_id` that would
    otherwise shuffle years of history to find a few recent entries.
    """
    min_date, max_date = entries.agg(
        F.min("posting_date"), F.max("posting_date")
    ).first()
    if min_date is None:
        return items.limit(0)
    return bloom_filter_by_keys(
        _filter_by_header_columns(items, Scope(), [Period(min_date, max_date)]),
        entries,
        "entry_id",
    )


def chart_of_accounts(setup: Setup, scope: Scope) -> DataFrame:
    """Return the accounts in scope, including those without items."""
    filters = {
        "account_key": scope.accounts,
        "internal_type": scope.account_types,
        "account_class": scope.account_classes,
    }
    accounts = _filter_by_keys(filter_by_companies(setup.accounts, scope), filters)
    return (
        accounts.where(contains_any("tag_keys", scope.account_tags))
        if scope.account_tags
        else accounts
    )


def filter_by_companies(df: DataFrame, scope: Scope) -> DataFrame:
    """Filter rows to the companies in scope."""
    return (
        df
        if scope.companies is None
        else df.where(col("company_key").isin(list(scope.companies)))
    )


def select_by_date_modes(
    books: Books, scope: Scope, period: Period, modes: Sequence[str] = DATE_MODES
) -> DataFrame:
    """Return one row per in-scope item and matching `date_mode`.

    `strict` matches items posted in the period, and `opening` those posted before it. `carry` matches items
    posted in the period, or earlier on an account that carries forward. `maturity` matches items due in the period.
    """
    conditions = {
        "strict": period.contains(),
        "opening": period.starts_after(),
        "carry": period.contains()
        | (period.starts_after() & is_true("carries_forward")),
        "maturity": period.contains("maturity_date"),
    }
    if unknown := set(modes) - set(conditions):
        raise ValueError(
            f"Unknown date modes {sorted(unknown)}; use {', '.join(DATE_MODES)}."
        )
    posting_periods = [] if "maturity" in modes else [period.with_history]
    items = books.setup.with_account(
        journal_items(books, scope, *posting_periods),
        "account_class",
        "carries_forward",
    )
    items = items.where(
        (col("posting_date") <= day(period.end)) | conditions["maturity"]
    )
    matching_modes = array(
        *(when(conditions[mode], mode) for mode in dict.fromkeys(modes))
    )
    return items.withColumn("date_mode", explode(matching_modes)).where(
        col("date_mode").isNotNull()
    )


def filter_by_analytic_tags(
    items: DataFrame, setup: Setup, tags: Sequence[str]
) -> DataFrame:
    """Keep items that have any of the tags, directly or through their analytic account (cost centre).

    `matched_on` records whether the item, its analytic account or both matched.
    """
    analytic_accounts = setup.analytic_accounts.select(
        "analytic_key", contains_any("tag_keys", tags).alias("centre_tagged")
    )
    item_has_tag = contains_any("tag_keys", tags)
    account_has_tag = is_true("centre_tagged")
    matched_on = (
        when(item_has_tag & account_has_tag, "both")
        .when(item_has_tag, "item")
        .otherwise("analytic_account")
    )
    tagged_items = setup.join(items, analytic_accounts, "analytic_key").where(
        item_has_tag | account_has_tag
    )
    return tagged_items.withColumn("matched_on", matched_on).drop("centre_tagged")


def filter_by_dimension_names(
    df: DataFrame, setup: Setup, branch_name: str | None, unit_name: str | None
) -> DataFrame:
    """Filter rows by exact branch and unit name. Names that are blank or None are ignored."""
    for dimension, dimension_df, name in (
        ("branch", setup.branches, branch_name),
        ("unit", setup.units, unit_name),
    ):
        if name and name.strip():
            df = setup.join(
                df,
                dimension_df.where(col(f"{dimension}_name") == name),
                f"{dimension}_key",
                "left_semi",
            )
    return df


def _filter_by_state(df: DataFrame, scope: Scope) -> DataFrame:
    return df if scope.any_state else df.where(col("entry_state") == scope.state)


def _filter_by_keys(df: DataFrame, filters: Mapping[str, Sequence]) -> DataFrame:
    for column_name, values in filters.items():
        if values:
            df = df.where(col(column_name).isin(list(values)))
    return df


def _filter_by_header_columns(
    df: DataFrame, scope: Scope, periods: Sequence[Period]
) -> DataFrame:
    """Filter by date, company and journal.

    These entry columns are denormalised onto items, so scans of both tables benefit from data skipping.
    """
    if periods:
        df = df.where(any_of(period.contains() for period in periods))
        if "posting_year" in df.columns:
            df = df.where(
                any_of(
                    col("posting_year").between(p.start.year, p.end.year)
                    for p in periods
                )
            )
    return _filter_by_keys(
        filter_by_companies(df, scope), {"journal_key": scope.journals}
    )


def _filter_by_tags(items: DataFrame, books: Books, scope: Scope) -> DataFrame:
    items = _filter_by_keys(
        items, {"branch_key": scope.branches, "unit_key": scope.units}
    )
    if not scope.include_untagged:
        items = items.where(col("branch_key").isNotNull() & col("unit_key").isNotNull())
    if scope.active_units_only:
        items = _filter_by_allowed_tag(
            items, books.setup, books.setup.units.where("active"), "unit_key", scope
        )
    if scope.user is not None:
        for join_key, get_visible_tags in (
            ("branch_key", visibility.branches),
            ("unit_key", visibility.units),
        ):
            allowed_tags = get_visible_tags(books.setup).where(
                col("user_key") == scope.user
            )
            items = _filter_by_allowed_tag(
                items, books.setup, allowed_tags, join_key, scope
            )
    return items


def _filter_by_allowed_tag(
    items: DataFrame, setup: Setup, allowed_tags: DataFrame, join_key: str, scope: Scope
) -> DataFrame:
    if not scope.include_untagged:
        return setup.join(items, allowed_tags.select(join_key), join_key, "left_semi")
    flagged_items = setup.join(
        items, allowed_tags.select(join_key, lit(True).alias("allowed")), join_key
    )
    return flagged_items.where(col("allowed") | col(join_key).isNull()).drop("allowed")


def _filter_by_accounts(
    items: DataFrame, books: Books, scope: Scope, condition: Column | None
) -> DataFrame:
    items = _filter_by_keys(items, {"account_key": scope.accounts})
    if condition is None and not (
        scope.account_types or scope.account_classes or scope.account_tags
    ):
        return items
    accounts = chart_of_accounts(books.setup, scope)
    if condition is not None:
        accounts = accounts.where(condition)
    return books.setup.on_accounts(items, accounts)
