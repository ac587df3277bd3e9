"""Ageing of open receivables and payables as of a given date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, get, posexplode, when
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_true
from ledgerspark.functions.dates import AGE_BUCKET_LIMITS, age_bucket, day, due_date
from ledgerspark.functions.money import (
    MONEY_TYPE,
    zero_if_null,
    prorate,
    total,
    sum_columns,
    translate,
)
from ledgerspark.operators import currency, selection, settlements
from ledgerspark.operators.partners import with_trust
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books


def age_bucket_columns(limits: Sequence[int] = AGE_BUCKET_LIMITS) -> list[str]:
    """Return the names of the age bucket columns."""
    return [f"period{bucket}" for bucket in range(len(limits) + 1)]


def _with_residuals_as_of(items: DataFrame, books: Books, as_of: date) -> DataFrame:
    """Add each item's `residual`, `foreign_residual` and exchange rates as of the given date.

    `kept_foreign` is true if the item is in a foreign currency and has no settlements in any other currency.
    `foreign_residual` is only meaningful for those items.
    """
    items = settlements.with_residuals(
        items, settlements.filter_effective(books.settlements, as_of)
    )
    items = books.setup.with_company(items, "company_currency", "report_rate")
    is_single_currency = col("settlement_count").isNull() | (
        col("settled_currency") == col("currency")
    )
    return currency.with_rates_as_of(items, books.setup, as_of).withColumns(
        {
            "kept_foreign": is_true(
                (col("currency") != col("company_currency")) & is_single_currency
            ),
            "foreign_residual": (
                zero_if_null("amount_currency") + zero_if_null("foreign_effect")
            ).cast(MONEY_TYPE),
        }
    )


def _revalued_residual() -> Column:
    return prorate("foreign_residual", "company_rate", "rate").cast(MONEY_TYPE)


def _get_open_partner_items(
    books: Books,
    scope: Scope,
    as_of: date,
    account_type: str,
    header: Sequence[str] = (),
) -> DataFrame:
    if account_type not in selection.PARTNER_ACCOUNT_TYPES:
        raise ValueError(f"Unknown kind {account_type!r}; use receivable or payable.")
    account_filter = col("internal_type") == account_type
    items = selection.journal_items(
        books, scope, Period(end=as_of), accounts=account_filter, header=header
    )
    return items.where(col("partner_id").isNotNull())


def aged_items(
    books: Books,
    scope: Scope,
    as_of: date,
    account_type: str,
    limits: Sequence[int] = AGE_BUCKET_LIMITS,
    header: Sequence[str] = (),
) -> DataFrame:
    """Return the open receivable or payable items that have a partner, with `due_date` and the age bucket columns.

    `kept_foreign` items are revalued into the company currency at the `as_of` rates. All other items are
    translated into the reporting currency. Payables are negated so that amounts owed are positive.
    """
    items = _with_residuals_as_of(
        _get_open_partner_items(books, scope, as_of, account_type, header), books, as_of
    )
    is_open = when(col("kept_foreign"), col("foreign_residual") != 0).otherwise(
        col("residual") != 0
    )
    amount = when(col("kept_foreign"), _revalued_residual()).otherwise(
        translate(col("residual").cast(MONEY_TYPE)).cast(MONEY_TYPE)
    )
    open_items = items.where(is_open).withColumns(
        {
            "due_date": due_date(),
            "age_bucket": age_bucket(due_date(), day(as_of), limits),
            "open_amount": amount if account_type == "receivable" else -amount,
        }
    )
    return open_items.withColumns(
        {
            name: when(col("age_bucket") == bucket, col("open_amount")).otherwise(0)
            for bucket, name in enumerate(age_bucket_columns(limits))
        }
    )


def aged_item_details(
    books: Books,
    scope: Scope,
    as_of: date,
    account_type: str,
    limits: Sequence[int] = AGE_BUCKET_LIMITS,
) -> DataFrame:
    """Return `aged_items` with entry, journal and account details. `currency` falls back to the journal's."""
    items = with_trust(
        aged_items(books, scope, as_of, account_type, limits, header=["entry_name"]),
        books.partners,
    )
    items = books.setup.with_account(items, "account_code")
    return books.setup.with_journal(items, "journal_code", "journal_currency").select(
        "item_id",
        "partner_id",
        "trust",
        "entry_name",
        "journal_code",
        "account_code",
        coalesce("currency", "journal_currency").alias("currency"),
        "due_date",
        "expected_pay_date",
        *age_bucket_columns(limits),
    )


def aged_by_partner(
    books: Books,
    scope: Scope,
    as_of: date,
    account_type: str,
    limits: Sequence[int] = AGE_BUCKET_LIMITS,
) -> DataFrame:
    """Aggregate `aged_items` by partner."""
    bucket_columns = age_bucket_columns(limits)
    return (
        aged_items(books, scope, as_of, account_type, limits)
        .groupBy("partner_id")
        .agg(count("*").alias("item_count"), *sum_columns(*bucket_columns))
        .withColumn("total", sum(col(name) for name in bucket_columns))
    )


def ageing_trend(
    books: Books,
    scope: Scope,
    as_of_dates: Sequence[date],
    account_type: str,
    limits: Sequence[int] = AGE_BUCKET_LIMITS,
) -> DataFrame:
    """Count open items and sum their untranslated residuals by branch and age bucket for each of `as_of_dates`.

    Items and settlements are joined once. Items are exploded to one row per date only after that join, within
    the task that aggregates them.
    """
    if not as_of_dates:
        raise ValueError("An ageing trend needs at least one day.")
    effects_by_date = [
        F.sum(when(col("max_date") <= day(as_of), col("effect")))
        for as_of in as_of_dates
    ]
    item_effects = settlements.ends(
        settlements.filter_effective(books.settlements, max(as_of_dates))
    )
    item_effects = item_effects.groupBy("item_id").agg(
        array(*effects_by_date).alias("effects")
    )
    items = _get_open_partner_items(books, scope, max(as_of_dates), account_type).join(
        item_effects, "item_id", "left"
    )
    return (
        items.select(
            "*", posexplode(array(*map(day, as_of_dates))).alias("index", "as_of_date")
        )
        .withColumn("residual", col("balance") + zero_if_null(get("effects", "index")))
        .where((col("posting_date") <= col("as_of_date")) & (col("residual") != 0))
        .groupBy(
            "as_of_date",
            "company_key",
            "branch_key",
            age_bucket(due_date(), "as_of_date", limits).alias("age_bucket"),
        )
        .agg(count("*").alias("item_count"), total("residual").alias("open_amount"))
    )


def foreign_currency_exposure(books: Books, scope: Scope, as_of: date) -> DataFrame:
    """Sum open foreign amounts by branch and currency, with booked value, `as_of` value and unrealised gain."""
    items = selection.select_partner_items(books, scope, Period(end=as_of)).where(
        col("currency").isNotNull()
    )
    return (
        _with_residuals_as_of(items, books, as_of)
        .where(col("kept_foreign") & (col("foreign_residual") != 0))
        .groupBy("company_key", "branch_key", "currency")
        .agg(
            count("*").alias("item_count"),
            total("foreign_residual").alias("foreign_amount"),
            total("residual").alias("booked_amount"),
            total(_revalued_residual()).alias("revalued_amount"),
        )
        .withColumn("unrealized_gain", col("revalued_amount") - col("booked_amount"))
    )


def subledger_tie_out(books: Books, scope: Scope, as_of: date) -> DataFrame:
    """Reconcile the ledger balance by account and unit to the residuals included in and excluded from ageing."""
    items = selection.select_partner_items(books, scope, Period(end=as_of))
    is_aged = (
        col("partner_id").isNotNull()
        & col("branch_key").isNotNull()
        & col("unit_key").isNotNull()
    )
    return (
        settlements.with_residuals(
            items, settlements.filter_effective(books.settlements, as_of)
        )
        .groupBy("account_key", "unit_key")
        .agg(
            total("balance").alias("ledger_balance"),
            total("residual", is_aged).alias("aged_amount"),
            total("residual", ~is_aged).alias("unreported_amount"),
        )
        .withColumn(
            "difference",
            col("ledger_balance") - col("aged_amount") - col("unreported_amount"),
        )
    )
