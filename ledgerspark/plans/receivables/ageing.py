"""Aged receivables and payables reports, and related checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import AGE_BUCKET_LIMITS
from ledgerspark.operators import ageing
from ledgerspark.operators.partners import with_trust
from ledgerspark.plans.defaults import AS_OF, POSTED_SCOPE, TAGGED_SCOPE, YEAR
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store


def aged_receivables(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = TAGGED_SCOPE,
    age_limits: Sequence[int] = AGE_BUCKET_LIMITS,
    output: str | None = None,
) -> DataFrame:
    """Write the receivables open as of a date, revalued and bucketed by age, with the partner's trust rating."""
    books = Books.open(spark, data_dir)
    items = with_trust(
        ageing.aged_items(books, scope, as_of, "receivable", age_limits), books.partners
    )
    report = items.select(
        "item_id",
        "partner_id",
        "trust",
        "due_date",
        *ageing.age_bucket_columns(age_limits)
    )
    return Store(spark, output).publish("aged_receivables", report)


def aged_receivable_totals(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = TAGGED_SCOPE,
    age_limits: Sequence[int] = AGE_BUCKET_LIMITS,
) -> DataFrame:
    """Sum each customer's outstanding receivables as of a date, by age bucket."""
    return ageing.aged_by_partner(
        Books.open(spark, data_dir), scope, as_of, "receivable", age_limits
    )


def aged_payables(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = TAGGED_SCOPE,
    age_limits: Sequence[int] = AGE_BUCKET_LIMITS,
    output: str | None = None,
) -> DataFrame:
    """Write the outstanding payables per vendor as of a date, by age bucket."""
    report = ageing.aged_by_partner(
        Books.open(spark, data_dir), scope, as_of, "payable", age_limits
    )
    return Store(spark, output).publish("aged_payables", report)


def aged_payable_items(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = TAGGED_SCOPE,
    age_limits: Sequence[int] = AGE_BUCKET_LIMITS,
) -> DataFrame:
    """List the bills in the aged payables, with entry, journal, account, currency and promised payment date."""
    return ageing.aged_item_details(
        Books.open(spark, data_dir), scope, as_of, "payable", age_limits
    )


def ageing_trend(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = TAGGED_SCOPE,
    kind: str = "receivable",
    age_limits: Sequence[int] = AGE_BUCKET_LIMITS,
) -> DataFrame:
    """Return month-end snapshots of each branch's aged receivables or payables over a period."""
    return ageing.ageing_trend(
        Books.open(spark, data_dir), scope, period.month_ends, kind, age_limits
    )


def foreign_currency_exposure(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = POSTED_SCOPE,
) -> DataFrame:
    """Value each branch's open foreign-currency receivables and payables at booked and latest exchange rates."""
    return ageing.foreign_currency_exposure(Books.open(spark, data_dir), scope, as_of)


def subledger_tie_out(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = AS_OF,
    scope: Scope = POSTED_SCOPE,
) -> DataFrame:
    """Reconcile open items to the ledger balance of each receivable and payable account, per unit."""
    return ageing.subledger_tie_out(Books.open(spark, data_dir), scope, as_of)
