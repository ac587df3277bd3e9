"""The partner ledger, the partner hierarchy, and customer payment behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import ledger, partners, payment_habits, selection
from ledgerspark.plans.defaults import QUARTER, TAGGED_SCOPE, YEAR
from ledgerspark.plans.receivables.settlements import load_matching_numbers
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store


def partner_ledger(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write each partner's opening balance, movements and closing balance.

    Payments without a partner are attributed to the partner whose items they settled.
    """
    report = partners.partner_ledger(Books.open(spark, data_dir), scope, period)
    return Store(spark, output).publish("partner_ledger", report)


def partner_ledger_lines(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Build statements of account: each partner's items for a period, with a running balance."""
    return partners.build_partner_ledger_lines(
        Books.open(spark, data_dir), scope, period
    )


def partner_ledger_page(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = TAGGED_SCOPE,
    offset: int = 0,
    limit: int = 80,
) -> DataFrame:
    """Return one page of lines per partner, with the number of remaining lines."""
    items = selection.select_partner_items(Books.open(spark, data_dir), scope, period)
    return ledger.paginate_items(items, "partner_id", offset, limit)


def partner_matched_lines(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    matching_dir: str | None = None,
) -> DataFrame:
    """Return partner ledger detail lines with display names and reconciliation matching numbers."""
    books = Books.open(spark, data_dir)
    return partners.matched_lines(
        books, scope, period, load_matching_numbers(books, matching_dir)
    )


def partner_attributed_lines(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = YEAR,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Attribute items booked without a partner to the partner whose item they settled."""
    return partners.get_attributed_lines(
        Books.open(spark, data_dir), scope, period
    ).drop("max_date")


def partner_hierarchy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a closure table pairing each partner with itself and its descendants, for filtering by corporate group."""
    return partners.build_hierarchy(Books.open(spark, data_dir).partners)


def approx_payment_delays(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of customer payment delay in days, per branch."""
    return payment_habits.estimate_delay_quantiles(Books.open(spark, data_dir))


def predict_payment_days(
    spark: SparkSession, data_dir: DataDir, train_before: date = YEAR.start
) -> DataFrame:
    """Train on customer invoices before `train_before`, and predict days to payment for the newer ones."""
    receivables = payment_habits.get_invoice_receivables(Books.open(spark, data_dir))
    predictions = payment_habits.predict_days_to_payment(receivables, train_before)
    return predictions.select("item_id", "actual_days", "predicted_days")
