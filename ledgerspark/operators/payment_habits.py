"""Customer payment delay statistics and days-to-payment predictions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    datediff,
    greatest,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.dates import day, due_date
from ledgerspark.functions.money import zero_if_null
from ledgerspark.joins import left_join_salting_nulls, rebalance_for_skew_join
from ledgerspark.operators import settlements
from ledgerspark.operators.partners import with_trust
from ledgerspark.sources.books import Books
from ledgerspark.workspace import materialize

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

TRUST_CLASSES = ("good", "normal", "bad")
# Weight of the trust class prior, expressed as a number of invoices. Each customer's payment behaviour is
# consistent, so even a single invoice is more informative than the prior.
TRUST_CLASS_WEIGHT = 0.3


def _get_posted_entry_ids(books: Books, condition: Column) -> DataFrame:
    return books.entries.where((col("entry_state") == "posted") & condition).select(
        "entry_id"
    )


def estimate_delay_quantiles(books: Books) -> DataFrame:
    """Estimate the `QUANTILES` of payment delay per branch, in days past the invoice due date."""
    invoices = _get_posted_entry_ids(books, col("entry_type") == "out_invoice")
    payments = _get_posted_entry_ids(books, col("payment_type").isNotNull())
    items = books.items.withColumn("due_date", due_date())
    delay = datediff("max_date", "debit_item.due_date")
    estimates = percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        settlements.with_items(
            books.settlements,
            items,
            "entry_id",
            "company_key",
            "branch_key",
            "due_date",
        )
        .join(invoices, col("debit_item.entry_id") == col("entry_id"), "left_semi")
        .join(payments, col("credit_item.entry_id") == col("entry_id"), "left_semi")
        .groupBy("debit_item.company_key", "debit_item.branch_key")
        .agg(
            count("*").alias("settlement_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def get_invoice_receivables(books: Books) -> DataFrame:
    """Return the receivable items of posted customer invoices with `term_days` and, if fully paid, `actual_days`."""
    receivable_accounts = books.setup.accounts.where(
        col("internal_type") == "receivable"
    )
    debit_items = books.setup.on_accounts(
        books.items.where(col("balance") > 0), receivable_accounts
    )
    items = debit_items.join(
        _get_posted_entry_ids(books, col("entry_type") == "out_invoice"),
        "entry_id",
        "left_semi",
    )
    payments = books.settlements.withColumnRenamed("debit_item_id", "item_id")
    last_payment_dates = payments.groupBy("item_id").agg(
        F.max("max_date").alias("paid_date")
    )
    return with_trust(
        items.join(last_payment_dates, "item_id", "left"), books.partners
    ).select(
        "item_id",
        "partner_id",
        "trust",
        "posting_date",
        datediff(due_date(), "posting_date").alias("term_days"),
        when(col("reconciled"), datediff("paid_date", "posting_date")).alias(
            "actual_days"
        ),
    )


def predict_days_to_payment(receivables: DataFrame, train_before: date) -> DataFrame:
    """Return the receivables posted on or after `train_before`, with `predicted_days`.

    Takes the output of `get_invoice_receivables` and trains on paid receivables posted before that date.

    The prediction is the payment term plus an expected delay. The delay is a weighted average of the trust
    class median and the partner's median, which gains weight as the partner's history grows. Medians
    minimise absolute error and are robust to outliers such as disputed invoices.
    """
    receivables = materialize(receivables)
    is_before_cutoff = col("posting_date") < day(train_before)
    training_data = receivables.where(is_before_cutoff & col("actual_days").isNotNull())
    # Average two quantiles around 0.5 to interpolate between the two middle values of a small sample.
    median_bounds = percentile_approx(
        col("actual_days") - col("term_days"), [0.49, 0.51], QUANTILE_ACCURACY
    )
    median = (median_bounds[0] + median_bounds[1]) / 2
    class_stats = (
        training_data.where(col("trust").isin(*TRUST_CLASSES))
        .groupBy("trust")
        .agg(median.alias("class_lateness"))
    )
    partner_stats = training_data.groupBy("partner_id").agg(
        median.alias("own_lateness"), count("*").alias("paid_count")
    )

    weight = zero_if_null("paid_count")
    delay = (
        weight * zero_if_null("own_lateness")
        + TRUST_CLASS_WEIGHT * zero_if_null("class_lateness")
    ) / (weight + TRUST_CLASS_WEIGHT)
    scoring_data = left_join_salting_nulls(
        receivables.where(~is_before_cutoff),
        rebalance_for_skew_join(partner_stats),
        "partner_id",
        "item_id",
    )
    return scoring_data.join(broadcast(class_stats), "trust", "left").select(
        *receivables.columns,
        greatest(col("term_days") + delay, lit(0.0)).alias("predicted_days")
    )
