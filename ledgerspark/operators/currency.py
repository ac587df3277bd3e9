"""Translation into the reporting currency and conversion at historical exchange rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    coalesce,
    explode,
    expr,
    lead,
    least,
    lit,
    max_by,
    sequence,
    trunc,
)
from pyspark.sql.functions import col

from ledgerspark.functions.dates import day
from ledgerspark.functions.money import (
    MONEY_TYPE,
    credit_amount,
    debit_of,
    prorate,
    translate,
)
from ledgerspark.sources.setup import Setup


def translated(items: DataFrame, setup: Setup) -> DataFrame:
    """Translate debit, credit and balance into the reporting currency, rounding each item before aggregation.

    An item is either a debit or a credit, so both columns are derived from the balance and need not be read.
    """
    items = setup.with_company(items, "report_rate").withColumn(
        "balance", translate("balance")
    )
    return items.withColumns(
        {"debit": debit_of("balance"), "credit": credit_amount("balance")}
    ).drop("report_rate")


def rates_as_of(setup: Setup, as_of: date) -> DataFrame:
    """Return the latest `rate` on or before `as_of` for each company and currency."""
    rates_to_date = setup.rates.where(col("rate_date") <= day(as_of))
    return rates_to_date.groupBy("company_key", "currency").agg(
        max_by("rate", "rate_date").alias("rate")
    )


def with_rates_as_of(df: DataFrame, setup: Setup, as_of: date) -> DataFrame:
    """Add `rate` for each row's `currency` and `company_rate` for its `company_currency` as of the given date.

    Missing rates default to 1.
    """
    latest_rates = rates_as_of(setup, as_of)
    for currency_key, rate_column in (
        ("currency", "rate"),
        ("company_currency", "company_rate"),
    ):
        df = setup.join(
            df,
            latest_rates.toDF("company_key", currency_key, rate_column),
            ("company_key", currency_key),
        )
        df = df.withColumn(
            rate_column, coalesce(rate_column, lit(1).cast("decimal(1,0)"))
        )
    return df


def with_rates_on(
    df: DataFrame, setup: Setup, date_column: str, currency_column: str = "currency"
) -> DataFrame:
    """Add rates like `with_rates_as_of`, but as of each row's date, along with `rate_date` and `company_rate_date`.

    This as-of join requires no shuffle or sort. Each rate is exploded into one row per month of validity, so an
    input row has at most 31 join candidates. Dates after a company's last rate use that rate's month as the join key.
    """
    last_months = setup.nested.select(
        "company_key", trunc(array_max("rates.rate_date"), "month").alias("last_month")
    )
    rate_intervals = setup.small(
        _monthly_rate_intervals(setup.join(setup.rates, last_months, "company_key"))
    )
    df = setup.join(df, last_months, "company_key")
    row_date = col(date_column)
    for currency_key, rate_column in (
        (currency_column, "rate"),
        ("company_currency", "company_rate"),
    ):
        join_conditions = [
            col("company_key") == col("span_company"),
            col(currency_key) == col("span_currency"),
            least(trunc(row_date, "month"), "last_month") == col("span_month"),
            row_date >= col("span_from"),
            col("span_until").isNull() | (row_date < col("span_until")),
        ]
        new_columns = {
            rate_column: coalesce("span_rate", lit(1).cast("decimal(1,0)")),
            f"{rate_column}_date": col("span_from"),
        }
        df = (
            df.join(rate_intervals, join_conditions, "left")
            .withColumns(new_columns)
            .drop(*rate_intervals.columns)
        )
    return df.drop("last_month")


def _monthly_rate_intervals(rates: DataFrame) -> DataFrame:
    rate_window = Window.partitionBy("company_key", "currency").orderBy("rate_date")
    months = sequence(
        trunc("rate_date", "month"),
        coalesce(trunc("span_until", "month"), "last_month"),
        expr("INTERVAL 1 MONTH"),
    )
    return rates.withColumn("span_until", lead("rate_date").over(rate_window)).select(
        col("company_key").alias("span_company"),
        col("currency").alias("span_currency"),
        col("rate_date").alias("span_from"),
        "span_until",
        col("rate").alias("span_rate"),
        explode(months).alias("span_month"),
    )


def converted_at_entry_date(items: DataFrame, setup: Setup) -> DataFrame:
    """Convert foreign-currency amounts at posting-date rates and add the `difference` from the booked balance."""
    items = setup.with_company(items, "company_currency")
    foreign_items = items.where(
        (col("currency") != col("company_currency"))
        & col("amount_currency").isNotNull()
    )
    with_rates = with_rates_on(foreign_items, setup, "posting_date")
    return with_rates.withColumn(
        "converted", prorate("amount_currency", "company_rate", "rate").cast(MONEY_TYPE)
    ).select(
        "item_id",
        "currency",
        "rate_date",
        debit_of("converted").alias("debit"),
        credit_amount("converted").alias("credit"),
        (col("converted") - col("balance")).cast(MONEY_TYPE).alias("difference"),
    )
