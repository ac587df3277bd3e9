"""The cash-flow statement and its components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.operators import cash_flow
from ledgerspark.plans.defaults import QUARTER, TAGGED_SCOPE
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store


def cash_flow_statement(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    language: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the cash-flow statement in the reporting currency, along with its per-account details.

    The lines are opening cash; operating, investing, financing and unclassified flows (inflows are
    positive); the unexplained difference; and closing cash, which is the sum of the other six.
    """
    store = Store(spark, output)
    details = cash_flow.build_statement_details(
        Books.open(spark, data_dir), scope, period, language
    )
    return store.publish(
        "cash_flow_statement",
        cash_flow.build_statement(store.publish("cash_flow_details", details)),
    )


def cash_balances(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    language: str = "fr",
) -> DataFrame:
    """Return each cash account's opening and closing balance, with its name localized to `language`."""
    books = Books.open(spark, data_dir)
    account_names = cash_flow.get_localized_accounts(books.setup, language)
    balances = books.setup.join(
        cash_flow.compute_cash_balances(books, scope, period),
        account_names,
        "account_key",
    )
    return balances.select(*account_names.columns, "opening", "closing")


def cash_flow_direct(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Sum the cash movements not linked to a settlement, per counterpart account. Inflows are negative."""
    books = Books.open(spark, data_dir)
    return cash_flow.compute_direct_flows(
        cash_flow.get_cash_entry_items(books, scope, period), books, period
    )


def cash_settled_shares(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Return the paid and total amounts of each entry settled in cash during a period."""
    books = Books.open(spark, data_dir)
    return cash_flow.compute_settled_shares(
        cash_flow.get_cash_entry_items(books, scope, period), books, scope, period
    )


def cash_flow_allocated(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
) -> DataFrame:
    """Allocate the cash paid on invoices pro rata to their income, cost and tax accounts."""
    books = Books.open(spark, data_dir)
    flows = cash_flow.compute_allocated_flows(
        cash_flow.get_cash_entry_items(books, scope, period), books, scope, period
    )
    return flows.withColumn("amount", col("amount").cast("double"))
