"""Tax base and tax amount aggregations. Both follow the ledger's sign convention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat, explode, posexplode, when
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_true, size_of
from ledgerspark.functions.money import total
from ledgerspark.operators import selection
from ledgerspark.operators.currency import translated
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books


def explode_tax_keys(items: DataFrame) -> DataFrame:
    """Explode items into one row per `tax_key`. `is_tax` is true for a tax amount and false for a tax base."""
    taxed_items = items.where(
        col("tax_line_key").isNotNull() | (size_of("tax_keys") > 0)
    )
    tax_keys = concat(array("tax_line_key"), coalesce("tax_keys", array()))
    item_taxes = taxed_items.select(
        "*", posexplode(tax_keys).alias("index", "tax_key")
    ).where(col("tax_key").isNotNull())
    return item_taxes.withColumn("is_tax", col("index") == 0).drop("index")


def tax_report(
    books: Books, scope: Scope, periods: Sequence[Period], by_account: bool = True
) -> DataFrame:
    """Sum net and tax amounts per configured tax, account and `period_number`, without currency translation.

    Cash-basis taxes include only the items on which the tax has become due.
    """
    group_keys = ["tax_key", *(["account_key"] if by_account else []), "period_number"]
    period_numbers = array(
        *(when(period.contains(), number) for number, period in enumerate(periods))
    )
    item_taxes = explode_tax_keys(selection.journal_items(books, scope, *periods))
    return (
        books.setup.join(
            item_taxes, books.setup.taxes.drop("company_key"), "tax_key", "inner"
        )
        .where(~is_true("cash_basis") | col("tax_exigible"))
        .withColumn("period_number", explode(period_numbers))
        .where(col("period_number").isNotNull())
        .groupBy(*group_keys, "tax_name")
        .agg(
            total("balance", ~col("is_tax")).alias("net_amount"),
            total("balance", col("is_tax")).alias("tax_amount"),
        )
    )


def build_journal_tax_declaration(
    books: Books, scope: Scope, period: Period
) -> DataFrame:
    """Sum currency-translated base and tax amounts per journal and tax, including taxes missing from the setup."""
    item_taxes = explode_tax_keys(
        translated(selection.journal_items(books, scope, period), books.setup)
    )
    return item_taxes.groupBy("journal_key", "tax_key").agg(
        total("balance", ~col("is_tax")).alias("base_amount"),
        total("balance", col("is_tax")).alias("tax_amount"),
    )
