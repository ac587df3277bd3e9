"""Cash flow statement using the direct method.

A cash entry posts to a cash account in the period, and its non-cash items classify the flow. When such an
item settles an invoice, the cash is allocated to that invoice's income, cost and tax accounts.
Per-account flows use the ledger's sign convention, so inflows are negative until the statement negates them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_true, null_if_empty
from ledgerspark.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    total,
    translate,
)
from ledgerspark.joins import (
    filter_by_keys,
    bloom_filter_by_keys,
    rebalance_for_skew_join,
    union_all,
)
from ledgerspark.operators import selection, settlements
from ledgerspark.operators.currency import translated
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup
from ledgerspark.workspace import materialize

CASH_JOURNAL_TYPES = ("bank", "cash")
ACTIVITIES = ("operating", "investing", "financing")
MILLION = 1_000_000


def get_cash_accounts(setup: Setup, scope: Scope) -> DataFrame:
    """Return the accounts configured on the scope's journals, defaulting to all bank and cash journals."""
    is_cash = col("journal_type").isin(*CASH_JOURNAL_TYPES)
    journal_filter = (
        col("journal_key").isin(*scope.journals) if scope.journals else is_cash
    )
    account_key = explode(
        array("default_account", "receipts_account", "payments_account")
    ).alias("account_key")
    return (
        setup.journals.where(journal_filter)
        .select(account_key)
        .where(col("account_key").isNotNull())
    )


def get_localized_accounts(setup: Setup, language: str | None) -> DataFrame:
    """Return account codes and names in `language`, using the base name if the translation is missing or empty."""
    translation = get(
        F.filter("translations", lambda entry: entry["lang"] == language), 0
    )["account_name"]
    name = coalesce(null_if_empty(translation), "account_name")
    return setup.accounts.select(
        "account_key", "account_code", name.alias("account_name")
    )


def _get_cash_items(books: Books, scope: Scope, period: Period) -> DataFrame:
    cash_items = books.setup.on_accounts(
        books.items, get_cash_accounts(books.setup, scope)
    )
    return selection.journal_items(
        books.with_tables(journal_items=cash_items), scope, period
    )


def _get_scoped_items(books: Books, scope: Scope, *periods: Period) -> DataFrame:
    """Return items in the scope's companies, branches and units with `report_rate`, ignoring entry-level filters."""
    items = selection.journal_items(books, scope.tags_only, *periods)
    return books.setup.with_company(items, "report_rate")


def _compute_cash_movements(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Sum the translated `balance` by cash account and `entry_id`, grouping pre-period entries under a null ID."""
    items = translated(_get_cash_items(books, scope, period.with_history), books.setup)
    entry_id = when(period.contains(), col("entry_id")).alias("entry_id")
    return items.groupBy("account_key", entry_id).agg(total("balance").alias("balance"))


def _aggregate_balances(movements: DataFrame) -> DataFrame:
    return movements.groupBy("account_key").agg(
        total("balance", col("entry_id").isNull()).alias("opening"),
        total("balance").alias("closing"),
    )


def compute_cash_balances(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Compute the `opening` and `closing` balance of each cash account in the reporting currency."""
    return _aggregate_balances(_compute_cash_movements(books, scope, period))


def get_cash_entry_items(books: Books, scope: Scope, period: Period) -> DataFrame:
    """Return the items of entries with an in-scope cash item in the period, filtered by the scope's tags.

    `is_cash` flags items on cash accounts. The functions below take this result as `cash_entry_items`.
    """
    entry_ids = _get_cash_items(books, scope, period).select("entry_id").distinct()
    return _get_items_for_entries(
        rebalance_for_skew_join(entry_ids), books, scope, period
    )


def _get_items_for_entries(
    entries: DataFrame, books: Books, scope: Scope, period: Period
) -> DataFrame:
    items = _get_scoped_items(books, scope, period).join(
        entries, "entry_id", "left_semi"
    )
    cash_accounts = (
        get_cash_accounts(books.setup, scope)
        .distinct()
        .withColumn("is_cash", lit(True))
    )
    flagged_items = books.setup.join(items, cash_accounts, "account_key").withColumn(
        "is_cash", is_true("is_cash")
    )
    return materialize(
        flagged_items.select(
            "entry_id", "item_id", "account_key", "balance", "report_rate", "is_cash"
        )
    )


def _get_period_settlement_sides(books: Books, period: Period) -> DataFrame:
    return settlements.ends(books.settlements.where(period.contains("max_date")))


def _get_cash_settlements(
    cash_entry_items: DataFrame, books: Books, period: Period
) -> DataFrame:
    """Join the period's settlements to the non-cash items of the cash entries."""
    return _get_period_settlement_sides(books, period).join(
        cash_entry_items.where(~col("is_cash")), "item_id"
    )


def compute_direct_flows(
    cash_entry_items: DataFrame, books: Books, period: Period
) -> DataFrame:
    """Sum the translated non-cash items of cash entries by account, net of their settlements in the period."""
    amounts = union_all(
        cash_entry_items.where(~col("is_cash")).select(
            "account_key", translate("balance").alias("amount")
        ),
        _get_cash_settlements(cash_entry_items, books, period).select(
            "account_key", translate("effect").alias("amount")
        ),
    )
    return amounts.groupBy("account_key").agg(total("amount").alias("amount"))


def _get_settled_entries(
    cash_entry_items: DataFrame, books: Books, scope: Scope, period: Period
) -> DataFrame:
    """Return the amount `paid`, the `total` and the `translated` total per account of each cash-settled entry.

    `paid` is null for unsettled accounts. `total` and `translated` are null for accounts with no items in scope.
    """
    is_payment = when(col("side") == "credit", col("balance") < 0).otherwise(
        col("balance") > 0
    )
    payments = _get_cash_settlements(cash_entry_items, books, period).where(is_payment)
    settled_items = bloom_filter_by_keys(
        books.items, _get_period_settlement_sides(books, period), "item_id"
    )
    paid_amounts = materialize(
        payments.select(col("other_item_id").alias("item_id"), "effect")
        .join(settled_items.select("item_id", "entry_id", "account_key"), "item_id")
        .groupBy("entry_id", "account_key")
        .agg(F.sum("effect").alias("paid"))
        .join(cash_entry_items.select("entry_id").distinct(), "entry_id", "left_anti")
    )
    items = filter_by_keys(_get_scoped_items(books, scope), paid_amounts, "entry_id")
    item_amounts = items.select(
        "entry_id", "account_key", "balance", translate("balance").alias("translated")
    )
    return (
        union_all(paid_amounts, item_amounts)
        .groupBy("entry_id", "account_key")
        .agg(
            F.sum("paid").alias("paid"),
            F.sum("balance").alias("total"),
            F.sum("translated").alias("translated"),
        )
    )


def compute_settled_shares(
    cash_entry_items: DataFrame, books: Books, scope: Scope, period: Period
) -> DataFrame:
    """Compute the untranslated `paid` and `total` amounts for each settled account of each non-cash entry."""
    settled = _get_settled_entries(cash_entry_items, books, scope, period).where(
        col("paid").isNotNull()
    )
    return settled.select(
        "entry_id",
        "account_key",
        col("paid").cast(TOTAL_TYPE),
        zero_if_null("total").cast(TOTAL_TYPE).alias("total"),
    )


def compute_allocated_flows(
    cash_entry_items: DataFrame, books: Books, scope: Scope, period: Period
) -> DataFrame:
    """Allocate cash to the accounts of settled entries and sum it by account, to six decimal places.

    Each unsettled account's balance is prorated by the paid fraction of the entry's settled accounts.
    If the settled accounts total zero, that fraction is undefined and the cash is allocated to them instead.
    """
    entry_window = Window.partitionBy("entry_id")
    is_settled = col("paid").isNotNull()
    accounts = _get_settled_entries(cash_entry_items, books, scope, period).withColumns(
        {
            "entry_paid": F.sum("paid").over(entry_window).cast(MONEY_TYPE),
            "entry_due": zero_if_null(
                F.sum(when(is_settled, col("total"))).over(entry_window)
            ).cast(MONEY_TYPE),
        }
    )
    # Division at this precision keeps six decimal places. Scaling by a million keeps twelve, and the sum is exact.
    prorated = try_divide(
        col("translated").cast(MONEY_TYPE) * col("entry_paid") * MILLION,
        col("entry_due"),
    )
    can_prorate = col("entry_due") != 0
    scaled_amount = when(can_prorate, prorated).otherwise(
        -col("paid").cast(MONEY_TYPE) * MILLION
    )
    target_accounts = accounts.where(
        col("total").isNotNull() & (can_prorate != is_settled)
    )
    return target_accounts.groupBy("account_key").agg(
        (F.round(F.sum(scaled_amount)) / MILLION).alias("amount")
    )


def build_statement_details(
    books: Books, scope: Scope, period: Period, language: str | None
) -> DataFrame:
    """Return opening cash, closing cash and flows by `section` and account. Inflows are positive."""
    movements = materialize(_compute_cash_movements(books, scope, period))
    cash_entry_items = _get_items_for_entries(movements, books, scope, period)
    flows = union_all(
        compute_direct_flows(cash_entry_items, books, period).withColumn(
            "amount", col("amount").cast("decimal(38,6)")
        ),
        compute_allocated_flows(cash_entry_items, books, scope, period),
    )
    activity = when(
        col("cash_flow_section").isin(*ACTIVITIES), col("cash_flow_section")
    ).otherwise("unclassified")
    net_inflows = (
        books.setup.with_account(flows, "cash_flow_section")
        .groupBy("account_key", activity.alias("section"))
        .agg(F.round(-F.sum("amount"), 2).cast(TOTAL_TYPE).alias("amount"))
    )
    balance_columns = [
        col("opening").alias("opening_cash"),
        col("closing").alias("closing_cash"),
    ]
    balances = _aggregate_balances(movements).unpivot(
        "account_key", balance_columns, "section", "amount"
    )
    details = books.setup.join(
        union_all(net_inflows, balances),
        get_localized_accounts(books.setup, language),
        "account_key",
    )
    return details.select(
        "section", "account_key", "account_code", "account_name", "amount"
    )


def build_statement(details: DataFrame) -> DataFrame:
    """Build the seven statement lines that reconcile opening cash to closing cash.

    An unexplained difference arises from rounding, from unbalanced entries, or when the scope excludes
    one side of a cash entry or settled invoice.
    """
    flow_sections = (*ACTIVITIES, "unclassified")
    amounts = {
        section: total("amount", col("section") == section)
        for section in ("opening_cash", *flow_sections)
    }
    closing = total("amount", col("section") == "closing_cash")
    amounts |= {
        "unexplained_difference": closing - sum(amounts.values()),
        "closing_cash": closing,
    }
    lines = [
        struct(
            lit(line_no).alias("line_no"),
            lit(section).alias("section"),
            amount.alias("amount"),
        )
        for line_no, (section, amount) in enumerate(amounts.items(), start=1)
    ]
    return details.agg(array(*lines).alias("lines")).select(inline("lines"))
