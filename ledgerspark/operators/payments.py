"""Book requested payments, settle their invoices, and retag cross-unit payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import (
    is_distinct_from,
    first_failed_rule,
    is_true,
    single_distinct_value,
)
from ledgerspark.functions.dates import due_date
from ledgerspark.functions.money import negate_unless, zero_if_null, total
from ledgerspark.joins import (
    left_join_salting_nulls,
    bloom_filter_by_keys,
    rebalance_for_skew_join,
    union_all,
)
from ledgerspark.operators import (
    allocation,
    booking,
    ledger_lines,
    posting,
    selection,
    settlements,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup
from ledgerspark.workspace import materialize


def _needs_clearing() -> Column:
    return (
        col("self_balanced")
        & (col("journal_unit") != col("destination_unit"))
        & (col("payment_amount") != 0)
    )


def get_requested_payments(books: Books) -> DataFrame:
    """Return draft payments that have no items yet, with their unit and branch tags and any rejection `reason`.

    The liquidity line is booked to `journal_unit`. The `destination_unit` is the invoices' unit if they share
    one, and the journal's unit otherwise. The branch comes from the first invoice.
    """
    is_request = col("payment_type").isNotNull() & col("payment_amount").isNotNull()
    drafts = books.entries.where((col("entry_state") == "draft") & is_request)
    invoices = books.entries.select(
        col("entry_id").alias("invoice_id"), "unit_key", "branch_key"
    )
    invoice_tags = (
        drafts.select(
            "entry_id", posexplode("invoice_ids").alias("index", "invoice_id")
        )
        .join(invoices, "invoice_id")
        .groupBy("entry_id")
        .agg(
            single_distinct_value("unit_key").alias("invoice_unit"),
            min_by(struct("branch_key"), "index").alias("first"),
        )
    )
    payments = drafts.join(
        books.items.select("entry_id").distinct(), "entry_id", "left_anti"
    )
    payments = books.setup.with_journal(
        payments.join(invoice_tags, "entry_id", "left"),
        "journal_unit",
        "default_account",
    )
    payments = books.setup.with_company(
        payments, "self_balanced", "clearing_account"
    ).withColumns(
        {
            "destination_unit": coalesce("invoice_unit", "journal_unit"),
            "branch_key": when(
                col("first").isNotNull(), col("first.branch_key")
            ).otherwise(col("branch_key")),
        }
    )
    rules = {
        "missing_unit": col("self_balanced") & col("journal_unit").isNull(),
        "no_clearing_account": _needs_clearing() & col("clearing_account").isNull(),
    }
    return payments.withColumn("reason", first_failed_rule(rules)).drop(
        "invoice_unit", "first"
    )


def lines(payments: DataFrame) -> DataFrame:
    """Build each accepted payment's liquidity and destination lines, plus two inter-unit clearing lines if needed."""
    signed_amount = negate_unless(col("payment_type") == "inbound", "payment_amount")

    def build_line(
        kind: str, account_column: str, unit_column: str, balance: Column
    ) -> Column:
        return struct(
            lit(kind).alias("line_kind"),
            col(account_column).alias("account_key"),
            col(unit_column).alias("unit_key"),
            balance.alias("balance"),
        )

    candidate_lines = array(
        build_line("liquidity", "default_account", "journal_unit", signed_amount),
        build_line(
            "destination", "destination_account", "destination_unit", -signed_amount
        ),
        build_line(
            "liquidity_clearing", "clearing_account", "journal_unit", -signed_amount
        ),
        build_line(
            "destination_clearing",
            "clearing_account",
            "destination_unit",
            signed_amount,
        ),
    )
    required_lines = F.slice(
        candidate_lines, 1, when(_needs_clearing(), 4).otherwise(2)
    )
    header_columns = (
        "entry_id",
        "company_key",
        "journal_key",
        "posting_date",
        "partner_id",
        "branch_key",
    )
    return payments.where(col("reason").isNull()).select(
        *header_columns, inline(required_lines)
    )


def as_ledger_lines(payment_lines: DataFrame) -> DataFrame:
    """Convert the output of `lines` to ledger lines."""
    return ledger_lines.build_generated_lines(
        payment_lines,
        "payment",
        ledger_lines.source_key("entry", "entry_id"),
        "line_kind",
    )


def destination_line_key() -> Column:
    """Return the key of a payment's destination line, the ledger line that settles its invoices."""
    return ledger_lines.generated_line_key(
        ledger_lines.source_key("entry", "entry_id"), "payment", lit("destination")
    )


def build_headers(payments: DataFrame, setup: Setup) -> DataFrame:
    """Build the headers of accepted payments, marked as posted unless they await bank reconciliation.

    The header takes the destination unit, or null if the payment spans two units.
    """
    header_unit = when(
        ~is_true(col("journal_unit") != col("destination_unit")),
        col("destination_unit"),
    )
    accepted = payments.where(col("reason").isNull()).withColumn(
        "unit_key", header_unit
    )
    return booking.posted(
        setup.with_journal(accepted, "post_at_bank_rec"),
        setup,
        is_true("post_at_bank_rec"),
    )


def match_payments_to_invoices(destination_lines: DataFrame, books: Books) -> DataFrame:
    """Match payment destination lines to the open items of the invoices in their `invoice_ids`.

    Payments are allocated in order of date and ID. Each settles opposite-sign items on the same account,
    earliest due date first. Any unallocated amount stays open. Draft invoices are excluded.
    """

    def filter_open_items(items: DataFrame) -> DataFrame:
        items_with_residuals = books.setup.with_company(
            settlements.with_residuals(items, books.settlements), "company_currency"
        )
        return items_with_residuals.where(settlements.open_amount() > 0)

    invoice_ids = destination_lines.select(explode("invoice_ids").alias("entry_id"))
    invoices = bloom_filter_by_keys(
        books.entries.where(col("entry_state") == "posted"), invoice_ids, "entry_id"
    )
    invoices = invoices.select("entry_id").join(
        destination_lines, "entry_id", "left_anti"
    )
    items = filter_open_items(
        bloom_filter_by_keys(books.items, invoice_ids, "entry_id").join(
            invoices, "entry_id"
        )
    ).select(
        col("entry_id").alias("invoice_id"),
        "account_key",
        (col("balance") > 0).alias("item_is_debit"),
        struct(due_date(), *settlements.open_item_columns(), "posting_date").alias(
            "item"
        ),
    )
    open_payments = filter_open_items(destination_lines).select(
        "invoice_ids",
        "account_key",
        (col("balance") < 0).alias("item_is_debit"),
        struct("posting_date", "entry_id", *settlements.open_item_columns()).alias(
            "payment"
        ),
    )
    open_payments = open_payments.withColumn(
        "invoice_id", explode(array_distinct("invoice_ids"))
    ).drop("invoice_ids")
    allocations = allocation.allocate_in_order(
        materialize(
            open_payments.join(items, ["invoice_id", "account_key", "item_is_debit"])
        )
    )
    sides = ("item", "payment")
    settled_portions = {
        side: settlements.settled_portion(col(side), col(f"{side}_left"), col("amount"))
        for side in sides
    }
    return allocations.withColumns(settled_portions).select(
        *settlements.side_columns(col("item"), col("payment"), col("item_is_debit")),
        "amount",
        greatest("item.posting_date", "payment.posting_date").alias("max_date"),
    )


def join_invoices(
    matches: DataFrame, items: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each payment's settlements with the invoice's `item_id`, `invoice_id` and `payment_state`."""
    state = (
        when(col("due_amount") > 0, "partial")
        .otherwise(col("payment_state"))
        .alias("payment_state")
    )
    item_to_invoice = items.select(
        col("item_id").alias("other_item_id"), col("entry_id").alias("invoice_id")
    )
    invoice_items = item_to_invoice.join(
        invoices.select(col("entry_id").alias("invoice_id"), state), "invoice_id"
    )
    return matches.join(invoice_items, "other_item_id").select(
        "entry_id",
        col("other_item_id").alias("item_id"),
        "invoice_id",
        "amount",
        "max_date",
        "payment_state",
    )


def is_posted_invoice() -> Column:
    """Return a predicate for posted invoices, the entries whose payment state is tracked."""
    return (col("entry_state") == "posted") & (col("entry_type") != "entry")


def get_draft_payment_ids(entries: DataFrame) -> DataFrame:
    """Return the `entry_id` of each draft payment."""
    return entries.where(
        (col("entry_state") == "draft") & col("payment_type").isNotNull()
    ).select("entry_id")


def compute_payment_states(invoices: DataFrame, books: Books) -> DataFrame:
    """Recompute each invoice's `payment_state` from its settlements and flag whether it `changed`.

    `total_amount` sums the absolute balances of its receivable and payable items, and `due_amount` sums their
    open amounts. A fully settled invoice stays `in_payment` while any payment that settled it is a draft.
    """
    draft_payment_ids = get_draft_payment_ids(books.entries)
    draft_payment_items = bloom_filter_by_keys(
        books.items, draft_payment_ids, "entry_id"
    ).join(draft_payment_ids, "entry_id")
    accounts = books.setup.accounts.where(
        col("internal_type").isin(*selection.PARTNER_ACCOUNT_TYPES)
    )
    partner_items = bloom_filter_by_keys(
        books.setup.on_accounts(books.items, accounts), invoices, "entry_id"
    )
    partner_items = materialize(partner_items.select("item_id", "entry_id", "balance"))
    items_awaiting_bank = (
        settlements.ends(books.settlements, near=partner_items)
        .join(
            draft_payment_items.select(col("item_id").alias("other_item_id")),
            "other_item_id",
        )
        .groupBy("item_id")
        .agg(lit(True).alias("awaits_bank"))
    )
    invoice_totals = (
        settlements.with_residuals(partner_items, books.settlements, near=partner_items)
        .join(items_awaiting_bank, "item_id", "left")
        .groupBy("entry_id")
        .agg(
            total(F.abs("balance")).alias("total_amount"),
            total(settlements.open_amount()).alias("due_amount"),
            bool_or("awaits_bank").alias("awaits_bank"),
        )
    )
    total_amount = zero_if_null("total_amount")
    due_amount = zero_if_null("due_amount")
    settled_state = when(col("awaits_bank"), "in_payment").otherwise("paid")
    state = (
        when(due_amount == 0, settled_state)
        .when(due_amount < total_amount, "partial")
        .otherwise("not_paid")
    )
    return invoices.join(invoice_totals, "entry_id", "left").withColumns(
        {
            "total_amount": total_amount,
            "due_amount": due_amount,
            "changed": is_distinct_from(state, "payment_state"),
            "payment_state": state,
        }
    )


def find_payments_to_retag(books: Books) -> DataFrame:
    """Find posted payments whose settled invoices share an `invoice_unit` that differs from the journal's unit.

    Grouped payments are excluded if their payment run created multiple entries.
    """
    entries = books.entries
    run_counts = (
        entries.where(col("run_id").isNotNull())
        .groupBy(col("run_id").alias("grouped_run"))
        .count()
    )
    payments = entries.where(
        (col("entry_state") == "posted") & col("payment_type").isNotNull()
    )
    eligible_payments = left_join_salting_nulls(
        payments.withColumn("grouped_run", when(col("grouped"), col("run_id"))),
        rebalance_for_skew_join(run_counts.where(col("count") > 1)),
        "grouped_run",
        "entry_id",
    ).where(col("count").isNull())

    invoices = entries.where(
        (col("entry_type") != "entry") & col("unit_key").isNotNull()
    )
    invoice_units = (
        settlements.get_linked_entries(books.items, books.settlements)
        .join(
            invoices.select(col("entry_id").alias("other_entry_id"), "unit_key"),
            "other_entry_id",
        )
        .groupBy("entry_id")
        .agg(single_distinct_value("unit_key").alias("invoice_unit"))
        .where(col("invoice_unit").isNotNull())
    )
    candidates = books.setup.with_journal(
        eligible_payments.join(invoice_units, "entry_id"), "journal_unit"
    )
    return candidates.where(is_distinct_from("invoice_unit", "journal_unit")).select(
        *entries.columns, "invoice_unit"
    )


def retagged_items(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Reassign the items on each payment's destination account to its `invoice_unit`.

    Takes payments from `find_payments_to_retag` and returns all their items, with the original unit in
    `old_unit_key`.
    """
    is_destination = col("account_key") == col("destination_account")
    new_unit = when(is_destination, col("invoice_unit")).otherwise(col("unit_key"))
    return (
        selection.prefilter_by_entries(items, payments)
        .join(
            payments.select("entry_id", "destination_account", "invoice_unit"),
            "entry_id",
        )
        .withColumns({"old_unit_key": col("unit_key"), "unit_key": new_unit})
        .select(*items.columns, "old_unit_key")
    )


def build_retagged_lines(
    payments: DataFrame, items: DataFrame, setup: Setup
) -> DataFrame:
    """Convert the `retagged_items` of changed payments to ledger lines and add any required clearing lines."""
    changed_entry_ids = (
        items.where(is_distinct_from("unit_key", "old_unit_key"))
        .select("entry_id")
        .distinct()
    )
    items = items.join(
        rebalance_for_skew_join(changed_entry_ids), "entry_id", "left_semi"
    )
    clearing_rows = posting.find_missing_clearing_rows(payments, items, setup)
    return union_all(
        ledger_lines.from_items(items), posting.to_ledger_lines(clearing_rows)
    )


def get_retag_changes(payments: DataFrame, items: DataFrame, setup: Setup) -> DataFrame:
    """Return the `retagged_items` whose unit changed, each with the number of clearing lines its payment needs."""
    clearing_counts = (
        posting.find_missing_clearing_rows(payments, items, setup)
        .groupBy("entry_id")
        .count()
    )
    changed_items = items.where(is_distinct_from("unit_key", "old_unit_key")).join(
        rebalance_for_skew_join(clearing_counts), "entry_id", "left"
    )
    return changed_items.select(
        "item_id",
        "entry_id",
        "old_unit_key",
        col("unit_key").alias("new_unit_key"),
        "balance",
        zero_if_null("count").alias("clearing_count"),
    )
