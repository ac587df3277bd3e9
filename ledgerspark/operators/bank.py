"""Bank reconciliation based on the matches that a clerk has proposed for each statement line.

A `payment` match references a bank item that is already booked. A `counterpart` is booked against an open
item and a `write_off` to an account; both create a new entry. Most functions here take `matches`: one row
per proposal, joined with its bank line and journal item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    collect_list,
    concat,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    nullif,
    posexplode,
    signum,
    sort_array,
    struct,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import (
    all_failed_rules,
    is_in_array,
    is_true,
    null_if_empty,
)
from ledgerspark.functions.money import (
    MONEY_TYPE,
    net_balance,
    zero_if_null,
    prorate,
    prorate_and_convert,
)
from ledgerspark.joins import (
    filter_by_keys,
    left_join_salting_nulls,
    bloom_filter_by_keys,
    rebalance_for_skew_join,
    union_all,
)
from ledgerspark.operators import currency, ledger_lines, settlements
from ledgerspark.operators.ordering import SortedGroups
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup
from ledgerspark.workspace import materialize

BOOKING_KINDS = ("counterpart", "write_off")


def _is_match_kind(*kinds: str) -> Column:
    return col("match_kind").isin(*kinds)


def proposals(bank_lines: DataFrame) -> DataFrame:
    """Deduplicate bank lines and explode them to one row per proposal, with its `line_no` and `proposed` balance."""
    lines = bank_lines.dropDuplicates(["bank_line_id"])
    makes_entry = arrays_overlap("proposals.match_kind", lit(list(BOOKING_KINDS)))
    exploded = lines.select(
        "*",
        makes_entry.alias("makes_entry"),
        posexplode("proposals").alias("index", "proposal"),
    )
    return exploded.select(
        *(name for name in lines.columns if name != "proposals"),
        "makes_entry",
        (col("index") + 1).alias("line_no"),
        "proposal.match_kind",
        "proposal.item_id",
        "proposal.account_key",
        net_balance("proposal.debit", "proposal.credit").alias("proposed"),
    )


def with_items(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Join the referenced item's columns, prefixed `item_`. `item_balance` is null only if the item does not exist."""
    amount_columns = ("balance", "currency", "amount_currency")
    item_columns = (
        *amount_columns,
        "account_key",
        "unit_key",
        "partner_id",
        "posting_date",
        "reconciled",
        "bank_line_id",
    )
    prefixed_items = items.select(
        "item_id", *(col(name).alias(f"item_{name}") for name in item_columns)
    )
    return left_join_salting_nulls(
        matches,
        filter_by_keys(prefixed_items, matches, "item_id"),
        "item_id",
        "bank_line_id",
    )


def with_currencies(matches: DataFrame, setup: Setup) -> DataFrame:
    """Add the `company_currency`, `statement_currency` and `transaction_currency` columns."""
    matches = setup.with_journal(
        setup.with_company(matches, "company_currency"), "journal_currency"
    )
    return matches.withColumns(
        {
            "statement_currency": coalesce("journal_currency", "company_currency"),
            "transaction_currency": coalesce(
                "currency", "journal_currency", "company_currency"
            ),
        }
    )


def with_values(matches: DataFrame, setup: Setup) -> DataFrame:
    """Add the `with_currencies` columns, `value` in company currency, `foreign_currency` and `foreign_value`.

    If the bank reports both amounts of a transaction, their ratio is the exchange rate into the statement
    currency. Any remaining conversion uses the company's rates on the value date. Each value is rounded once.
    """
    has_bank_rate = is_true(
        col("currency").isNotNull()
        & (col("amount") != 0)
        & (col("amount_currency") != 0)
    )
    source_currency = when(has_bank_rate, col("statement_currency")).otherwise(
        col("transaction_currency")
    )
    matches = with_currencies(matches, setup)
    matches_with_rates = currency.with_rates_on(
        matches.withColumn("source", source_currency), setup, "value_date", "source"
    )

    is_foreign_transaction = col("transaction_currency") != col("company_currency")
    is_foreign_statement = col("statement_currency") != col("company_currency")
    converted_value = when(
        has_bank_rate,
        prorate_and_convert(
            "proposed", "amount", "amount_currency", "company_rate", "rate"
        ),
    ).otherwise(prorate("proposed", "company_rate", "rate"))
    statement_value = when(
        has_bank_rate, prorate("proposed", "amount", "amount_currency")
    )
    value = when(is_foreign_transaction, converted_value).otherwise(col("proposed"))
    foreign_value = when(is_foreign_transaction, col("proposed")).when(
        is_foreign_statement, statement_value
    )
    foreign_currency = when(is_foreign_transaction, col("transaction_currency")).when(
        is_foreign_statement, col("statement_currency")
    )
    return matches_with_rates.select(
        *matches.columns,
        value.cast(MONEY_TYPE).alias("value"),
        foreign_currency.alias("foreign_currency"),
        foreign_value.cast(MONEY_TYPE).alias("foreign_value"),
    )


def get_valued_matches(bank_lines: DataFrame, books: Books) -> DataFrame:
    """Return the bank lines' proposals, enriched with the item columns and values needed for reconciliation."""
    return with_values(with_items(proposals(bank_lines), books.items), books.setup)


def compute_booking_values(bank_lines: DataFrame, setup: Setup) -> DataFrame:
    """Compute the balance, currency and foreign amount to book for each counterpart and write-off."""
    return with_values(
        proposals(bank_lines).where(_is_match_kind(*BOOKING_KINDS)), setup
    ).select(
        "bank_line_id",
        "line_no",
        col("value").alias("balance"),
        col("foreign_currency").alias("currency"),
        col("foreign_value").alias("amount_currency"),
    )


def get_booked_bank_line_ids(items: DataFrame) -> DataFrame:
    """Return the distinct `bank_line_id`s referenced by journal items."""
    return (
        items.where(col("bank_line_id").isNotNull()).select("bank_line_id").distinct()
    )


def find_match_violations(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per bank line and `rule_name` that its matches violate."""
    rules = {
        "unknown_item": _is_match_kind("payment", "counterpart")
        & col("item_balance").isNull(),
        "payment_on_statement": _is_match_kind("payment")
        & col("item_bank_line_id").isNotNull(),
        "counterpart_reconciled": _is_match_kind("counterpart")
        & col("item_reconciled"),
        "line_already_booked": col("is_booked"),
        "numbering_gap": null_if_empty("entry_name").isNotNull() & ~col("makes_entry"),
    }
    flagged = matches.join(
        get_booked_bank_line_ids(items).withColumn("is_booked", lit(True)),
        "bank_line_id",
        "left",
    )
    return flagged.select(
        "bank_line_id",
        explode(all_failed_rules(rules)).alias("rule_name"),
        "statement_id",
    ).distinct()


def find_rejections(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per bank line and `reason` that prevents it from being booked."""
    return find_match_violations(matches, items).withColumnRenamed(
        "rule_name", "reason"
    )


def entry_lines(valued_matches: DataFrame, setup: Setup) -> DataFrame:
    """Build each bank line's new entry: counterparts, write-offs and an offsetting line 0 on the bank account."""
    header_columns = (
        "bank_line_id",
        "company_key",
        "journal_key",
        "branch_key",
        "value_date",
        "narrative",
    )
    shared_columns = (
        *header_columns,
        "transaction_currency",
        "foreign_currency",
        "journal_unit",
    )
    amount_columns = ("proposed", "value", "foreign_value")
    bookings = setup.with_journal(
        valued_matches.where(_is_match_kind(*BOOKING_KINDS)),
        "journal_unit",
        "default_account",
    )
    match_lines = bookings.select(
        *shared_columns,
        "line_no",
        col("match_kind").alias("line_kind"),
        when(_is_match_kind("counterpart"), col("item_account_key"))
        .otherwise(col("account_key"))
        .alias("account_key"),
        coalesce(
            when(_is_match_kind("counterpart"), col("item_partner_id")), "partner_id"
        ).alias("partner_id"),
        when(_is_match_kind("counterpart"), col("item_unit_key")).alias("item_unit"),
        *amount_columns,
    )
    offset_lines = (
        bookings.groupBy(
            *shared_columns, col("default_account").alias("account_key"), "partner_id"
        )
        .agg(*((-F.sum(name)).cast(MONEY_TYPE).alias(name) for name in amount_columns))
        .withColumns({"line_no": lit(0), "line_kind": lit("bank")})
    )
    return union_all(match_lines, offset_lines)


def to_ledger_lines(lines: DataFrame, setup: Setup) -> DataFrame:
    """Convert `entry_lines` output to ledger lines in company currency.

    A counterpart uses its item's unit; all other lines use the bank journal's unit. In a self-balanced company,
    two clearing lines balance the units; without a clearing account, the counterpart falls back to the journal's unit.
    """
    allows_cross_unit = ~col("self_balanced") | (
        col("clearing_account").isNotNull() & col("journal_unit").isNotNull()
    )
    uses_item_unit = allows_cross_unit & is_in_array("item_unit", "company_units")
    lines_with_unit = (
        setup.with_company(lines, "self_balanced", "clearing_account", "company_units")
        .withColumn(
            "unit_key",
            when(uses_item_unit, col("item_unit")).otherwise(col("journal_unit")),
        )
        .withColumnsRenamed({"value_date": "posting_date", "narrative": "memo"})
    )

    def build_line(
        suffix: str,
        account_column: str,
        unit_column: str,
        balance: Column,
        is_foreign: bool = False,
    ) -> Column:
        return struct(
            concat(col("line_no").cast("string"), lit(suffix)).alias("label"),
            col(account_column).alias("account_key"),
            col(unit_column).alias("unit_key"),
            balance.alias("balance"),
            when(lit(is_foreign), col("foreign_currency")).alias("currency"),
            when(lit(is_foreign), col("foreign_value")).alias("amount_currency"),
        )

    line_structs = array(
        build_line("", "account_key", "unit_key", col("value"), is_foreign=True),
        build_line("/item_clearing", "clearing_account", "unit_key", -col("value")),
        build_line("/bank_clearing", "clearing_account", "journal_unit", col("value")),
    )
    needs_clearing = (
        col("self_balanced")
        & (col("unit_key") != col("journal_unit"))
        & (col("value") != 0)
    )
    header_columns = (
        "bank_line_id",
        "company_key",
        "journal_key",
        "branch_key",
        "posting_date",
        "partner_id",
        "memo",
    )
    exploded = lines_with_unit.select(
        *header_columns,
        inline(F.slice(line_structs, 1, when(needs_clearing, 3).otherwise(1))),
    )
    return ledger_lines.build_generated_lines(
        exploded, "bank", ledger_lines.source_key("bank_line", "bank_line_id"), "label"
    )


def get_pending_payments(entries: DataFrame, setup: Setup) -> DataFrame:
    """Return draft payments in journals that defer posting until bank reconciliation."""
    drafts = entries.where(
        (col("entry_state") == "draft") & col("payment_type").isNotNull()
    )
    return setup.join(
        drafts, setup.journals.where("post_at_bank_rec"), "journal_key", "left_semi"
    )


def build_payment_links(matches: DataFrame, books: Books) -> DataFrame:
    """Link each unlinked bank item to the lowest `bank_line_id` among the payment matches that reference it.

    A pending payment is flagged `posted_now` and takes the bank line's value date. Its `paid_invoice_ids`
    lists those of its invoices that were `in_payment`.
    """
    payment_matches = matches.where(
        _is_match_kind("payment") & col("item_id").isNotNull()
    )
    first_matches = payment_matches.groupBy("item_id").agg(
        F.min(struct("bank_line_id", "branch_key", "value_date")).alias("line")
    )
    unlinked_items = books.items.where(col("bank_line_id").isNull()).select(
        "item_id", "entry_id", "account_key", "posting_date"
    )
    unlinked_items = bloom_filter_by_keys(unlinked_items, payment_matches, "item_id")

    pending_payments = get_pending_payments(books.entries, books.setup)
    in_payment_ids = books.entries.where(col("payment_state") == "in_payment").select(
        col("entry_id").alias("invoice_id")
    )
    invoice_links = pending_payments.select(
        "entry_id", explode("invoice_ids").alias("invoice_id")
    ).join(in_payment_ids, "invoice_id")
    released_payments = (
        union_all(invoice_links, pending_payments.select("entry_id"))
        .groupBy("entry_id")
        .agg(sort_array(collect_list("invoice_id")).alias("paid_invoice_ids"))
    )
    posted_now = col("paid_invoice_ids").isNotNull()
    return (
        first_matches.join(unlinked_items, "item_id")
        .join(rebalance_for_skew_join(released_payments), "entry_id", "left")
        .select(
            "item_id",
            "entry_id",
            "account_key",
            "line.bank_line_id",
            "line.branch_key",
            posted_now.alias("posted_now"),
            when(posted_now, col("line.value_date"))
            .otherwise(col("posting_date"))
            .alias("posting_date"),
            "paid_invoice_ids",
        )
    )


def get_released_payments(links: DataFrame) -> DataFrame:
    """Return the `entry_id` of each payment posted by `build_payment_links`, with the date of its first bank line."""
    first_date = min_by("posting_date", "bank_line_id").alias("posting_date")
    return links.where("posted_now").groupBy("entry_id").agg(first_date)


def paid_invoices(links: DataFrame) -> DataFrame:
    """Return the `entry_id` of each invoice that the payment links move from `in_payment` to `paid`."""
    return links.select(explode("paid_invoice_ids").alias("entry_id")).distinct()


def _get_updated_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the matching `target` rows with `updates` applied. The first column of `updates` is the join key."""
    join_key, *update_columns = updates.columns
    return (
        bloom_filter_by_keys(target, updates, join_key)
        .drop(*update_columns)
        .join(updates, join_key)
        .select(target.columns)
    )


def get_linked_items(links: DataFrame, items: DataFrame) -> DataFrame:
    """Return the full item rows for the payment links, updated with their bank line and its branch."""
    return _get_updated_rows(
        items, links.select("item_id", "bank_line_id", "branch_key")
    )


def get_released_items(links: DataFrame, items: DataFrame) -> DataFrame:
    """Return all items of the released payments with their new posting date, so that no entry spans two dates."""
    updated_items = _get_updated_rows(
        items.withColumn("former_date", col("posting_date")),
        get_released_payments(links),
    )
    return updated_items.withColumn(
        "former_date", nullif("former_date", "posting_date")
    )


def linked_items(links: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the linked items with their final posting date, and their union with the remaining released items.

    Full ledger rows are expensive to read, so both results come from a single scan.
    """
    entry_items = materialize(bloom_filter_by_keys(items, links, "entry_id"))
    released = materialize(get_released_items(links, entry_items))
    linked = materialize(
        get_linked_items(
            links,
            union_all(released, entry_items.join(released, "item_id", "left_anti")),
        )
    )
    return linked, union_all(linked, released.join(linked, "item_id", "left_anti"))


def get_released_headers(links: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the full entry rows for the released payments, with their new posting date."""
    return _get_updated_rows(entries, get_released_payments(links))


def get_paid_headers(links: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the full entry rows for `paid_invoices`, with `payment_state` set to `paid`."""
    return _get_updated_rows(
        entries, paid_invoices(links).withColumn("payment_state", lit("paid"))
    )


def statement_positions(bank_lines: DataFrame) -> DataFrame:
    """Return each distinct bank line with its 1-based `statement_position`."""
    lines = bank_lines.select("statement_id", "bank_line_id").distinct()
    return (
        SortedGroups(lines, ["statement_id"], ["bank_line_id"])
        .numbered("statement_position")
        .drop("statement_id")
    )


def remainder_payments(matches: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Build a payment for each bank line that creates an entry, for the amount not covered by its booked payments.

    `matches` must include the item and currency columns.
    """
    covered_amount = zero_if_null(
        F.sum(when(_is_match_kind("payment"), col("item_balance")))
    )
    remainders = (
        matches.where("makes_entry")
        .groupBy(
            "bank_line_id",
            "partner_id",
            "branch_key",
            "value_date",
            "statement_currency",
            "amount",
        )
        .agg((col("amount") - covered_amount).alias("remainder"))
        .where(col("remainder") != 0)
    )
    is_inbound = col("remainder") > 0
    partner_type = when(is_inbound, "customer").otherwise("supplier")
    return remainders.join(statement_positions(bank_lines), "bank_line_id").select(
        "bank_line_id",
        "statement_position",
        when(is_inbound, "inbound").otherwise("outbound").alias("payment_type"),
        when(col("partner_id").isNotNull(), partner_type).alias("partner_type"),
        "partner_id",
        "branch_key",
        "value_date",
        col("statement_currency").alias("currency"),
        F.abs("remainder").cast(MONEY_TYPE).alias("amount"),
    )


def compute_counterpart_settlements(
    valued_matches: DataFrame, books: Books, prior_results: DataFrame | None = None
) -> DataFrame:
    """Allocate each counterpart to its item in date order, capped at the item's open amount.

    Each side has its currency and foreign amount, but the new counterpart line's side has no item id yet.
    `closes_item` and `closes_line` indicate whether the item or the line is fully settled afterwards.

    Args:
        prior_results: Output of previous runs. These rows are not emitted again and, until their bank line is
            booked, they reduce their item's open amount before any new match is allocated.
    """
    known_settlements = books.settlements
    if prior_results is not None:
        pending = prior_results.join(
            get_booked_bank_line_ids(books.items), "bank_line_id", "left_anti"
        )
        known_settlements = union_all(
            known_settlements,
            pending.select(
                [name for name in known_settlements.columns if name in pending.columns]
            ),
        )
        valued_matches = valued_matches.join(
            prior_results, ["bank_line_id", "line_no"], "left_anti"
        )
    is_foreign = col("foreign_value").isNotNull()
    line = struct(
        lit(None).cast("bigint").alias("item_id"),
        when(is_foreign, col("foreign_currency"))
        .otherwise(col("company_currency"))
        .alias("currency"),
        F.abs("value").alias("size"),
        F.abs(coalesce("foreign_value", "value")).alias("foreign_size"),
    )
    match_columns = (
        "bank_line_id",
        "line_no",
        "item_id",
        "value_date",
        "item_posting_date",
    )
    amount_columns = (
        col(f"item_{name}").alias(name)
        for name in ("balance", "currency", "amount_currency")
    )
    candidates = valued_matches.where(
        _is_match_kind("counterpart")
        & col("item_balance").isNotNull()
        & ~is_true("item_reconciled")
    )
    candidates = materialize(
        candidates.select(
            *match_columns,
            *amount_columns,
            "value",
            "company_currency",
            line.alias("line"),
        )
    )
    eligible_matches = (
        candidates.join(
            rebalance_for_skew_join(
                settlements.aggregate_per_item(known_settlements, near=candidates)
            ),
            "item_id",
            "left",
        )
        .withColumn("residual", col("balance") + zero_if_null("effect"))
        .where(signum("value") * signum("residual") < 0)
        .select(
            *match_columns,
            "line",
            struct(*settlements.open_item_columns()).alias("item"),
            (col("value") < 0).alias("is_debit"),
        )
    )
    sorted_matches = SortedGroups(
        eligible_matches, ["item_id"], ["value_date", "bank_line_id", "line_no"]
    )
    line_amount = col("line.size")
    open_amount = col("item.size") - (col("claimed") - line_amount)
    settled_amount = least(line_amount, open_amount).cast(MONEY_TYPE)
    settled_portions = {
        "item": settlements.settled_portion(col("item"), open_amount, settled_amount),
        "line": settlements.settled_portion(col("line"), line_amount, settled_amount),
    }
    # A payment in the item's currency gives the exact foreign amount settled, regardless of the day's exchange rate.
    same_currency_amount = least("line.amount_currency", "item.foreign_size")
    foreign_amount = when(
        col("line.currency") == col("item.currency"), same_currency_amount
    ).otherwise(col("item.amount_currency"))
    return (
        sorted_matches.running({"claimed": line_amount})
        .where(open_amount > 0)
        .withColumns(settled_portions)
        .select(
            "bank_line_id",
            "line_no",
            "item_id",
            settled_amount.alias("amount"),
            greatest("value_date", "item_posting_date").alias("max_date"),
            (line_amount >= open_amount).alias("closes_item"),
            (line_amount <= open_amount).alias("closes_line"),
            *settlements.side_columns(
                col("item").withField("amount_currency", foreign_amount),
                col("line"),
                col("is_debit"),
            ),
        )
    )


def with_counterpart_item_ids(counterparts: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill in the counterpart item ids in `compute_counterpart_settlements` output from the stored ledger `lines`."""
    line_key = ledger_lines.generated_line_key(
        ledger_lines.source_key("bank_line", "bank_line_id"), "bank", "line_no"
    )
    joined = counterparts.join(
        lines.select("line_key", col("item_id").alias("line_id")),
        line_key == col("line_key"),
    )
    return joined.withColumns(
        {
            name: coalesce(name, "line_id")
            for name in ("debit_item_id", "credit_item_id")
        }
    )


def find_new_partner_accounts(bank_lines: DataFrame) -> DataFrame:
    """Return one row per partner and account number that the bank lines do not flag as known."""
    is_new = (
        col("partner_id").isNotNull()
        & (col("account_number") != "")
        & ~is_true("bank_account_known")
    )
    return (
        bank_lines.where(is_new)
        .groupBy("partner_id", "account_number")
        .agg(
            count_distinct("bank_line_id").alias("line_count"),
            F.min("value_date").alias("first_date"),
        )
    )
