"""Ingest complete journal entries from external systems. Messages may be late, out of order or duplicated.

Each message contains all its lines, so it can be validated within a single row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    collect_list,
    concat,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import (
    all_failed_rules,
    contains_disallowed,
    is_true,
    size_of,
)
from ledgerspark.functions.money import MONEY_TYPE, net_balance, sum_array
from ledgerspark.joins import bloom_filter_by_keys
from ledgerspark.operators import ledger_lines, posting, tagging
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup

VERSION_COLUMNS = ("revision", "message_id")
COMPANY_DAY_KEYS = ("company_key", "sent_date")
MONITORED_RULES = ("unbalanced", "missing_unit", "foreign_unit", "journal_unit")


def get_latest_versions(
    messages: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the latest message for each document, ranked by `VERSION_COLUMNS`.

    Documents with an equal or newer version in `stored` are skipped. `supersedes` flags messages that
    replace a stored version.
    """
    latest = messages.groupBy("document_key").agg(
        max_by(struct("*"), struct(*VERSION_COLUMNS)).alias("message")
    )
    if stored is None:
        return latest.select("message.*", lit(False).alias("supersedes"))
    stored_versions = stored.select(
        "document_key", struct(*VERSION_COLUMNS).alias("known")
    )
    joined = latest.join(stored_versions, "document_key", "left").select(
        "message.*", "known"
    )
    new_versions = joined.where(
        col("known").isNull() | (struct(*VERSION_COLUMNS) > col("known"))
    )
    return new_versions.withColumn("supersedes", col("known").isNotNull()).drop("known")


def _with_reference_data(messages: DataFrame, setup: Setup) -> DataFrame:
    company_accounts = setup.accounts.groupBy("company_key").agg(
        collect_list("account_key").alias("company_accounts")
    )
    return setup.with_journal(
        setup.join(messages, company_accounts, "company_key"), "journal_type"
    )


def _completeness_rules() -> dict[str, Column]:
    return {
        "no_posting_date": col("posting_date").isNull(),
        "no_lines": size_of("entry_lines") == 0,
        "unknown_journal": col("journal_type").isNull(),
        "unknown_account": contains_disallowed(
            col("entry_lines.account_key"), "company_accounts"
        ),
    }


def _line_balance(line: Column) -> Column:
    return net_balance(line["debit"], line["credit"])


def _with_rule_inputs(messages: DataFrame, setup: Setup) -> DataFrame:
    """Add the columns required by the posting rules."""

    def unit_total(unit: Column) -> Column:
        unit_lines = F.filter(
            "entry_lines", lambda line: line["unit_key"].eqNullSafe(unit)
        )
        return struct(
            unit.alias("unit_key"),
            sum_array(transform(unit_lines, _line_balance)).alias("balance"),
        )

    totals = {
        "entry_balance": sum_array(transform("entry_lines", _line_balance)),
        "unit_totals": transform(
            sort_array(array_distinct("entry_lines.unit_key")), unit_total
        ),
    }
    return posting.with_rule_settings(
        posting.apply_header_unit(messages.withColumns(totals)), setup
    )


def to_drafts(messages: DataFrame, setup: Setup) -> DataFrame:
    """Apply the user's default tags to each message, and add its totals and any validation failure `reasons`."""
    return _with_reference_data(
        tagging.with_user_defaults(messages, setup), setup
    ).select(
        *messages.columns,
        size_of("entry_lines").cast("bigint").alias("line_count"),
        sum_array("entry_lines.debit").alias("debit"),
        sum_array("entry_lines.credit").alias("credit"),
        all_failed_rules(_completeness_rules()).alias("reasons"),
    )


def validate(messages: DataFrame, books: Books) -> DataFrame:
    """Resolve each message's branch, and add all rejection `reasons` and the required `clearing` lines."""
    with_branch = tagging.with_move_branch(
        messages, bloom_filter_by_keys(books.moves, messages, "move_id"), "message_id"
    )
    return _with_reference_data(
        _with_rule_inputs(with_branch, books.setup), books.setup
    ).select(
        *messages.columns,
        "clearing_account",
        posting.required_clearing_lines().alias("clearing"),
        all_failed_rules(_completeness_rules() | posting.rejection_rules()).alias(
            "reasons"
        ),
    )


def build_posted_lines(validated: DataFrame) -> DataFrame:
    """Build ledger lines for accepted messages, with `document_key` and `line_no`. Clearing lines are numbered last."""

    def build_line(
        account: Column, unit: Column, balance: Column, memo: Column
    ) -> Column:
        amount = balance.cast(MONEY_TYPE).alias("balance")
        return struct(
            account.alias("account_key"),
            unit.alias("unit_key"),
            amount,
            memo.alias("memo"),
        )

    def build_entry_line(line: Column) -> Column:
        return build_line(
            line["account_key"],
            coalesce("unit_key", line["unit_key"]),
            _line_balance(line),
            line["memo"],
        )

    def build_clearing_line(line: Column) -> Column:
        return build_line(
            col("clearing_account"),
            line["unit_key"],
            line["balance"],
            lit(posting.CLEARING_MEMO),
        )

    all_lines = concat(
        transform("entry_lines", build_entry_line),
        coalesce(transform("clearing", build_clearing_line), array()),
    )
    header_columns = (
        "document_key",
        "company_key",
        "journal_key",
        "posting_date",
        "partner_id",
        "branch_key",
    )
    exploded = validated.where(col("reasons").isNull()).select(
        *header_columns, posexplode(all_lines).alias("index", "line")
    )
    lines = exploded.select(
        *header_columns, (col("index") + 1).alias("line_no"), "line.*"
    )
    entry_key = ledger_lines.source_key("document", "document_key")
    return ledger_lines.build_generated_lines(
        lines, "feed", entry_key, "line_no", keep=("document_key", "line_no")
    )


def flag_violations(messages: DataFrame, setup: Setup) -> DataFrame:
    """Deduplicate messages, returning `COMPANY_DAY_KEYS` and the 0/1 flags that `get_violation_count_updates` sums."""
    rules = posting.rejection_rules()
    conditions = {"message": lit(True), "empty": size_of("entry_lines") == 0}
    conditions |= {name: rules[name] for name in MONITORED_RULES}
    flags = (
        is_true(condition).cast("bigint").alias(f"{name}_count")
        for name, condition in conditions.items()
    )
    enriched = _with_rule_inputs(messages, setup).withColumn(
        "sent_date", to_date("sent_at")
    )
    return enriched.select("message_id", *COMPANY_DAY_KEYS, *flags).dropDuplicates(
        ["message_id"]
    )


def get_violation_count_updates(
    stored: DataFrame | None, flags: DataFrame, batch_id: int
) -> DataFrame:
    """Return cumulative message and violation counts for each company and day with new `flag_violations` rows.

    Each row records the last `batch_id` applied to it, so replaying a batch is idempotent.
    """
    increments = flags.drop("message_id").withColumn(
        "batch_id", lit(None).cast("bigint")
    )
    sums = (
        F.sum(name).alias(name)
        for name in increments.columns
        if name.endswith("_count")
    )
    needs_update = bool_or(col("batch_id").isNull()) & ~is_true(
        F.max("batch_id") >= batch_id
    )
    grouped = (
        increments if stored is None else increments.unionByName(stored)
    ).groupBy(*COMPANY_DAY_KEYS)
    return grouped.agg(
        *sums, when(needs_update, batch_id).cast("bigint").alias("batch_id")
    ).where(col("batch_id").isNotNull())
