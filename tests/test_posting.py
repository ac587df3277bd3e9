"""Example-based tests for posting entries, payments and expenses across units."""

import pytest
from pyspark.sql import functions as F

from ledgerspark import Books, Store
from ledgerspark.plans.bookkeeping import posting, tagging
from tests.builders import company, entry, ledger, line, make_company, settlement, unit
from tests.comparing import row_multiset, rows


def draft(entry_id, *lines, **fields):
    return entry(entry_id, *lines, entry_state="draft", **fields)


def make_vendor_bill(entry_id, unit_key, **fields):
    cost_lines = [line("costs", amount, None) for amount in (700, 240, 60)]
    return entry(
        entry_id,
        *cost_lines,
        line("payable", -1000, None),
        entry_type="in_invoice",
        unit_key=unit_key,
        **fields,
    )


def payment(entry_id, journal_key, *invoice_ids, **fields):
    payment_fields = {
        "payment_type": "outbound",
        "payment_amount": 1000,
        "destination_account": "payable",
        **fields,
    }
    return draft(
        entry_id,
        journal_key=journal_key,
        invoice_ids=list(invoice_ids),
        **payment_fields,
    )


def expense(expense_id, **fields):
    defaults = {
        "memo": "Train",
        "user_key": "ann",
        "company_key": "A",
        "unit_amount": "12.5",
        "quantity": 4,
    }
    return {
        "expense_id": expense_id,
        "account_key": "costs",
        "payable_account": "payable",
        **defaults,
        **fields,
    }


def test_cross_unit_entry_gets_offsetting_clearing_lines(spark, books_dir, output):
    input_dir = books_dir(
        **ledger(
            draft(1, line("machines", 100, "retail"), line("machines", -100, "trade"))
        )
    )
    assert rows(posting.post_entries(spark, input_dir, output)) == [
        (1, "posted", 2, 100, 200)
    ]
    assert rows(
        Store(spark, output).read("ledger_lines"),
        "account_key",
        "unit_key",
        "debit",
        "credit",
    ) == [
        ("clearing", "retail", 0, 100),
        ("clearing", "trade", 100, 0),
        ("machines", "retail", 100, 0),
        ("machines", "trade", 0, 100),
    ]


def test_post_entries_propagates_bill_unit_and_rejects_invalid_drafts(
    spark, books_dir, output
):
    drafts = ledger(
        make_vendor_bill(1, "trade", entry_state="draft"),
        draft(2, line("bank", 5), line("sales", -4, "elsewhere")),
        draft(3, line("bank", 5), line("sales", -5, "elsewhere")),
        draft(
            4,
            line("bank", 5),
            line("sales", -5),
            unit_key="retail",
            journal_key="main_bank",
        ),
        draft(5, line("bank", 5), line("sales", -5, None)),
    )
    input_dir = books_dir(
        **drafts, companies=[company(), make_company(units=[unit("elsewhere")])]
    )
    posting.post_entries(spark, input_dir, output)
    store = Store(spark, output)
    assert (
        rows(store.read("ledger_lines"), "entry_id", "unit_key") == [(1, "trade")] * 4
    )
    assert rows(store.read("rejected_entries")) == [
        (2, "unbalanced"),
        (3, "foreign_unit"),
        (4, "journal_unit"),
        (5, "missing_unit"),
    ]
    states = dict(
        rows(Books.open(spark, [output, input_dir]).entries, "entry_id", "entry_state")
    )
    assert states == {1: "posted", 2: "draft", 3: "draft", 4: "draft", 5: "draft"}


def test_cross_unit_payments_create_four_lines_each(spark, books_dir):
    bills = make_vendor_bill(1, "trade", branch_key="south"), make_vendor_bill(
        2, "retail"
    )
    lines = posting.register_payments(
        spark,
        books_dir(
            **ledger(*bills, payment(3, "main_bank", 1), payment(4, "main_bank", 2))
        ),
    )
    assert rows(
        lines, "entry_id", "branch_key", "account_key", "unit_key", "balance"
    ) == [
        (3, "south", "bank", "main", -1000),
        (3, "south", "clearing", "main", 1000),
        (3, "south", "clearing", "trade", -1000),
        (3, "south", "payable", "trade", 1000),
        (4, "north", "bank", "main", -1000),
        (4, "north", "clearing", "main", 1000),
        (4, "north", "clearing", "retail", -1000),
        (4, "north", "payable", "retail", 1000),
    ]


def test_transfers_and_mixed_unit_payments_use_journal_unit(spark, books_dir, output):
    entries = ledger(
        make_vendor_bill(1, "trade"),
        make_vendor_bill(2, "retail"),
        payment(3, "main_bank"),
        payment(4, "trade_bank", payment_type="inbound"),
        payment(5, "main_bank", 1, 2),
        payment(6, "general", 1),
    )
    lines = posting.register_payments(spark, books_dir(**entries), output)
    assert (
        rows(lines, "entry_id", "unit_key")
        == [(3, "main")] * 2 + [(4, "trade")] * 2 + [(5, "main")] * 2
    )
    assert rows(Store(spark, output).read("rejected_payments")) == [(6, "missing_unit")]


def test_settled_payment_is_retagged_and_rebalanced(spark, books_dir, output):
    payment_entry = entry(
        2,
        line("payable", 1000),
        line("bank", -1000),
        journal_key="main_bank",
        payment_type="outbound",
        destination_account="payable",
    )
    input_dir = books_dir(
        **ledger(make_vendor_bill(1, "trade"), payment_entry),
        settlements=[settlement(1, 201, 104, 1000)],
    )
    assert rows(posting.retag_settled_payments(spark, input_dir, output)) == [
        (201, 2, "main", "trade", 1000, 2)
    ]
    assert rows(
        Store(spark, output).read("retagged_payment_lines"),
        "unit_key",
        "account_key",
        "balance",
    ) == [
        ("main", "bank", -1000),
        ("main", "clearing", 1000),
        ("trade", "clearing", -1000),
        ("trade", "payable", 1000),
    ]


def test_post_expenses_uses_sheet_unit_and_rejects_sheets_with_any_invalid_expense(
    spark, books_dir, output
):
    expenses = [
        expense(1, sheet_id=1, unit_key="main"),
        expense(2, sheet_id=2, unit_key="main", sheet_unit_key="trade"),
        expense(3, sheet_id=3, unit_key="main"),
        expense(4, sheet_id=3, unit_key="elsewhere"),
        expense(5, sheet_id=4),
    ]
    lines = posting.post_expenses(spark, books_dir(expenses=expenses), output)
    assert rows(lines, "expense_id", "account_key", "unit_key", "balance") == [
        (1, "costs", "main", 50),
        (1, "payable", "main", -50),
        (2, "costs", "trade", 50),
        (2, "payable", "trade", -50),
    ]
    assert rows(Store(spark, output).read("rejected_sheets")) == [
        (3, "foreign_unit"),
        (4, "missing_unit"),
    ]


@pytest.mark.parametrize(
    "job", [posting.post_entries, posting.register_payments, posting.post_expenses]
)
def test_posted_entries_balance_within_each_unit(spark, messy_dir, output, job):
    job(spark, messy_dir, output)
    lines = Store(spark, output).read("ledger_lines")
    unit_balances = (
        lines.where("company_key != 'C05'")
        .groupBy("entry_key", "unit_key")
        .agg(F.sum("balance").alias("balance"))
    )
    assert rows(unit_balances.select("balance").distinct()) == [(0,)]
    assert lines.select("line_key").distinct().count() == lines.count()


def test_propagate_dimensions_is_idempotent_and_preserves_other_columns(
    spark, messy_dir, output
):
    assert not tagging.propagate_dimensions(spark, messy_dir, output).isEmpty()
    assert tagging.propagate_dimensions(spark, [output, messy_dir]).isEmpty()
    before = spark.read.parquet(f"{messy_dir}/journal_items.parquet")
    after = Store(spark, output).read("journal_items")
    assert row_multiset(after.drop("branch_key", "unit_key")) == row_multiset(
        before.drop("branch_key", "unit_key")
    )
