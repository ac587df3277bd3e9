"""Example-based end-to-end tests for bank reconciliation."""

from datetime import date
from pathlib import Path

import pytest

from ledgerspark import Store
from ledgerspark.plans.bookkeeping.bank import reconcile_bank_lines
from tests.builders import add_file, bank_line, entry, ledger, line, write_books
from tests.comparing import rows

VALUE_DATE = date(2024, 6, 1)


def counterpart(item_id, credit):
    return {"match_kind": "counterpart", "item_id": item_id, "credit": credit}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Reconcile five bank lines: 1 and 2 (USD) pay one invoice, 3 matches a pending payment, 4 and 5 are invalid."""
    pending_fields = {
        "entry_state": "draft",
        "journal_key": "slow_bank",
        "payment_type": "inbound",
        "invoice_ids": [2],
    }
    tables = ledger(
        entry(
            1,
            line("receivable", 100, partner_id=7),
            line("sales", -100),
            entry_type="out_invoice",
        ),
        entry(
            2,
            line("receivable", 30, reconciled=True),
            line("sales", -30),
            payment_state="in_payment",
        ),
        entry(3, line("bank", 30), line("receivable", -30), **pending_fields),
    )
    fee = {"match_kind": "write_off", "account_key": "costs", "debit": 2}
    lines = [
        bank_line(
            1, 58, counterpart(101, 60), fee, partner_id=8, account_number="made-up 1"
        ),
        bank_line(2, 50, counterpart(101, 55), currency="USD", amount_currency=55),
        bank_line(3, 30, {"match_kind": "payment", "item_id": 301}),
        bank_line(
            4, 30, counterpart(201, 30), partner_id=8, account_number="made-up 2"
        ),
        bank_line(5, 30, counterpart(999, 30)),
    ]
    data_dir = tmp_path_factory.mktemp("bank")
    reconcile_bank_lines(
        spark,
        write_books(data_dir, **tables, bank_lines=[*lines, lines[0]]),
        f"{data_dir}/output",
    )
    return Store(spark, f"{data_dir}/output")


def test_ledger_lines_are_rewritten_only_to_mark_settled_items(store):
    assert sorted(
        path.name for path in Path(store.path).glob("ledger_lines/commit=*")
    ) == ["commit=1", "commit=2"]


def test_each_accepted_line_creates_one_balanced_entry_in_company_currency(store):
    posted_lines = store.read("ledger_lines").where("origin = 'bank'")
    assert rows(
        posted_lines,
        "bank_line_id",
        "account_key",
        "partner_id",
        "balance",
        "currency",
        "amount_currency",
    ) == [
        (1, "bank", 8, 58, None, None),
        (1, "costs", 8, 2, None, None),
        (1, "receivable", 7, -60, None, None),
        (2, "bank", None, 50, "USD", 55),
        (2, "receivable", 7, -50, "USD", -55),
    ]
    assert set(rows(posted_lines, "branch_key", "unit_key", "posting_date")) == {
        ("south", "main", VALUE_DATE)
    }


def test_rejected_lines_are_stored_with_reason(store):
    assert rows(store.read("rejected_bank_lines"), "bank_line_id", "reason") == [
        (4, "counterpart_reconciled"),
        (5, "unknown_item"),
    ]


def test_settlements_are_capped_at_invoice_open_amount(store):
    actual = rows(
        store.read("bank_settlements"),
        "bank_line_id",
        "item_id",
        "amount",
        "closes_item",
        "closes_line",
    )
    assert actual == [(1, 101, 60, False, True), (2, 101, 40, True, False)]


def test_pending_payment_is_posted_and_invoice_marked_paid(store):
    assert rows(
        store.read("linked_items"), "item_id", "bank_line_id", "branch_key"
    ) == [(301, 3, "south")]
    assert rows(
        store.read("posted_payments"), "entry_id", "entry_state", "posting_date"
    ) == [(3, "posted", VALUE_DATE)]
    assert rows(store.read("paid_invoices"), "entry_id", "payment_state") == [
        (2, "paid")
    ]


def test_all_posted_payment_items_use_bank_value_date(store):
    assert (
        rows(store.read("ledger_lines").where("entry_id = 3"), "posting_date")
        == [(VALUE_DATE,)] * 2
    )


def test_ledger_records_settlement_currencies_and_marks_invoice_paid(store):
    columns = (
        "debit_currency",
        "debit_amount_currency",
        "credit_currency",
        "credit_amount_currency",
    )
    assert rows(store.read("ledger_settlements"), *columns) == [
        ("EUR", 40, "USD", 44),
        ("EUR", 60, "EUR", 60),
    ]
    assert rows(
        store.read("ledger_entries").where("entry_id = 1"), "payment_state"
    ) == [("paid",)]


def test_only_accepted_lines_create_payments_and_register_bank_accounts(store):
    payments = rows(
        store.read("remainder_payments"),
        "bank_line_id",
        "statement_position",
        "partner_type",
        "amount",
    )
    assert payments == [(1, 1, "customer", 58), (2, 2, None, 50)]
    assert rows(store.read("partner_bank_accounts")) == [
        (8, "made-up 1", 1, VALUE_DATE)
    ]


def test_late_arriving_bank_line_settles_only_remaining_amount(
    spark, books_dir, output
):
    tables = ledger(entry(1, line("receivable", 100), line("sales", -100)))
    data_dir = books_dir(**tables, bank_lines=[bank_line(2, 70, counterpart(101, 70))])
    reconcile_bank_lines(spark, data_dir, output)
    add_file(
        data_dir,
        "bank_lines",
        [bank_line(1, 80, counterpart(101, 80), value_date="2024-05-15")],
    )
    reconcile_bank_lines(spark, data_dir, output)
    assert rows(
        Store(spark, output).read("bank_settlements"), "bank_line_id", "amount"
    ) == [(1, 30), (2, 70)]
