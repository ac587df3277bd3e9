"""Tests for invoice payments, using worked examples and a sequential allocation reference."""

import random
from datetime import date
from decimal import Decimal

import pytest

from ledgerspark import Books
from ledgerspark.operators import allocation
from ledgerspark.plans.bookkeeping.posting import (
    refresh_payment_states,
    settle_payments,
)
from ledgerspark.plans.receivables.ageing import aged_payables
from tests.builders import entry, ledger, line, settlement, write_books
from tests.comparing import row_multiset, rows
from tests.stopping import SimulatedCrash

PAYMENT_DATE = date(2024, 5, 20)


def make_bill(entry_id, unit_key, *amounts, **fields):
    """Build a vendor bill whose partner ID equals its entry ID. Instalments fall due in reverse order."""
    payable_lines = (
        line(
            "payable",
            -amount,
            unit_key,
            partner_id=entry_id,
            maturity_date=f"2024-06-{20 - index}",
            **fields,
        )
        for index, amount in enumerate(amounts)
    )
    header = {
        "entry_type": "in_invoice",
        "unit_key": unit_key,
        "payment_state": "not_paid",
    }
    return entry(
        entry_id, *payable_lines, line("costs", sum(amounts), unit_key), **header
    )


def payment(entry_id, amount, *invoice_ids, journal_key="main_bank"):
    request = {
        "payment_type": "outbound",
        "payment_amount": amount,
        "destination_account": "payable",
    }
    header = {
        "entry_state": "draft",
        "journal_key": journal_key,
        "posting_date": PAYMENT_DATE,
        "partner_id": invoice_ids[0],
    }
    return entry(entry_id, invoice_ids=list(invoice_ids), **request, **header)


@pytest.fixture(scope="module")
def paid(spark, tmp_path_factory, stops):
    """Settle sample bills, retrying after a simulated crash, and return the data folders and matched rows."""
    bills = (
        make_bill(1, "trade", 115),
        make_bill(2, "retail", 115),
        make_bill(3, "main", 60, 40),
        make_bill(4, "main", 10),
    )
    usd_bill = make_bill(5, "main", 100, currency="USD", amount_currency=-200)
    payments = (
        payment(11, 115, 1),
        payment(12, 115, 2),
        payment(13, 50, 3),
        payment(14, 20, 3, 1),
        payment(15, 25, 5),
    )
    folder = tmp_path_factory.mktemp("payments")
    data = write_books(
        folder,
        **ledger(
            *bills, usd_bill, *payments, payment(16, 12, 4, journal_key="slow_bank")
        ),
    )
    stops.add(f"{folder}/output/ledger_lines/commit=2/")
    with pytest.raises(SimulatedCrash):
        settle_payments(spark, data, f"{folder}/output")
    return [f"{folder}/output", data], rows(
        settle_payments(spark, data, f"{folder}/output")
    )


def test_payments_are_allocated_by_earliest_due_date(paid):
    assert paid[1] == [
        (11, 101, 1, 115, PAYMENT_DATE, "paid"),
        (12, 201, 2, 115, PAYMENT_DATE, "paid"),
        (13, 301, 3, 10, PAYMENT_DATE, "partial"),
        (13, 302, 3, 40, PAYMENT_DATE, "partial"),
        (14, 301, 3, 20, PAYMENT_DATE, "partial"),
        (15, 501, 5, 25, PAYMENT_DATE, "partial"),
        (16, 401, 4, 10, PAYMENT_DATE, "in_payment"),
    ]


def test_books_reflect_payments_and_outstanding_balances(spark, paid):
    books = Books.open(spark, paid[0])
    line_counts = dict(
        rows(books.items.where("entry_id > 10").groupBy("entry_id").count())
    )
    assert line_counts == {11: 4, 12: 4, 13: 2, 14: 2, 15: 2, 16: 2}
    assert rows(books.entries.where("entry_state = 'draft'"), "entry_id") == [(16,)]
    states = dict(
        rows(books.entries.where("entry_id < 10"), "entry_id", "payment_state")
    )
    assert states == {1: "paid", 2: "paid", 3: "partial", 4: "in_payment", 5: "partial"}
    assert rows(books.items.where("reconciled AND entry_id < 10"), "item_id") == [
        (101,),
        (201,),
        (302,),
        (401,),
    ]
    assert books.settlements.count() == 7
    currency_columns = (
        "debit_currency",
        "debit_amount_currency",
        "credit_currency",
        "credit_amount_currency",
    )
    assert rows(books.settlements.where("credit_item_id = 501"), *currency_columns) == [
        ("EUR", 25, "USD", 50)
    ]
    assert rows(aged_payables(spark, paid[0]), "partner_id", "total") == [
        (3, 30),
        (5, 150),
    ]


def test_refresh_updates_only_payment_state_and_is_idempotent(spark, books_dir, output):
    entries = ledger(
        make_bill(1, "main", 50),
        make_bill(2, "main", 50),
        entry(3, line("payable", 20), line("bank", -20)),
    )
    data = books_dir(**entries, settlements=[settlement(1, 301, 101, 20)])
    actual = rows(refresh_payment_states(spark, data, output))
    assert actual == [(1, 50, 30, "partial", True), (2, 50, 50, "not_paid", False)]
    assert rows(refresh_payment_states(spark, data, output), "changed") == [
        (False,),
        (False,),
    ]
    before, after = (
        Books.open(spark, folders).entries for folders in (data, [output, data])
    )
    assert row_multiset(after.drop("payment_state", "entry_key")) == row_multiset(
        before.drop("payment_state")
    )


def test_parallel_allocation_matches_sequential_reference(cluster_like):
    rng = random.Random(4)
    amounts = {item_id: Decimal(rng.randint(1, 30)) for item_id in range(1, 200)} | {
        100: Decimal(400)
    }
    pairs = [
        (payment_id, item_id)
        for payment_id in range(1, 100)
        for item_id in sorted({100, *rng.sample(range(100, 200), 2)})
    ]
    residuals, expected = dict(amounts), []
    for payment_id, item_id in pairs:
        if amount := min(residuals[payment_id], residuals[item_id]):
            expected.append(
                (payment_id, item_id, amount, residuals[payment_id], residuals[item_id])
            )
            residuals[payment_id], residuals[item_id] = (
                residuals[payment_id] - amount,
                residuals[item_id] - amount,
            )

    item_type = "struct<item_id: bigint, size: decimal(18,2)>"
    candidates = [
        ((payment_id, amounts[payment_id]), (item_id, amounts[item_id]))
        for payment_id, item_id in pairs
    ]
    allocated_df = allocation.allocate_in_order(
        cluster_like.createDataFrame(
            candidates, f"payment {item_type}, item {item_type}"
        )
    )
    assert (
        rows(
            allocated_df,
            "payment.item_id",
            "item.item_id",
            "amount",
            "payment_left",
            "item_left",
        )
        == expected
    )
