"""Test that postings are visible to all jobs and reports that share an output directory."""

import duckdb
import pytest

from ledgerspark import Books
from ledgerspark.plans import sql_definition
from ledgerspark.plans.bookkeeping.loading import load_ledger
from ledgerspark.plans.bookkeeping.posting import (
    clearing_lines,
    post_and_report,
    post_entries,
    retag_settled_payments,
)
from ledgerspark.plans.bookkeeping.tagging import route_journals
from ledgerspark.plans.reports.ledger import trial_balance
from ledgerspark.plans.trade.orders import settle_till_orders
from ledgerspark.sources.schemas import TABLES
from tests.builders import add_file, company, entry, ledger, line, settlement
from tests.comparing import rows
from tests.stopping import SimulatedCrash

POST_IN_PLACE_SQL = f"""
    UPDATE journal_entries e SET journal_key = new_journal_key
    FROM ({sql_definition(route_journals)}) r, (SELECT unnest(journals, max_depth := 2) FROM companies) j
    WHERE r.entry_id = e.entry_id AND order_id IS NOT NULL AND j.journal_key = e.journal_key
        AND j.unit_key <> e.unit_key;
    CREATE TABLE accepted AS SELECT entry_id FROM ({sql_definition(post_entries)}) WHERE outcome = 'posted';
    UPDATE journal_entries SET entry_state = 'posted' WHERE entry_id IN (FROM accepted);
    UPDATE journal_items i SET unit_key = e.unit_key FROM journal_entries e
    WHERE e.entry_id = i.entry_id AND e.unit_key IS NOT NULL AND e.entry_id IN (FROM accepted);
    INSERT INTO journal_items BY NAME
    SELECT c.*, e.company_key, debit - credit AS balance
    FROM ({sql_definition(clearing_lines)}) c JOIN journal_entries e USING (entry_id) WHERE entry_state = 'posted';
"""


def test_reports_and_clearing_reflect_postings_even_with_loaded_ledger(
    spark, books_dir, output, tmp_path
):
    draft_entry = entry(
        1,
        line("bank", 100, "retail"),
        line("sales", -100),
        entry_state="draft",
        unit_key="trade",
    )
    data_dir = books_dir(
        **ledger(
            draft_entry,
            entry(2, line("bank", 1), line("loan", -1), posting_date="2022-01-01"),
        )
    )
    post_entries(spark, data_dir, output)
    assert clearing_lines(spark, data_dir, output).isEmpty()

    load_ledger(spark, data_dir, output=str(tmp_path))
    for input_dirs in ([output, data_dir], [output, str(tmp_path), data_dir]):
        assert rows(
            trial_balance(spark, input_dirs), "unit_key", "account_key", "closing"
        ) == [
            ("main", "bank", 1),
            ("main", "loan", -1),
            ("trade", "bank", 100),
            ("trade", "sales", -100),
        ]


def test_entry_is_cleared_again_after_new_items_arrive(spark, books_dir, output):
    cross_unit_lines = [
        line(*args)
        for amount in (100, 30)
        for args in (("bank", amount, "retail"), ("sales", -amount))
    ]
    tables = ledger(entry(1, *cross_unit_lines))
    data_dir = books_dir(
        journal_entries=tables["journal_entries"],
        journal_items=tables["journal_items"][:2],
    )
    columns = ("unit_key", "account_key", "debit", "credit")
    assert rows(clearing_lines(spark, data_dir, output), *columns) == [
        ("main", "clearing", 100, 0),
        ("retail", "clearing", 0, 100),
    ]
    add_file(data_dir, "journal_items", tables["journal_items"][2:])
    assert rows(clearing_lines(spark, data_dir, output), "debit", "credit") == [
        (0, 30),
        (30, 0),
    ]
    items = Books.open(spark, [output, data_dir]).items
    assert items.select("item_id").distinct().count() == 8
    assert rows(items.groupBy("unit_key").sum("balance")) == [
        ("main", 0),
        ("retail", 0),
    ]


def test_retagged_payment_clears_bill_in_reports(spark, books_dir, output):
    bill_lines = line("costs", 70, "trade"), line("payable", -70, "trade")
    bill = entry(1, *bill_lines, entry_type="in_invoice", unit_key="trade")
    payment_fields = {
        "journal_key": "main_bank",
        "payment_type": "outbound",
        "destination_account": "payable",
    }
    payment = entry(2, line("payable", 70), line("bank", -70), **payment_fields)
    data_dir = books_dir(
        **ledger(bill, payment), settlements=[settlement(1, 201, 102, 70)]
    )
    retag_settled_payments(spark, data_dir, output)
    assert clearing_lines(spark, data_dir, output).isEmpty()
    assert rows(
        trial_balance(spark, [output, data_dir]), "unit_key", "account_key", "closing"
    ) == [
        ("main", "bank", -70),
        ("main", "clearing", 70),
        ("trade", "clearing", -70),
        ("trade", "costs", 70),
        ("trade", "payable", 0),
    ]


@pytest.mark.parametrize(
    ("till_branch", "branch"), [("south", "south"), (None, "north")]
)
def test_pos_order_is_settled_exactly_once_after_crash(
    spark, books_dir, output, stops, till_branch, branch
):
    invoice = entry(
        1,
        line("receivable", 9),
        entry_type="out_invoice",
        payment_state="not_paid",
        order_id=1,
    )
    data_dir = books_dir(
        **ledger(invoice, entry(2, line("receivable", -4), order_id=1)),
        trade_orders=[
            {"order_id": 1, "order_kind": "pos", "company_key": "A", "till_key": "till"}
        ],
        companies=[company(tills=[{"till_key": "till", "branch_key": till_branch}])],
    )
    stops.add(f"{output}/ledger_settlements/")
    with pytest.raises(SimulatedCrash):
        settle_till_orders(spark, data_dir, output)
    assert rows(settle_till_orders(spark, data_dir, output), "amount") == [(4,)]

    books = Books.open(spark, [output, data_dir])
    assert rows(books.settlements, "debit_item_id", "credit_item_id", "amount") == [
        (101, 201, 4)
    ]
    assert rows(books.items, "item_id", "branch_key", "reconciled") == [
        (101, branch, None),
        (201, branch, True),
    ]
    assert rows(books.entries, "entry_id", "branch_key", "payment_state") == [
        (1, branch, "partial"),
        (2, branch, None),
    ]
