"""Tests for the period close, using a worked example and invariants that must hold for any input."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerspark import Books, Period, Store
from ledgerspark.plans import sql_definition
from ledgerspark.plans.bookkeeping.closing import get_close_folder, period_close
from ledgerspark.plans.controls.audits import audit_ledger
from ledgerspark.plans.receivables.ageing import aged_payables
from ledgerspark.plans.receivables.partners import partner_ledger
from ledgerspark.plans.reports.journals import tax_report
from ledgerspark.plans.reports.ledger import general_ledger, trial_balance
from ledgerspark.plans.reports.statements import balance_sheet, financial_statement
from ledgerspark.sources.overlay import AMENDMENT_TABLES, GENERATED_ID_START
from ledgerspark.sources.schemas import TABLES
from tests.builders import (
    add_file,
    bank_line,
    company,
    entry,
    ledger,
    line,
    write_books,
)
from tests.comparing import query_duckdb, rows
from tests.stopping import SimulatedCrash

QUARTER = Period.quarter(2024, 2)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    """Run a quarterly close on a small dataset and return its input and output folders."""
    pending_payment = {
        "entry_state": "draft",
        "journal_key": "slow_bank",
        "payment_type": "inbound",
    }
    request = {
        "payment_type": "outbound",
        "payment_amount": 40,
        "destination_account": "payable",
        "invoice_ids": [2],
    }
    invoice = {"entry_type": "out_invoice", "payment_state": "in_payment"}
    bill = {
        "entry_state": "draft",
        "unit_key": "trade",
        "entry_name": "/",
        "payment_state": "in_payment",
    }
    usd_fields = {"partner_id": 8, "currency": "USD", "amount_currency": 200}
    entries = ledger(
        entry(1, line("receivable", 100, partner_id=7), line("sales", -100), **invoice),
        entry(2, line("costs", 40, None), line("payable", -40, None), **bill),
        entry(3, entry_state="draft", journal_key="main_bank", **request),
        entry(
            4, line("bank", 9), line("sales", -8), invoice_ids=[2], **pending_payment
        ),
        entry(
            5,
            line("bank", 3),
            line("sales", -3),
            entry_state="draft",
            posting_date="2024-07-01",
        ),
        entry(
            6, line("bank", 20), line("sales", -20), invoice_ids=[1], **pending_payment
        ),
        entry(7, line("bank", 2000), line("sales", -2000), **pending_payment),
        entry(
            8,
            line("receivable", 100, "retail", **usd_fields),
            line("sales", -100, "retail"),
            **invoice,
        ),
        entry(9, line("machines", 7), line("loan", -7), posting_date="2022-03-01"),
    )
    expense = {
        "memo": "Taxi",
        "user_key": "ann",
        "unit_key": "main",
        "unit_amount": 5,
        "quantity": 1,
        "payable_account": "payable",
    }
    rate = {"currency": "USD", "rate_date": "2024-06-30", "rate": 4}
    partial_match = {"match_kind": "counterpart", "item_id": 801, "credit": 100}
    folder = tmp_path_factory.mktemp("close")
    data = write_books(
        folder,
        **entries,
        companies=[
            company(staff=[{"user_key": "ann", "branch_key": "north"}], rates=[rate])
        ],
        expenses=[
            {
                **expense,
                "expense_id": 1,
                "sheet_id": 1,
                "expense_date": "2024-06-30",
                "account_key": "costs",
            },
            {**expense, "expense_id": 2, "sheet_id": 2, "expense_date": "2024-06-30"},
        ],
        bank_lines=[
            bank_line(
                1, 100, {"match_kind": "counterpart", "item_id": 101, "credit": 100}
            ),
            bank_line(2, 20, {"match_kind": "payment", "item_id": 601}),
            bank_line(3, 9, {"match_kind": "payment", "item_id": 401}),
            bank_line(4, 50, partial_match, currency="USD", amount_currency=100),
        ],
    )
    period_close(spark, data, output=f"{folder}/output")
    return data, get_close_folder(f"{folder}/output", QUARTER)


def test_close_posts_only_due_and_valid_drafts(spark, example):
    store = Store(spark, example[1])
    books = Books.open(spark, example[::-1])
    assert rows(
        books.entries, "entry_id", "entry_state", "entry_name", "entry_key"
    ) == [
        (1, "posted", "E1", None),
        (2, "posted", "GENERAL/2024/2", None),
        (3, "posted", "E3", None),
        (4, "draft", "E4", None),
        (5, "draft", "E5", None),
        (6, "posted", "E6", None),
        (7, "draft", "E7", None),
        (8, "posted", "E8", None),
        (9, "posted", "E9", None),
        (GENERATED_ID_START + 1, "posted", "MAIN_BANK/2024/A1", "bank_line/1"),
        (GENERATED_ID_START + 2, "posted", "MAIN_BANK/2024/A2", "bank_line/4"),
        (GENERATED_ID_START + 3, "posted", "BILLS/2024/A3", "sheet/1"),
    ]
    assert rows(store.read("rejected_documents")) == [("sheet/2", "no_company")]
    assert (
        rows(books.items.where("entry_id = 6"), "posting_date")
        == [(date(2024, 6, 1),)] * 2
    )


def test_statements_reflect_updated_ledger(spark, example):
    store = Store(spark, example[1])
    closing_balances = dict(
        rows(store.read("trial_balance").groupBy("account_key").sum("closing"))
    )
    assert (closing_balances.pop("machines"), closing_balances.pop("loan")) == (7, -7)
    assert closing_balances == {
        "bank": 130,
        "receivable": 50,
        "payable": -5,
        "clearing": 0,
        "sales": -220,
        "costs": 45,
    }
    assert rows(store.read("balance_sheet"), "unit_key", "imbalance") == [
        ("main", 0),
        ("retail", 0),
        ("trade", 0),
    ]
    assert rows(store.read("aged_receivables"), "item_id", "period2") == [(801, 25)]
    assert rows(store.read("ledger_violations"), "rule_name", "record_id") == [
        ("entry_unbalanced", 4)
    ]


def test_payments_and_bank_lines_settle_in_invoice_unit_and_currency(spark, example):
    books = Books.open(spark, example[::-1])
    currency_columns = (
        "debit_currency",
        "debit_amount_currency",
        "credit_currency",
        "credit_amount_currency",
    )
    assert rows(books.settlements, "amount", *currency_columns) == [
        (40, "EUR", 40, "EUR", 40),
        (50, "USD", 100, "USD", 100),
        (100, "EUR", 100, "EUR", 100),
    ]
    assert rows(
        books.items.where("bank_line_id = 4"), "account_key", "unit_key", "balance"
    ) == [
        ("bank", "main", 50),
        ("clearing", "main", -50),
        ("clearing", "retail", 50),
        ("receivable", "retail", -50),
    ]
    assert rows(books.entries.where("entry_id = 8"), "payment_state") == [("partial",)]


def test_close_writes_only_changed_items_and_leaves_rejected_payment_unmatched(
    spark, example
):
    changed_df = Store(spark, example[1]).read("ledger_lines").where("origin = 'item'")
    assert dict(rows(changed_df, "item_id", "bank_line_id")) == {
        101: None,
        201: None,
        202: None,
        601: 2,
        602: None,
    }


def test_close_rerun_fails_when_input_has_changed(spark, example, tmp_path):
    data, close_folder = example
    assert period_close(spark, data, output=str(Path(close_folder).parent)).count() > 0
    add_file(
        tmp_path,
        "journal_entries",
        ledger(entry(1, entry_state="draft"))["journal_entries"],
    )
    with pytest.raises(ValueError, match="have changed"):
        period_close(
            spark, [str(tmp_path), data], output=str(Path(close_folder).parent)
        )


def test_next_close_is_incremental_and_does_not_duplicate_postings(
    spark, example, output
):
    data, close_folder = example
    period_close(spark, [close_folder, data], Period.quarter(2024, 3), output)
    q2_store = Store(spark, close_folder)
    q3_store = Store(spark, get_close_folder(output, Period.quarter(2024, 3)))
    before = Books.open(spark, [close_folder, data])
    after = Books.open(spark, [q3_store.path, close_folder, data])
    assert rows(after.items, "item_id", "balance") == rows(
        before.items, "item_id", "balance"
    )
    assert rows(after.settlements) == rows(before.settlements)
    assert rows(after.entries.where("entry_state = 'draft'"), "entry_id") == [
        (4,),
        (7,),
    ]
    assert rows(q3_store.read("rejected_documents")) == rows(
        q2_store.read("rejected_documents")
    )


@pytest.fixture(scope="module")
def messy_close(cluster_like, messy_dir, tmp_path_factory, stops):
    """Close the messy books, retrying after a simulated crash.

    Return the output store and the path to a Parquet export of the closed books.
    """
    folder = tmp_path_factory.mktemp("messy-close")
    close_folder = get_close_folder(f"{folder}/output", QUARTER)
    stops.add(f"{close_folder}/ledger_settlements/")
    with pytest.raises(SimulatedCrash):
        period_close(cluster_like, messy_dir, output=f"{folder}/output")
    period_close(cluster_like, messy_dir, output=f"{folder}/output")
    books = Books.open(cluster_like, [close_folder, messy_dir])
    for name, schema in TABLES.items():
        books.load(name).select(schema.names).write.parquet(
            f"{folder}/books/{name}.parquet"
        )
    return Store(cluster_like, close_folder), f"{folder}/books"


def test_restart_builds_only_incomplete_tables(messy_close):
    store, _ = messy_close
    assert {path.parent.name for path in Path(store.path).glob("*/commit=2")} == set(
        AMENDMENT_TABLES.values()
    )
    row_counts = dict(rows(store.read("close_summary"), "table_name", "row_count"))
    assert row_counts["ledger_lines"] == store.read("ledger_lines").count() > 0


@pytest.mark.parametrize(
    "violations",
    [
        "SELECT item_id FROM journal_items GROUP BY 1 HAVING count(*) > 1 OR item_id IS NULL",
        "SELECT entry_id FROM journal_entries GROUP BY 1 HAVING count(*) > 1 OR entry_id IS NULL",
        "SELECT settlement_id FROM settlements GROUP BY 1 HAVING count(*) > 1 OR settlement_id IS NULL",
        "FROM journal_items ANTI JOIN journal_entries USING (entry_id, company_key, journal_key, posting_date)",
        "FROM journal_items ANTI JOIN accounts USING (account_key, company_key)",
        "FROM journal_items WHERE balance IS DISTINCT FROM debit - credit",
        "FROM settlements ANTI JOIN journal_items ON item_id = debit_item_id",
        "FROM settlements ANTI JOIN journal_items ON item_id = credit_item_id",
    ],
)
def test_closed_books_satisfy_integrity_constraints(messy_close, violations):
    assert query_duckdb(messy_close[1], violations)[1] == []


def test_close_preserves_all_items_and_adds_only_balanced_lines(
    cluster_like, messy_dir, messy_close
):
    store, _ = messy_close
    source_df, closed_df = (
        Books.open(cluster_like, folders).items
        for folders in (messy_dir, [store.path, messy_dir])
    )
    generated_df = store.read("ledger_lines").where("origin != 'item'")
    columns = ("item_id", "account_key", "balance")
    assert rows(closed_df, *columns) == rows(source_df, *columns) + rows(
        generated_df, *columns
    )
    assert rows(
        generated_df.groupBy("entry_id")
        .agg(F.sum("balance"))
        .drop("entry_id")
        .distinct()
    ) == [(0,)]


def test_close_introduces_no_new_audit_violations(messy_dir, messy_close):
    existing_violations = query_duckdb(messy_dir, sql_definition(audit_ledger))[1]
    assert (
        set(rows(messy_close[0].read("ledger_violations"))) - set(existing_violations)
        == set()
    )


def test_unpostable_payment_does_not_mark_invoice_paid(spark, example):
    states = dict(
        rows(Books.open(spark, example[::-1]).entries, "entry_id", "payment_state")
    )
    assert (states[1], states[2]) == ("paid", "in_payment")
