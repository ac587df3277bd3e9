"""Example-based tests for reports, including options not covered by the SQL definitions."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from ledgerspark import Books, Period, Scope
from ledgerspark.operators import statements as statement_operators
from ledgerspark.operators.invoices import REFUND_TYPES, InvoiceFilter
from ledgerspark.plans import sql_definition
from ledgerspark.plans.budgeting import budgets
from ledgerspark.plans.receivables import ageing, partners
from ledgerspark.plans.reports import cash, invoices, journals, statements
from ledgerspark.plans.reports import ledger as ledger_reports
from tests.builders import company, entry, ledger, line, settlement
from tests.comparing import query_duckdb, rows

QUARTER = Period.quarter(2024, 2)


def sale(entry_id, amount, posting_date="2024-05-10", **fields):
    receivable_line = line("receivable", amount, partner_id=1)
    revenue_line = line("sales", -Decimal(amount), product_key="P")
    return entry(
        entry_id,
        receivable_line,
        revenue_line,
        **{"entry_type": "out_invoice", "posting_date": posting_date, **fields},
    )


def read_rows_in_file_order(directory, *columns):
    tables = (
        pq.read_table(path, columns=list(columns))
        for path in sorted(Path(directory).glob("*.parquet"))
    )
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def test_items_are_rounded_before_aggregation(spark, books_dir):
    input_dir = books_dir(
        **ledger(*(sale(n, "0.01") for n in (1, 2, 3))),
        companies=[company(report_rate="0.5")],
    )
    closing = dict(
        rows(ledger_reports.trial_balance(spark, input_dir), "account_key", "closing")
    )
    assert closing == {"receivable": Decimal("0.03"), "sales": Decimal("-0.03")}


@pytest.mark.parametrize(
    ("first_month", "on_account", "unaffected"), [(1, -110, -1), (4, -100, -11)]
)
def test_prior_fiscal_year_income_rolls_into_unaffected_earnings(
    spark, books_dir, first_month, on_account, unaffected
):
    input_dir = books_dir(
        **ledger(sale(1, 1, "2023-12-31"), sale(2, 10, "2024-01-01"), sale(3, 100))
    )
    period = replace(QUARTER, first_fiscal_month=first_month)
    closing = dict(
        rows(
            ledger_reports.trial_balance(spark, input_dir, period),
            "account_key",
            "closing",
        )
    )
    assert closing == {
        "receivable": 111,
        "sales": on_account,
        "unaffected_earnings": unaffected,
    }
    balance_sheet = statements.balance_sheet(
        spark, input_dir, by=["branch_key"], first_fiscal_month=first_month
    )
    assert rows(balance_sheet) == [
        ("A", "north", 111, 0, 0, -unaffected, -on_account, 0)
    ]
    assert rows(
        statements.profit_and_loss(spark, input_dir, period),
        "net_result",
        "year_to_date",
    ) == [(100, -on_account)]


def test_trial_balance_can_exclude_zero_balance_accounts(spark, books_dir):
    input_dir = books_dir(
        **ledger(sale(1, 10), entry(2, line("bank", 10), line("receivable", -10)))
    )
    assert rows(
        ledger_reports.trial_balance(spark, input_dir, by=[], display="not_zero"),
        "account_key",
    ) == [("bank",), ("sales",)]


def test_ledger_lines_are_written_sorted_by_account_date_and_id(
    cluster_like, messy_dir, output
):
    ledger_reports.general_ledger_lines(cluster_like, messy_dir, output=output)
    commit_dir = Path(output, "general_ledger_lines/commit=1")
    stored_rows = read_rows_in_file_order(
        commit_dir, "account_key", "posting_date", "item_id"
    )
    assert len(list(commit_dir.glob("*.parquet"))) > 1
    assert stored_rows == sorted(stored_rows)


def test_running_balance_can_be_ordered_by_journal(spark, books_dir):
    entries = (
        sale(1, 1, "2024-03-01"),
        sale(2, 10, "2024-04-01"),
        sale(3, 100, journal_key="bills"),
    )
    lines = ledger_reports.general_ledger_lines(
        spark,
        books_dir(**ledger(*entries)),
        scope=Scope(accounts=["receivable"]),
        sort="journal_partner",
    )
    assert rows(lines, "item_id", "running_balance") == [(201, 111), (301, 101)]


def test_journal_audit_is_partitioned_by_journal_and_sorted(
    cluster_like, messy_dir, messy_tables, output
):
    journals.journal_audit(cluster_like, messy_dir, sort="date", output=output)
    items = sorted(
        messy_tables["journal_items"],
        key=lambda item: (item["posting_date"], item["item_id"]),
    )
    period_items = [
        item for item in items if QUARTER.start <= item["posting_date"] <= QUARTER.end
    ]
    for journal in {item["journal_key"] for item in period_items}:
        expected_ids = [
            item["item_id"] for item in period_items if item["journal_key"] == journal
        ]
        stored_rows = read_rows_in_file_order(
            f"{output}/journal_audit/commit=1/journal_key={journal}",
            "line_no",
            "item_id",
        )
        assert stored_rows == list(enumerate(expected_ids, start=1))


def test_item_with_debit_and_credit_settlements_is_not_double_counted(spark, books_dir):
    settlements = [
        settlement(1, 101, 901, 10),
        settlement(2, 101, 902, 20),
        settlement(3, 903, 101, 5),
    ]
    input_dir = books_dir(
        **ledger(sale(1, 100)),
        settlements=[*settlements, settlement(4, 101, 904, 75, "2024-07-01")],
    )
    assert rows(ageing.aged_receivables(spark, input_dir)) == [
        (101, 1, "normal", date(2024, 5, 10), 0, 0, 75, 0, 0, 0)
    ]
    assert rows(ageing.aged_receivable_totals(spark, input_dir, age_limits=[51])) == [
        (1, 1, 75, 0, 75)
    ]
    assert ageing.aged_receivables(spark, input_dir, date(2024, 7, 1)).isEmpty()


def test_foreign_currency_residual_is_revalued_at_latest_valid_rate(spark, books_dir):
    rates = {"2024-01-01": 4, "2024-06-01": 2, "2024-06-20": 0, "2024-07-01": 9}
    input_dir = books_dir(
        **ledger(
            entry(
                1,
                line(
                    "receivable", 50, partner_id=1, currency="USD", amount_currency=200
                ),
            )
        ),
        settlements=[
            settlement(
                1, 101, 901, "12.5", debit_currency="USD", debit_amount_currency=50
            )
        ],
        companies=[
            company(
                rates=[
                    {"currency": "USD", "rate_date": day, "rate": rate}
                    for day, rate in rates.items()
                ]
            )
        ],
    )
    assert rows(ageing.aged_receivable_totals(spark, input_dir), "total") == [(75,)]
    assert rows(ageing.foreign_currency_exposure(spark, input_dir)) == [
        ("A", "north", "USD", 1, 150, 37.5, 75, 37.5)
    ]


def test_partner_filter_keeps_attributed_payments(spark, books_dir):
    receipt = entry(2, line("bank", 30), line("receivable", -30))
    entries = sale(1, 100), receipt, entry(3, line("receivable", 7, partner_id=2))
    input_dir = books_dir(
        **ledger(*entries),
        settlements=[settlement(1, 101, 202, 25), settlement(2, 301, 202, 5)],
    )
    assert rows(
        partners.partner_ledger(spark, input_dir, scope=Scope(partners=[1]))
    ) == [(1, 0, 100, 0, 0, -25, 75)]


def test_cash_flow_statement_allocates_partial_payments_to_invoice_accounts(
    spark, books_dir
):
    entries = ledger(
        entry(1, line("bank", 2000), line("loan", -2000), posting_date="2024-03-31"),
        sale(2, 1000, "2024-02-01"),
        entry(3, line("bank", 500), line("receivable", -500)),
        entry(4, line("machines", 900), line("payable", -900)),
        entry(5, line("payable", 300), line("bank", -300)),
        entry(6, line("loan", 50), line("bank", -50)),
        entry(7, line("bank", 7), line("clearing", -7)),
        entry(8, line("bank", 1), line("sales", -1, None)),
    )
    input_dir = books_dir(
        **entries,
        settlements=[settlement(1, 201, 302, 500), settlement(2, 501, 402, 300)],
    )
    assert rows(cash.cash_flow_statement(spark, input_dir)) == [
        (1, "opening_cash", 2000),
        (2, "operating", 500),
        (3, "investing", -300),
        (4, "financing", -50),
        (5, "unclassified", 7),
        (6, "unexplained_difference", 1),
        (7, "closing_cash", 2158),
    ]


def test_cash_is_not_reallocated_when_settled_account_nets_to_zero(spark, books_dir):
    refund = entry(1, line("receivable", 100), line("bank", -100))
    entries = refund, entry(2, line("receivable", -200), line("receivable", 200))
    input_dir = books_dir(
        **ledger(*entries), settlements=[settlement(1, 101, 201, 100)]
    )
    assert rows(cash.cash_flow_allocated(spark, input_dir)) == [("receivable", 100)]


def test_cash_flow_statement_matches_component_sql_definitions(cluster_like, messy_dir):
    balances_sql, direct_sql, allocated_sql = map(
        sql_definition,
        (cash.cash_balances, cash.cash_flow_direct, cash.cash_flow_allocated),
    )
    _, [(opening, closing)] = query_duckdb(
        messy_dir, f"SELECT sum(opening), sum(closing) FROM ({balances_sql})"
    )
    _, flows = query_duckdb(
        messy_dir,
        f"""SELECT section, -sum(amount) FROM (
            SELECT coalesce(cash_flow_section, 'unclassified') AS section,
                round(sum(amount::DECIMAL(38, 6)), 2) AS amount
            FROM (FROM ({direct_sql}) UNION ALL FROM ({allocated_sql})) JOIN accounts USING (account_key)
            GROUP BY account_key, section) GROUP BY section""",
    )
    unexplained = closing - opening - sum(amount for _, amount in flows)
    expected = dict(
        flows,
        opening_cash=opening,
        closing_cash=closing,
        unexplained_difference=unexplained,
    )
    assert (
        dict(
            rows(cash.cash_flow_statement(cluster_like, messy_dir), "section", "amount")
        )
        == expected
    )


def test_statement_line_supports_custom_filter_condition(spark, books_dir):
    layout = [
        {"line_key": "all", "title": "All", "line_sign": -1},
        {
            "line_key": "sales",
            "parent_key": "all",
            "title": "Sales",
            "line_sign": 1,
            "code_prefixes": ["4"],
        },
        {
            "line_key": "grants",
            "parent_key": "all",
            "title": "Grants",
            "line_sign": -1,
            "code_prefixes": ["4"],
        },
    ]
    items = (
        line("sales", -100, tax_exigible=True),
        line("sales", -10),
        line("costs", 1, memo="grant", tax_exigible=True),
    )
    books = Books.open(
        spark,
        books_dir(**ledger(entry(1, *items)), companies=[company(report_lines=layout)]),
    )
    statement = statement_operators.financial_statement(
        books,
        Scope(),
        {"amount": QUARTER},
        conditions={"grants": expr("memo = 'grant'")},
        exigible_only=True,
    )
    assert rows(statement, "line_key", "line_depth", "amount") == [
        ("all", 0, 101),
        ("grants", 1, -1),
        ("sales", 1, -100),
    ]


def test_statement_debit_and_credit_rollup_ignores_line_sign(spark, books_dir):
    layout = [
        {"line_key": "all", "title": "All", "line_sign": -1},
        {
            "line_key": "sales",
            "parent_key": "all",
            "title": "Sales",
            "line_sign": 1,
            "code_prefixes": ["4"],
        },
    ]
    entries = ledger(sale(1, 100), sale(2, -30), sale(3, 5, "2023-05-10"))
    input_dir = books_dir(**entries, companies=[company(report_lines=layout)])
    statement = statements.financial_statement(spark, input_dir, debit_credit=True)
    columns = ("line_key", "debit", "credit", "amount", "comparison_amount")
    assert rows(statement, *columns) == [
        ("all", 30, 100, 70, 5),
        ("sales", 30, 100, -70, -5),
    ]


def test_tax_report_counts_item_in_each_overlapping_period(spark, books_dir):
    taxed_entry = entry(
        1, line("sales", -100, tax_keys=["vat"]), line("loan", -20, tax_line_key="vat")
    )
    input_dir = books_dir(
        **ledger(taxed_entry),
        companies=[company(taxes=[{"tax_key": "vat", "tax_name": "VAT"}])],
    )
    report = journals.tax_report(
        spark,
        input_dir,
        comparisons=[Period.year(2023), Period.year(2024)],
        by_account=False,
    )
    assert rows(report) == [("vat", 0, "VAT", -100, -20), ("vat", 2, "VAT", -100, -20)]


@pytest.mark.parametrize(
    ("chosen", "amount"),
    [
        (InvoiceFilter(), 1111),
        (InvoiceFilter(salesperson="ann"), 11),
        (InvoiceFilter(entry_types=REFUND_TYPES), 1000),
        (InvoiceFilter(partner_trees=[2]), 110),
        (InvoiceFilter(categories=["goods/tools"]), 101),
    ],
)
def test_filters_invoices_by_salesperson_type_partner_tree_and_category(
    spark, books_dir, chosen, amount
):
    def make_invoice(entry_id, category, **fields):
        sales_line = line(
            "sales", -(10 ** (entry_id - 1)), product_key="P", product_category=category
        )
        return entry(
            entry_id,
            sales_line,
            **{"entry_type": "out_invoice", "partner_id": entry_id, **fields},
        )

    entries = ledger(
        make_invoice(1, "goods/tools", user_key="ann"),
        make_invoice(2, "goods/toolsets", user_key="ann"),
        make_invoice(3, "goods/tools/hand"),
        make_invoice(4, None, entry_type="in_refund"),
    )
    partner_hierarchy = [
        {"partner_id": partner_id, "parent_id": parent_id}
        for partner_id, parent_id in {1: None, 2: 1, 3: 2, 4: 1}.items()
    ]
    breakdown = invoices.invoice_breakdown(
        spark, books_dir(**entries, partners=partner_hierarchy), chosen=chosen, by=[]
    )
    assert rows(breakdown, "untaxed_amount") == [(amount,)]


def test_budget_proration_at_midpoint_with_paid_date_and_within_window(
    spark, books_dir
):
    budget_line = {
        "position_key": "p",
        "analytic_key": "a",
        "date_from": "2024-01-01",
        "date_to": "2024-01-11",
        "planned_amount": 1000,
    }
    lines = [
        {**budget_line, "line_no": line_no, "paid_date": paid_date}
        for line_no, paid_date in enumerate([None, "2024-01-10", "2024-01-11"])
    ]
    actuals = [
        {"analytic_key": "a", "line_date": day, "amount": amount}
        for day, amount in [("2024-01-01", 400), ("2024-01-12", 9)]
    ]
    input_dir = books_dir(
        **ledger(entry(1, line("sales", -409, analytic_lines=actuals))),
        budgets=[
            {
                "budget_id": 1,
                "budget_name": "B",
                "company_key": "A",
                "budget_state": "draft",
                "budget_lines": lines,
            }
        ],
        companies=[
            company(
                positions=[
                    {
                        "position_key": "p",
                        "position_name": "Sales",
                        "account_keys": ["sales"],
                    }
                ]
            )
        ],
    )
    report = budgets.budget_vs_actuals(spark, input_dir, datetime(2024, 1, 6))
    assert rows(report, "line_no", "theoretical_amount", "achievement") == [
        (0, 500, 80),
        (1, 1000, 40),
        (2, 0, 0),
    ]
    window_report = budgets.budget_window(
        spark, input_dir, Period.parse("2024-01-09..2024-01-31"), "SALE", ["a"]
    )
    assert rows(window_report, "actual_amount", "theoretical_amount") == [(9, 200)] * 3
