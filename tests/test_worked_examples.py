"""Check jobs against expected results calculated by hand from their descriptions, independently of their SQL."""

from datetime import date

import pytest

from ledgerspark import Period, Scope
from ledgerspark.jobs import discover_jobs
from ledgerspark.operators.conditional import Line
from tests.builders import (
    bank_line,
    company,
    entry,
    journal,
    ledger,
    line,
    settlement,
    unit,
    write_books,
)
from tests.comparing import rows

JOBS = discover_jobs()
MAY = date(2024, 5, 1)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a job runner over three sales, a cross-unit partial payment, three drafts and three bank lines."""

    def build_sale(entry_id, amount, posting_date, **sales_fields):
        receivable_line = line("receivable", amount, partner_id=7)
        return entry(
            entry_id,
            receivable_line,
            line("sales", -amount, **sales_fields),
            entry_type="out_invoice",
            posting_date=posting_date,
        )

    def build_draft(entry_id, journal_key, unit_key, *lines, **fields):
        return entry(
            entry_id,
            *lines,
            entry_state="draft",
            journal_key=journal_key,
            unit_key=unit_key,
            **fields,
        )

    ledger_tables = ledger(
        build_sale(1, 1000, "2023-12-15"),
        build_sale(2, 10, "2024-05-10", product_key="p", quantity=2, tax_exigible=True),
        build_sale(3, 1, "2024-05-20", product_key="p", unit_key="trade"),
        entry(
            4,
            line("bank", 400, "trade"),
            line("receivable", -400, "trade"),
            posting_date="2024-02-10",
        ),
        build_draft(5, "main_bank", "trade", line("bank", 5, None), line("sales", -5)),
        build_draft(6, "trade_bank", "retail"),
        build_draft(7, "unlisted", "main", payment_type="inbound"),
    )
    fee = {"match_kind": "write_off", "account_key": "costs", "debit": 30}
    company_config = company(
        rates=[{"currency": "USD", "rate_date": "2024-01-01", "rate": 4}]
    )
    company_config["journals"].append(journal("usd_cash", "cash", currency="USD"))
    company_config["units"] += [
        unit("twin", unit_code="MAIN"),
        unit("bare", unit_code=None, unit_name=None),
    ]
    data_dir = write_books(
        tmp_path_factory.mktemp("examples"),
        **ledger_tables,
        companies=[company_config | {"staff": [{"user_key": "ann"}]}],
        settlements=[settlement(1, 101, 402, 400, on="2024-02-10")],
        partners=[{"partner_id": 7, "partner_name": "Seven"}],
        trade_orders=[
            {"order_id": 1, "order_kind": "sale"},
            {"order_id": 2, "order_kind": "pos"},
        ],
        budgets=[{"budget_id": 8, "budget_lines": [{"line_no": 2}]}],
        bank_lines=[
            bank_line(1, 20, fee, currency="USD", amount_currency=60),
            bank_line(2, 20, fee, journal_key="usd_cash"),
            bank_line(
                3,
                20,
                fee,
                journal_key="usd_cash",
                currency="EUR",
                amount_currency=10,
                branch_key=None,
            ),
        ],
    )
    return lambda job_name, **options: JOBS[job_name](spark, data_dir, **options)


def test_ageing_trend(run):
    trend_df = run("ageing_trend").where("month(as_of_date) IN (1, 2, 5)")
    assert [
        row[1:]
        for row in rows(
            trend_df, "as_of_date", "age_bucket", "item_count", "open_amount"
        )
    ] == [(2, 1, 1000), (3, 1, 600), (1, 2, 11), (5, 1, 600)]


def test_subledger_tie_out(run):
    assert rows(run("subledger_tie_out")) == [
        ("receivable", "main", 1011, 611, 0, 400),
        ("receivable", "trade", -400, 0, 0, -400),
    ]


def test_general_ledger(run):
    assert rows(run("general_ledger"), "section", "group_key", "debit", "credit") == [
        ("initial_balance", "bank", 400, 0),
        ("initial_balance", "receivable", 1000, 400),
        ("sum", "bank", 400, 0),
        ("sum", "receivable", 1011, 400),
        ("sum", "sales", 0, 11),
        ("unaffected_earnings", "A", 0, 1000),
    ]


def test_general_ledger_comparison(run):
    comparison_df = run("general_ledger_comparison").where(
        "group_key IN ('sales', 'A')"
    )
    assert rows(comparison_df, "period_number", "section", "balance") == [
        (0, "sum", -11),
        (2, "sum", -1000),
    ]


def test_consolidated_journals(run):
    totals_df = run("consolidated_journals").where(
        "account_key IS NULL OR account_key = 'sales'"
    )
    assert rows(totals_df, "row_level", "month_start", "credit") == [
        ("account", None, 11),
        ("company_month", date(2024, 2, 1), 400),
        ("company_month", MAY, 11),
        ("journal", None, 411),
        ("month", MAY, 11),
    ]


def test_invoice_analysis(run):
    assert rows(
        run("invoice_analysis"),
        "row_level",
        "unit_key",
        "invoice_count",
        "quantity",
        "untaxed_amount",
    ) == [
        ("all", None, 2, 2, 11),
        ("branch", None, 2, 2, 11),
        ("branch_unit", "main", 1, 2, 10),
        ("branch_unit", "trade", 1, 0, 1),
        ("unit", "main", 1, 2, 10),
        ("unit", "trade", 1, 0, 1),
    ]


def test_route_journals(run):
    assert rows(
        run("route_journals"), "entry_id", "new_journal_key", "still_conflicts"
    ) == [(5, "trade_bank", False), (6, "main_bank", True), (7, None, True)]


def test_unit_from_journal(run):
    assert rows(run("unit_from_journal")) == [
        (5, "trade", "main", 1),
        (6, "retail", "trade", 0),
        (7, "main", None, 0),
    ]


def test_bank_currency_amounts(run):
    assert rows(run("bank_currency_amounts")) == [
        (1, 1, 10, "USD", 30),
        (2, 1, 7.5, "USD", 30),
        (3, 1, 30, "USD", 60),
    ]


def test_audit_setup(run):
    assert rows(run("audit_setup"), "rule_name", "record_key") == [
        ("cash_journal_unit", "usd_cash"),
        ("duplicate_unit_code", "main"),
        ("duplicate_unit_code", "twin"),
        ("user_missing_branch", "ann"),
    ]


def test_reports_each_missing_required_field_with_record_key(run):
    assert rows(run("required_field_violations")) == [
        ("bank_line", "3", "branch_key"),
        *(
            ("budget_line", "8/2", field)
            for field in ("date_from", "date_to", "planned_amount", "position_key")
        ),
        ("order", "1", "branch_key"),
        ("unit", "bare", "unit_code"),
        ("unit", "bare", "unit_name"),
        ("user", "ann", "branch_key"),
    ]


def test_profit_and_loss_with_mid_month_start(run):
    report_df = run(
        "profit_and_loss", period=Period.parse("2024-05-15..2024-05-31"), by=()
    )
    assert rows(report_df, "month_start", "income", "year_to_date") == [(MAY, 1, 11)]


def test_conditional_statement_evaluates_custom_lines_and_rejects_cycles(run):
    lines = [
        Line.from_json(
            '{"key": "rest", "sign": -1, "total_of": {"sales": 1, "trade": -1}}'
        ),
        Line(
            "sales",
            -1,
            "account.account_class = 'income' AND entry.entry_type = 'out_invoice'",
        ),
        Line("trade", -1, "unit_key = 'trade' AND company.company_currency = 'EUR'"),
    ]
    assert rows(run("conditional_statement", lines=lines)) == [
        ("A", "rest", -10, -10),
        ("A", "sales", 11, 10),
        ("A", "trade", 1, 0),
    ]
    with pytest.raises(ValueError, match="cycle"):
        run("conditional_statement", lines=[Line("loop", total_of={"loop": 1})])


def test_detail_pages_use_stored_matching_ids(run, output):
    run("reconciliation_groups", output=output)
    options = {
        "scope": Scope(accounts=["receivable"]),
        "page_size": 2,
        "matching_dir": output,
    }
    columns = (
        "listing",
        "group_key",
        "line_no",
        "page_no",
        "item_id",
        "partner_name",
        "balance",
        "matching_id",
    )
    assert rows(run("ledger_detail_pages", page_no=1, **options), *columns) == [
        ("account", "receivable", 1, 1, 402, None, -400, 101),
        ("account", "receivable", 2, 1, 201, "Seven", 10, None),
        ("attributed", "7", 1, 1, 402, "Seven", -400, 101),
    ]
    assert rows(
        run("ledger_detail_pages", page_no=2, **options),
        "line_no",
        "page_no",
        "item_id",
    ) == [(3, 2, 301)]


def test_repeated_export_has_no_duplicates_when_read_as_plain_parquet(
    spark, run, output
):
    for _ in range(2):
        run(
            "export_branch_report",
            branch_name="North",
            file_formats=["parquet"],
            output=output,
        )
    assert spark.read.parquet(f"{output}/branch_report_parquet").count() == 8


def test_financial_statement_handles_deeply_nested_layout(spark, books_dir):
    layout = [
        {"line_key": str(n), "parent_key": str(n - 1), "title": "Line", "line_sign": -1}
        for n in range(2000)
    ]
    layout[-1]["code_prefixes"] = ["4", "40"]
    data_dir = books_dir(
        **ledger(entry(1, line("sales", -5))), companies=[company(report_lines=layout)]
    )
    statement_df = JOBS["financial_statement"](spark, data_dir)
    assert rows(statement_df, "line_depth", "amount") == [
        (depth, 5 if depth % 2 else -5) for depth in range(2000)
    ]
