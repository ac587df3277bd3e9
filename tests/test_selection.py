"""Tests for scope filters and per-user row-level visibility."""

import pytest

from ledgerspark import Books, Period, Scope
from ledgerspark.operators import selection, visibility
from ledgerspark.plans.controls.access import visible_dimensions
from tests.builders import company, entry, ledger, line, make_company, unit, write_books
from tests.comparing import query_duckdb, rows

ACCOUNT_FILTER_SQL = "account_key IN (SELECT account_key FROM accounts WHERE {})"
COST_CENTRE_TAG_FILTER_SQL = """analytic_key IN (
    SELECT analytic_key FROM (SELECT unnest(analytic_accounts, max_depth := 2) FROM companies)
    WHERE list_contains(tag_keys, 'pilot'))"""


@pytest.mark.parametrize(
    ("filters", "condition"),
    [
        (
            {"include_untagged": False},
            "branch_key IS NOT NULL AND unit_key IS NOT NULL",
        ),
        (
            {"state": "draft"},
            "entry_id IN (SELECT entry_id FROM journal_entries WHERE entry_state = 'draft')",
        ),
        ({"companies": ["C02", "C05"]}, "company_key IN ('C02', 'C05')"),
        (
            {"branches": ["C01-B2"], "units": ["C01-U1"]},
            "branch_key = 'C01-B2' AND unit_key = 'C01-U1'",
        ),
        ({"journals": ["C01-J3"]}, "journal_key = 'C01-J3'"),
        ({"journal_types": ["cash"]}, "journal_key LIKE '%-J6'"),
        (
            {"accounts": ["C01-bank"], "partners": [1]},
            "account_key = 'C01-bank' AND partner_id = 1",
        ),
        (
            {"account_types": ["payable"]},
            ACCOUNT_FILTER_SQL.format("internal_type = 'payable'"),
        ),
        (
            {"account_classes": ["equity"]},
            ACCOUNT_FILTER_SQL.format("account_class = 'equity'"),
        ),
        (
            {"account_tags": ["trade"]},
            ACCOUNT_FILTER_SQL.format("list_contains(tag_keys, 'trade')"),
        ),
        ({"analytic_accounts": ["C01-A1"]}, "analytic_key = 'C01-A1'"),
        (
            {"analytic_tags": ["pilot"]},
            f"list_contains(tag_keys, 'pilot') OR {COST_CENTRE_TAG_FILTER_SQL}",
        ),
    ],
    ids=lambda value: "+".join(value) if isinstance(value, dict) else "",
)
def test_scope_filter_matches_sql_predicate(spark, messy_dir, filters, condition):
    scope = Scope(**{"state": "all", "include_untagged": True, **filters})
    items = selection.journal_items(
        Books.open(spark, messy_dir), scope, Period.year(2024)
    )
    sql = f"SELECT item_id FROM journal_items WHERE year(posting_date) = 2024 AND ({condition}) ORDER BY 1"
    expected = query_duckdb(messy_dir, sql)[1]
    assert expected and rows(items, "item_id") == expected


def test_empty_company_filter_returns_no_rows(spark, messy_dir):
    assert selection.journal_items(
        Books.open(spark, messy_dir), Scope(companies=[])
    ).isEmpty()


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Return books for the company hierarchy A > B > C, where A has a manager and a clerk and B has one user."""
    clerk_access = {
        "branch_key": "south",
        "branch_keys": ["north", "south"],
        "unit_keys": ["retail"],
    }
    staff = [
        {"user_key": "manager", "branch_role": "manager", "unit_role": "manager"},
        {
            "user_key": "clerk",
            "branch_role": "member",
            "unit_role": "member",
            **clerk_access,
        },
    ]
    companies = [
        company(staff=staff),
        make_company("B", parent_key="A", staff=[{"user_key": "cousin"}]),
        make_company(
            "C", parent_key="B", units=[unit("below"), unit("archived", active=False)]
        ),
    ]
    order = {
        "order_name": "O",
        "order_state": "draft",
        "ordered_at": "2024-01-01T00:00",
        "company_key": "A",
    }
    input_dir = write_books(
        tmp_path_factory.mktemp("users"),
        **ledger(
            entry(
                1,
                *(
                    line("bank", 0, key)
                    for key in ("trade", "retail", None, "below", "archived")
                ),
            )
        ),
        companies=companies,
        trade_orders=[
            {**order, "order_id": order_id, "order_kind": "sale", "branch_key": branch}
            for order_id, branch in enumerate(["north", "south", None])
        ],
        budgets=[
            {"budget_id": budget_id, "company_key": key}
            for budget_id, key in enumerate(["A", "B", "C", None])
        ],
    )
    return Books.open(spark, input_dir)


def ids(df, column):
    return [value for (value,) in rows(df, column)]


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(user="manager"), [101, 102, 104]),
        (Scope(user="clerk"), [102]),
        (Scope(user="clerk", include_untagged=True), [102, 103]),
        (Scope(user="clerk", units=["trade"]), []),
        (Scope(user="stranger"), []),
    ],
)
def test_user_scope_restricts_items_to_allowed_branches_and_units(
    books, scope, expected
):
    assert ids(selection.journal_items(books, scope), "item_id") == expected


def test_unit_filter_excludes_other_units_and_keeps_untagged_rows(books):
    assert ids(
        visibility.filter_by_unit(books.items, books.setup, "clerk"), "item_id"
    ) == [102, 103]


def test_member_sees_only_current_branch_orders(books):
    orders_by_user = {
        user: visibility.filter_by_current_branch(books.orders, books.setup, user)
        for user in ("clerk", "manager", "stranger")
    }
    assert {
        user: ids(orders, "order_id") for user, orders in orders_by_user.items()
    } == {"clerk": [1], "manager": [0, 1, 2], "stranger": []}


def test_company_filter_includes_subsidiary_budgets(books):
    assert ids(
        visibility.filter_by_company(books.budgets, books.setup, "cousin"), "budget_id"
    ) == [1, 2, 3]


def test_explicit_selection_overrides_user_defaults(spark, messy_dir):
    dimensions = visible_dimensions(spark, messy_dir, selected=["C01-B2"])
    assert set(ids(dimensions.where("selected"), "dimension_key")) == {"C01-B2"}
