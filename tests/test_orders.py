"""Tests for order job outputs, and for FIFO matching against a two-queue reference implementation."""

import random
from collections import deque
from datetime import date
from decimal import Decimal

import pytest

from ledgerspark import Store
from ledgerspark.operators.tills import match_oldest_first
from ledgerspark.plans.trade import orders
from tests.builders import add_file, company, entry, ledger, line
from tests.comparing import rows


def order(order_id, kind, **fields):
    header = {
        "order_state": "confirmed",
        "ordered_at": "2024-01-01T00:00",
        "company_key": "A",
        "branch_key": "north",
    }
    return {
        "order_id": order_id,
        "order_name": f"O{order_id}",
        "order_kind": kind,
        **header,
        **fields,
    }


def match_fifo_reference(items):
    sorted_items = sorted(items, key=lambda item: (item[3] or item[2], item[1]))
    debits = deque(
        [item_id, residual]
        for _, item_id, _, _, residual in sorted_items
        if residual > 0
    )
    credits = deque(
        [item_id, -residual]
        for _, item_id, _, _, residual in sorted_items
        if residual < 0
    )
    while debits and credits:
        amount = min(debits[0][1], credits[0][1])
        yield debits[0][0], credits[0][0], amount
        for queue in (debits, credits):
            queue[0][1] -= amount
            if not queue[0][1]:
                queue.popleft()


def test_fifo_matching_equals_reference_when_group_spans_partitions(cluster_like):
    rng = random.Random(5)
    days = [date(2024, 1, day) for day in range(1, 6)]
    items = [
        (
            rng.choice([0, 0, rng.randrange(30)]),
            item_id,
            rng.choice(days),
            rng.choice([*days, None]),
            Decimal(amount),
        )
        for item_id, amount in enumerate(
            rng.choices([0, 1, -1, 2, -2, 5, -5, 300, -250], [9] * 7 + [1, 1], k=900)
        )
    ]
    expected = [
        match
        for group in range(30)
        for match in match_fifo_reference([i for i in items if i[0] == group])
    ]
    schema = "order_id int, item_id bigint, posting_date date, maturity_date date, residual decimal(18,2)"
    usd_items_df = cluster_like.createDataFrame(items, schema).selectExpr(
        "*",
        "residual AS balance",
        "CAST(3 * residual AS DECIMAL(18, 2)) AS amount_currency",
        "'USD' AS currency",
        "'EUR' AS company_currency",
        *(
            f"NULL AS {name}"
            for name in ("settlement_count", "settled_currency", "foreign_effect")
        ),
    )
    matched_df = match_oldest_first(usd_items_df, ["order_id"])
    columns = (
        "debit_item_id",
        "credit_item_id",
        "amount",
        "debit_amount_currency",
        "credit_amount_currency",
    )
    assert rows(matched_df, *columns) == sorted(
        (*pair, amount, 3 * amount, 3 * amount) for *pair, amount in expected
    )


def test_pos_order_records_use_till_branch(spark, books_dir, output):
    data = books_dir(
        **ledger(
            entry(1, line("receivable", 9), order_id=1),
            entry(2, line("receivable", -4), order_id=1),
            entry(3),
        ),
        trade_orders=[order(1, "pos", till_key="till")],
        companies=[company(tills=[{"till_key": "till", "branch_key": "south"}])],
    )
    orders.settle_till_orders(spark, data, output)
    store = Store(spark, output)
    assert rows(store.read("till_entries"), "entry_id", "branch_key") == [
        (1, "south"),
        (2, "south"),
    ]
    assert rows(store.read("till_items"), "item_id", "branch_key") == [
        (101, "south"),
        (201, "south"),
    ]
    assert rows(store.read("till_settlements")) == [
        (1, "south", 101, "EUR", 4, 201, "EUR", 4, 4, date(2024, 5, 10))
    ]


def test_backdated_receipt_settles_only_residual_from_previous_run(
    spark, books_dir, output
):
    sale = entry(1, line("receivable", 9), order_id=1)
    receipt = entry(2, line("receivable", -4), order_id=1)
    data = books_dir(**ledger(sale, receipt), trade_orders=[order(1, "pos")])
    orders.settle_till_orders(spark, data, output)
    for name, records in ledger(
        entry(3, line("receivable", -8), order_id=1, posting_date="2024-01-01")
    ).items():
        add_file(data, name, records)
    orders.settle_till_orders(spark, data, output)
    assert rows(
        Store(spark, output).read("till_settlements"), "credit_item_id", "amount"
    ) == [(201, 4), (301, 5)]


@pytest.mark.parametrize(
    ("keep_line_measure", "move"), [(False, (20, "piece")), (True, (2.5, "box"))]
)
@pytest.mark.parametrize(
    ("job", "kind", "destination", "table"),
    [
        (orders.purchase_shortfall, "purchase", "internal", "draft_moves"),
        (orders.sale_procurement_demand, "sale", "customer", "procurement_requests"),
    ],
)
def test_shortfall_uses_order_branch_and_selected_uom(
    spark, books_dir, output, job, kind, destination, table, keep_line_measure, move
):
    box_fields = {
        "quantity": 3,
        "uom": "box",
        "uom_factor": "0.125",
        "uom_step": "0.01",
    }
    stock_uom_fields = {"stock_uom": "piece", "stock_factor": 1, "stock_step": 1}
    order_line = {
        "line_no": 1,
        "product_key": "P",
        "product_type": "product",
        **box_fields,
        **stock_uom_fields,
    }
    stock_move = {
        "move_id": 1,
        "order_id": 1,
        "line_no": 1,
        "move_state": "done",
        "destination": destination,
    }
    data = books_dir(
        trade_orders=[order(1, kind, order_lines=[order_line])],
        stock_moves=[{**stock_move, "quantity": 4, "uom": "piece", "uom_factor": 1}],
    )
    job(spark, data, keep_line_measure, output)
    assert rows(Store(spark, output).read(table), "branch_key", "quantity", "uom") == [
        ("north", *move)
    ]


def test_procurement_group_changes_are_upserted(spark, books_dir, output):
    source_orders = [
        order(1, "sale", shipping_partner_id=5, picking_policy="one"),
        order(2, "sale", shipping_partner_id=5, group_name="G2", group_partner_id=4),
        order(3, "purchase", partner_id=5, group_name="G3", group_partner_id=4),
    ]
    orders.procurement_groups(spark, books_dir(trade_orders=source_orders), output)
    assert rows(Store(spark, output).read("procurement_groups")) == [
        (1, "O1", 5, "one"),
        (2, "G2", 5, None),
        (3, "G3", 4, None),
    ]
