"""Generate random accounting test data with far more edge cases than real data.

Values are drawn from small pools so that rows collide on period boundaries, half cents, and the same partner,
order, item or document. Optional columns are often null, and dimension keys often belong to another company.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from typing import Any

from tests.builders import CHART_OF_ACCOUNTS, ledger

COMPANIES = {
    "C01": (None, "EUR", "1", True, True),
    "C02": ("C01", "USD", "0.5", True, True),
    "C03": ("C02", "EUR", None, True, False),
    "C05": ("C03", "INR", "0.0116279070", None, True),
}
CURRENCIES = ("EUR", "USD", "INR")
BOUNDARY_DATES = [
    date.fromisoformat(text)
    for text in (
        "2022-12-31 2023-01-01 2023-04-01 2023-06-30 2023-07-01 2023-12-31 2024-01-01 2024-02-15 2024-02-29 "
        "2024-03-02 2024-03-31 2024-04-01 2024-05-15 2024-05-31 2024-06-15 2024-06-16 2024-06-30 2024-07-01"
    ).split()
]
EDGE_CASE_STRINGS = (
    "",
    " ",
    "/",
    " padded ",
    'a "quote", and\\',
    "two\r\nlines\n",
    "nul\0, too",
    "é😀" * 30,
    "\\N",
    "Z",
    "￮",
)
CATEGORIES = (
    "goods",
    "goods/tools",
    "goods/tools/hand",
    "goods/toolsets",
    "/odd",
    "a//b/",
    "",
)
UNITS_OF_MEASURE = (
    ("piece", "1", "1"),
    ("dozen", "0.0833333333", "0.01"),
    ("sack", "0.04", "0.25"),
    ("g", "1000", "1"),
)
JOURNAL_TYPES = ("sale", "sale", "purchase", "general", "bank", "bank", "cash")
ENTRY_TYPES = (
    "entry",
    "entry",
    "entry",
    "out_invoice",
    "out_invoice",
    "out_refund",
    "in_invoice",
    "in_refund",
)
STATES = ("draft", "confirm", "validate", "done", "cancel")

PARTNERS = 40
ORDERS = 90
MOVES = 500
ENTRIES = 900
BANK_LINES = 300


def generate_messy_books(seed: int) -> dict[str, list[dict]]:
    """Generate every table as a list of rows, keyed by table name."""
    generator = _BooksGenerator(seed)
    tables = ledger(*map(generator.entry, range(1, ENTRIES + 1)))
    item_ids = [item["item_id"] for item in tables["journal_items"]]
    chain = generator.sample(item_ids, 70)
    item_pairs = [
        *zip(chain, chain[1:]),
        *(
            (generator.mostly(item_ids[:3], item_ids), generator.choice(item_ids))
            for _ in range(900)
        ),
    ]
    return {
        **tables,
        "companies": [
            *map(generator.company, COMPANIES),
            {"company_key": "C09", "company_name": "Idle", "currency": "SEK"},
        ],
        "accounts": [
            generator.account(company, name)
            for company in COMPANIES
            for name in CHART_OF_ACCOUNTS
        ],
        "partners": [generator.partner(i) for i in range(1, PARTNERS + 1)],
        "settlements": [
            generator.settlement(i, *pair)
            for i, pair in enumerate([*item_pairs, (item_ids[9], item_ids[9])])
        ],
        "bank_lines": generator.with_copies(
            [generator.bank_line(i, item_ids) for i in range(1, BANK_LINES + 1)]
        ),
        "entry_feed": generator.with_copies([generator.message(i) for i in range(500)]),
        "budgets": [generator.budget(i) for i in range(80)],
        "expenses": [generator.expense(i) for i in range(300)],
        "trade_orders": [generator.order(i) for i in range(1, ORDERS + 1)],
        "stock_moves": [generator.move(i) for i in range(1, MOVES + 1)],
    }


class _BooksGenerator(random.Random):
    def maybe(self, value: Any, probability: float = 0.85) -> Any:
        return value if self.random() < probability else None

    def one_of(self, *values: Any) -> Any:
        return self.choice(values)

    def mostly(self, hot_values: Sequence, other_values: Sequence) -> Any:
        """Draw from `hot_values` with probability 1/3, otherwise from `other_values`."""
        return self.choice(hot_values if self.random() < 1 / 3 else other_values)

    def some(self, values: Sequence, max_size: int = 2) -> list | None:
        return self.maybe(self.sample(list(values), self.randint(0, max_size)))

    def flag(self) -> bool | None:
        return self.one_of(True, True, False, None)

    def id_up_to(self, max_id: int, probability: float = 0.85) -> int | None:
        return self.maybe(self.mostly([1], range(1, max_id + 1)), probability)

    def amount(self) -> Decimal:
        return (
            Decimal(self.one_of(0, 1, 5, 101, 1000, 1000, 2500, self.randrange(10**7)))
            / 100
        )

    def signed(self) -> Decimal:
        return self.amount() * self.one_of(1, -1)

    def day(self) -> date:
        start, days = self.one_of((date(2022, 10, 1), 850), (date(2024, 4, 1), 91))
        return self.mostly(BOUNDARY_DATES, [start + timedelta(self.randrange(days))])

    def moment(self) -> datetime:
        return datetime.combine(self.day(), self.one_of(time.min, time(12), time.max))

    def any_company(self) -> str:
        return self.mostly(["C01"], list(COMPANIES))

    def keys(self, company: str, prefix: str) -> list[str]:
        return [f"{company}-{prefix}{i}" for i in (1, 2, 3)]

    def key(self, company: str, prefix: str, probability: float = 0.92) -> str | None:
        owner = company if self.random() < 0.95 else self.any_company()
        return self.maybe(self.choice(self.keys(owner, prefix)), probability)

    def account_key(self, company: str) -> str:
        return f"{company}-{self.mostly(['receivable', 'receivable', 'bank'], list(CHART_OF_ACCOUNTS))}"

    def journal_key(self, company: str) -> str:
        return f"{company}-J{self.randrange(len(JOURNAL_TYPES))}"

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = [
            *rows,
            *self.choices(rows, k=len(rows) // 5),
            *[rows[0]] * 30,
        ]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def balances(self) -> list[Decimal]:
        amounts = [self.signed() for _ in range(self.one_of(0, 1, 1, 1, 2, 3, 6))]
        return (
            [*amounts, -sum(amounts)] if amounts and self.random() < 0.92 else amounts
        )

    def company(self, key: str) -> dict:
        parent, currency, rate, self_balanced, has_clearing_account = COMPANIES[key]
        all_units = [unit for company in COMPANIES for unit in self.keys(company, "U")]
        rate_keys = sorted({(self.choice(CURRENCIES), self.day()) for _ in range(25)})
        return {
            "company_key": key,
            "company_name": key,
            "parent_key": parent,
            "currency": currency,
            "report_rate": rate,
            "self_balanced": self_balanced,
            "clearing_account": f"{key}-clearing" if has_clearing_account else None,
            "branches": [self.branch(branch) for branch in self.keys(key, "B")],
            "units": [self.unit(unit) for unit in self.keys(key, "U")],
            "journals": [self.journal(key, i) for i in range(len(JOURNAL_TYPES))],
            "taxes": [
                {"tax_key": tax, "tax_name": tax, "cash_basis": self.flag()}
                for tax in self.keys(key, "T")[:2]
            ],
            "staff": [self.user(key, user, all_units) for user in self.keys(key, "S0")],
            "rates": [
                {
                    "currency": currency_code,
                    "rate_date": rate_date,
                    "rate": self.one_of(
                        None, 0, -1, 2, 8, "0.4", "1.1", "83.3333333333"
                    ),
                }
                for currency_code, rate_date in rate_keys
            ],
            "analytic_accounts": [
                self.cost_centre(analytic_key, all_units)
                for analytic_key in self.keys(key, "A")
            ],
            "positions": [
                self.position(key, position) for position in self.keys(key, "P")
            ],
            "warehouses": [
                self.warehouse(key, warehouse) for warehouse in self.keys(key, "W")
            ],
            "tills": [self.till(key, till) for till in self.keys(key, "K")],
            "report_lines": [self.report_line(key, i) for i in reversed(range(9))],
        }

    def branch(self, key: str) -> dict:
        text_fields = {
            name: self.maybe(self.choice(EDGE_CASE_STRINGS))
            for name in ("tax_number", "sale_terms", "purchase_terms")
        }
        return {
            "branch_key": key,
            "branch_name": self.one_of("Harbour Gate", "harbour gate", "Harbour Gate "),
            **text_fields,
        }

    def unit(self, key: str) -> dict:
        return {
            "unit_key": key,
            "unit_code": self.one_of("RET", "ret1", "PRET", "X"),
            "unit_name": self.one_of("Retail", "Secret", "Rétail", "Works"),
            "active": self.one_of(True, True, True, False, None),
        }

    def journal(self, company: str, index: int) -> dict:
        return {
            "journal_key": f"{company}-J{index}",
            "journal_code": f"J{index}",
            "journal_type": JOURNAL_TYPES[index],
            "unit_key": self.key(company, "U", 0.6),
            "currency": self.maybe(self.choice(CURRENCIES), 0.4),
            "default_account": self.maybe(f"{company}-bank"),
            "receipts_account": self.maybe(f"{company}-bank", 0.3),
            "payments_account": self.maybe(f"{company}-machines", 0.1),
            "post_at_bank_rec": self.flag(),
        }

    def user(self, company: str, key: str, all_units: list[str]) -> dict:
        return {
            "user_key": key,
            "branch_key": self.key(company, "B", 0.8),
            "unit_key": self.key(company, "U", 0.8),
            "branch_keys": self.some(self.keys(company, "B"), 3),
            "unit_keys": self.some(all_units, 9),
            "branch_role": self.one_of("manager", "member", "member", None),
            "unit_role": self.one_of("manager", "member", "member", None),
        }

    def cost_centre(self, key: str, all_units: list[str]) -> dict:
        return {
            "analytic_key": key,
            "analytic_name": self.choice(EDGE_CASE_STRINGS),
            "shared": self.flag(),
            "unit_keys": self.some(all_units, 4),
            "tag_keys": self.some(["grant", "pilot", "Grant", "other"]),
        }

    def position(self, company: str, key: str) -> dict:
        return {
            "position_key": key,
            "position_name": self.one_of("Costs", "All COSTS", "Sales"),
            "account_keys": self.some(
                [f"{company}-{name}" for name in CHART_OF_ACCOUNTS], 7
            ),
        }

    def warehouse(self, company: str, key: str) -> dict:
        branch = self.key(company, "B", 0.8)
        locations = {
            f"{location_type}_branch": self.maybe(branch)
            for location_type in ("input", "stock", "output")
        }
        return {
            "warehouse_key": key,
            "branch_key": branch,
            "receipt_type": self.maybe(self.choice(EDGE_CASE_STRINGS)),
            **locations,
        }

    def till(self, company: str, key: str) -> dict:
        branches = {
            name: self.key(company, "B", 0.8)
            for name in ("branch_key", "location_branch")
        }
        return {"till_key": key, "location_key": self.maybe("shelf"), **branches}

    def report_line(self, company: str, index: int) -> dict:
        return {
            "line_key": f"{company}-R{index}",
            "parent_key": (
                self.maybe(f"{company}-R{max(0, index - self.randint(1, 2))}")
                if index
                else None
            ),
            "title": f"Line {index}",
            "line_sign": self.one_of(1, -1),
            "code_prefixes": self.some(["1", "11", "2", "4", "5000", "9", ""], 3),
        }

    def account(self, company: str, name: str) -> dict:
        code, internal_type, account_class, section = CHART_OF_ACCOUNTS[name]
        return {
            "account_key": f"{company}-{name}",
            "company_key": company,
            "account_code": code,
            "account_name": name,
            "internal_type": internal_type,
            "account_class": account_class,
            "carries_forward": self.flag(),
            "deprecated": self.one_of(True, False, None, None),
            "cash_flow_section": self.maybe(section),
            "tag_keys": self.some(["trade", "audited", "other"], 3),
            "translations": self.some(
                [
                    {"lang": lang, "account_name": self.one_of("", None, lang)}
                    for lang in ("de", "fr")
                ]
            ),
        }

    def partner(self, partner_id: int) -> dict:
        trusts = [
            {"company_key": key, "trust": self.one_of("good", "normal", "bad", None)}
            for key in COMPANIES
        ]
        return {
            "partner_id": partner_id,
            "partner_name": self.maybe(self.choice(EDGE_CASE_STRINGS)),
            "parent_id": (
                (partner_id - 1 or None)
                if partner_id < 20
                else self.id_up_to(partner_id - 1, 0.5)
            ),
            "commercial_partner_id": (
                self.maybe(self.one_of(1, partner_id)) if partner_id > 1 else 1
            ),
            "vendor_location": self.maybe(self.choice(EDGE_CASE_STRINGS)),
            "trusts": self.some(trusts, 4),
        }

    def entry(self, entry_id: int) -> dict:
        company = self.any_company()
        entry_type = self.choice(ENTRY_TYPES)
        payment_fields = {
            "payment_type": self.one_of("inbound", "outbound"),
            "payment_amount": self.maybe(self.amount()),
            "destination_account": self.maybe(self.account_key(company)),
            "invoice_ids": self.some(range(ENTRIES + 100), 3),
            "run_id": self.id_up_to(300, 0.5),
            "grouped": self.flag(),
        }
        is_payment = entry_type == "entry" and self.random() < 0.8
        is_request = is_payment and self.random() < 0.15
        return {
            "entry_id": entry_id,
            "entry_name": self.maybe(
                self.mostly(EDGE_CASE_STRINGS, [f"E/{self.randrange(300)}"])
            ),
            "entry_type": entry_type,
            "entry_state": (
                "draft"
                if is_request
                else self.choices(["posted", "draft", "cancel"], [14, 5, 1])[0]
            ),
            "posting_date": self.day(),
            "created_at": self.moment(),
            "company_key": company,
            "journal_key": self.journal_key(company),
            "partner_id": self.id_up_to(PARTNERS),
            "user_key": self.key(company, "S0"),
            "branch_key": self.key(company, "B"),
            "unit_key": self.key(company, "U", 0.5),
            "order_id": self.id_up_to(ORDERS, 0.7),
            "move_id": self.id_up_to(MOVES, 0.2),
            "payment_state": self.one_of("in_payment", "paid", None),
            **(payment_fields if is_payment else {}),
            "lines": (
                []
                if is_request
                else [self.item(company, balance) for balance in self.balances()]
            ),
        }

    def item(self, company: str, balance: Decimal) -> dict:
        analytic_lines = [
            {
                "analytic_key": self.key(company, "A", 1),
                "line_date": self.day(),
                "amount": self.signed(),
            }
            for _ in "ab"
        ]
        return {
            "account_key": self.account_key(company),
            "balance": balance,
            "branch_key": self.key(company, "B"),
            "unit_key": self.key(company, "U"),
            "partner_id": self.id_up_to(PARTNERS, 0.75),
            "memo": self.maybe(self.choice(EDGE_CASE_STRINGS)),
            "currency": self.maybe(self.choice(CURRENCIES), 0.5),
            "amount_currency": self.maybe(self.signed(), 0.7),
            "maturity_date": self.maybe(self.day(), 0.6),
            "expected_pay_date": self.maybe(self.day(), 0.2),
            "product_key": self.maybe(f"P{self.randrange(9)}", 0.5),
            "product_category": self.maybe(self.choice(CATEGORIES)),
            "quantity": self.maybe(self.amount()),
            "tax_keys": self.some(self.keys(company, "T")),
            "tax_line_key": self.key(company, "T", 0.3),
            "tax_exigible": self.flag(),
            "analytic_key": self.key(company, "A", 0.5),
            "tag_keys": self.some(["grant", "pilot", "Grant", "other"], 1),
            "analytic_lines": self.some(analytic_lines),
            "reconciled": self.one_of(True, False, False, None, None),
            "bank_line_id": self.id_up_to(BANK_LINES, 0.02),
        }

    def settlement(
        self, settlement_id: int, debit_item_id: int, credit_item_id: int
    ) -> dict:
        sides = ("debit", "credit")
        return {
            "settlement_id": settlement_id,
            "debit_item_id": debit_item_id,
            "credit_item_id": credit_item_id,
            "amount": self.amount(),
            "max_date": self.day(),
            "created_at": self.moment(),
            **{
                f"{side}_currency": self.maybe(self.choice(CURRENCIES))
                for side in sides
            },
            **{f"{side}_amount_currency": self.maybe(self.amount()) for side in sides},
        }

    def bank_line(self, bank_line_id: int, item_ids: list[int]) -> dict:
        company = self.any_company()
        proposals = [
            {
                "match_kind": self.one_of(
                    "payment", "counterpart", "counterpart", "write_off"
                ),
                "item_id": self.maybe(
                    self.mostly(item_ids[20:24], [*item_ids, *range(-99, 0)]), 0.95
                ),
                "account_key": self.maybe(self.account_key(company), 0.95),
                "debit": self.maybe(self.amount(), 0.5),
                "credit": self.maybe(self.amount(), 0.6),
            }
            for _ in range(3)
        ]
        return {
            "bank_line_id": bank_line_id,
            "statement_id": self.id_up_to(30, 1),
            "company_key": company,
            "journal_key": self.journal_key(company),
            "branch_key": self.key(company, "B"),
            "value_date": self.day(),
            "partner_id": self.id_up_to(PARTNERS),
            "narrative": self.maybe(self.choice(EDGE_CASE_STRINGS)),
            "amount": self.signed(),
            "currency": self.maybe(self.choice(CURRENCIES), 0.6),
            "amount_currency": self.maybe(self.signed()),
            "account_number": self.one_of("XX 01", "xx 01", "XX01", "", None),
            "bank_account_known": self.flag(),
            "entry_name": self.one_of(None, None, "", "B/1"),
            "proposals": self.some(proposals, 3),
        }

    def message(self, message_id: int) -> dict:
        company = self.any_company()
        lines = [
            {
                "account_key": (
                    self.account_key(company)
                    if self.random() < 0.97
                    else self.one_of(None, "c01-bank")
                ),
                "unit_key": self.key(company, "U", 0.95),
                "debit": balance if balance > 0 else self.maybe(0),
                "credit": -balance if balance < 0 else self.maybe(0),
                "memo": self.maybe(self.choice(EDGE_CASE_STRINGS)),
            }
            for balance in self.balances()
        ]
        return {
            "message_id": message_id,
            "sent_at": self.moment(),
            "document_key": f"D{self.id_up_to(300, 1)}",
            "revision": self.randint(1, 3),
            "entry_type": self.choice(ENTRY_TYPES),
            "posting_date": self.maybe(self.day(), 0.95),
            "company_key": company,
            "journal_key": self.maybe(
                self.journal_key(company if self.random() < 0.9 else "C02"), 0.95
            ),
            "user_key": self.one_of(
                self.key(company, "S0"), self.key(company, "S0"), "nobody"
            ),
            "partner_id": self.id_up_to(PARTNERS),
            "branch_key": self.key(company, "B", 0.6),
            "unit_key": self.key(company, "U", 0.3),
            "move_id": self.id_up_to(MOVES + 100, 0.4),
            "entry_lines": self.maybe(lines, 0.95),
        }

    def budget(self, budget_id: int) -> dict:
        company = self.any_company()
        lines = [
            {
                "line_no": line_no,
                "position_key": self.key(company, "P", 1),
                "analytic_key": self.key(company, "A"),
                "date_from": (start := self.day()),
                "date_to": self.one_of(start, self.day(), start + timedelta(200)),
                "paid_date": self.maybe(self.one_of(start, self.day()), 0.3),
                "planned_amount": self.signed(),
            }
            for line_no in range(1, 9)
        ]
        return {
            "budget_id": budget_id,
            "budget_name": f"Budget {budget_id}",
            "company_key": company,
            "budget_state": self.choice(STATES),
            "requested_state": self.maybe(self.one_of(*STATES, "Confirm", "done ")),
            "budget_lines": self.some(lines, 8),
        }

    def expense(self, expense_id: int) -> dict:
        sheet_id = self.maybe(self.randrange(100), 0.7)
        company = (
            self.any_company()
            if sheet_id is None
            else list(COMPANIES)[sheet_id % len(COMPANIES)]
        )
        return {
            "expense_id": expense_id,
            "expense_date": self.maybe(self.day()),
            "memo": self.choice(EDGE_CASE_STRINGS),
            "user_key": self.key(company, "S0", 1),
            "company_key": self.maybe(company),
            "unit_key": self.key(company, "U", 0.85),
            "account_key": self.maybe(f"{company}-costs", 0.95),
            "payable_account": self.maybe(f"{company}-payable", 0.95),
            "unit_amount": self.signed() / 2,
            "quantity": self.one_of(0, 1, 3, "0.3333"),
            "batch_id": self.id_up_to(120, 0.6),
            "sheet_id": sheet_id,
            "sheet_unit_key": self.key(company, "U", 0.5),
        }

    def order(self, order_id: int) -> dict:
        company = self.any_company()
        lines = [
            {
                "line_no": line_no,
                "product_key": f"P{line_no}",
                "product_type": self.one_of("product", "product", "consu", "service"),
                "quantity": self.one_of(
                    "0", "0.005", "0.125", "0.5", "6", "18", "1500.5"
                ),
                **dict(
                    zip(
                        ("uom", "uom_factor", "uom_step"), self.choice(UNITS_OF_MEASURE)
                    )
                ),
                **dict(
                    zip(
                        ("stock_uom", "stock_factor", "stock_step"),
                        self.choice(UNITS_OF_MEASURE),
                    )
                ),
            }
            for line_no in range(1, 5)
        ]
        return {
            "order_id": order_id,
            "order_name": f"O{order_id}",
            "order_kind": (
                self.one_of("sale", "sale", "purchase", "purchase", "pos")
                if order_id > 1
                else "pos"
            ),
            "order_state": self.mostly(["draft", "done", "cancel"], ["confirmed"]),
            "ordered_at": self.moment(),
            "company_key": company,
            "branch_key": self.key(company, "B", 0.8),
            "user_key": self.key(company, "S0"),
            "partner_id": self.id_up_to(PARTNERS, 0.7) if order_id > 1 else 1,
            **{
                name: self.id_up_to(2)
                for name in ("shipping_partner_id", "group_partner_id")
            },
            **{
                name: self.one_of("direct", "direct", "one", None)
                for name in ("picking_policy", "group_policy")
            },
            "terms": self.maybe(self.choice(EDGE_CASE_STRINGS)),
            "group_name": self.one_of(None, "", "Group"),
            "till_key": self.key(company, "K", 0.7),
            "order_lines": self.maybe(lines),
        }

    def move(self, move_id: int) -> dict:
        uom, factor, _ = self.choice(UNITS_OF_MEASURE)
        return {
            "move_id": move_id,
            "parent_move_id": (
                (move_id - 1 or None)
                if move_id < 40
                else self.id_up_to(move_id - 1, 0.3)
            ),
            "order_id": self.maybe(self.randint(1, ORDERS)),
            "line_no": self.maybe(self.randint(1, 4)),
            "product_key": "P1",
            "move_state": self.one_of("draft", "assigned", "done", "cancel"),
            "destination": self.one_of(
                "customer", "customer", "supplier", "internal", "production"
            ),
            "quantity": self.one_of("0", "0.06", "0.5", "3.125", "6", "-1.5"),
            "uom": uom,
            "uom_factor": factor,
            "branch_key": self.key("C01", "B", 0.7),
            "moved_at": self.moment(),
        }
