"""Schemas for all tables in the books."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)
RATE = DecimalType(18, 10)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _struct_array(**columns: DataType) -> ArrayType:
    return ArrayType(_struct(**columns))


JOURNAL_ITEMS = _struct(
    item_id=ID,
    entry_id=ID,
    posting_date=DATE,
    company_key=STRING,
    journal_key=STRING,
    branch_key=STRING,
    debit=MONEY,
    credit=MONEY,
    balance=MONEY,
    account_key=STRING,
    unit_key=STRING,
    partner_id=ID,
    memo=STRING,
    currency=STRING,
    amount_currency=MONEY,
    maturity_date=DATE,
    expected_pay_date=DATE,
    product_key=STRING,
    product_category=STRING,
    quantity=QUANTITY,
    tax_keys=STRING_ARRAY,
    tax_line_key=STRING,
    tax_exigible=BOOLEAN,
    analytic_key=STRING,
    tag_keys=STRING_ARRAY,
    analytic_lines=_struct_array(analytic_key=STRING, line_date=DATE, amount=MONEY),
    reconciled=BOOLEAN,
    bank_line_id=ID,
)

JOURNAL_ENTRIES = _struct(
    entry_id=ID,
    entry_name=STRING,
    entry_type=STRING,
    entry_state=STRING,
    posting_date=DATE,
    created_at=TIMESTAMP,
    company_key=STRING,
    journal_key=STRING,
    partner_id=ID,
    user_key=STRING,
    branch_key=STRING,
    unit_key=STRING,
    order_id=ID,
    move_id=ID,
    reversed_entry_id=ID,
    payment_type=STRING,
    payment_amount=MONEY,
    destination_account=STRING,
    invoice_ids=ArrayType(ID),
    run_id=ID,
    grouped=BOOLEAN,
    payment_state=STRING,
)

SETTLEMENTS = _struct(
    settlement_id=ID,
    debit_item_id=ID,
    credit_item_id=ID,
    amount=MONEY,
    max_date=DATE,
    debit_currency=STRING,
    credit_currency=STRING,
    debit_amount_currency=MONEY,
    credit_amount_currency=MONEY,
    created_at=TIMESTAMP,
)

ENTRY_FEED = _struct(
    message_id=ID,
    sent_at=TIMESTAMP,
    document_key=STRING,
    revision=INTEGER,
    entry_type=STRING,
    posting_date=DATE,
    company_key=STRING,
    journal_key=STRING,
    user_key=STRING,
    partner_id=ID,
    branch_key=STRING,
    unit_key=STRING,
    move_id=ID,
    entry_lines=_struct_array(
        account_key=STRING, unit_key=STRING, debit=MONEY, credit=MONEY, memo=STRING
    ),
)

BANK_LINES = _struct(
    bank_line_id=ID,
    statement_id=ID,
    company_key=STRING,
    journal_key=STRING,
    branch_key=STRING,
    value_date=DATE,
    partner_id=ID,
    narrative=STRING,
    amount=MONEY,
    currency=STRING,
    amount_currency=MONEY,
    account_number=STRING,
    bank_account_known=BOOLEAN,
    entry_name=STRING,
    proposals=_struct_array(
        match_kind=STRING, item_id=ID, account_key=STRING, debit=MONEY, credit=MONEY
    ),
)

BUDGETS = _struct(
    budget_id=ID,
    budget_name=STRING,
    company_key=STRING,
    budget_state=STRING,
    requested_state=STRING,
    budget_lines=_struct_array(
        line_no=INTEGER,
        position_key=STRING,
        analytic_key=STRING,
        date_from=DATE,
        date_to=DATE,
        paid_date=DATE,
        planned_amount=MONEY,
    ),
)

EXPENSES = _struct(
    expense_id=ID,
    expense_date=DATE,
    memo=STRING,
    user_key=STRING,
    company_key=STRING,
    unit_key=STRING,
    account_key=STRING,
    payable_account=STRING,
    unit_amount=QUANTITY,
    quantity=QUANTITY,
    batch_id=ID,
    sheet_id=ID,
    sheet_unit_key=STRING,
)

TRADE_ORDERS = _struct(
    order_id=ID,
    order_name=STRING,
    order_kind=STRING,
    order_state=STRING,
    ordered_at=TIMESTAMP,
    company_key=STRING,
    branch_key=STRING,
    user_key=STRING,
    partner_id=ID,
    shipping_partner_id=ID,
    picking_policy=STRING,
    terms=STRING,
    group_name=STRING,
    group_partner_id=ID,
    group_policy=STRING,
    till_key=STRING,
    order_lines=_struct_array(
        line_no=INTEGER,
        product_key=STRING,
        product_type=STRING,
        quantity=QUANTITY,
        uom=STRING,
        uom_factor=RATE,
        uom_step=QUANTITY,
        stock_uom=STRING,
        stock_factor=RATE,
        stock_step=QUANTITY,
    ),
)

STOCK_MOVES = _struct(
    move_id=ID,
    parent_move_id=ID,
    order_id=ID,
    line_no=INTEGER,
    product_key=STRING,
    move_state=STRING,
    destination=STRING,
    quantity=QUANTITY,
    uom=STRING,
    uom_factor=RATE,
    branch_key=STRING,
    moved_at=TIMESTAMP,
)

PARTNERS = _struct(
    partner_id=ID,
    partner_name=STRING,
    parent_id=ID,
    commercial_partner_id=ID,
    vendor_location=STRING,
    trusts=_struct_array(company_key=STRING, trust=STRING),
)

ACCOUNTS = _struct(
    account_key=STRING,
    company_key=STRING,
    account_code=STRING,
    account_name=STRING,
    internal_type=STRING,
    account_class=STRING,
    carries_forward=BOOLEAN,
    deprecated=BOOLEAN,
    cash_flow_section=STRING,
    tag_keys=STRING_ARRAY,
    translations=_struct_array(lang=STRING, account_name=STRING),
)

COMPANIES = _struct(
    company_key=STRING,
    company_name=STRING,
    parent_key=STRING,
    currency=STRING,
    report_rate=RATE,
    self_balanced=BOOLEAN,
    clearing_account=STRING,
    branches=_struct_array(
        branch_key=STRING,
        branch_name=STRING,
        tax_number=STRING,
        sale_terms=STRING,
        purchase_terms=STRING,
    ),
    units=_struct_array(
        unit_key=STRING, unit_code=STRING, unit_name=STRING, active=BOOLEAN
    ),
    journals=_struct_array(
        journal_key=STRING,
        journal_code=STRING,
        journal_type=STRING,
        unit_key=STRING,
        currency=STRING,
        default_account=STRING,
        receipts_account=STRING,
        payments_account=STRING,
        post_at_bank_rec=BOOLEAN,
    ),
    taxes=_struct_array(tax_key=STRING, tax_name=STRING, cash_basis=BOOLEAN),
    staff=_struct_array(
        user_key=STRING,
        branch_key=STRING,
        unit_key=STRING,
        branch_keys=STRING_ARRAY,
        unit_keys=STRING_ARRAY,
        branch_role=STRING,
        unit_role=STRING,
    ),
    rates=_struct_array(currency=STRING, rate_date=DATE, rate=RATE),
    analytic_accounts=_struct_array(
        analytic_key=STRING,
        analytic_name=STRING,
        shared=BOOLEAN,
        unit_keys=STRING_ARRAY,
        tag_keys=STRING_ARRAY,
    ),
    positions=_struct_array(
        position_key=STRING, position_name=STRING, account_keys=STRING_ARRAY
    ),
    warehouses=_struct_array(
        warehouse_key=STRING,
        branch_key=STRING,
        input_branch=STRING,
        stock_branch=STRING,
        output_branch=STRING,
        receipt_type=STRING,
    ),
    tills=_struct_array(
        till_key=STRING, branch_key=STRING, location_key=STRING, location_branch=STRING
    ),
    report_lines=_struct_array(
        line_key=STRING,
        parent_key=STRING,
        title=STRING,
        line_sign=INTEGER,
        code_prefixes=STRING_ARRAY,
    ),
)

TABLES = {
    "journal_items": JOURNAL_ITEMS,
    "journal_entries": JOURNAL_ENTRIES,
    "settlements": SETTLEMENTS,
    "entry_feed": ENTRY_FEED,
    "bank_lines": BANK_LINES,
    "budgets": BUDGETS,
    "expenses": EXPENSES,
    "trade_orders": TRADE_ORDERS,
    "stock_moves": STOCK_MOVES,
    "partners": PARTNERS,
    "accounts": ACCOUNTS,
    "companies": COMPANIES,
}
