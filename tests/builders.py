"""Builders for small, handwritten accounting datasets. All names and amounts are fictitious."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from ledgerspark.sources.schemas import TABLES

CHART_OF_ACCOUNTS = {
    "bank": ("1000", "liquidity", "asset", None),
    "receivable": ("1100", "receivable", "asset", "operating"),
    "machines": ("1500", "other", "asset", "investing"),
    "payable": ("2000", "payable", "liability", "operating"),
    "loan": ("2500", "other", "liability", "financing"),
    "clearing": ("3900", "other", "equity", None),
    "sales": ("4000", "other", "income", "operating"),
    "costs": ("5000", "other", "expense", "operating"),
}


def accounts() -> list[dict]:
    """Build the chart of accounts for company A."""
    return [
        {
            "account_key": key,
            "company_key": "A",
            "account_code": code,
            "account_name": key.title(),
            "internal_type": internal_type,
            "account_class": account_class,
            "carries_forward": account_class not in ("income", "expense"),
            "cash_flow_section": section,
        }
        for key, (
            code,
            internal_type,
            account_class,
            section,
        ) in CHART_OF_ACCOUNTS.items()
    ]


def journal(key: str, journal_type: str, **fields: Any) -> dict:
    return {
        "journal_key": key,
        "journal_code": key.upper(),
        "journal_type": journal_type,
        **fields,
    }


def company(**fields: Any) -> dict:
    """Build company A: self-balanced, with branches north and south and units main, trade and retail."""
    return {
        "company_key": "A",
        "company_name": "A",
        "currency": "EUR",
        "self_balanced": True,
        "clearing_account": "clearing",
        "branches": [
            {"branch_key": key, "branch_name": key.title()}
            for key in ("north", "south")
        ],
        "units": [unit(key) for key in ("main", "trade", "retail")],
        "journals": [
            journal("general", "general"),
            journal("bills", "purchase"),
            journal("main_bank", "bank", unit_key="main", default_account="bank"),
            journal("trade_bank", "bank", unit_key="trade", default_account="bank"),
            journal(
                "slow_bank",
                "bank",
                unit_key="main",
                default_account="bank",
                post_at_bank_rec=True,
            ),
        ],
        **fields,
    }


def make_company(key: str = "B", **fields: Any) -> dict:
    return {"company_key": key, "company_name": key, "currency": "EUR", **fields}


def unit(key: str, **fields: Any) -> dict:
    return {
        "unit_key": key,
        "unit_code": key.upper(),
        "unit_name": key.title(),
        "active": True,
        **fields,
    }


def line(
    account: str, balance: Any, unit_key: str | None = "main", **fields: Any
) -> dict:
    return {
        "account_key": account,
        "balance": Decimal(str(balance)),
        "unit_key": unit_key,
        **fields,
    }


def entry(entry_id: int, *lines: dict, **fields: Any) -> dict:
    """Build a posted entry dated May 2024. Its item ids start at `entry_id * 100 + 1`."""
    return {
        "entry_id": entry_id,
        "entry_name": f"E{entry_id}",
        "entry_type": "entry",
        "entry_state": "posted",
        "posting_date": "2024-05-10",
        "created_at": "2024-05-10T09:00",
        "company_key": "A",
        "journal_key": "general",
        "branch_key": "north",
        "lines": lines,
        **fields,
    }


def ledger(*entries: dict) -> dict[str, list[dict]]:
    """Build the `journal_entries` and `journal_items` tables from the given entries."""
    inherited_columns = (
        "entry_id",
        "posting_date",
        "company_key",
        "journal_key",
        "branch_key",
    )
    items = [
        {
            "item_id": header["entry_id"] * 100 + line_no,
            **{name: header[name] for name in inherited_columns},
            "debit": max(fields["balance"], 0),
            "credit": max(-fields["balance"], 0),
            **fields,
        }
        for header in entries
        for line_no, fields in enumerate(header["lines"], start=1)
    ]
    headers = [
        {name: value for name, value in header.items() if name != "lines"}
        for header in entries
    ]
    return {"journal_entries": headers, "journal_items": items}


def settlement(
    settlement_id: int,
    debit_id: int,
    credit_id: int,
    amount: Any,
    on: Any = "2024-05-20",
    **fields: Any,
) -> dict:
    return {
        "settlement_id": settlement_id,
        "debit_item_id": debit_id,
        "credit_item_id": credit_id,
        "amount": amount,
        "max_date": on,
        "created_at": "2024-05-20T09:00",
        **fields,
    }


def bank_line(bank_line_id: int, amount: Any, *proposals: dict, **fields: Any) -> dict:
    return {
        "bank_line_id": bank_line_id,
        "statement_id": 1,
        "company_key": "A",
        "journal_key": "main_bank",
        "branch_key": "south",
        "value_date": "2024-06-01",
        "amount": amount,
        "proposals": list(proposals),
        **fields,
    }


def message(
    message_id: int, document: str, revision: int, *lines: tuple, **fields: Any
) -> dict:
    """Build a feed message from lines given as (account, unit, balance) tuples."""
    return {
        "message_id": message_id,
        "sent_at": "2024-05-10T09:00",
        "document_key": document,
        "revision": revision,
        "entry_type": "entry",
        "posting_date": "2024-05-10",
        "company_key": "A",
        "journal_key": "general",
        "entry_lines": [
            {
                "account_key": account,
                "unit_key": unit_key,
                "debit": max(balance, 0),
                "credit": max(-balance, 0),
            }
            for account, unit_key, balance in lines
        ],
        **fields,
    }


def _coerce_value(value: Any, data_type: DataType) -> Any:
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            name: _coerce_value(field, data_type[name].dataType)
            for name, field in value.items()
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, DateType | TimestampNTZType):
        return (date if isinstance(data_type, DateType) else datetime).fromisoformat(
            value
        )
    return value


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to one Parquet file with the table's schema. Omitted columns are null; dates may be ISO strings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    typed_rows = [_coerce_value(row, TABLES[table_name]) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(typed_rows, to_arrow_schema(TABLES[table_name])), path
    )


def add_file(data_dir: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a part file to a table's directory, as streaming file sources require."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    write_table(table_dir / "_arriving", table_name, rows)
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*'))):03}.parquet"
    )


def write_books(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables. Omitted tables are empty, except `companies` and `accounts`, which default to company A."""
    rows_by_table = {"companies": [company()], "accounts": accounts(), **tables}
    for table_name in TABLES:
        add_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)
