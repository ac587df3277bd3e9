"""Data quality checks that report every violation instead of failing on the first."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_if, explode, lit
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import (
    all_failed_rules,
    any_of,
    is_distinct_from,
    is_not_in_array,
    size_of,
)
from ledgerspark.joins import union_all
from ledgerspark.operators import budgets
from ledgerspark.operators.cash_flow import CASH_JOURNAL_TYPES
from ledgerspark.sources.books import Books
from ledgerspark.sources.setup import Setup


def violations(
    records: DataFrame, rules: Mapping[str, Column], *id_columns: Column | str
) -> DataFrame:
    """Return one row per record and violated rule. A rule is violated when its condition is true."""
    return records.select(
        explode(all_failed_rules(rules)).alias("rule_name"), *id_columns
    )


def ledger_violations(books: Books) -> DataFrame:
    """Find items and entries with inconsistent units, and unbalanced entries, regardless of state."""
    return union_all(
        _find_item_violations(books),
        _find_entry_violations(books),
        _find_unbalanced_entries(books.items),
    )


def _find_item_violations(books: Books) -> DataFrame:
    headers = books.entries.select("entry_id", col("unit_key").alias("header_unit"))
    items = books.items.join(
        headers.where(col("header_unit").isNotNull()), "entry_id", "left"
    )
    items = books.setup.with_company(items, "company_units", "self_balanced")
    rules = {
        "item_unit_company": is_not_in_array("unit_key", "company_units"),
        "item_header_unit": col("unit_key") != col("header_unit"),
        "item_missing_unit": col("unit_key").isNull() & col("self_balanced"),
    }
    return violations(items, rules, col("item_id").alias("record_id"), "company_key")


def _find_entry_violations(books: Books) -> DataFrame:
    entries = books.setup.with_company(books.entries, "company_units")
    entries = books.setup.with_journal(entries, "journal_unit")
    rules = {
        "entry_unit_company": is_not_in_array("unit_key", "company_units"),
        "entry_journal_unit": col("unit_key") != col("journal_unit"),
    }
    return violations(entries, rules, col("entry_id").alias("record_id"), "company_key")


def _find_unbalanced_entries(items: DataFrame) -> DataFrame:
    entry_totals = items.groupBy(col("entry_id").alias("record_id"), "company_key").agg(
        F.sum("balance").alias("balance")
    )
    return violations(
        entry_totals,
        {"entry_unbalanced": col("balance") != 0},
        "record_id",
        "company_key",
    )


def find_document_violations(books: Books) -> DataFrame:
    """Find expenses and expense sheets with an invalid unit, and orders and bank lines with no branch."""
    expenses = books.setup.with_company(books.expenses, "company_units")
    has_company = col("company_key").isNotNull()
    has_sheet = col("sheet_id").isNotNull()
    missing_branch = col("branch_key").isNull()
    expense_rules = {
        "expense_unit_company": has_company
        & is_not_in_array("unit_key", "company_units"),
        "expense_sheet_unit": has_sheet & (col("unit_key") != col("sheet_unit_key")),
    }
    sheet_rules = {
        "sheet_unit_company": has_sheet
        & has_company
        & is_not_in_array("sheet_unit_key", "company_units")
    }
    order_rules = {
        "order_missing_branch": col("order_kind").isin("sale", "purchase")
        & missing_branch
    }
    bank_rules = {"bank_line_missing_branch": missing_branch}
    return union_all(
        violations(expenses, expense_rules, col("expense_id").alias("record_id")),
        violations(
            expenses, sheet_rules, col("sheet_id").alias("record_id")
        ).distinct(),
        violations(books.orders, order_rules, col("order_id").alias("record_id")),
        violations(
            books.bank_lines, bank_rules, col("bank_line_id").alias("record_id")
        ).distinct(),
    )


def check_required_fields(books: Books) -> DataFrame:
    """Return an `is_missing` flag for each `record_kind`, `record_key` and required `field_name`."""
    orders = books.orders.where(col("order_kind").isin("sale", "purchase"))
    bank_lines = books.bank_lines.select("bank_line_id", "branch_key").distinct()
    budget_fields = ["position_key", "date_from", "date_to", "planned_amount"]
    checks_by_kind = {
        "user": (books.setup.staff, ["user_key"], ["branch_key"]),
        "unit": (books.setup.units, ["unit_key"], ["unit_code", "unit_name"]),
        "order": (orders, ["order_id"], ["branch_key"]),
        "bank_line": (bank_lines, ["bank_line_id"], ["branch_key"]),
        "budget_line": (
            budgets.lines(books.budgets),
            ["budget_id", "line_no"],
            budget_fields,
        ),
    }
    results = (
        records.select(
            concat_ws("/", *keys).alias("record_key"),
            *(col(name).isNull().alias(name) for name in fields),
        )
        .unpivot(["record_key"], fields, "field_name", "is_missing")
        .select(lit(kind).alias("record_kind"), "*")
        for kind, (records, keys, fields) in checks_by_kind.items()
    )
    return union_all(*results)


def count_missing_required_fields(books: Books) -> DataFrame:
    """Count total records and missing values per record kind and required field."""
    counts = count("*").alias("record_count"), count_if("is_missing").alias(
        "missing_count"
    )
    return (
        check_required_fields(books).groupBy("record_kind", "field_name").agg(*counts)
    )


def find_setup_violations(setup: Setup) -> DataFrame:
    """Find company setup errors that would block posting entries or routing goods."""
    return union_all(
        *(
            violations(records, rules, col(key).alias("record_key"), "company_key")
            for records, key, rules in _setup_checks(setup)
        )
    )


def _setup_checks(setup: Setup) -> Iterator[tuple[DataFrame, str, dict[str, Column]]]:
    """Yield the records, key column and validation rules for each setup check."""
    missing_clearing_account = col("self_balanced") & col("clearing_account").isNull()
    yield setup.companies, "company_key", {
        "no_clearing_account": missing_clearing_account
    }

    journals = setup.with_company(setup.journals, "self_balanced")
    needs_unit = col("self_balanced") & col("journal_type").isin(*CASH_JOURNAL_TYPES)
    yield journals, "journal_key", {
        "cash_journal_unit": needs_unit & col("journal_unit").isNull()
    }

    for name in ("unit_code", "unit_name"):
        units = setup.units.withColumn(
            "alike", count("*").over(Window.partitionBy("company_key", name))
        )
        yield units, "unit_key", {f"duplicate_{name}": col("alike") > 1}

    branch_mismatch = any_of(
        is_distinct_from(f"{location}_branch", "branch_key")
        for location in ("input", "stock", "output")
    )
    yield setup.warehouses, "warehouse_key", {
        "warehouse_location_branch": branch_mismatch
    }

    is_assigned = col("branch_key").isNotNull() & col("location_key").isNotNull()
    yield setup.tills, "till_key", {
        "till_location_branch": is_assigned
        & is_distinct_from("location_branch", "branch_key")
    }

    yield setup.positions, "position_key", {
        "position_no_accounts": size_of("account_keys") == 0
    }

    position_accounts = setup.positions.select(
        "position_key", "company_key", explode("account_keys").alias("account_key")
    )
    position_accounts = (
        setup.with_account(position_accounts, "deprecated")
        .drop("account_key")
        .distinct()
    )
    yield position_accounts, "position_key", {
        "position_deprecated_account": col("deprecated")
    }

    yield setup.staff, "user_key", {"user_missing_branch": col("branch_key").isNull()}
