"""Audits of the ledger, its source documents and the setup data."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import audits, bank
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store


def audit_ledger(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Validate all entries and items against the unit and balance rules, and write `ledger_violations`."""
    return Store(spark, output).publish(
        "ledger_violations", audits.ledger_violations(Books.open(spark, data_dir))
    )


def audit_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check expenses, orders and bank lines for invalid units and missing branches."""
    return audits.find_document_violations(Books.open(spark, data_dir))


def audit_required_fields(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the users, units, orders, bank lines and budget lines that are missing a required field."""
    return audits.count_missing_required_fields(Books.open(spark, data_dir))


def required_field_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per missing required field for each user, unit, order, bank line and budget line."""
    return (
        audits.check_required_fields(Books.open(spark, data_dir))
        .where("is_missing")
        .drop("is_missing")
    )


def audit_setup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate clearing accounts, journals, units, locations, budget positions and users before posting."""
    return audits.find_setup_violations(Books.open(spark, data_dir).setup)


def audit_bank_matches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List all rule violations in the proposed matches for each bank line."""
    books = Books.open(spark, data_dir)
    return bank.find_match_violations(
        bank.with_items(bank.proposals(books.bank_lines), books.items), books.items
    )
