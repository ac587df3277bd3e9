"""Tests for reading source tables in each file format and loading them into the ledger."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, transform

from ledgerspark import Books, Store
from ledgerspark.plans.bookkeeping.loading import load_ledger
from ledgerspark.plans.reports.journals import export_branch_report
from ledgerspark.sources import formats
from ledgerspark.sources.formats import SchemaError
from tests.builders import entry, ledger, line
from tests.comparing import row_multiset, rows


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_round_trip_preserves_special_characters_nulls_and_arrays(
    spark, messy_dir, tmp_path, file_format
):
    original = Books.open(spark, messy_dir)
    for name in ("journal_items", "journal_entries", "companies"):
        formats.write(
            original.load(name), f"{tmp_path}/{name}.{file_format}", file_format
        )
        assert row_multiset(
            Books.open(spark, str(tmp_path), check=True).load(name)
        ) == row_multiset(original.load(name))


@pytest.mark.parametrize(
    ("file_format", "change", "complaint"),
    [
        ("parquet", lambda items: items.drop("memo"), "memo is missing"),
        (
            "parquet",
            lambda items: items.withColumn("debit", col("debit").cast("double")),
            "debit is double",
        ),
        (
            "parquet",
            lambda items: items.withColumn(
                "analytic_lines",
                transform("analytic_lines", lambda x: x.dropFields("amount")),
            ),
            "analytic_lines.amount is missing",
        ),
        ("csv", lambda items: items.drop("memo"), "memo is missing"),
        ("json", lambda items: items.drop("balance"), "balance is missing"),
    ],
)
def test_load_fails_on_missing_column_or_type_mismatch(
    spark, messy_dir, tmp_path, output, file_format, change, complaint
):
    formats.write(
        change(Books.open(spark, messy_dir).items),
        f"{tmp_path}/journal_items.{file_format}",
        file_format,
    )
    with pytest.raises(SchemaError, match=complaint):
        load_ledger(spark, [str(tmp_path), messy_dir], file_format, output)
    assert not Path(output).exists()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_malformed_value_in_text_file_raises_instead_of_returning_null(
    spark, messy_dir, tmp_path, file_format
):
    # Inject a synthetic non-numeric amount.
    items = Books.open(spark, messy_dir).items.withColumn("debit", lit("plenty"))
    formats.write(items, f"{tmp_path}/journal_items.{file_format}", file_format)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Books.open(spark, str(tmp_path)).items.collect()


def test_invalid_items_are_quarantined_with_reason(spark, books_dir, output):
    tables = ledger(
        entry(
            1,
            line("bank", 5),
            line("sales", -5),
            entry_state="draft",
            posting_date="2023-12-31",
        ),
        entry(2, line("bank", 5), line("sales", -4)),
        entry(3, line("bank", 5), line("unheard_of", -5)),
        entry(4, line("bank", 5), line("sales", -5)),
    )
    del tables["journal_entries"][3]
    load_ledger(spark, books_dir(**tables), output=output)

    store = Store(spark, output)
    assert rows(
        store.read("journal_items"), "item_id", "entry_state", "account_class"
    ) == [
        (101, "draft", "asset"),
        (102, "draft", "income"),
        (301, "posted", "asset"),
    ]
    assert dict(rows(store.read("quarantined_items"), "item_id", "reason")) == {
        201: "unbalanced_entry",
        202: "unbalanced_entry",
        302: "missing_account",
        401: "missing_entry",
        402: "missing_entry",
    }
    year_partitions = Path(output, "journal_items/commit=1/company_key=A").iterdir()
    assert sorted(folder.name for folder in year_partitions) == [
        "posting_year=2023",
        "posting_year=2024",
    ]


def test_load_preserves_all_source_items(spark, messy_dir, output):
    load_ledger(spark, messy_dir, output=output)
    source_df = Books.open(spark, messy_dir).items
    store = Store(spark, output)
    loaded, quarantined = (
        row_multiset(store.read(name).select(source_df.columns))
        for name in ("journal_items", "quarantined_items")
    )
    assert quarantined and loaded + quarantined == row_multiset(source_df)


def test_export_overwrites_previous_output(spark, books_dir, output):
    data = books_dir(
        **ledger(
            entry(
                1, line("bank", 5, None), line("sales", -5, "trade", branch_key="south")
            )
        )
    )
    assert rows(
        export_branch_report(spark, data, "North", file_formats=["csv"], output=output),
        "item_id",
    ) == [(101,)]
    export_branch_report(spark, data, " ", "Trade", file_formats=["csv"], output=output)
    assert rows(Store(spark, output).read("branch_report_csv"), "item_id") == [(102,)]
