"""Lazily loaded accounting tables for a group of companies."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from ledgerspark.sources import formats, overlay, schemas
from ledgerspark.sources.filesystem import Folder
from ledgerspark.sources.setup import Setup
from ledgerspark.sources.tables import Store, Table

DataDir = str | Sequence[str]


def _table_property(name: str) -> property:
    return property(lambda books: books.load(name), doc=f"The table {name}.")


class Books:
    """The accounting tables as DataFrames. `load` returns a table by name, like `spark.table`."""

    items = _table_property("journal_items")
    entries = _table_property("journal_entries")
    settlements = _table_property("settlements")
    feed = _table_property("entry_feed")
    bank_lines = _table_property("bank_lines")
    budgets = _table_property("budgets")
    expenses = _table_property("expenses")
    orders = _table_property("trade_orders")
    moves = _table_property("stock_moves")
    partners = _table_property("partners")

    def __init__(self, load: Callable[[str], DataFrame]) -> None:
        self.load = cache(load)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: DataDir,
        file_format: str | None = None,
        check: bool = False,
    ) -> Self:
        """Open the books from one or more folders, reading each table from the first folder that contains it.

        A table is a file or folder named `<table>.<format>`, or a folder `<table>` written by a job. Postings in
        the table's source folder and in folders listed before it are applied as amendments. List the output of
        a load, posting or period close job before the raw files.

        Args:
            file_format: The file format; detected from the extension by default.
            check: Raise `SchemaError` on first access to a table with a missing column or a type mismatch.
        """
        folders = _resolve_folders(spark, data_dir)

        def read_base_table(
            name: str, path: str, detected_format: str | None
        ) -> DataFrame:
            if detected_format is None:
                df = Table(spark, path).read()
                formats.validate_schema(df.schema, schemas.TABLES[name], path)
                return df
            if check:
                formats.validate_file_schema(
                    spark, path, detected_format, schemas.TABLES[name]
                )
            return formats.read(spark.read, path, detected_format, schemas.TABLES[name])

        def load_table(name: str) -> DataFrame:
            path, detected_format = _locate_table(folders, name, file_format)
            df = read_base_table(name, path, detected_format)
            source_index = [folder.path for folder in folders].index(
                path.rpartition("/")[0]
            )
            for folder in reversed(folders[: source_index + 1]):
                df = books._amended(name, df, Store(spark, folder.path))
            return df

        books = cls(load_table)
        return books

    @cached_property
    def setup(self) -> Setup:
        """The companies and their charts of accounts."""
        return Setup(self.load)

    def with_tables(self, **overrides: DataFrame) -> Self:
        """Return a copy of the books with the given tables replaced, keyed by full table name."""
        new_books = type(self)(
            lambda name: overrides[name] if name in overrides else self.load(name)
        )
        if not overrides.keys() & {"companies", "accounts"}:
            new_books.setup = self.setup
        return new_books

    def amended_by(self, store: Store) -> Self:
        """Return a copy of the books with the postings in `store` applied as amendments."""
        amended_books = type(self)(
            lambda name: amended_books._amended(name, self.load(name), store)
        )
        amended_books.setup = self.setup
        return amended_books

    def fingerprint(self, table_names: Sequence[str]) -> DataFrame:
        """Return a single-row fingerprint that changes when any of the tables' files is added, removed or rewritten."""
        tables = [self.load(name) for name in table_names]
        paths = sorted(
            {unquote(path) for table in tables for path in table.inputFiles()}
        )
        files = tables[0].sparkSession.read.format("binaryFile").load(paths)
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files.agg(count("*").alias("file_count"), digest.alias("digest"))

    def _amended(self, name: str, df: DataFrame, store: Store) -> DataFrame:
        changes = (
            store.table(overlay.AMENDMENT_TABLES[name]).read_if_exists()
            if name in overlay.AMENDMENT_TABLES
            else None
        )
        return (
            df
            if changes is None
            else overlay.apply_amendments(name, df, changes, lambda: self.entries)
        )


def read_stream(
    spark: SparkSession, data_dir: DataDir, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    path, file_format = _locate_table(_resolve_folders(spark, data_dir), name, None)
    if file_format is None:
        raise ValueError(
            f"{path} is a job's table, whose rows can change; only plain files can be streamed."
        )
    folder, _, file_name = path.rpartition("/")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory. A glob pattern also matches a single file.
    return formats.read(
        reader, f"{folder}/{{{file_name}}}", file_format, schemas.TABLES[name]
    )


def _resolve_folders(spark: SparkSession, data_dir: DataDir) -> list[Folder]:
    paths = data_dir if isinstance(data_dir, list | tuple) else [data_dir]
    return [Folder(spark, path) for path in paths]


def _locate_table(
    folders: Sequence[Folder], name: str, file_format: str | None
) -> tuple[str, str | None]:
    """Return a table's path and file format. The format is None for a table written by a job."""
    candidates = (
        [formats.validate_format(file_format)] if file_format else formats.FORMATS
    )
    for folder in folders:
        for candidate in candidates:
            if folder.has(f"{name}.{candidate}"):
                return folder / f"{name}.{candidate}", candidate
        if folder.has(name):
            return folder / name, None
    raise FileNotFoundError(
        f"There is no table {name} in {', '.join(folder.path for folder in folders)}."
    )
