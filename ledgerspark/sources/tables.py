"""Output tables with atomic commits, which stay readable if a run is interrupted.

Each write goes to a new `commit=N` directory and becomes visible only once its marker file exists. Nothing is
overwritten or deleted: readers see the previous snapshot until the marker appears, and the cost of a write
is proportional to the number of changed rows. Concurrent writers to one table are not supported.
"""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerspark.functions.conditions import any_of, is_distinct_from
from ledgerspark.joins import null_safe_join, bloom_filter_by_keys, union_all
from ledgerspark.sources import formats
from ledgerspark.sources.filesystem import Folder
from ledgerspark.workspace import new_temp_path

_COMMIT_METADATA_FILE = "_commit.json"
_COMMIT_MARKER = "_COMMITTED"
# Spark, Hive and PyArrow ignore directories whose names start with an underscore.
_ARCHIVE_DIR = "_superseded"


class Layout(NamedTuple):
    """The physical file layout of a table.

    Attributes:
        partition_by: Columns used to partition the output into directories.
        sort_by: Sort columns. If set, each partition is rebalanced into well-sized, sorted files at the cost
            of a shuffle. Otherwise, rows are written with their existing distribution and order.
    """

    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


UNPARTITIONED = Layout()
# Lets reports on journal lines prune partitions by company and year, and skip data by date.
BY_COMPANY_AND_YEAR = Layout(
    partition_by=("company_key", "posting_year"), sort_by=("posting_date",)
)


class Commit(NamedTuple):
    """A completed write covering commits `first_number` through `number`. `kind` is replace, insert or upsert."""

    number: int
    first_number: int
    path: str
    kind: str
    key: list[str]
    layout: Layout
    schema: StructType


class Table:
    """A table stored in a directory. Reads and compaction require only the path.

    `key` lists the columns that identify a row, or a group of rows that is replaced as a whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: Layout = UNPARTITIONED,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.layout = layout

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, newest first. Superseded commits are not read."""
        active_commits = []
        for number in self._finished_numbers():
            if not active_commits or number < active_commits[-1].first_number:
                active_commits.append(self._describe(number))
            if active_commits[-1].kind == "replace":
                break
        return active_commits

    def superseded(self) -> list[str]:
        """Return the directories of superseded commits, which a retention policy may delete."""
        archive = Folder(self.spark, self.folder / _ARCHIVE_DIR)
        return [archive / name for name in sorted(archive.names())] + [
            self.folder / name for name in self._unread()
        ]

    def set_aside(self) -> None:
        """Archive superseded commits in a subdirectory ignored by tools that read the table's files directly."""
        for commit_dir in self._unread():
            self.folder.move(commit_dir, f"{_ARCHIVE_DIR}/{commit_dir}")

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return next(self._finished_numbers(), None) is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        If given, `near` holds some or all of the key columns and is applied as a Bloom filter. Only matching rows
        and a few false positives are returned, and the remaining rows are never shuffled.
        """
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        df = self._merged(commits, near)
        if "withdrawn" in df.columns:
            df = df.where(col("withdrawn").isNull())
        return df.select(commits[0].schema.names)

    def read_if_exists(self, near: DataFrame | None = None) -> DataFrame | None:
        """Read the current snapshot, or return None if nothing has been committed."""
        return self.read(near) if self.exists() else None

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self._commit("replace", df, df.schema)

    def insert(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not yet in the table, so reruns are idempotent."""
        if not self.exists():
            self.replace(df)
            return
        schema = self._schema_to_extend(df)
        self._commit(
            "insert",
            null_safe_join(df, self.read().select(self.key), self.key, "left_anti"),
            schema,
        )

    def upsert(self, df: DataFrame, withdraw: DataFrame | None = None) -> None:
        """Upsert `df` by key and write tombstones for the keys in `withdraw`.

        Existing rows are not read, so this suits streams that already know which rows changed.
        """
        if not self.exists():
            self.replace(df)
            return
        schema = self._schema_to_extend(df)
        if withdraw is not None:
            df = union_all(df, withdraw.select(*self.key, lit(True).alias("withdrawn")))
        self._commit("upsert", df, schema)

    def merge(self, df: DataFrame) -> None:
        """Upsert only new or changed rows. The table must have one row per key."""
        self.upsert(
            df.subtract(self.read().select(df.columns)) if self.exists() else df
        )

    def update(self, updates_df: DataFrame) -> None:
        """Update existing rows by key with the columns of `updates_df`, leaving other rows and columns unchanged."""
        existing_df = self.read()
        columns = [name for name in updates_df.columns if name not in self.key]
        new_values_df = updates_df.select(*self.key, struct(*columns).alias("wanted"))
        has_changed = any_of(
            is_distinct_from(name, f"wanted.{name}") for name in columns
        )
        changed_df = null_safe_join(
            existing_df, new_values_df, self.key, "inner", also=has_changed
        )
        self.upsert(
            changed_df.withColumns(
                {name: col(f"wanted.{name}") for name in columns}
            ).drop("wanted")
        )

    def compact(self, above: int = 1, recent_only: bool = False) -> None:
        """Compact the table into one commit if it has more than `above` active commits.

        With `recent_only`, old commits are skipped as long as each is larger than all later commits combined.
        """
        commits = self.commits()
        if len(commits) <= above:
            return
        cutoff = len(commits)
        if recent_only:
            sizes = [
                self.folder.size_of(f"commit={commit.number}") for commit in commits
            ]
            while cutoff > 2 and sizes[cutoff - 1] > sum(sizes[: cutoff - 1]):
                cutoff -= 1
        table = Table(self.spark, self.folder.path, commits[0].key, commits[0].layout)
        if cutoff == len(commits):
            table.replace(self.read())
        else:
            table._commit(
                "upsert",
                self._merged(commits[:cutoff]),
                commits[0].schema,
                commits[cutoff - 1].first_number,
            )

    def _merged(
        self, commits: Sequence[Commit], near: DataFrame | None = None
    ) -> DataFrame:
        """Merge the given commits on read, dropping superseded rows and keeping tombstones."""
        latest_commit = commits[0]
        upserts = [commit.number for commit in commits if commit.kind == "upsert"]
        schema = StructType(list(latest_commit.schema))
        if upserts:
            schema.add("withdrawn", "boolean").add("commit", "integer")
        reader = self.spark.read.option("basePath", self.folder.path)
        df = formats.read(
            reader,
            [commit.path for commit in commits],
            latest_commit.layout.file_format,
            schema,
        )
        if near is not None:
            df = bloom_filter_by_keys(
                df, near, *(name for name in latest_commit.key if name in near.columns)
            )
        if not upserts:
            return df
        latest_df = (
            df.where(col("commit").isin(upserts))
            .groupBy(latest_commit.key)
            .agg(F.max("commit").alias("last"))
        )
        joined_df = null_safe_join(df, latest_df, latest_commit.key, "left")
        return joined_df.where(col("commit") >= coalesce("last", "commit")).drop(
            "commit", "last"
        )

    def _unread(self) -> list[str]:
        active = {commit.number for commit in self.commits()}
        return [
            f"commit={n}"
            for n in sorted(set(self._numbers()) - active)
            if n < max(active, default=0)
        ]

    def _numbers(self) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in self.folder.names()
            if name.startswith("commit=")
        ]

    def _finished_numbers(self) -> Iterator[int]:
        commit_numbers = sorted(self._numbers(), reverse=True)
        return (
            number
            for number in commit_numbers
            if self.folder.has(f"commit={number}/{_COMMIT_MARKER}")
        )

    def _describe(self, number: int) -> Commit:
        commit_dir = f"commit={number}"
        metadata = json.loads(
            self.folder.read_text(f"{commit_dir}/{_COMMIT_METADATA_FILE}")
        )
        layout = Layout(**metadata["layout"])
        schema = StructType.fromJson(metadata["schema"])
        first_number = metadata.get("first_number") or number
        return Commit(
            number,
            first_number,
            self.folder / commit_dir,
            metadata["kind"],
            metadata["key"],
            layout,
            schema,
        )

    def _schema_to_extend(self, df: DataFrame) -> StructType:
        """Validate that `df` can be inserted or upserted, and return the table's schema."""
        latest_commit = self._describe(next(self._finished_numbers()))
        if not self.key or {
            self.layout.file_format,
            latest_commit.layout.file_format,
        } != {"parquet"}:
            raise ValueError(
                f"{self.folder.path} can only be replaced, since it is not a Parquet table with a key."
            )
        formats.validate_schema(
            df.schema, latest_commit.schema, f"The rows for {self.folder.path}"
        )
        formats.validate_schema(latest_commit.schema, df.schema, self.folder.path)
        return latest_commit.schema

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        schema: StructType,
        first_number: int | None = None,
    ) -> None:
        commit_dir = f"commit={max(self._numbers(), default=0) + 1}"
        file_format, partition_by, sort_by = self.layout
        if sort_by:
            # Unlike repartition, rebalance handles skew by splitting the largest company's partition across tasks.
            df = df.hint("rebalance", *partition_by).sortWithinPartitions(
                *partition_by, *sort_by
            )
        formats.write(df, self.folder / commit_dir, file_format, partition_by)
        metadata = {
            "kind": kind,
            "key": self.key,
            "layout": self.layout._asdict(),
            "schema": schema.jsonValue(),
        }
        self.folder.create(
            f"{commit_dir}/{_COMMIT_METADATA_FILE}",
            json.dumps(metadata | {"first_number": first_number}),
        )
        self.folder.create(f"{commit_dir}/{_COMMIT_MARKER}")


class Store:
    """A job's output directory of named tables. Defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path or new_temp_path(spark, "output")).rstrip("/")

    def table(self, name: str, *key: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return the table with the given name."""
        return Table(self.spark, f"{self.path}/{name}", key, layout)

    def ledger(self, name: str, *key: str) -> Table:
        """Return a table of journal lines, partitioned by company and year."""
        return self.table(name, *key, layout=BY_COMPANY_AND_YEAR)

    def publish(
        self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Replace a table with `df` and read it back. Old commits are archived so direct file readers skip them."""
        table = self.table(name, layout=layout)
        table.replace(df)
        table.set_aside()
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()
