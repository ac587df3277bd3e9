"""Tests for output table write modes and read consistency after failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, inline, lit, md5, raise_error, struct

from ledgerspark import Layout, Store, Table
from ledgerspark.sources.formats import SchemaError
from ledgerspark.workspace import materialize, materialized, get_shared_folder
from tests.comparing import rows


@pytest.fixture
def frame(spark):
    def make_df(*pairs):
        records = [
            struct(lit(key).cast("string").alias("key"), lit(value).alias("value"))
            for key, value in pairs
        ]
        return spark.range(1).select(inline(array(*records)))

    return make_df


@pytest.fixture
def table(spark, output):
    return Table(spark, output, key=["key"])


def list_paths(directory):
    return set(Path(directory).rglob("*"))


def test_replace_overwrites_contents_without_deleting_files(table, frame, output):
    table.replace(frame(("a", 1)))
    previous_snapshot = table.read()
    previous_files = list_paths(output)
    table.replace(frame(("b", 2)))
    assert rows(table.read()) == [("b", 2)]
    assert rows(previous_snapshot) == [("a", 1)]
    assert previous_files < list_paths(output)
    assert table.superseded() == [f"{output}/commit=1"]


def test_insert_skips_existing_keys_including_null(table, frame):
    table.insert(frame(("a", 1), (None, 2)))
    table.insert(frame(("a", 9), (None, 9), ("b", 3)))
    assert rows(table.read()) == [(None, 2), ("a", 1), ("b", 3)]


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, table, frame, output):
    table.upsert(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(frame(("a", 5)), withdraw=frame(("b", 0), ("c", 0)))
    assert rows(table.read()) == [("a", 5)]
    table.insert(frame(("a", 6), ("b", 7)))
    assert rows(Table(spark, output).read()) == [("a", 5), ("b", 7)]

    table.compact(above=3)
    assert len(table.commits()) == 3
    table.compact()
    assert len(table.commits()) == 1
    assert rows(table.read()) == [("a", 5), ("b", 7)]


@pytest.mark.parametrize(("method", "added"), [("merge", [("c", 3)]), ("update", [])])
def test_merge_and_update_write_only_changed_rows(spark, table, frame, method, added):
    table.replace(frame(("a", 1), ("b", 2)))
    getattr(table, method)(frame(("a", 1), ("b", 9), ("c", 3)))
    assert rows(table.read()) == [("a", 1), ("b", 9), *added]
    assert rows(spark.read.parquet(table.commits()[0].path), "key", "value") == [
        ("b", 9),
        *added,
    ]


def test_failed_or_uncommitted_write_leaves_table_unchanged(table, frame, output):
    table.replace(frame(("a", 1)))
    with pytest.raises(Exception, match="lost power"):
        table.upsert(
            frame(("a", 2)).withColumn("value", raise_error("lost power").cast("int"))
        )
    frame(("a", 3)).write.parquet(f"{output}/commit=7")
    assert rows(table.read()) == [("a", 1)]
    table.upsert(frame(("b", 4)))
    assert rows(table.read()) == [("a", 1), ("b", 4)]


def test_partitioned_table_preserves_schema_even_when_empty(spark, frame, output):
    table = Table(spark, output, key=["value"], layout=Layout(partition_by=["key"]))
    table.replace(frame(("x", 1)).where("false"))
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()
    table.insert(frame(("007", 1), ("a/b=c", 2), (None, 3)))
    table.upsert(frame(("010", 2)))
    assert rows(table.read()) == [(None, 3), ("007", 1), ("010", 2)]

    Table(spark, output).compact()
    assert Path(table.commits()[0].path, "key=010").is_dir()


def test_small_commits_are_compacted_and_read_without_large_base_commit(
    spark, table, frame
):
    table.replace(
        spark.range(20_000).select(
            md5(col("id").cast("string")).alias("key"), lit(0).alias("value")
        )
    )
    deleted_key = table.read().first().key
    table.upsert(frame(("a", 1), ("b", 1)), withdraw=frame((deleted_key, 0)))
    table.upsert(frame(("a", 2)))
    table.compact(above=2, recent_only=True)
    assert [commit.number for commit in table.commits()] == [4, 1]
    assert [Path(path).name for path in table.superseded()] == ["commit=2", "commit=3"]
    assert table.read().count() == 20_001
    assert rows(table.read(near=frame(("a", 0), ("b", 0), (deleted_key, 0)))) == [
        ("a", 2),
        ("b", 1),
    ]


def test_insert_rejects_schema_mismatch(table, frame):
    table.replace(frame(("a", 1)))
    for invalid_df in (
        frame(("b", "text")),
        frame(("b", 1)).withColumn("extra", lit(1)),
    ):
        with pytest.raises(SchemaError):
            table.insert(invalid_df)


def test_read_raises_for_missing_table(table):
    assert table.read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.fixture
def sharing_tmp_path(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_materialized_data_and_default_outputs_use_checkpoint_dir(
    sharing_tmp_path, tmp_path
):
    materialized_files = materialize(sharing_tmp_path.range(3)).inputFiles()
    assert materialized_files and all(
        str(tmp_path) in path for path in materialized_files
    )
    assert Store(sharing_tmp_path).path.startswith(str(tmp_path))


def test_materialized_cleans_up_only_its_own_files(sharing_tmp_path, tmp_path):
    materialize(sharing_tmp_path.range(3))
    paths_before = list_paths(tmp_path)
    with materialized(sharing_tmp_path.range(2), sharing_tmp_path) as batch_df:
        assert rows(batch_df) == [(0,), (1,)]
    assert list_paths(tmp_path) == paths_before


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
