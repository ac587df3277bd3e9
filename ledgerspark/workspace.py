"""Materialize intermediate results on shared storage and run independent Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import is_single_machine, clone_session
from ledgerspark.sources.filesystem import locate

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. All paths of an application have the same parent."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark).rstrip('/')}/ledgerspark-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result as Parquet to the shared directory, and read it back.

    This survives executor loss and truncates the lineage. It also gives the optimizer accurate size
    statistics and enables column pruning for downstream reads. The files are deleted when Spark exits.
    """
    step = _MaterializedStep(rows)
    step.discard_at_exit()
    return step.read(rows.sparkSession)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but immediately delete the upstream shuffle files to free disk space.

    Spark would otherwise keep them until garbage collection triggers their cleanup.
    """
    spark = rows.sparkSession
    view_name = f"step_{uuid.uuid4().hex}"
    cleanup_session = clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    rows.createGlobalTempView(view_name)
    try:
        step = _MaterializedStep(
            cleanup_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    step.discard_at_exit()
    return step.read(spark)


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, for a micro-batch: read the result in `spark` and delete it when the context exits."""
    step = _MaterializedStep(rows)
    try:
        yield step.read(spark)
    finally:
        step.discard()


class _MaterializedStep:
    """A DataFrame written to its own randomly named directory. Cleanup only ever deletes that directory."""

    def __init__(self, rows: DataFrame) -> None:
        self._schema = rows.schema
        self._folder = new_temp_path(rows.sparkSession, "step")
        rows.write.parquet(self._folder, mode="errorifexists")
        self._system, self._path = locate(rows.sparkSession, self._folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._folder)

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_most: int | None = None
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    Each running action holds its plan and broadcasts in memory. Actions beyond the `at_most` limit are queued.
    """
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
