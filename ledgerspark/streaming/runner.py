"""Run a streaming query that writes to tables through `foreachBatch`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerspark.sources.tables import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch settings for a stream. They do not affect the final result.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        every_seconds: Trigger interval in seconds; None processes all available files and stops.
        compact_above: Compact a table's recent commits once its active commit count exceeds this threshold.
    """

    files_per_batch: int = 1000
    every_seconds: int | None = None
    compact_above: int = 50


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    tables: Sequence[Table],
    pace: TriggerConfig,
) -> DataFrame:
    """Call `write_batch` with each micro-batch and its id, then return the contents of the first of `tables`.

    On restart, Spark replays the in-flight batch. `write_batch` must therefore be idempotent, for example by
    upserting complete values.
    """
    main_table = tables[0]

    def write_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        for table in tables:
            table.compact(above=pace.compact_above, recent_only=True)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", main_table.folder / "_checkpoint"
    )
    if pace.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.every_seconds} seconds")
    query = writer.foreachBatch(write_and_compact).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not main_table.exists():
        write_batch(main_table.spark.createDataFrame([], stream_df.schema), -1)
    return main_table.read()
