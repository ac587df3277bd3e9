"""DataFrame helpers shared by the operators: row keys, checkpoints and size-bounded samples."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.functions import col

from ledgerspark.workspace import materialize_and_release

# Identifies rows even when `doc_id` is null or duplicated. Rows with the same id and text share a key.
ROW_KEY = ["key_id", "key_hash"]


def row_key() -> list[Column]:
    """Return the two `ROW_KEY` columns, which are never null."""
    return [
        coalesce(col("doc_id").cast("bigint"), xxhash64(lit(0), "text")).alias(
            "key_id"
        ),
        xxhash64(col("doc_id").isNull(), col("text").isNull(), "text").alias(
            "key_hash"
        ),
    ]


def nested(docs: DataFrame) -> DataFrame:
    """Select the row key and nest the row in a `doc` struct to avoid name collisions with intermediate columns."""
    return docs.select(*row_key(), struct("*").alias("doc"))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return flatten_doc_and_result(
        docs.select(struct("*").alias("doc"), struct_col.alias("result"))
    )


def flatten_doc_and_result(df: DataFrame) -> DataFrame:
    """Flatten the `doc` and `result` structs into columns. `result` takes precedence on name collisions."""
    result_fields = {name.lower() for name in df.schema["result"].dataType.names}
    doc_fields = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in result_fields
    ]
    return df.select(*(col("doc")[name].alias(name) for name in doc_fields), "result.*")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the size of `text` in UTF-8 bytes, or 0 if it is null."""
    return octet_length(text_or_empty()).cast("bigint")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(text_bytes())).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_shared_storage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it survives executor loss, and release its upstream shuffles."""
    return materialize_and_release(df)


def compute_partition_offsets(df: DataFrame, partition_col: str) -> DataFrame:
    """Compute each partition's starting offset (`first_no`) and the `total` row count, for global row numbering.

    The result has only one row per partition and is broadcast.
    """
    running_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("count").over(running_window) - col("count")
    total = F.sum("count").over(full_window)
    counts = df.groupBy(partition_col).count()
    return broadcast(
        counts.select(partition_col, offset.alias("first_no"), total.alias("total"))
    )


def collect_labelled_sample(
    docs: DataFrame, labelled: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Collect a training sample of full `text` and `label`, limited to `max_docs` rows and `max_bytes` in total.

    `labelled` contains the row key, `size` and `label` of the candidate rows. Labels are sampled round-robin, each
    in text hash order, so the sample is balanced and independent of partitioning. Duplicate texts count once, and
    texts larger than 1/16 of `max_bytes` are excluded.
    """
    deduped = (
        labelled.where(col("size") <= max_bytes // 16)
        .groupBy("label", "key_hash", "size")
        .agg(F.min("key_id").alias("key_id"))
    )
    # Take the top k by estimated rank, since exact ranking within a label would shuffle all its rows to one task.
    label_counts = (
        deduped.groupBy("label").count().orderBy(desc("count"), "label").limit(max_docs)
    )
    estimated_rank = ((col("key_hash") / 2.0**64 + 0.5) * col("count")).alias("turn")
    candidates = deduped.join(broadcast(label_counts), "label").select(
        *deduped.columns, estimated_rank
    )
    top_k = (
        candidates.orderBy("turn", "label")
        .limit(2 * max_docs)
        .toArrow()
        .to_pandas()
        .sort_values("turn")
    )
    top_k["turn"] = top_k.groupby("label").cumcount().astype(float)
    selected = top_k.sort_values(["turn", "label"]).head(max_docs)
    selected = pa.Table.from_pandas(
        selected[selected["size"].cumsum() <= max_bytes], preserve_index=False
    )

    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(selected, candidates.schema)
    )
    texts = docs.select(*row_key(), text_or_empty().alias("text")).join(
        sample_keys, ROW_KEY
    )
    sample = texts.select("turn", "label", "text").distinct().toArrow()
    return sample.sort_by([("turn", "ascending"), ("label", "ascending")]).select(
        ["text", "label"]
    )
