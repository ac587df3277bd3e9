"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage's output is checkpointed as Parquet in the
shared directory and read back by the next stage, so losing an executor only reruns tasks from the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size, struct, when
from pyspark.sql.functions import col

from ledgerspark.llm import bpe, decontamination, quality, secret_scan, simhash
from ledgerspark.llm.corpus import checkpoint_to_shared_storage
from ledgerspark.llm.queries import read_table, token_digests
from ledgerspark.llm.vocabulary import Vocabulary
from ledgerspark.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass every quality rule, unchanged. Rows with null or empty text are dropped."""
    return quality.apply_rules(_wrap_rows_with_text(docs)).where("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the lowest-ID row of each near-duplicate cluster, unchanged. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows with under 5% of their words in benchmark passages, unchanged. Texts with no words are kept."""
    flagged = decontamination.find_contamination(
        _wrap_rows_with_text(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` if present. Rows without secrets are unchanged."""
    scanned = secret_scan.find_secrets(_wrap_rows_with_text(docs))
    redacted_row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        n_chars = when(size("secrets") > 0, length("clean")).otherwise(
            col("row.n_chars")
        )
        redacted_row = redacted_row.withField("n_chars", n_chars)
    return (
        scanned.withColumn("clean", secret_scan.redacted())
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return its `doc_id`, token count, digests and token `ids`. Null text yields no tokens."""
    encoded = bpe.encode(docs, Vocabulary.load(), ["ids", "packed_ids", "decoded"])
    return encoded.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_shared_storage(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows_with_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct of all columns, avoiding collisions with columns an operator adds."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
