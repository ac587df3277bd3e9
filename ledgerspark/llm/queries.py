"""Jobs that run each operator on a directory of Parquet tables and return per-document counts and digests.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `benchmark` (item_id, text).
Digests allow results to be compared across runs or systems without transferring the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)
from pyspark.sql.functions import col

from ledgerspark.llm import (
    bpe,
    decontamination,
    hilbert,
    language,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_shards,
    toxicity,
)
from ledgerspark.llm.corpus import text_bytes, text_or_empty
from ledgerspark.llm.vocabulary import Vocabulary
from ledgerspark.workspace import new_temp_path

QUALITY_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Per-document storage overhead: the size of the ID.
ID_BYTES = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, data_dir),
        Vocabulary.load(ranks_file),
        ["packed_ids", "decoded"],
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return expressions for the token count and the SHA-256 digests of `packed_ids` and `decoded`."""
    return [
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining bytes."""
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir).select("doc_id", "text"), min_bytes
    ).select(
        "doc_id",
        text_bytes().alias("n_bytes"),
        (text_bytes() - length("kept")).alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and clustering by source, language and size."""
    size = (text_bytes() + ID_BYTES).alias("size")
    checksum = crc32(text_or_empty()).alias("text_crc32")
    summaries = read_table(spark, data_dir).select(
        "doc_id", "source", "lang", size, checksum
    )
    sharded = hilbert.assign_shards(
        summaries,
        ["source", "lang", "size"],
        shards,
        tie_break=["text_crc32", "doc_id"],
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` third from training."""
    docs = read_table(spark, data_dir)
    held_out = _held_out_flag(1, of=3)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("toxicity") >= threshold).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out, col("toxicity").alias("score"), predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return secret_scan.find_secrets(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, `base_failed` (too short or repetitive) and `kept`."""
    evaluated = quality.apply_rules(read_table(spark, data_dir), report=QUALITY_SIGNALS)
    base_failed = (col("n_words") < quality.MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return evaluated.select(
        "doc_id", *QUALITY_SIGNALS, base_failed.alias("base_failed"), "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fifth from training."""
    docs = read_table(spark, data_dir)
    held_out = _held_out_flag(0, of=5)
    return language.identify_language(docs, language.fit(docs.where(~held_out))).select(
        "doc_id",
        held_out,
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping words and matched benchmark items."""
    overlap = decontamination.find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the lowest ID in its near-duplicate cluster."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def training_order(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranks_file: str | None = None,
) -> DataFrame:
    """Write shuffled token shards to `output` (default: a new shared directory) and return one row per sequence."""
    output_dir = output or new_temp_path(spark, "token-shards")
    return token_shards.write_token_shards(
        read_table(spark, data_dir), Vocabulary.load(ranks_file), output_dir
    )


def _held_out_flag(fold: int, of: int) -> Column:
    """Return a `held_out` column that is true where `crc32(doc_id) % of == fold`. Null IDs are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False)).alias(
        "held_out"
    )
