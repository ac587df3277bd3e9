"""Join and union helpers for keys that are often null or heavily skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    collect_list,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

MAX_BLOOM_FILTER_WORDS = 1 << 20


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality. `also` is an optional extra join condition."""
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def left_join_salting_nulls(
    left: DataFrame, right: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Left join on a key that is often null, salting the nulls to avoid skew.

    A shuffle sends all null keys to one task. Here those rows are partitioned by their own id, `salt_col`,
    and remain unmatched.
    """
    right_key = f"other_{key}"
    condition = (coalesce(key, salt_col) == col(right_key)) & col(key).isNotNull()
    return left.join(right.withColumnRenamed(key, right_key), condition, "left").drop(
        right_key
    )


def rebalance_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to rows with skewed keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and an
    aggregate that is already partitioned by the join key would not be shuffled again.
    """
    return agg_df.hint("rebalance")


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, *keys: str, stay_first: bool = False
) -> DataFrame:
    """Filter a large `df`, without shuffling it, to rows whose `keys` occur in `keys_df`, plus false positives.

    The keys are hashed into a broadcast Bloom filter of at most `MAX_BLOOM_FILTER_WORDS` 64-bit words. The false
    positive rate climbs beyond roughly ten million keys, but there are no false negatives.

    One row per word would take several times the filter's size in memory. Instead, each row stores a sparse block
    of 64 words: an array of the non-zero words and a bitmap of the slots they occupy.

    Set `stay_first` to stop the optimizer from pushing a later semi-join or anti-join below the filter.
    """
    key_hash = xxhash64(*keys)
    block_no = pmod(key_hash, lit(MAX_BLOOM_FILTER_WORDS // 64))
    slot, first_bit, second_bit = (
        _bit_mask(shiftrightunsigned(key_hash, shift) % 64) for shift in (30, 40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    words = keys_df.groupBy(block_no.alias("filter_block_no"), slot.alias("place")).agg(
        bit_or(mask).alias("word")
    )
    sorted_words = sort_array(
        collect_list(struct(_lower_bits_mask(col("place")).alias("below"), "word"))
    )
    blocks = words.groupBy("filter_block_no").agg(
        bit_or("place").alias("filter_places"),
        sorted_words["word"].alias("filter_words"),
    )
    slot_bitmap = col("filter_places")
    word = get(
        "filter_words", bit_count(slot_bitmap.bitwiseAND(_lower_bits_mask(slot)))
    )
    conditions = [
        block_no == col("filter_block_no"),
        slot_bitmap.bitwiseAND(slot) != 0,
        word.bitwiseAND(mask) == mask,
    ]
    return df.join(
        broadcast(blocks), conditions, "left_semi" if stay_first else "inner"
    ).drop(*blocks.columns)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def _lower_bits_mask(bit: Column) -> Column:
    """Return a mask of all bits below a single set bit. The sign bit is inverted, as subtracting 1 would overflow."""
    return when(bit > 0, bit - 1).otherwise(bitwise_not(bit))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large `df` to the rows whose `key` occurs in `keys_df`, rebalanced for a join back to it.

    A left join to the full table would have to shuffle or broadcast all of it, however small `keys_df` is.
    """
    # Avoid a semi-join, which the optimizer would push below the Bloom filter.
    distinct_keys = keys_df.select(key).where(col(key).isNotNull()).distinct()
    return rebalance_for_skew_join(
        bloom_filter_by_keys(df, distinct_keys, key).join(distinct_keys, key)
    )
