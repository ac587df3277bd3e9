"""Detect benchmark contamination in training text, using a word-level FM-index per training shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.functions import col

from ledgerspark.llm.batches import (
    ALPHANUMERIC,
    MEGABYTE,
    Texts,
    Words,
    flatten_lists,
    list_array,
    merge_spans,
    numbered,
    lengths_to_offsets,
    parent_indices,
    make_text_udf,
    concat_ranges,
)
from ledgerspark.llm.corpus import (
    checkpoint_to_shared_storage,
    text_bytes,
    text_or_empty,
    flatten_doc_and_result,
)
from ledgerspark.llm.fm_index import FMIndex
from ledgerspark.llm.spans import replace_spans
from ledgerspark.operators.ordering import SortedGroups

_END_OF_TEXT, _FIRST_WORD = 1, 2
_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>,"
    " hit_spans array<struct<first_word: int, end_word: int, start: int, end: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 * MEGABYTE,
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Find all word n-grams of the benchmark items in the full text of each document.

    `benchmark` must have `item_id` and `text` columns. Items shorter than `ngram_size` words must match in full.
    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Adds or overwrites:

    - `n_words` and `n_hit`: the total and matched word counts;
    - `contaminated`: whether `n_hit` is nonzero and at least `min_percent` percent of `n_words`;
    - `item_ids`: the distinct IDs of the matched items, sorted as strings;
    - `hit_spans`: the maximal runs of matched words, as half-open word and character ranges.

    All rows are preserved and evaluated independently. Null text has zero words. Items without words never match.
    Items with a null ID count towards matches but are omitted from `item_ids`.

    Documents are not shuffled: each task indexes `shard_bytes` of text at a time, or a single larger document.
    The benchmark is sent to tasks in blocks of at most `block_bytes` plus one item, and each additional block
    requires another pass over the documents.
    """
    result_df = docs.select(
        struct("*").alias("doc"),
        lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>").alias("result"),
    )
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = make_text_udf(
            Phrases.of(block, ngram_size).search, _CONTAMINATION_SCHEMA, shard_bytes
        )
        matches = search_udf(
            col("doc.text").cast("string"), "result.item_ids", "result.hit_spans"
        )
        result_df = (
            checkpoint_to_shared_storage(result_df) if block_idx else result_df
        ).withColumn("result", matches)
    hit_count = col("result.n_hit")
    word_count = col("result.n_words")
    is_contaminated = (hit_count > 0) & (100 * hit_count >= min_percent * word_count)
    return flatten_doc_and_result(
        result_df.withColumn(
            "result", col("result").withField("contaminated", is_contaminated)
        )
    )


def replace_contaminated_spans(
    contamination_df: DataFrame, replacement: str = ""
) -> DataFrame:
    """Replace each matched span of `text` with `replacement` in the output of `find_contamination`."""
    return contamination_df.withColumn(
        "text", replace_spans(col("text"), col("hit_spans"), replacement)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks by cumulative size. Always yields at least one block, possibly empty."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = text_bytes() + coalesce(octet_length("item_id"), lit(0))
    cumulative_df = SortedGroups(items_df, [], ["item_id", "text"]).running(
        {"up_to": item_bytes}
    )
    blocks_df = checkpoint_to_shared_storage(
        cumulative_df.select(
            "item_id",
            "text",
            floor((col("up_to") - item_bytes) / block_bytes).alias("block"),
        )
    )
    for block_id in blocks_df.agg(sort_array(collect_set("block"))).first()[0] or [0]:
        yield blocks_df.where(col("block") == block_id).toArrow()


@dataclass(frozen=True)
class Phrases:
    """The distinct word n-grams of a benchmark block.

    Each row of `windows` is an n-gram encoded as indices into `words`. `items` lists the items containing it.
    """

    words: pa.Array
    windows: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "Phrases":
        words = (
            Texts.of(items["text"].combine_chunks()).ascii_lower().words(ALPHANUMERIC)
        )
        word_ids, vocab = numbered(words.values)
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - ngram_size + 1, 1), 0
        )
        item_idx = parent_indices(lengths_to_offsets(ngram_counts))
        positions = concat_ranges(words.offsets[1:] - ngram_counts, ngram_counts)[
            :, None
        ] + np.arange(1 - ngram_size, 1)
        ngrams = np.where(
            positions >= words.offsets[item_idx, None],
            word_ids.take(positions, mode="clip"),
            -1,
        )

        ngrams, ngram_idx = np.unique(ngrams, axis=0, return_inverse=True)
        ngram_item_pairs = np.unique(ngram_idx.astype(np.int64) << 32 | item_idx)
        offsets = np.searchsorted(ngram_item_pairs >> 32, np.arange(len(ngrams) + 1))
        return cls(
            vocab,
            ngrams,
            list_array(
                offsets,
                items["item_id"].combine_chunks().take(ngram_item_pairs & 0xFFFFFFFF),
            ),
        )

    def search(
        self, column: pa.Array, prev_item_ids: pa.ListArray, prev_spans: pa.ListArray
    ) -> dict[str, object]:
        """Search one shard of texts and merge the matches with those from previous benchmark blocks."""
        texts = Texts.of(column)
        words = texts.ascii_lower().words(ALPHANUMERIC)
        ngram_idx, text_idx, first_word = self._occurrences(words)

        offsets, flat_prev_spans = flatten_lists(prev_spans)
        span_text_idx, word_starts, word_ends = merge_spans(
            np.concatenate([text_idx, parent_indices(offsets)]),
            np.concatenate([first_word, flat_prev_spans.field("first_word")]),
            np.concatenate(
                [
                    first_word + (self.windows >= 0).sum(axis=1)[ngram_idx],
                    flat_prev_spans.field("end_word"),
                ]
            ),
        )
        text_starts = texts.code_points_before(texts.offsets[span_text_idx])
        char_starts = (
            texts.code_points_before(
                words.starts[words.offsets[span_text_idx] + word_starts]
            )
            - text_starts
        )
        char_ends = (
            texts.code_points_before(
                words.ends[words.offsets[span_text_idx] + word_ends - 1]
            )
            - text_starts
        )
        spans = pa.StructArray.from_arrays(
            [
                v.astype(np.int32)
                for v in (word_starts, word_ends, char_starts, char_ends)
            ],
            _SPAN_FIELDS,
        )
        offsets = np.searchsorted(span_text_idx, np.arange(len(texts) + 1))
        return {
            "n_words": words.counts,
            "n_hit": np.diff(lengths_to_offsets(word_ends - word_starts)[offsets]),
            "item_ids": self._items_found(text_idx, ngram_idx, prev_item_ids),
            "hit_spans": list_array(offsets, spans),
        }

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index a shard and return each match's n-gram index, text index and word offset within that text."""
        word_ids, shard_vocab = numbered(words.values)
        symbols = np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
        index = FMIndex(np.append(symbols, np.int32(0)))

        # Words missing from the shard map to 0. The appended entry keeps n-gram padding mapped to -1.
        word_to_symbol = (
            pc.index_in(self.words, shard_vocab).fill_null(-_FIRST_WORD).to_numpy()
            + _FIRST_WORD
        )
        patterns = np.append(word_to_symbol, np.int32(-1))[self.windows]
        candidate_idx = np.flatnonzero(patterns.all(axis=1))
        first_rows, counts = index.search(patterns[candidate_idx])
        positions = index.locate(concat_ranges(first_rows, counts))

        text_starts = words.offsets + np.arange(len(words.offsets))
        text_idx = np.searchsorted(text_starts, positions, "right") - 1
        return (
            np.repeat(candidate_idx, counts),
            text_idx,
            positions - text_starts[text_idx],
        )

    def _items_found(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray, prev_item_ids: pa.ListArray
    ) -> pa.ListArray:
        pairs = np.unique(text_idx << 32 | ngram_idx)
        offsets, item_ids = flatten_lists(self.items.take(pairs & 0xFFFFFFFF))
        prev_offsets, flat_prev_ids = flatten_lists(prev_item_ids)
        matches = pa.table(
            {
                "text_no": np.concatenate(
                    [
                        np.repeat(pairs >> 32, np.diff(offsets)),
                        parent_indices(prev_offsets),
                    ]
                ),
                "item_id": pa.concat_arrays(
                    [item_ids.cast(pa.string()), flat_prev_ids.cast(pa.string())]
                ),
            }
        )
        matches = (
            matches.drop_null()
            .group_by(matches.column_names, use_threads=False)
            .aggregate([])
        )
        matches = matches.sort_by(
            [(name, "ascending") for name in ("text_no", "item_id")]
        )
        offsets = np.searchsorted(
            matches["text_no"].to_numpy(), np.arange(len(prev_item_ids) + 1)
        )
        return list_array(offsets, matches["item_id"].combine_chunks())
