"""Byte-level BPE over a corpus, encoding each distinct word once.

Each block of texts is pre-tokenised and dictionary-encoded into its distinct words and their positions. The words
are hash-partitioned, so each is encoded once for the whole corpus. Their token ids are then joined back to the
block and reassembled by position. Deduplicating words per block before the shuffle avoids hot keys, and all data
is shuffled as compressed columns instead of one row per pre-token.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.functions import col

from ledgerspark.llm.batches import (
    MEGABYTE,
    Texts,
    binary_array,
    chunk_ranges_by_size,
    flatten_lists,
    list_array,
    numbered,
    lengths_to_offsets,
    text_chunk_ranges,
)
from ledgerspark.llm.corpus import get_shuffle_partitions, text_or_empty
from ledgerspark.llm.vocabulary import Vocabulary, pre_tokenise

_BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, word_counts binary, positions binary, words binary, routes binary"
_PAYLOAD_SCHEMA = "block bigint, bucket int, payload binary"
_OUTPUT_TYPES = {"ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_cols: Sequence[str] = ("ids",),
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Tokenise each full text, without special tokens, and return `doc_id` with the requested `output_cols`.

    The options are `ids`, an array of token ids; `packed_ids`, the same ids as little-endian 32-bit integers; and
    `decoded`, the output of `decode` for those ids, computed without a second round trip to Python.

    Returns one row per input row, even for null or duplicate document ids. Other columns are dropped. A null or
    empty text has no tokens. Each task holds one block (or one oversized text) in memory, plus its partition of
    the distinct words. `spark.sql.shuffle.partitions` sets the number of those partitions.
    """
    num_buckets = get_shuffle_partitions(docs)
    # Sort so that a retried task produces the same blocks.
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.sortWithinPartitions("doc_id", "text")
    blocks = texts.mapInArrow(
        lambda batches: _build_word_blocks(batches, num_buckets, block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks = blocks.repartition(num_buckets, "block")

    words = blocks.mapInArrow(_split_words_by_bucket, _PAYLOAD_SCHEMA).repartitionById(
        num_buckets, "bucket"
    )
    ids = words.mapInArrow(
        lambda batches: _encode_distinct_words(batches, vocabulary), _PAYLOAD_SCHEMA
    )
    token_bytes = vocabulary.token_bytes
    converters = {
        "ids": lambda lists: lists,
        "packed_ids": _pack_token_ids,
        "decoded": partial(_decode_token_ids, token_bytes),
    }

    def build_output(block: pa.Table, encoded_words: pa.Table) -> pa.Table:
        lists = _reassemble_documents(block, encoded_words)
        return pa.table(
            {"doc_id": block["doc_ids"][0].values}
            | {name: converters[name](lists) for name in output_cols}
        )

    schema = ", ".join(
        ["doc_id bigint", *(f"{name} {_OUTPUT_TYPES[name]}" for name in output_cols)]
    )
    return (
        blocks.groupBy("block")
        .cogroup(ids.groupBy("block"))
        .applyInArrow(build_output, schema)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` to bytes in a `decoded` column, replacing any existing column of that name.

    The ids are looked up in the token-byte table within each task, as that table is no larger than the vocabulary.
    A null or empty array decodes to empty bytes, and an array with a null or unknown id decodes to null.
    """
    token_bytes = vocabulary.token_bytes

    @arrow_udf("binary")
    def decode_udf(lists: pa.Array) -> pa.Array:
        return _decode_token_ids(token_bytes, lists)

    return encoded.withColumn("decoded", decode_udf("ids"))


def _build_word_blocks(
    batches: Iterator[pa.RecordBatch], num_buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: its distinct `words`, the word index at each position, and each word's bucket."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, stop in text_chunk_ranges(batch["text"], block_bytes):
            offsets, pre_tokens = pre_tokenise(Texts.of(batch["text"][start:stop]))
            word_indices, words = numbered(pre_tokens)
            # Give frequent words the lowest indices, which compress best.
            frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
            words = words.take(frequency_order)
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, words.to_pylist()), np.uint32, len(words)
            )
            block_id += 1
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": list_array(
                        np.array([0, stop - start]), batch["doc_id"][start:stop]
                    ),
                    "word_counts": [_pack_integers(np.diff(offsets))],
                    "positions": [
                        _pack_integers(
                            np.argsort(frequency_order).astype(np.uint32)[word_indices]
                        )
                    ],
                    "words": [_pack_strings(Texts.of(words))],
                    "routes": [_pack_integers(hashes % num_buckets)],
                }
            )


def _split_words_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each block's words into one payload per bucket."""
    for batch in batches:
        for block_id, words, word_buckets in zip(
            batch["block"], batch["words"], batch["routes"]
        ):
            word_buckets = _unpack_integers(word_buckets.as_py())
            words = _unpack_strings(words.as_py()).take(
                np.argsort(word_buckets, kind="stable")
            )
            buckets, sizes = np.unique(word_buckets, return_counts=True)
            payloads = [
                _pack_strings(Texts.of(words.slice(*span)))
                for span in zip(lengths_to_offsets(sizes), sizes)
            ]
            yield _build_payload_batch(
                np.full(len(buckets), block_id.as_py()), buckets, payloads
            )


def _encode_distinct_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode one bucket's word payloads as token ids. Results are cached per task, so BPE runs once per word."""
    cached_words = pa.array([], pa.large_binary())
    cached_ids = vocabulary.encode_words(cached_words)
    for batch in batches:
        for start, stop in text_chunk_ranges(batch["payload"], 4 * MEGABYTE):
            word_arrays = [
                _unpack_strings(payload)
                for payload in batch["payload"][start:stop].to_pylist()
            ]
            num_cached = len(cached_words)
            word_indices, cached_words = numbered(
                pa.concat_arrays([cached_words, *word_arrays])
            )
            cached_ids = pa.concat_arrays(
                [cached_ids, vocabulary.encode_words(cached_words[num_cached:])]
            )
            index_arrays = np.split(
                word_indices[num_cached:],
                lengths_to_offsets([len(arr) for arr in word_arrays])[1:-1],
            )
            encoded_payloads = [
                _pack_lists(cached_ids.take(indices)) for indices in index_arrays
            ]
            yield _build_payload_batch(
                batch["block"][start:stop],
                batch["bucket"][start:stop],
                encoded_payloads,
            )


def _reassemble_documents(block: pa.Table, encoded_words: pa.Table) -> pa.ListArray:
    """Arrange a block's token ids in the original word order and split them by document."""
    word_counts, positions, word_buckets = (
        _unpack_integers(block[name][0].as_py())
        for name in ("word_counts", "positions", "routes")
    )
    ids_by_bucket = [
        _unpack_lists(payload)
        for payload in encoded_words.sort_by("bucket")["payload"].to_pylist()
    ]
    ids_by_word = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *ids_by_bucket])
    ids_by_word = ids_by_word.take(np.argsort(np.argsort(word_buckets, kind="stable")))
    token_offsets, ids = flatten_lists(ids_by_word.take(positions))
    return list_array(token_offsets[lengths_to_offsets(word_counts)], ids)


def _pack_token_ids(lists: pa.ListArray) -> pa.Array:
    offsets, ids = flatten_lists(lists)
    return binary_array(
        4 * offsets, ids.to_numpy().astype("<i4", copy=False).view(np.uint8)
    ).cast(pa.binary())


def _decode_token_ids(token_bytes: pa.Array, lists: pa.ListArray) -> pa.Array:
    """Look up each id in the token-byte table and concatenate the bytes of each list."""
    chunks = [pa.array([], pa.binary())]
    for start, stop in chunk_ranges_by_size(np.diff(flatten_lists(lists)[0]), MEGABYTE):
        offsets, ids = flatten_lists(lists[start:stop])
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))
        )
        tokens = list_array(
            offsets, token_bytes.take(pc.if_else(in_vocabulary, ids, None))
        )
        chunks.append(
            pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
        )
    return pa.concat_arrays(chunks)


def _build_payload_batch(
    block_ids: np.ndarray | pa.Array,
    buckets: np.ndarray | pa.Array,
    payloads: list[bytes],
) -> pa.RecordBatch:
    columns = [
        pa.array(block_ids, pa.int64()),
        pa.array(buckets, pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "bucket", "payload"])


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers. The high bytes are mostly zero, so they compress well together."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_integers(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<i4")
        .ravel()
    )


def _pack_ragged(offsets: np.ndarray, elements: bytes) -> bytes:
    lengths = _pack_integers(np.diff(offsets))
    return len(lengths).to_bytes(4) + lengths + elements


def _unpack_ragged(packed: bytes) -> tuple[np.ndarray, bytes]:
    data_start = 4 + int.from_bytes(packed[:4])
    return (
        lengths_to_offsets(_unpack_integers(packed[4:data_start])),
        packed[data_start:],
    )


def _pack_strings(strings: Texts) -> bytes:
    return _pack_ragged(strings.offsets, zstandard.compress(strings.data.tobytes()))


def _unpack_strings(packed: bytes) -> pa.LargeBinaryArray:
    offsets, data = _unpack_ragged(packed)
    return binary_array(offsets, np.frombuffer(zstandard.decompress(data), np.uint8))


def _pack_lists(lists: pa.ListArray) -> bytes:
    offsets, values = flatten_lists(lists)
    return _pack_ragged(
        offsets, zstandard.compress(values.to_numpy().astype("<i4").tobytes())
    )


def _unpack_lists(packed: bytes) -> pa.ListArray:
    offsets, values = _unpack_ragged(packed)
    return list_array(offsets, np.frombuffer(zstandard.decompress(values), "<i4"))
