"""Write token ids in training order as fixed-stride binary shards that a trainer reads sequentially."""

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.functions import col

from ledgerspark.joins import union_all
from ledgerspark.llm.batches import (
    MEGABYTE,
    Texts,
    binary_array,
    flatten_lists,
    list_array,
    numbered,
    lengths_to_offsets,
    concat_ranges,
    text_chunk_ranges,
)
from ledgerspark.llm.corpus import (
    ROW_KEY,
    compute_partition_offsets,
    row_key,
    checkpoint_to_shared_storage,
    text_or_empty,
    total_text_bytes,
)
from ledgerspark.llm.feistel import Permutation
from ledgerspark.llm.vocabulary import Vocabulary, pre_tokenise

MANIFEST_FILENAME = "manifest.json"

# Caps the broadcast of one row per stream. Past this limit streams get larger, but are never fully held in memory.
_MAX_STREAMS = 1 << 18
_COPIES_PER_GROUP = 64
_SEQUENCE_SCHEMA = (
    "stream int, row_no bigint, n_tokens int, doc_ids array<bigint>, tokens binary"
)
_INDEX_SCHEMA = "slot bigint, shard int, sequence_no bigint, n_tokens int, doc_ids array<bigint>, crc32 bigint"


@dataclass(frozen=True)
class Manifest:
    """Metadata for a shard directory. Slot s is record s % `shard_sequences` of shard s // `shard_sequences`."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @classmethod
    def read(cls, shard_dir: str) -> "Manifest":
        filesystem, path = _resolve_filesystem(shard_dir)
        with filesystem.open_input_stream(f"{path}/{MANIFEST_FILENAME}") as stream:
            return cls(**json.loads(stream.read()))


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shard_dir: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    stream_bytes: int = 16 * MEGABYTE,
    waves: int = 4,
) -> DataFrame:
    """Tokenise all texts, pack them into sequences, and write them to `shard_dir` in an order seeded by `key`.

    Documents are hash-partitioned into streams of about `stream_bytes`. Within a stream, each document is followed
    by the end-of-text id (the first id after the vocabulary) and may span any number of sequences. The last
    sequence is padded with that id. A null or empty text produces only that id, duplicate rows are all written,
    and columns other than `doc_id` and `text` are ignored. The output depends only on the rows and the arguments,
    not on the input partitioning.

    Shards are written in `waves`, so only part of the tokens is shuffled at a time. Each file is written atomically
    and the manifest is written last, even for empty input. An interrupted run can therefore be retried, while an
    existing manifest raises `FileExistsError`. `shard_dir` must be shared by all executors, on a file system that
    PyArrow supports.

    Returns one row per sequence: `slot`, `shard`, `byte_offset` within the shard, `sequence_no` before the
    permutation, `n_tokens` excluding padding, the `doc_ids` that contributed tokens, and the `crc32` of its bytes.
    """
    filesystem, path = _resolve_filesystem(shard_dir)
    if (
        filesystem.get_file_info(f"{path}/{MANIFEST_FILENAME}").type
        != fs.FileType.NotFound
    ):
        raise FileExistsError(f"{shard_dir} already holds finished shards.")
    filesystem.create_dir(path)

    dtype = "<u2" if len(vocabulary) < 1 << 16 else "<u4"
    sequences = checkpoint_to_shared_storage(
        _build_sequences(docs, vocabulary, sequence_length, dtype, stream_bytes)
    )
    manifest = Manifest(
        sequences.count(), sequence_length, shard_sequences, dtype, len(vocabulary), key
    )
    sequences_with_slots = _with_slots(sequences, manifest)
    shards_per_wave = max(1, -(-manifest.shards // waves))
    index = union_all(
        *(
            checkpoint_to_shared_storage(
                _write_wave(
                    sequences_with_slots,
                    shard_dir,
                    range(start, start + shards_per_wave),
                )
            )
            for start in range(0, max(manifest.shards, 1), shards_per_wave)
        )
    )
    _write_atomically(
        shard_dir, MANIFEST_FILENAME, [json.dumps(asdict(manifest), indent=2).encode()]
    )
    return index.withColumn(
        "byte_offset", col("slot") % shard_sequences * manifest.stride
    )


def read_sequences(
    shard_dir: str, first_slot: int = 0, batch_size: int = 256
) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`, as matrices of up to `batch_size` rows.

    Sequences have a fixed size, so resuming takes a single seek. No Spark session is needed.
    """
    manifest, (filesystem, path) = Manifest.read(shard_dir), _resolve_filesystem(
        shard_dir
    )
    first_shard, first_record = divmod(
        min(first_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with filesystem.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(first_record * manifest.stride if shard == first_shard else 0)
            while data := file.read(batch_size * manifest.stride):
                yield np.frombuffer(data, manifest.dtype).reshape(
                    -1, manifest.sequence_length
                )


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def _build_sequences(
    docs: DataFrame, vocabulary: Vocabulary, length: int, dtype: str, stream_bytes: int
) -> DataFrame:
    """Hash-partition the documents into streams and pack each stream's tokens into numbered sequences."""
    num_streams = min(total_text_bytes(docs) // stream_bytes + 1, _MAX_STREAMS)
    group_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_GROUP))
    partitioned_docs = (
        _collapse_frequent_duplicates(docs)
        .withColumn("first_copy", explode(group_starts))
        .withColumn("draw", xxhash64("doc_id", "text", "first_copy"))
        .withColumn("stream", pmod("draw", lit(num_streams)).cast("int"))
        .repartitionById(num_streams, "stream")
        .sortWithinPartitions("draw", "doc_id", "text")
    )
    copy_numbers = sequence(
        lit(1), least(col("count") - col("first_copy"), lit(_COPIES_PER_GROUP))
    )
    texts = partitioned_docs.select("stream", "doc_id", "text", explode(copy_numbers))
    return texts.mapInArrow(
        lambda batches: _pack_stream(batches, vocabulary, length, dtype),
        _SEQUENCE_SCHEMA,
    )


def _collapse_frequent_duplicates(docs: DataFrame) -> DataFrame:
    """Collapse each heavily duplicated row into one row with its `count`. All other rows get a `count` of 1.

    The copies can then be numbered and spread across streams to avoid skew. Only keys are shuffled to find them.
    """
    keyed_docs = docs.select(
        *row_key(), col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    hot_keys = checkpoint_to_shared_storage(
        keyed_docs.groupBy(*ROW_KEY).count().where(col("count") > _COPIES_PER_GROUP)
    )
    infrequent_docs = keyed_docs.join(hot_keys, ROW_KEY, "left_anti").withColumn(
        "count", lit(1)
    )
    return infrequent_docs.unionByName(keyed_docs.join(hot_keys, ROW_KEY).distinct())


def _pack_stream(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, length: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Tokenise the documents of one stream and pack them into fixed-length sequences."""
    packer = None
    for batch in batches:
        for start, stop in text_chunk_ranges(batch["text"], 8 * MEGABYTE):
            packer = packer or _SequencePacker(
                batch["stream"][0].as_py(), length, dtype
            )
            word_offsets, words = pre_tokenise(Texts.of(batch["text"][start:stop]))
            word_idx, distinct_words = numbered(words)
            token_offsets, token_ids = flatten_lists(
                vocabulary.encode_words(distinct_words).take(word_idx)
            )
            doc_offsets = token_offsets[word_offsets]
            tokens = np.insert(
                token_ids.to_numpy().astype(dtype), doc_offsets[1:], len(vocabulary)
            )
            yield packer.add(
                tokens, batch["doc_id"][start:stop], np.diff(doc_offsets) + 1
            )
    if packer:
        yield packer.fill_up(len(vocabulary))


class _SequencePacker:
    """Packs one stream's tokens into fixed-length sequences and buffers the remainder."""

    def __init__(self, stream: int, length: int, dtype: str) -> None:
        self._stream = stream
        self._length = length
        self._done = 0
        self._tokens = np.zeros(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.zeros(0, np.int64)

    def add(
        self, tokens: np.ndarray, doc_ids: pa.Array, doc_lengths: np.ndarray
    ) -> pa.RecordBatch:
        doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        doc_ends = np.concatenate(
            [self._doc_ends, len(self._tokens) + np.cumsum(doc_lengths)]
        )
        tokens = np.concatenate([self._tokens, tokens])

        num_sequences = len(tokens) // self._length
        boundaries = np.arange(num_sequences + 1) * self._length
        unpadded_ends = np.minimum(boundaries[1:], doc_ends.max(initial=0))
        first_doc_idx = np.searchsorted(doc_ends, boundaries, "right")
        doc_counts = np.searchsorted(doc_ends, unpadded_ends) + 1 - first_doc_idx[:-1]
        sequences = {
            "stream": np.full(num_sequences, self._stream, np.int32),
            "row_no": self._done + np.arange(num_sequences),
            "n_tokens": (unpadded_ends - boundaries[:-1]).astype(np.int32),
            "doc_ids": list_array(
                lengths_to_offsets(doc_counts),
                doc_ids.take(concat_ranges(first_doc_idx[:-1], doc_counts)),
            ),
            "tokens": binary_array(
                boundaries * tokens.itemsize, tokens.view(np.uint8)
            ).cast(pa.binary()),
        }
        self._done += num_sequences
        self._tokens, self._doc_ids = (
            tokens[boundaries[-1] :],
            doc_ids[first_doc_idx[-1] :],
        )
        self._doc_ends = doc_ends[first_doc_idx[-1] :] - boundaries[-1]
        return pa.record_batch(sequences)

    def fill_up(self, pad_id: int) -> pa.RecordBatch:
        padding = np.full(-len(self._tokens) % self._length, pad_id, self._tokens.dtype)
        return self.add(padding, self._doc_ids[:0], self._doc_ends[:0])


def _with_slots(sequences: DataFrame, manifest: Manifest) -> DataFrame:
    permutation = Permutation(manifest.sequences, manifest.key)

    @arrow_udf("bigint")
    def assign_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.slots(sequence_numbers.to_numpy()))

    return (
        sequences.join(compute_partition_offsets(sequences, "stream"), "stream")
        .withColumn("sequence_no", col("first_no") + col("row_no"))
        .withColumn("slot", assign_slots("sequence_no"))
        .withColumn(
            "shard",
            call_function("div", col("slot"), lit(manifest.shard_sequences)).cast(
                "int"
            ),
        )
    )


def _write_wave(sequences: DataFrame, shard_dir: str, shards: range) -> DataFrame:
    """Write a range of shards, one partition per shard, and return the index rows for their sequences."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_batches = []

        def serialise_and_index(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
            for batch in batches:
                records = batch["tokens"].to_pylist()
                checksums = pa.array(map(zlib.crc32, records), pa.int64())
                # Copy the metadata so that it does not keep the whole batch's tokens in memory.
                metadata = batch.drop_columns("tokens").take(np.arange(len(batch)))
                index_batches.append(metadata.append_column("crc32", checksums))
                yield b"".join(records)

        for shard, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            _write_atomically(
                shard_dir, shard_name(shard), serialise_and_index(shard_batches)
            )
        yield from index_batches

    wave = sequences.where(col("shard").between(shards[0], shards[-1]))
    projected = wave.select(
        "slot", "shard", "sequence_no", "n_tokens", "doc_ids", "tokens"
    )
    return (
        projected.repartitionById(len(shards), "shard")
        .sortWithinPartitions("slot")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )


def _write_atomically(
    directory: str, filename: str, chunks: Iterator[bytes] | list[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so a failed or duplicate task never leaves a partial file."""
    filesystem, path = _resolve_filesystem(directory)
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, f"{path}/{filename}")


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(str(directory).replace("s3a://", "s3://", 1))
