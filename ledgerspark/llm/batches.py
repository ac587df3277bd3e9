"""Executor-side Arrow batch helpers: flat text buffers, flattened lists and size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 128


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


NOT_WHITE_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
# Digits, lowercase ASCII letters and all non-ASCII characters.
ALPHANUMERIC = byte_lookup_table(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]
)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_list(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each list delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def is_in_duplicate_run(is_start: np.ndarray) -> np.ndarray:
    """Flag the rows that belong to a run of two or more rows."""
    return ~(is_start & np.roll(is_start, -1))


def chunk_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges totalling at most `max_size`. An oversized item gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group and return them in sorted order."""
    base = groups.astype(np.int64) << 32
    order = np.argsort(base + starts)
    starts = (base + starts)[order]
    max_ends = np.maximum.accumulate((base + ends)[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return (
        starts[is_start] >> 32,
        starts[is_start] & 0xFFFFFFFF,
        max_ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of an Arrow list array. Null lists are treated as empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values and return the indices and the dictionary."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from offsets and a byte buffer."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: their bytes, their start and end positions, and per-text word `offsets`."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as one contiguous UTF-8 buffer with offsets. Null texts are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def flags(self, lookup_table: np.ndarray) -> np.ndarray:
        """Map each byte through a `byte_lookup_table` and return the boolean mask."""
        return np.frombuffer(
            self.data.tobytes().translate(lookup_table.tobytes()), bool
        )

    def words(self, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> Words:
        """Split each text into words, defined as maximal runs of `word_bytes`."""
        in_word = self.flags(word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = binary_array(lengths_to_offsets(ends - starts), self.data[in_word])
        return Words(values, starts, ends, np.searchsorted(starts, self.offsets))

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the code points that start before each of the given byte positions in `data`."""
        return positions - np.searchsorted(
            np.flatnonzero((self.data & 0xC0) == 0x80), positions
        )


def text_chunk_ranges(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most `max_bytes` without splitting texts. An oversized text gets its own range."""
    yield from chunk_ranges_by_size(
        np.diff(Texts.of(column).offsets) + _ROW_BYTES, max_bytes
    )
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., Mapping[str, object]],
    schema_ddl: str,
    max_bytes: int = MEGABYTE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, and any extra columns, to a struct defined by `schema_ddl`.

    `func` receives the columns in chunks of at most `max_bytes` of whole texts and returns the fields by name.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start, stop in text_chunk_ranges(columns[0], max_bytes):
            result = func(*(column[start:stop] for column in columns))
            values = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(values, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply_in_chunks, schema)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer `keys` so that no group spans batches. Groups must be of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = np.flatnonzero(
                is_run_start(*(combined[key].to_numpy() for key in keys))
            )[-1]
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
    yield from pending
