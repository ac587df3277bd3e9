"""Near-duplicate clustering using SimHash fingerprints (Charikar, 2002) and generalised pigeonhole search.

Fingerprints are deduplicated before the search, so exact duplicates cost a single row. Skewed cells are split into
tiles of bounded size, and each task emits only a spanning forest of its verified edges rather than all pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from ledgerspark.joins import rebalance_for_skew_join
from ledgerspark.llm import pigeonhole
from ledgerspark.llm.batches import (
    Texts,
    is_run_start,
    chunk_ranges_by_size,
    count_per_list,
    lengths_to_offsets,
    parent_indices,
    make_text_udf,
    concat_ranges,
    align_batches_to_groups,
)
from ledgerspark.llm.corpus import (
    ROW_KEY,
    nested,
    row_key,
    get_shuffle_partitions,
    checkpoint_to_shared_storage,
    text_or_empty,
)
from ledgerspark.llm.pigeonhole import BITS, SearchPlan
from ledgerspark.operators.components import connected_components

SEED = 42

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_SHINGLES_AT_ONCE = 1 << 18
_PAIRS_AT_ONCE = 1 << 20
_FINGERPRINTS_AT_ONCE = 2048


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms a
    single shingle. Null or blank text has fingerprint 0.
    """
    return make_text_udf(
        lambda texts: {"bits": _compute_fingerprints(texts, shingle_words)},
        "bits bigint",
    )(text)["bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` for every input row, including duplicate rows.

    Fingerprints within Hamming distance `max_distance` share an edge. `component_id` is the lowest `doc_id` in the
    connected component, and is null only if all of its IDs are null. `tile_size` bounds the work per tile.
    """
    fingerprinted, components = _cluster_fingerprints(
        docs, shingle_words, max_distance, tile_size
    )
    return fingerprinted.join(
        rebalance_for_skew_join(components), "fingerprint"
    ).select("doc_id", "fingerprint", "first.component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Keep one unmodified row per `find_near_duplicate_groups` group, choosing the lowest `doc_id` (nulls last)."""
    _, components = _cluster_fingerprints(docs, shingle_words, max_distance, tile_size)
    canonical_keys = components.where("own_first = first").select(
        *(f"first.{name}" for name in ROW_KEY)
    )
    return (
        nested(docs)
        .dropDuplicates(ROW_KEY)
        .join(canonical_keys, ROW_KEY, "left_semi")
        .select("doc.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int = 2048,
    num_parts: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints that preserve the near-duplicate graph's components."""
    fingerprints = fingerprints.select("fingerprint")
    plan = _build_search_plan(fingerprints, max_distance, num_parts)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FINGERPRINTS_AT_ONCE):
                values = (
                    batch["fingerprint"].slice(start, _FINGERPRINTS_AT_ONCE).to_numpy()
                )
                yield from map(pa.record_batch, plan.visits(values))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_forest(batch, max_distance)
            for batch in align_batches_to_groups(batches, ["cell", "tile"])
        )

    # Each fingerprint fans out into dozens of probes, so partition for the output size rather than the input size.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    cell_entries = _assign_tiles(
        repartitioned.mapInArrow(
            assign_cells, "cell bigint, is_member boolean, fingerprint bigint"
        ),
        tile_size,
    )
    by_tile = cell_entries.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile"
    )
    return by_tile.mapInArrow(verify_candidates, "a bigint, b bigint").distinct()


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and the component assignment of each distinct fingerprint.

    `own_first` identifies the fingerprint's canonical row, and `first` identifies its component's canonical row.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprinted = checkpoint_to_shared_storage(
        docs.select("doc_id", *row_key(), fingerprint_col)
    )
    sort_key = struct(
        col("doc_id").isNull().alias("has_no_id"),
        *ROW_KEY,
        col("doc_id").alias("component_id"),
    )
    distinct = checkpoint_to_shared_storage(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("own_first"))
    )

    labels = connected_components(
        checkpoint_to_shared_storage(
            find_near_duplicate_edges(distinct, max_distance, tile_size)
        )
    )
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = checkpoint_to_shared_storage(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_rows = labelled.groupBy("component").agg(
        F.min("own_first").alias("first")
    )
    return fingerprinted, labelled.join(
        rebalance_for_skew_join(canonical_rows), "component"
    )


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    words = Texts.of(column).ascii_lower().words()
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    delimited_words = Texts.of(pc.binary_join_element_wise(words.values, empty, space))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_no = parent_indices(lengths_to_offsets(shingle_counts))
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = delimited_words.offsets[first_words]
    ends = (
        delimited_words.offsets[
            first_words + np.minimum(words.counts, shingle_words)[text_no]
        ]
        - 1
    )

    data = delimited_words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    votes = np.zeros((len(column), 8, 8))
    for chunk_start in range(0, len(first_words), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        hashes = [
            hash_fn(data[start:end], SEED)
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        for byte_index, values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                text_no[chunk] * 256 + values, minlength=len(column) * 256
            )
            votes[:, byte_index] += histograms.reshape(-1, 256) @ _BYTE_BITS
    majority = 2 * votes.reshape(-1, BITS) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_search_plan(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None
) -> SearchPlan:
    """Build a search plan from fixed-size bit co-occurrence counts and value histograms over all fingerprints."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(BITS) & 1).astype(np.float64)
        return np.append(bits.T @ bits, len(values))

    *cooccurrences, count = _sum_batch_counts(
        fingerprints, count_cooccurrences
    ).tolist()
    num_parts = num_parts or pigeonhole.choose_part_count(count, max_distance)
    groups = pigeonhole.group_correlated_bits(
        np.reshape(cooccurrences, (BITS, BITS)), count, num_parts
    )
    chunks = [
        chunk for group in groups for chunk in pigeonhole.split_into_chunks(group)
    ]
    num_bins = 1 << max(map(len, chunks))

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(pigeonhole.extract_bits(values, chunk), minlength=num_bins)
                for chunk in chunks
            ]
        )

    return SearchPlan.of(
        max_distance,
        count,
        groups,
        iter(_sum_batch_counts(fingerprints, compute_histograms).reshape(-1, num_bins)),
    )


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting count vectors."""
    zeros = count_fn(np.zeros(0, np.int64)).astype(np.int64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(batch["fingerprint"].to_numpy()).astype(np.int64)
                for batch in batches
            ),
            zeros,
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = fingerprints.mapInArrow(
        sum_partition, "place bigint, count bigint"
    )
    sums = partial_counts.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    counts = zeros.copy()
    counts[sums["place"].to_numpy()] = sums["count"].to_numpy()
    return counts


def _assign_tiles(cell_entries: DataFrame, tile_size: int) -> DataFrame:
    """Add `tile`, splitting skewed cells into grids with members replicated along a row and probes along a column."""
    grids = cell_entries.groupBy("cell").agg(
        ceil(count_if("is_member") / tile_size).alias("rows"),
        ceil(count_if(~col("is_member")) / tile_size).alias("columns"),
    )
    skewed_cells = checkpoint_to_shared_storage(grids.where("rows > 1 or columns > 1"))
    num_rows = greatest("rows", lit(1))
    num_columns = greatest("columns", lit(1))
    row = pmod(xxhash64("fingerprint"), num_rows)
    column = pmod(xxhash64("fingerprint"), num_columns)
    tiles = when(
        col("is_member"), sequence(row * num_columns, (row + 1) * num_columns - 1)
    ).otherwise(sequence(column, num_rows * num_columns - 1, num_columns))
    return cell_entries.join(skewed_cells, "cell", "left").select(
        *cell_entries.columns, explode(tiles).alias("tile")
    )


def _spanning_forest(cell_entries: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare probes with the members of their tile and link each fingerprint to the minimum in its component."""
    values, nodes = np.unique(
        cell_entries["fingerprint"].to_numpy(), return_inverse=True
    )
    is_member = cell_entries["is_member"].to_numpy(zero_copy_only=False)
    is_tile_start = is_run_start(
        cell_entries["cell"].to_numpy(), cell_entries["tile"].to_numpy()
    )
    tile_offsets = np.append(np.flatnonzero(is_tile_start), len(nodes))
    members = nodes[is_member]
    probes = nodes[~is_member]
    probe_tiles = parent_indices(tile_offsets)[~is_member]
    members_per_tile = count_per_list(is_member, tile_offsets)
    member_starts = lengths_to_offsets(members_per_tile)[probe_tiles]
    pair_counts = members_per_tile[probe_tiles]

    root = np.arange(len(values))
    for start, stop in chunk_ranges_by_size(pair_counts, _PAIRS_AT_ONCE):
        a = np.repeat(probes[start:stop], pair_counts[start:stop])
        b = members[concat_ranges(member_starts[start:stop], pair_counts[start:stop])]
        is_match = (
            np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= max_distance
        )
        _union_sets(root, a[is_match], b[is_match])
    has_parent = root != np.arange(len(values))
    return pa.record_batch({"a": values[root[has_parent]], "b": values[has_parent]})


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's sets in place. `root` is a union-find forest, fully path-compressed on entry and exit."""
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root[:] = root[root]
