"""Exact substring deduplication using a suffix array built from a prefix-free parse.

Suffixes with a long enough common prefix share their first trigger, so the suffix array is built in independent
sections, one per trigger that occurs at least twice. Hot triggers are salted into slices that are sorted separately,
and their runs of equal suffixes are then merged by 128-bit hash. All other comparisons use the raw bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.functions import col

from ledgerspark.joins import rebalance_for_skew_join
from ledgerspark.llm.batches import (
    MEGABYTE,
    Texts,
    is_run_start,
    binary_array,
    flatten_lists,
    is_in_duplicate_run,
    list_array,
    merge_spans,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    make_text_udf,
    concat_ranges,
    text_chunk_ranges,
    align_batches_to_groups,
)
from ledgerspark.llm.corpus import (
    get_shuffle_partitions,
    checkpoint_to_shared_storage,
    text_bytes,
    text_or_empty,
    flatten_doc_and_result,
)
from ledgerspark.llm.prefix_free import Parsing

_SPAN_SCHEMA = pa.schema(
    {"text_no": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
_SPAN_OR_RUNS_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("bucket", pa.int32()), ("runs", pa.binary())]
)
_RUN_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("text_no", "<i8"), ("start", "<i4")]
)
_CONTEXT_BATCH_SIZE = 10_000


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, slice_size: int = 2048
) -> DataFrame:
    """Remove all substrings of at least `min_bytes` bytes that occur more than once, within or across texts.

    Adds `repeated_spans` (the merged, half-open byte ranges removed) and `kept` (the remaining bytes, which may
    contain partial characters), replacing existing columns with the same names. Every occurrence is removed,
    including the first, so duplicate rows lose all their text. Null is treated as empty, and texts shorter than
    `min_bytes` are unchanged. No ID column is required. `slice_size` is the target number of occurrences of one
    trigger to sort together.
    """
    parsing = Parsing(min_bytes)
    texts = checkpoint_to_shared_storage(_deduplicate_texts(docs, min_bytes))
    sections = checkpoint_to_shared_storage(
        _sort_suffix_sections(
            texts,
            checkpoint_to_shared_storage(
                _find_repeated_phrases(texts, parsing, slice_size)
            ),
            parsing,
        )
    )

    full_text_spans = texts.where("copies > 1").select(
        "text_no", lit(0).alias("start"), col("size").alias("end")
    )
    section_spans = sections.where(col("runs").isNull()).select(*_SPAN_SCHEMA.names)
    spans = full_text_spans.unionByName(section_spans).unionByName(
        _find_cross_slice_repeats(sections, min_bytes)
    )
    spans_by_text = spans.groupBy("text_no").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    spans_by_digest = spans_by_text.join(
        texts.select("text_no", "digest"), "text_no"
    ).drop("text_no")

    keyed_docs = docs.select(_text_digest().alias("digest"), struct("*").alias("doc"))
    remove_spans_udf = make_text_udf(
        _remove_spans, "repeated_spans array<struct<start: int, end: int>>, kept binary"
    )
    joined = keyed_docs.join(rebalance_for_skew_join(spans_by_digest), "digest", "left")
    return flatten_doc_and_result(
        joined.select(
            "doc",
            remove_spans_udf(col("doc.text").cast("string"), "spans").alias("result"),
        )
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _deduplicate_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate and count texts of at least `min_bytes` bytes. `text_no` is stable only after checkpointing."""
    eligible_docs = docs.where(text_bytes() >= min_bytes)
    texts = eligible_docs.groupBy(text_or_empty().alias("text")).agg(
        count("*").alias("copies")
    )
    return texts.withColumns(
        {
            "text_no": monotonically_increasing_id(),
            "digest": _text_digest(),
            "size": octet_length("text"),
        }
    )


def _find_repeated_phrases(
    texts: DataFrame, parsing: Parsing, slice_size: int
) -> DataFrame:
    """Return each text's `phrases` that end in a repeated trigger, with the slice count for that trigger."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunk_ranges(batch["text"], MEGABYTE):
                parsed = parsing.phrases(Texts.of(batch["text"][start:stop]))
                yield pa.record_batch(
                    parsed
                    | {"text_no": batch["text_no"].take(start + parsed["text_no"])}
                )

    phrases = texts.select("text_no", "text").mapInArrow(
        parse, "text_no long, at long, lead long, trigger long"
    )
    counts = phrases.groupBy("trigger").count().where("count > 1")
    repeated = checkpoint_to_shared_storage(
        counts.select("trigger", ceil(col("count") / slice_size).alias("slices"))
    )
    phrase_struct = struct("at", "lead", "trigger", "slices")
    return (
        phrases.join(repeated, "trigger")
        .groupBy("text_no")
        .agg(collect_list(phrase_struct).alias("phrases"))
    )


def _sort_suffix_sections(
    texts: DataFrame, phrases: DataFrame, parsing: Parsing
) -> DataFrame:
    """Sort each suffix array section. Output rows hold a repeated span or the serialised `runs` of a sliced section."""
    num_buckets = get_shuffle_partitions(texts)
    contexts = (
        texts.join(phrases, "text_no")
        .select("text_no", "text", "phrases")
        .mapInArrow(
            lambda batches: _extract_contexts(batches, parsing),
            "section bigint, sliced boolean, text_no bigint, at int, lead int, context binary",
        )
    )

    def sort_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, ["section"]):
            yield from _compare_neighbours(batch, parsing, num_buckets)

    by_section = contexts.repartition("section").sortWithinPartitions("section")
    return by_section.mapInArrow(
        sort_sections, "text_no bigint, start int, end int, bucket int, runs binary"
    )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], parsing: Parsing
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each phrase and its trailing context, keyed by the trigger salted with a slice number."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        offsets, phrases = flatten_lists(batch["phrases"])
        parent_rows = parent_indices(offsets)
        for chunk_start in range(0, len(parent_rows), _CONTEXT_BATCH_SIZE):
            rows = parent_rows[chunk_start : chunk_start + _CONTEXT_BATCH_SIZE]
            trigger_pos, lead, trigger, num_slices = (
                field.to_numpy()
                for field in phrases.slice(chunk_start, len(rows)).flatten()
            )
            text_no = batch["text_no"].to_numpy()[rows]
            starts = texts.offsets[rows] + trigger_pos - lead
            sizes = np.minimum(lead + parsing.depth, texts.offsets[rows + 1] - starts)
            salt = splitmix64(
                splitmix64(text_no.view(np.uint64)) + trigger_pos.view(np.uint64)
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "section": trigger ^ (salt % num_slices),
                    "sliced": num_slices > 1,
                    "text_no": text_no,
                    "at": trigger_pos.astype(np.int32),
                    "lead": lead.astype(np.int32),
                    "context": binary_array(
                        lengths_to_offsets(sizes),
                        texts.data[concat_ranges(starts, sizes)],
                    ).cast(pa.binary()),
                }
            )


def _compare_neighbours(
    batch: pa.RecordBatch, parsing: Parsing, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span covered by each context's repeated suffixes, then one hashed suffix per run in sliced sections."""
    contexts = Texts.of(batch["context"])
    text_no, trigger_pos, lead = (
        batch[name].to_numpy() for name in ("text_no", "at", "lead")
    )
    is_sliced = batch["sliced"].to_numpy(zero_copy_only=False)
    data = contexts.data.tobytes()
    min_lookback, max_lookback, runs = (
        np.full(len(contexts), parsing.depth),
        np.full(len(contexts), -1),
        [],
    )
    for lookback, rows, run_start_mask in parsing.ordered_suffixes(contexts, lead):
        repeated = rows[is_in_duplicate_run(run_start_mask)]
        min_lookback[repeated], max_lookback[repeated] = (
            np.minimum(min_lookback[repeated], lookback),
            lookback,
        )

        run_heads = rows[run_start_mask & is_sliced[rows]]
        starts = (contexts.offsets[run_heads] + lead[run_heads] - lookback).tolist()
        hashes = b"".join(
            [
                xxhash.xxh3_128_digest(data[start : start + parsing.depth])
                for start in starts
            ]
        )
        hash_halves = np.frombuffer(hashes, "<u8").reshape(-1, 2).T
        runs.append(
            np.rec.fromarrays(
                [*hash_halves, text_no[run_heads], trigger_pos[run_heads] - lookback],
                dtype=_RUN_DTYPE,
            )
        )

    has_repeat = max_lookback >= 0
    starts, ends = (
        trigger_pos - max_lookback,
        trigger_pos - min_lookback + parsing.depth,
    )
    yield _rows(
        _SPAN_OR_RUNS_SCHEMA,
        text_no=text_no[has_repeat],
        start=starts[has_repeat],
        end=ends[has_repeat],
    )

    runs = np.concatenate(runs)
    runs = runs[np.argsort(runs["high"] % num_buckets)]
    bucket_ids, bucket_starts = np.unique(runs["high"] % num_buckets, return_index=True)
    yield _rows(
        _SPAN_OR_RUNS_SCHEMA,
        bucket=bucket_ids,
        runs=[chunk.tobytes() for chunk in np.split(runs, bucket_starts)[1:]],
    )


def _find_cross_slice_repeats(sections: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans of runs that occur in multiple slices. Each slice emits a run only once, avoiding hot keys."""

    def merge_runs(bucket: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(bucket["runs"].to_pylist()), _RUN_DTYPE)
        runs = runs[np.lexsort((runs["low"], runs["high"]))]
        runs = runs[is_in_duplicate_run(is_run_start(runs["high"], runs["low"]))]
        text_nos, text_indices = np.unique(runs["text_no"], return_inverse=True)
        text_indices, starts, ends = merge_spans(
            text_indices, runs["start"], runs["start"] + min_bytes
        )
        return pa.table(
            _rows(_SPAN_SCHEMA, text_no=text_nos[text_indices], start=starts, end=ends)
        )

    packed_runs = sections.where(col("runs").isNotNull()).select("bucket", "runs")
    return packed_runs.groupBy("bucket").applyInArrow(
        merge_runs, "text_no bigint, start int, end int"
    )


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> dict[str, pa.Array]:
    texts = Texts.of(column)
    offsets, spans = flatten_lists(spans)
    rows, starts, ends = merge_spans(
        parent_indices(offsets), *(field.to_numpy() for field in spans.flatten())
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    boundaries = (np.column_stack([starts, ends]) + texts.offsets[rows, None]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    remaining = binary_array(
        texts.offsets - lengths_to_offsets(ends - starts)[offsets],
        texts.data[keep_mask],
    )
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return {"repeated_spans": list_array(offsets, merged), "kept": remaining}


def _rows(schema: pa.Schema, **columns: np.ndarray | list) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling the remaining schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(num_rows, f.type)
        )
        for f in schema
    ]
    return pa.record_batch(arrays, schema=schema)
