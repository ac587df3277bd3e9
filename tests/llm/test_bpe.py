"""Tests for byte-level BPE: pre-tokenization, parity with a reference encoder, and round trips."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from ledgerspark.llm import bpe, queries
from ledgerspark.llm.batches import Texts, list_array
from ledgerspark.llm.vocabulary import SPLIT_PATTERN, pre_tokenise
from tests.llm.texts import (
    row_multiset,
    make_df,
    edge_case_rows,
    generate_text,
    read_rows,
)

EDGE_CASE_TEXT = st.text(
    "''  strevmld\n\t\u00a0\u3000\u0085\x1cé漢7²!😀\u0301", max_size=12
)


@settings(max_examples=600, deadline=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(max_size=8), max_size=6))
def test_pre_tokenise_matches_split_pattern(texts):
    actual = list_array(
        *pre_tokenise(Texts.of(pa.array(texts, pa.string())))
    ).to_pylist()
    assert actual == [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text("aehtné", min_size=1, max_size=20)
        | st.text("aaet", min_size=60, max_size=90),
        max_size=20,
    )
)
def test_encode_words_matches_reference_for_short_and_long_words(
    vocabulary, encoder, words
):
    actual = vocabulary.encode_words(
        pa.array([word.encode() for word in words], pa.large_binary())
    )
    assert actual.to_pylist() == [encoder.encode_ordinary(word) for word in words]


def test_round_trip_digests_match_reference_for_full_corpus(spark, corpus_dir, encoder):
    def compute_digests(text):
        token_ids = np.array(encoder.encode_ordinary(text), "<u4")
        return (
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text or "")) for doc_id, text in read_rows(corpus_dir)
    ]
    assert row_multiset(queries.bpe_round_trip(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_encode_handles_multiple_blocks_column_collisions_and_special_token_text(
    cluster_like, vocabulary, encoder
):
    rows = [
        *edge_case_rows(),
        (11, "<|endoftext|>"),
        *((n, generate_text(n, 50)) for n in range(20, 60)),
    ]
    docs_df = make_df(cluster_like, rows).withColumns(
        dict.fromkeys(["ids", "block", "bucket"], lit("x"))
    )
    expected = [(doc_id, encoder.encode_ordinary(text or "")) for doc_id, text in rows]
    assert row_multiset(
        bpe.encode(docs_df, vocabulary, block_bytes=1000)
    ) == row_multiset(expected)


def test_encode_handles_block_with_no_words(spark, vocabulary):
    assert row_multiset(
        bpe.encode(make_df(spark, [(1, None), (2, "")]), vocabulary)
    ) == row_multiset([(1, []), (2, [])])


def test_decode_handles_null_empty_and_unknown_ids(spark, vocabulary, encoder):
    token_ids = encoder.encode_ordinary("héllo")
    ids_df = make_df(
        spark,
        enumerate([token_ids, [], None, [*token_ids, None], [-1], [10**6]]),
        "doc_id int, ids array<int>",
    )
    decoded_df = bpe.decode(ids_df, vocabulary).select("doc_id", "decoded")
    assert row_multiset(decoded_df) == row_multiset(
        enumerate(["héllo".encode(), b"", b"", None, None, None])
    )


def test_encode_reuses_exchange_to_scan_input_once(spark, corpus_dir, vocabulary):
    encoded_df = bpe.encode(queries.read_table(spark, corpus_dir), vocabulary).select(
        size("ids")
    )
    encoded_df.collect()
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )
