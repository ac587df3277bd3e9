"""Test repeated substring removal against brute-force substring counting."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerspark.llm import queries
from ledgerspark.llm.batches import Texts
from ledgerspark.llm.prefix_free import Parsing
from ledgerspark.llm.repeats import remove_repeated_substrings
from tests.llm.texts import row_multiset, make_df, generate_text, read_rows


def remove_repeats_brute_force(rows, size):
    """Yield each row's ID, original bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[i : i + size])
        for _, data in texts
        for i in range(len(data) - size + 1)
    )
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if counts[hash(data[i : i + size])] > 1:
                removed[i : i + size] = True
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed.tolist().__getitem__
            )
            if is_removed
        )
        yield doc_id, data, [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()


@settings(deadline=None)
@given(
    st.text("ab", min_size=40, max_size=200) | st.text(min_size=40), st.integers(16, 40)
)
def test_every_substring_of_length_depth_contains_a_trigger(text, depth):
    parsing = Parsing(depth)
    texts = Texts.of(pa.array([text]))
    triggers = parsing.phrases(texts)["at"]
    for start in range(len(texts.data) - depth + 1):
        assert ((start <= triggers) & (triggers <= start + parsing.reach)).any()


def test_corpus_digests_match_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, data, spans, remaining in remove_repeats_brute_force(
            read_rows(corpus_dir), 200
        )
    ]
    assert row_multiset(queries.repeated_passages(spark, corpus_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("size, slice_size", [(17, 2048), (24, 3), (200, 5)])
def test_handles_periodic_text_boundaries_and_frequent_passages(
    cluster_like, size, slice_size
):
    rng = random.Random(size)
    passage = generate_text("shared", 60)
    exact_length = generate_text("exact", 200).encode("ascii", "ignore").decode()[:size]
    too_short = "0123456789" + "q" * (size - 11)
    texts = [
        f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}" for n in range(1, 40)
    ]
    texts += ["".join(rng.choices("ab\0", [9, 9, 1], k=300)) for _ in range(30)]
    texts += [
        "x" * size,
        "y" * (size + 1),
        "<>" * size,
        exact_length,
        f"[{exact_length}]",
        f"({too_short})",
        f"[{too_short}]",
        None,
        "",
    ]
    texts += [passage[: size // 2], passage[size // 2 : size]]
    docs = make_df(cluster_like, enumerate(texts)).withColumns(
        dict.fromkeys(["kept", "spans", "digest"], lit(7))
    )
    actual = remove_repeated_substrings(docs, size, slice_size).select(
        "doc_id", "repeated_spans", "kept", "spans"
    )
    assert row_multiset(actual) == row_multiset(
        (n, spans, remaining, 7)
        for n, _, spans, remaining in remove_repeats_brute_force(enumerate(texts), size)
    )
