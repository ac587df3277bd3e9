"""Test the FM-index against brute-force search, and benchmark overlap against reference SQL and known cases."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import left, lit

from ledgerspark.llm import queries
from ledgerspark.llm.decontamination import (
    replace_contaminated_spans,
    find_contamination,
)
from ledgerspark.llm.fm_index import FMIndex, suffix_array
from ledgerspark.plans import sql_definition
from tests.llm.texts import (
    row_multiset,
    make_df,
    edge_case_rows,
    generate_text,
    run_sql,
)

ITEM_SCHEMA = "item_id string, text string"


def words(first, last):
    return " ".join(f"w{n}" for n in range(first, last + 1))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 2, 5, 70_000]), min_size=1, max_size=150),
    st.integers(1, 3),
)
def test_fm_index_finds_all_occurrences(period, repeats):
    symbols = [*period * repeats, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    index = FMIndex(np.array(symbols))
    patterns = [period[:1], period[:4], period[::-1][:3]]
    matches = index.search(
        np.array([[-1] * (4 - len(pattern)) + pattern for pattern in patterns])
    )
    for pattern, first, count in zip(patterns, *matches):
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_benchmark_overlap_matches_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, sql_definition(queries.benchmark_overlap))
    assert {row[-1] for row in expected if row[2]} == {True, False}
    assert row_multiset(queries.benchmark_overlap(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_match_windows_thresholds_and_span_replacement(spark):
    texts = [
        f"é😀 {words(3, 16).upper().replace(' ', ', ')}! end",
        words(1, 12),
        words(13, 20),
        f"{words(1, 13)} {words(100, 346)}",
        f"{words(1, 13)} {words(100, 347)}",
        "tiny item tiny item, and a tiny item",
    ]
    items = make_df(
        spark,
        [("9", words(1, 20)), ("10", words(4, 16)), ("b", "Tiny item.")],
        ITEM_SCHEMA,
    )
    actual = replace_contaminated_spans(
        find_contamination(make_df(spark, enumerate(texts)).coalesce(1), items), "…"
    )
    assert row_multiset(
        actual.select(
            "doc_id", "n_hit", "item_ids", "contaminated", left("text", lit(10))
        )
    ) == row_multiset(
        [
            (0, 14, ["10", "9"], True, "é😀 …! end"),
            (1, 0, [], False, texts[1][:10]),
            (2, 0, [], False, texts[2][:10]),
            (3, 13, ["9"], True, "… w100 w10"),
            (4, 13, ["9"], False, "… w100 w10"),
            (5, 6, ["b"], True, "…, and a …"),
        ]
    )


def test_results_are_independent_of_shard_and_block_size(cluster_like):
    docs = make_df(
        cluster_like,
        [
            *edge_case_rows(),
            *(
                (n, generate_text(n % 7, 30) + " " + generate_text(n % 5, 30))
                for n in range(30)
            ),
        ],
    )
    docs = docs.withColumns(dict.fromkeys(["n_hit", "doc", "item_id"], lit("x")))
    items = make_df(
        cluster_like,
        [(str(n), generate_text(n % 6, 15 + n)) for n in range(9)],
        ITEM_SCHEMA,
    )
    baseline = find_contamination(docs, items)
    assert baseline.where("contaminated").count() == 30
    assert row_multiset(
        find_contamination(docs, items, shard_bytes=900, block_bytes=500)
    ) == row_multiset(baseline)


def test_empty_benchmark_reports_no_contamination(spark):
    actual = find_contamination(
        make_df(spark, [(1, "two words"), (2, None)]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert row_multiset(actual.drop("text")) == row_multiset(
        [(1, 2, 0, [], [], False), (2, 0, 0, [], [], False)]
    )
