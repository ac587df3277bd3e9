"""Test quality signals against reference SQL, each rule on synthetic low-quality text, and cascade ordering."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from ledgerspark.llm import quality, queries
from ledgerspark.llm.quality import DEFAULT_RULES, Rule
from ledgerspark.plans import sql_definition
from tests.llm.texts import (
    row_multiset,
    make_df,
    edge_case_rows,
    generate_text,
    read_rows,
    run_sql,
)

GOOD_TEXT = generate_text("good", 120)
# Each text is constructed so that the named rule is the first to reject it.
BAD_TEXTS_BY_REASON = {
    "too_few_words": generate_text("short", 49),
    "repeated_phrases": " ".join([generate_text("again", 8).replace("\n", " ")] * 10),
    "symbols": GOOD_TEXT.replace(" ", "$ "),
    "repeated_lines": "".join(
        f"{generate_text(n, 1)}x{n}\nmenu\nhome\n" for n in range(40)
    ),
    "shouting": GOOD_TEXT.upper(),
    "few_letters": " ".join(str(n * 7919) for n in range(100)),
    "word_length": " ".join(generate_text(n, 1) * 9 for n in range(100)),
}


def test_signals_match_sql_and_verdicts_match_labels(spark, corpus_dir):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    assert row_multiset(actual) == row_multiset(
        run_sql(corpus_dir, sql_definition(queries.quality_verdicts))
    )
    assert not any(row.kept for row in actual if row.base_failed)
    labels = dict(read_rows(corpus_dir, "labels", ["doc_id", "quality"]))
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99


def test_rules_reject_bad_texts_regardless_of_order():
    texts = pa.array(
        [GOOD_TEXT, generate_text("just enough", 50), *BAD_TEXTS_BY_REASON.values()]
    )
    assert quality.run_cascade(texts, DEFAULT_RULES)["rejected_by"].tolist() == [
        None,
        None,
        *BAD_TEXTS_BY_REASON,
    ]
    assert quality.run_cascade(texts, DEFAULT_RULES[::-1])["kept"].tolist() == [
        True,
        True,
    ] + [False] * len(BAD_TEXTS_BY_REASON)


def test_later_rules_skip_rejected_rows():
    seen_word_counts = []

    def record_word_counts(signals):
        seen_word_counts.extend(signals["n_words"])
        return signals["n_words"] < 0

    quality.run_cascade(
        pa.array(["one", GOOD_TEXT, None]),
        [DEFAULT_RULES[0], Rule("watch", record_word_counts)],
    )
    assert seen_word_counts == [120]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def shorter_than(min_words, cost):
        def rejects(signals):
            sum(range(cost))
            return signals["n_words"] < min_words

        return rejects

    rules = [
        Rule("never", shorter_than(0, 10**5)),
        Rule("dear", shorter_than(90, 10**7)),
        Rule("rare", shorter_than(10, 10**5)),
        Rule("best", shorter_than(80, 10**5)),
    ]
    estimates = quality.estimate_rules(
        make_df(spark, [(n, generate_text(n, n)) for n in range(100)]),
        rules,
        ["n_words"],
    )
    actual = [(estimate.rule.name, estimate.rejection) for estimate in estimates]
    assert actual == [("best", 0.8), ("rare", 0.1), ("dear", 0.9), ("never", 0)]


def test_preserves_edge_case_rows_and_replaces_colliding_columns(spark):
    docs = make_df(spark, edge_case_rows()).withColumns(
        dict.fromkeys(["Kept", "result", "a.b"], lit("x"))
    )
    actual = quality.apply_rules(docs)
    assert actual.columns == ["doc_id", "text", "result", "a.b", "kept", "rejected_by"]
    assert row_multiset(actual.select("doc_id", "kept")) == row_multiset(
        (n, len((text or "").split()) >= 50) for n, text in edge_case_rows()
    )
