"""Test the string kernel against n-gram sets, and language predictions on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerspark.llm import language, queries
from tests.llm.texts import row_multiset, make_df, generate_text, read_rows

# Three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "ka": ("ka", "ki", "to", "na"),
    "gr": ("grr", "umph", "ost", "ek"),
    "ру": ("ра", "но", "ви", "ст"),
}


def test_kernel_counts_shared_distinct_ngrams():
    def ngrams(text):
        data = text.lower().encode()
        return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    texts = ["", "a", "aaaaaa", "Ab\0é", *(generate_text(n, n) for n in range(40))]
    expected = [
        [
            len(ngrams(a) & ngrams(b)) / max(len(ngrams(a)) * len(ngrams(b)), 1) ** 0.5
            for b in texts
        ]
        for a in texts
    ]
    assert language.compute_kernel(pa.array(texts), pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions = queries.language_predictions(spark, corpus_dir).collect()
    assert row_multiset([row.doc_id] for row in predictions) == row_multiset(
        read_rows(corpus_dir, columns=["doc_id"])
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(
        row.held_out
        == (row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in predictions
    )
    labels = dict(read_rows(corpus_dir, columns=["doc_id", "lang"]))
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id]
                for row in predictions
                if row.held_out and labels[row.doc_id]
            ]
        )
        >= 0.98
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    examples = [
        (n, generate_text(n, 30, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(20)
    ] + [(0, "text", None)]
    model = language.fit(
        make_df(spark, examples, "doc_id bigint, text string, lang string"),
        landmarks=30,
    )
    mixed_text = (
        generate_text(1, 200, SYLLABLES_BY_LANGUAGE["ka"][:1])
        + " "
        + generate_text(2, 50_000, SYLLABLES_BY_LANGUAGE["ру"])
    )
    docs = make_df(
        spark, enumerate([None, "", "12 😀!", "Grrek", mixed_text])
    ).withColumn("language", lit("wrong"))
    predictions = language.identify_language(docs, model).select(
        "doc_id", "language", col("language_score") > 0
    )
    assert row_multiset(predictions) == row_multiset(
        [*((n, "und", False) for n in range(3)), (3, "gr", True), (4, "ру", True)]
    )


def test_empty_training_set_predicts_undetermined():
    predictions = language.LanguageModel.train([], [], landmarks=8, ridge=0.1).predict(
        pa.array(["some words"])
    )
    assert (
        predictions["language"].tolist(),
        predictions["language_score"].tolist(),
    ) == (["und"], [0])
