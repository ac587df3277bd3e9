"""Test GRU gradients, and toxicity scores on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerspark.llm import gru, toxicity
from ledgerspark.llm.corpus import collect_labelled_sample, row_key, text_bytes
from ledgerspark.llm.toxicity_model import WINDOW_WORDS, Windows, train
from tests.llm.texts import SYLLABLES, make_df, edge_case_rows, generate_text


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.6, value.shape)
        for name, value in gru.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = gru.ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                gru.ForwardPass(weights, inputs, mask).logits @ logit_grads - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-5)


def test_windows_overlap_and_cover_every_word():
    lengths = [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000]
    windows = Windows.of(
        pa.array([" ".join(f"w{size}x{n}" for n in range(size)) for size in lengths])
    )
    grid = windows.grid(slice(None))
    assert set(grid.ravel()) - {-1} == set(range(sum(lengths)))
    assert (np.diff(windows.starts[windows.text_no == 4]) < WINDOW_WORDS).all()


def test_detects_unseen_form_of_toxic_stem_at_end_of_long_text(spark):
    # The toxic words are synthetic: one invented stem with different suffixes.
    rng = random.Random(2)
    texts = [
        f"{generate_text(n, 40)} {f'grumpf{rng.choice(SYLLABLES)}' * (n % 4 == 0)} {generate_text(-n, 40)}"
        for n in range(200)
    ]
    labels = make_df(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], "doc_id bigint, toxic int"
    )
    model = toxicity.fit(make_df(spark, enumerate(texts)), labels)

    docs = make_df(
        spark, [*edge_case_rows(), (99, generate_text("long", 20_000) + " GRUMPFOX")]
    ).withColumn("toxicity", lit("old"))
    scored = toxicity.score(docs, model).collect()
    assert [row.doc_id for row in scored if row.toxicity >= 0.7] == [99]
    assert {row.toxicity for row in scored if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize(
    "labels, share", [([], 1 / 2), ([False] * 3, 1 / 5), ([True] * 3, 4 / 5)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(labels, share):
    model = train(
        pa.array(["some words"] * len(labels), pa.string()), np.array(labels, bool)
    )
    assert model.scores(pa.array(["other words", ""])) == pytest.approx([share, 0])


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    docs = make_df(spark, [(n, generate_text(min(n, 300), 10)) for n in range(900)])
    labelled = docs.select(
        *row_key(), text_bytes().alias("size"), (col("doc_id") < 30).alias("label")
    )
    sample = collect_labelled_sample(docs, labelled, max_docs=40, max_bytes=10**6)
    assert (
        sample["label"].to_pylist() == [False, True] * 20
        and len(sample["text"].unique()) == 40
    )
    small_sample = collect_labelled_sample(
        docs.repartition(5), labelled, max_docs=40, max_bytes=2000
    )
    assert small_sample.equals(sample[: len(small_sample)])
    assert (
        1800
        < sum(len(text.encode()) for text in small_sample["text"].to_pylist())
        <= 2000
    )
