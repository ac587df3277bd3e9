"""Test pipeline stages individually and end to end, and every job on empty tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerspark.llm import queries
from tests.llm.texts import (
    row_multiset,
    make_df,
    edge_case_rows,
    generate_text,
    write_corpus,
)

JOBS = [
    queries.bpe_round_trip,
    queries.repeated_passages,
    queries.hilbert_shards,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.benchmark_overlap,
    queries.simhash_groups,
    queries.training_order,
    corpus_pipeline.run,
]
QUESTION = generate_text("question", 30)
# The password is fake test data.
TEXTS = {
    1: generate_text("clean", 1500),
    2: generate_text("clean", 1500) + " copied",
    3: "too short",
    4: f"{generate_text('leaky', 100)} {QUESTION}",
    5: f"{generate_text('quoting', 1000)} {QUESTION}",
    6: f"{generate_text('careless', 80)} password=made-up-123 the end",
    7: None,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    documents = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in TEXTS.items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("pipeline"),
        documents=documents,
        benchmark=[(1, QUESTION)],
    )


def test_tokenized_output_reflects_all_stages(spark, data_dir, encoder):
    decoded = {
        row.doc_id: encoder.decode(row.ids)
        for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert decoded == {
        1: TEXTS[1],
        5: TEXTS[5],
        6: TEXTS[6].replace("password=made-up-123", "[REDACTED]"),
    }


def test_redaction_updates_n_chars(spark, data_dir):
    docs = queries.read_table(spark, data_dir)
    redacted = corpus_pipeline.redact_secrets(spark, docs, data_dir)
    assert redacted.dtypes == docs.dtypes
    assert [
        (row.doc_id, row.n_chars - len(row.text))
        for row in redacted.exceptAll(docs).collect()
    ] == [(6, 0)]


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", 10),
        ("simhash_near_dedup", 12),
        ("benchmark_decontamination", 18),
        ("secret_scan", 18),
    ],
)
def test_filter_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, data_dir, stage, kept
):
    colliding_columns = ["kept", "contaminated", "secrets", "row", "clean", "doc"]
    docs = make_df(spark, edge_case_rows()).withColumns(
        dict.fromkeys(colliding_columns, lit("x"))
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    rows = row_multiset(result)
    assert rows <= row_multiset(docs) and rows.total() == kept


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
