"""Toxicity scoring with a bidirectional recurrent network over sliding windows of each text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerspark.llm.batches import MEGABYTE, make_text_udf
from ledgerspark.llm.corpus import (
    collect_labelled_sample,
    row_key,
    text_bytes,
    text_or_empty,
    with_struct_fields,
)
from ledgerspark.llm.toxicity_model import ToxicityModel, train


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 4000,
    max_bytes: int = 16 * MEGABYTE,
) -> ToxicityModel:
    """Train on a balanced sample of the labelled documents, capped at `max_docs` and `max_bytes`.

    `labels` has the columns `doc_id` and `toxic`. Null ids and labels are ignored, and a document with conflicting
    labels counts as toxic. If either class is missing, the model predicts the smoothed fraction of toxic examples.
    """
    valid_labels = labels.where(col("toxic").isNotNull() & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    labelled_docs = docs.select("doc_id", *row_key(), text_bytes().alias("size")).join(
        doc_labels, "doc_id"
    )
    sample = collect_labelled_sample(docs, labelled_docs, max_docs, max_bytes)
    return train(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column, from 0 to 1: the maximum probability across a text's overlapping windows.

    Texts are never truncated and no shuffle is needed. A null text or one without words scores 0.
    All rows are kept, identical texts get the same score, and an existing `toxicity` column is replaced.
    """
    score_udf = make_text_udf(
        lambda texts: {"toxicity": model.scores(texts)}, "toxicity double", 4 * MEGABYTE
    )
    return with_struct_fields(docs, score_udf(text_or_empty()))
