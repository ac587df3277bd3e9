"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the distinct byte n-grams of length 1 to 4 shared by two texts, normalised so that a text's
self-similarity is 1. It is approximated with the Nyström method, using a few hundred landmark texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas import Index
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerspark.llm.batches import (
    MEGABYTE,
    Texts,
    is_run_start,
    chunk_ranges_by_size,
    parent_indices,
    make_text_udf,
)
from ledgerspark.llm.corpus import (
    collect_labelled_sample,
    row_key,
    text_bytes,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
LONGEST_GRAM = 4

_SYMBOL_BITS = 9
_GRAM_BITS = LONGEST_GRAM * _SYMBOL_BITS
_TEXTS_AT_ONCE, _BYTES_AT_ONCE = 32, MEGABYTE // 4
_LANDMARK_WORDS, _LANDMARKS_AT_ONCE = 40, 256
_EXCERPT_WORDS = (2, 4, 8, 16, 32)


@dataclass(frozen=True)
class Spectra:
    """The distinct n-grams of a batch of lowercased texts, as pairs of `text_no` and a collision-free n-gram code."""

    text_no: np.ndarray
    grams: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Spectra":
        texts = Texts.of(pc.utf8_lower(column))
        keys = parent_indices(texts.offsets)
        symbols = texts.data.astype(np.uint16) + 1
        last_byte_idx = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
        for _ in range(LONGEST_GRAM):
            keys = keys << _SYMBOL_BITS | symbols
            symbols = np.roll(symbols, -1)
            symbols[last_byte_idx] = 0

        # Sort once for all n-gram lengths: dropping trailing symbols preserves the sort order.
        keys.sort()
        keys_by_length = []
        for shift in range(0, _GRAM_BITS, _SYMBOL_BITS):
            keys = keys >> shift << shift
            keys = keys.compress(is_run_start(keys))
            keys_by_length.append(
                keys[keys & (((1 << _SYMBOL_BITS) - 1) << shift) != 0]
            )
        keys = np.concatenate(keys_by_length)
        text_idx = keys >> _GRAM_BITS
        norms = np.sqrt(
            np.maximum(np.bincount(text_idx, minlength=len(texts)), 1), dtype=np.float32
        )
        return cls(text_idx, keys & ((1 << _GRAM_BITS) - 1), norms[:, None])

    @classmethod
    def in_blocks(cls, column: pa.Array) -> Iterator["Spectra"]:
        sizes = np.maximum(
            np.diff(Texts.of(column).offsets), _BYTES_AT_ONCE // _TEXTS_AT_ONCE
        )
        return (
            cls.of(column[start:stop])
            for start, stop in chunk_ranges_by_size(sizes, _BYTES_AT_ONCE)
        )

    def times(self, vocab: Index, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' normalised presence vectors by `matrix`, which has one row per n-gram in `vocab`."""
        ngram_idx = vocab.get_indexer(self.grams)
        is_used = np.zeros(len(vocab) + 1, bool)
        is_used[ngram_idx], is_used[-1] = True, True
        presence = np.zeros((len(self.norms), np.count_nonzero(is_used)), np.float32)
        presence[self.text_no, (np.cumsum(is_used) - 1)[ngram_idx]] = 1
        return presence[:, :-1] @ matrix.compress(is_used[:-1], axis=0) / self.norms


def compute_kernel(texts: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel matrix between `texts` and `landmarks`."""
    column_blocks = []
    for start in range(0, len(landmarks), _LANDMARKS_AT_ONCE):
        spectra = Spectra.of(landmarks[start : start + _LANDMARKS_AT_ONCE])
        vocab, ngram_idx = np.unique(spectra.grams, return_inverse=True)
        vocab, vectors = Index(vocab), np.zeros(
            (len(vocab), len(spectra.norms)), np.float32
        )
        vectors[ngram_idx, spectra.text_no] = 1 / spectra.norms[spectra.text_no, 0]
        column_blocks.append(
            np.vstack(
                [block.times(vocab, vectors) for block in Spectra.in_blocks(texts)]
            )
        )
    return np.hstack(column_blocks).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier with one regression per language.

    The landmarks' presence vectors are premultiplied by the dual coefficients. This gives `weights` for each
    n-gram in `grams`, which produce the same scores as computing a kernel row for each text.
    """

    languages: list[str]
    grams: Index
    weights: np.ndarray

    @classmethod
    def train(
        cls, texts: list[str], labels: list[str], landmarks: int, ridge: float
    ) -> "LanguageModel":
        """Train on the full texts, augmented with a short excerpt of each to improve accuracy on short inputs."""
        if not texts:
            return cls(
                [UNDETERMINED],
                Index(np.zeros(0, np.int64)),
                np.zeros((0, 1), np.float32),
            )
        rng = np.random.default_rng(0)
        landmark_texts = pa.array(
            [
                _sample_excerpt(texts[i % len(texts)], _LANDMARK_WORDS, rng)
                for i in range(landmarks)
            ]
        )
        examples = pa.array(
            [
                *texts,
                *(
                    _sample_excerpt(text, rng.choice(_EXCERPT_WORDS), rng)
                    for text in texts
                ),
            ]
        )
        languages, language_idx = np.unique(labels * 2, return_inverse=True)

        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel(landmark_texts, landmark_texts)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = compute_kernel(examples, landmark_texts) @ whitening
        normal_matrix = features.T @ features + ridge * np.eye(features.shape[1])
        dual_coef = whitening @ np.linalg.solve(
            normal_matrix, features.T @ np.eye(len(languages))[language_idx]
        )

        spectra = Spectra.of(landmark_texts)
        vocab, ngram_idx = np.unique(spectra.grams, return_inverse=True)
        weights = np.zeros((len(vocab), len(languages)))
        np.add.at(weights, ngram_idx, (dual_coef / spectra.norms)[spectra.text_no])
        return cls(languages.tolist(), Index(vocab), weights.astype(np.float32))

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        scores = np.vstack(
            [
                block.times(self.grams, self.weights)
                for block in Spectra.in_blocks(texts)
            ]
        )
        clipped_scores = np.maximum(scores, 0, dtype=np.float64)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return {
            "language": np.where(
                has_letter,
                np.array(self.languages, object)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            "language_score": has_letter
            * clipped_scores.max(axis=1)
            / np.maximum(clipped_scores.sum(axis=1), 1.0),
        }


def fit(
    docs: DataFrame,
    max_docs: int = 3000,
    max_bytes: int = 12 * MEGABYTE,
    landmarks: int = 512,
    ridge: float = 0.03,
) -> LanguageModel:
    """Train on a class-balanced sample capped at `max_docs` and `max_bytes`.

    Only rows with a non-null `lang` and at least one letter in their text are sampled.
    """
    eligible_df = docs.where(col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}"))
    labelled_df = eligible_df.select(
        *row_key(),
        text_bytes().alias("size"),
        col("lang").cast("string").alias("label")
    )
    sample = collect_labelled_sample(docs, labelled_df, max_docs, max_bytes)
    return LanguageModel.train(
        sample["text"].to_pylist(), sample["label"].to_pylist(), landmarks, ridge
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `language` and `language_score` (0 to 1) columns.

    All rows are preserved and classified independently on their full text, without a shuffle. The result is `und`
    with score 0 if the text is null or has no letters, or if the model had no training data. Ties resolve to the
    first language in alphabetical order.
    """
    return with_struct_fields(
        docs,
        make_text_udf(model.predict, "language string, language_score double")(
            text_or_empty()
        ),
    )


def _sample_excerpt(text: str, num_words: int, rng: np.random.Generator) -> str:
    """Return a random excerpt of about `num_words` words, sized in characters to support scripts without spaces."""
    num_chars = 7 * num_words
    start = rng.integers(max(len(text) - num_chars, 0) + 1)
    return text[start : start + num_chars]
