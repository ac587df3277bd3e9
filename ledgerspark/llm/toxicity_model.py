"""The toxicity model: word and affix features, sliding windows, and training from document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pandas import Index

from ledgerspark.llm import gru
from ledgerspark.llm.batches import (
    ALPHANUMERIC,
    MEGABYTE,
    Texts,
    is_run_start,
    splitmix64,
    numbered,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    text_chunk_ranges,
)

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
EMBEDDING, HIDDEN = 6, 8

_SHORTEST_AFFIX = 3
_LONGEST_PREFIX = 12
_LONGEST_SUFFIX = 6
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Windows:
    """Texts split into overlapping windows that cover every word. `tokens` are indices into the distinct `words`."""

    words: pa.Array
    tokens: np.ndarray
    token_offsets: np.ndarray
    starts: np.ndarray
    text_no: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        word_arrays = [pa.array([], pa.large_binary())]
        word_counts = [np.zeros(0, np.int64)]
        for start, stop in text_chunk_ranges(texts, MEGABYTE):
            chunk_words = Texts.of(pc.utf8_lower(texts[start:stop])).words(ALPHANUMERIC)
            word_arrays.append(chunk_words.values)
            word_counts.append(chunk_words.counts)
        tokens, words = numbered(pa.concat_arrays(word_arrays))
        word_counts = np.concatenate(word_counts)

        last_start = np.maximum(word_counts - WINDOW_WORDS, 0)
        window_counts = np.where(
            word_counts > 0, -(-last_start // WINDOW_STRIDE) + 1, 0
        )
        text_idx = parent_indices(lengths_to_offsets(window_counts))
        token_offsets = lengths_to_offsets(word_counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_STRIDE,
            last_start[text_idx],
        )
        return cls(
            words, tokens, token_offsets, token_offsets[text_idx] + starts, text_idx
        )

    def grid(self, window_idx: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows' tokens as a (step, window) matrix, padding short texts with -1."""
        positions = self.starts[window_idx] + np.arange(WINDOW_WORDS)[:, None]
        in_bounds = positions < self.token_offsets[self.text_no[window_idx] + 1]
        return np.where(in_bounds, self.tokens.take(positions, mode="clip"), -1)

    def best_per_text(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words."""
        order = np.lexsort((-scores, self.text_no))
        return order[is_run_start(self.text_no[order])]


def feature_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of distinct words as parallel arrays of word indices and hash codes.

    Whole words have even codes. Prefixes and suffixes have odd codes; they let the model generalise from a stem
    to inflections and compounds that are missing from the training sample.
    """
    texts = Texts.of(words)
    lengths = np.diff(texts.offsets)
    word_idx_parts = [np.arange(len(words), dtype=np.int32)]
    code_parts = [
        np.fromiter(
            map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words)
        )
        << 1
    ]
    prefix_spec = (texts.offsets[:-1], 1, _LONGEST_PREFIX)
    suffix_spec = (texts.offsets[1:] - 1, -1, _LONGEST_SUFFIX)
    for starts, step, max_size in (prefix_spec, suffix_spec):
        word_idx = word_idx_parts[0]
        hashes = np.full(len(words), max_size << 8, np.uint64)
        for size in range(1, max_size + 1):
            long_enough = lengths[word_idx] >= size
            word_idx = word_idx[long_enough]
            hashes = splitmix64(
                hashes[long_enough] ^ texts.data[starts[word_idx] + step * (size - 1)]
            )
            if size >= _SHORTEST_AFFIX:
                word_idx_parts.append(word_idx)
                code_parts.append(hashes | 1)
    return np.concatenate(word_idx_parts), np.concatenate(code_parts)


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding for each known feature code, and the weights of the recurrent network."""

    codes: Index
    embeddings: np.ndarray
    network: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability across each text's windows, or 0 for a text without words."""
        windows = Windows.of(texts)
        inputs = _InputEmbeddings(self, windows.words)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            windows.text_no,
            gru.sigmoid(self.logits(windows, inputs.table()).astype(np.float64)),
        )
        return scores

    def logits(self, windows: Windows, word_vectors: np.ndarray) -> np.ndarray:
        """Compute the logit of every window, given each word's input vector."""
        logits = np.empty(len(windows.starts), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = self.read(word_vectors, windows.grid(batch)).logits
        return logits

    def read(self, word_vectors: np.ndarray, tokens: np.ndarray) -> gru.ForwardPass:
        inputs = np.ascontiguousarray(
            word_vectors.take(tokens, axis=0).transpose(0, 2, 1)
        )
        return gru.ForwardPass(self.network, inputs, tokens >= 0)


class _InputEmbeddings:
    """Input vectors for distinct words: each word's embedding concatenated with the sum of its affix embeddings."""

    def __init__(self, model: ToxicityModel, words: pa.Array) -> None:
        word_idx, codes = feature_codes(words)
        rows = model.codes.get_indexer(codes)
        is_known = rows >= 0
        self._embeddings = model.embeddings
        self._rows = rows[is_known]
        self._count = len(words)
        self._halves = 2 * word_idx[is_known] + (codes[is_known] & 1).astype(np.int64)

    def table(self) -> np.ndarray:
        """Build the lookup table of input vectors: one row per word, plus a final row of zeros for padding."""
        half_vectors = np.zeros((2 * self._count + 2, EMBEDDING), np.float32)
        np.add.at(half_vectors, self._halves, self._embeddings[self._rows])
        return half_vectors.reshape(-1, 2 * EMBEDDING)

    def descend(self, scaled_grad: np.ndarray) -> None:
        """Apply a gradient descent step to the embeddings, given the scaled gradient of the lookup table."""
        np.subtract.at(
            self._embeddings,
            self._rows,
            scaled_grad.reshape(-1, EMBEDDING)[self._halves],
        )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    epochs: int = 3,
    steps: int = 120,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model from document-level labels using multiple-instance learning.

    A toxic text may have only one toxic window, so each epoch uses the top-scoring window of every toxic text as a
    positive. Negatives are the top-scoring windows of the clean texts (hard negatives) plus random clean windows.
    Windows are ranked by their feature weights in the first epoch and by the network's logits after that.
    """
    rng = np.random.default_rng(seed)
    windows = Windows.of(texts)
    codes, feature_weights = _select_input_features(windows, labels)
    embeddings = np.zeros((len(codes), EMBEDDING), np.float32)
    embeddings[:, 0] = feature_weights
    model = ToxicityModel(
        Index(codes), embeddings, gru.initial_weights(2 * EMBEDDING, HIDDEN, rng)
    )

    in_toxic_text = labels[windows.text_no]
    if in_toxic_text.all() or not in_toxic_text.any():
        model.network["output"][:] = 0
        model.network["bias"][:] = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        return model

    inputs = _InputEmbeddings(model, windows.words)
    optimizer = gru.Adam(model.network, rate=0.01)
    negatives = np.flatnonzero(~in_toxic_text)
    for epoch in range(epochs):
        word_vectors = inputs.table()
        scores = (
            model.logits(windows, word_vectors)
            if epoch
            else word_vectors.sum(axis=1)[windows.grid(slice(None))].sum(axis=0)
        )
        top_windows = windows.best_per_text(scores)
        positives, hard_negatives = (
            top_windows[in_toxic_text[top_windows]],
            top_windows[~in_toxic_text[top_windows]],
        )
        for _ in range(steps):
            batch = np.concatenate(
                [
                    rng.choice(pool, 40)
                    for pool in (positives, hard_negatives, negatives)
                ]
            )
            _train_step(model, optimizer, windows, batch, in_toxic_text[batch])
    return model


def _train_step(
    model: ToxicityModel,
    optimizer: gru.Adam,
    windows: Windows,
    batch: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Run one gradient step on the cross-entropy loss of a batch of windows.

    Embeddings use plain SGD with a low learning rate: an adaptive optimiser would let a rare word overfit the
    only text that contains it.
    """
    tokens = windows.grid(batch)
    distinct_tokens = np.unique(tokens[tokens >= 0])
    tokens = np.where(tokens >= 0, np.searchsorted(distinct_tokens, tokens), -1)
    inputs = _InputEmbeddings(model, windows.words.take(distinct_tokens))
    word_vectors = inputs.table()
    forward = model.read(word_vectors, tokens)
    network_grads, input_grads = forward.gradients(
        (gru.sigmoid(forward.logits) - labels) / len(batch)
    )
    word_grads = np.zeros_like(word_vectors)
    np.add.at(word_grads, tokens, input_grads.transpose(0, 2, 1))
    optimizer.step(network_grads)
    inputs.descend(0.02 * word_grads)


def _select_input_features(
    windows: Windows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature codes that occur at least three times in the sample, and the toxicity weight of each."""
    text_idx = parent_indices(windows.token_offsets)
    in_toxic_text = labels[text_idx]
    word_idx, codes = feature_codes(windows.words)
    feature_idx, codes = numbered(pa.array(codes))

    def count_features(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_idx,
            np.bincount(tokens, minlength=len(windows.words))[word_idx],
            len(codes),
        )

    total_counts = count_features(windows.tokens)
    toxic_counts = count_features(windows.tokens[in_toxic_text])
    is_frequent = total_counts >= 3
    is_candidate = is_frequent & (
        toxic_counts * (~in_toxic_text).sum()
        > 4 * (total_counts - toxic_counts) * in_toxic_text.sum()
    )

    # Find every occurrence of a candidate feature in a toxic text, using a word-to-text inverted index.
    postings = np.sort(
        (windows.tokens[in_toxic_text].astype(np.int64) << 32) + text_idx[in_toxic_text]
    )
    word_offsets = np.searchsorted(postings >> 32, np.arange(len(windows.words) + 1))
    word_idx, feature_idx = (
        word_idx[is_candidate[feature_idx]],
        feature_idx[is_candidate[feature_idx]],
    )
    posting_counts = np.diff(word_offsets)[word_idx]
    matched_text_idx = (
        postings[concat_ranges(word_offsets[word_idx], posting_counts)] & 0xFFFFFFFF
    )
    feature_weights = _fit_noisy_or(
        matched_text_idx, np.repeat(feature_idx, posting_counts), total_counts
    )
    return codes.to_numpy()[is_frequent], feature_weights[is_frequent]


def _fit_noisy_or(
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    counts: np.ndarray,
    iterations: int = 60,
) -> np.ndarray:
    """Fit a noisy-OR model by expectation-maximisation, attributing each toxic label to the text's features.

    A feature that only co-occurs with stronger predictors is explained away. Returns each feature's hazard:
    a text is toxic with probability 1 - exp(-sum of its features' hazards).
    """
    hazard = np.full(len(counts), 0.01)
    for _ in range(iterations):
        toxic_prob = -np.expm1(-np.bincount(text_idx, hazard[feature_idx]) - 0.01)
        hazard *= np.bincount(feature_idx, 1 / toxic_prob[text_idx], len(hazard)) / (
            counts + 3
        )
    return hazard
