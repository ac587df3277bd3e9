"""Byte-level BPE tokenisation: split texts into pre-tokens and merge each pre-token's bytes into token ids."""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pandas import Index

from ledgerspark.llm.batches import (
    Texts,
    binary_array,
    chunk_ranges_by_size,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the rank files assume. `pre_tokenise` finds the same matches without running the regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHARACTER_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)", regex.DOTALL)
_WHITE_SPACE = 1

_NO_MERGE = (1 << 31) - 1
# Words up to this size use the vectorised merge, one pair per word per pass. Longer ones would need too many passes.
_SHORT_WORD_BYTES = 64
_MERGE_BYTES = 1 << 19


def pre_tokenise(texts: Texts) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """Split texts into `SPLIT_PATTERN` matches. Return the offsets of each text's matches and the matched bytes."""
    data = texts.data
    char_classes = _classify_characters(texts.data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. A plain space becomes part of the next pre-token.
    is_whitespace = char_classes == _WHITE_SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    for _ in range(2):
        last_whitespace -= (data[last_whitespace] & 0xC0) == 0x80
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, texts.offsets), binary_array(boundaries, data)


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class of each UTF-8 byte: whitespace (1), letter (2), number (3) or other (4)."""
    class_by_byte = bytes(
        _CHARACTER_CLASS_PATTERN.match(chr(value)).lastindex if value < 128 else 4
        for value in range(256)
    )
    char_classes = np.frombuffer(bytearray(data).translate(class_by_byte), np.uint8)

    lead_idx = np.flatnonzero(data >= 0xC0)
    sizes = np.minimum(
        2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0), len(data) - lead_idx
    )
    padded = np.where(
        np.arange(4) < sizes[:, None],
        data.take(lead_idx[:, None] + np.arange(4), mode="clip"),
        0,
    )
    characters, char_idx = np.unique(
        padded.view(np.uint32).ravel(), return_inverse=True
    )
    class_by_char = [
        _CHARACTER_CLASS_PATTERN.match(
            code.tobytes().decode(errors="replace")
        ).lastindex
        for code in characters
    ]
    char_classes[concat_ranges(lead_idx, sizes)] = np.repeat(
        np.array(class_by_char, np.uint8)[char_idx], sizes
    )
    return char_classes


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and lower-ranked merges are applied first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        token_by_id = {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array(
            [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = Index(np.fromiter(merges, np.int64, len(merges)))
        self._merged = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a rank file with one base64 token and its rank per line. Defaults to the file in `TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def __len__(self) -> int:
        """Return the highest token id plus one."""
        return len(self.token_bytes)

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        lengths = pc.binary_length(words).to_numpy()
        exact_ids = pc.index_in(words, self.token_bytes).fill_null(-1).to_numpy()
        exact_idx = np.flatnonzero(exact_ids >= 0)
        short_idx = np.flatnonzero((exact_ids < 0) & (lengths <= _SHORT_WORD_BYTES))
        long_idx = np.flatnonzero((exact_ids < 0) & (lengths > _SHORT_WORD_BYTES))

        parts = [
            (
                exact_idx,
                list_array(np.arange(len(exact_idx) + 1), exact_ids[exact_idx]),
            ),
            (
                long_idx,
                pa.array(
                    [
                        self._merge_one(word)
                        for word in words.take(long_idx).to_pylist()
                    ],
                    pa.list_(pa.int32()),
                ),
            ),
        ]
        for start, stop in chunk_ranges_by_size(lengths[short_idx], _MERGE_BYTES):
            parts += self._merge_many(
                short_idx[start:stop], Texts.of(words.take(short_idx[start:stop]))
            )
        word_idx_parts, id_parts = zip(*parts)
        return pa.concat_arrays(id_parts).take(
            np.argsort(np.concatenate(word_idx_parts))
        )

    def _merged_id(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_many(
        self, word_idx: np.ndarray, words: Texts
    ) -> list[tuple[np.ndarray, pa.ListArray]]:
        """Repeatedly merge every word's leftmost lowest-ranked pair. Return the words completed in each pass."""
        ids = self._byte_ids[words.data]
        lengths = np.diff(words.offsets)
        completed = []
        pair_ranks = self._merged_id(ids, np.roll(ids, -1))
        pair_ranks[words.offsets[1:] - 1] = _NO_MERGE
        while len(word_idx):
            offsets = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            completed.append(
                (
                    word_idx[~can_merge],
                    list_array(
                        lengths_to_offsets(lengths[~can_merge]),
                        ids[~keep_mask].astype(np.int32),
                    ),
                )
            )

            pos = best_pairs[can_merge] & 0xFFFFFFFF
            ids[pos], pair_ranks[pos], keep_mask[pos + 1] = (
                pair_ranks[pos],
                _NO_MERGE,
                False,
            )
            pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
            pos_with_prev = pos[pos > offsets[:-1][can_merge]]
            pair_ranks[pos_with_next] = self._merged_id(
                ids[pos_with_next], ids[pos_with_next + 2]
            )
            pair_ranks[pos_with_prev - 1] = self._merged_id(
                ids[pos_with_prev - 1], ids[pos_with_prev]
            )
            ids = ids[keep_mask]
            pair_ranks = pair_ranks[keep_mask]
            lengths = lengths[can_merge] - 1
            word_idx = word_idx[can_merge]
        return completed

    def _merge_one(self, word: bytes) -> list[int]:
        """Encode a single word of any length, using a min-heap of candidate merges."""
        size, candidates = len(word), []
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := self._ranks.get(word[start:end])) is not None
            ):
                heapq.heappush(candidates, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = token_ends[start]
            if middle is not None and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_starts[start], end)
                push_candidate(start, token_ends[end])
        return [
            self._ranks[word[start:end]]
            for start, end in enumerate(token_ends[:size])
            if end is not None
        ]
