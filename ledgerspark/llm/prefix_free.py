"""Prefix-free parsing (Boucher et al., 2019) for sorting the suffixes of a corpus.

Triggers are fixed-width strings selected by a rolling hash, and a phrase runs from one trigger to the end of the
next. Each corpus suffix is therefore a phrase suffix followed by a suffix of the parse. No such phrase suffix is
a proper prefix of another, so corpus suffixes can be sorted by the dictionary rank of their phrase suffix and
then by the rank of their parse suffix, without being materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerspark.llm.batches import MEGABYTE, Texts, is_run_start, splitmix64

_GRAM_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Parsing:
    """A parsing scheme for finding duplicate `depth`-byte substrings, each of which contains a complete trigger."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth < 2 * _GRAM_BYTES:
            raise ValueError(f"Repeats must be at least {2 * _GRAM_BYTES} bytes long.")

    @property
    def width(self) -> int:
        """The trigger length in bytes."""
        return (self.depth + _GRAM_BYTES) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes a `depth`-byte substring can extend before or after a trigger it contains."""
        return self.depth - self.width

    def phrases(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return each phrase's `text_no`, along with the offset (`at`) and hash (`trigger`) of its closing trigger.

        `lead` is the number of byte positions before the trigger at which suffixes of the phrase start.
        """
        starts = np.concatenate(
            [np.zeros(0, np.int64), *self._trigger_starts(texts.data)]
        )
        text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        in_bounds = starts + self.width <= texts.offsets[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]

        ngrams = _byte_ngrams(texts.data)
        trigger_hashes = np.zeros(len(starts), np.uint64)
        for offset in (
            *range(0, self.width - _GRAM_BYTES, _GRAM_BYTES),
            self.width - _GRAM_BYTES,
        ):
            trigger_hashes = splitmix64(trigger_hashes ^ ngrams[starts + offset])
        trigger_offsets = starts - texts.offsets[text_idx]
        lead_lengths = np.minimum(np.diff(starts, prepend=-1) - 1, trigger_offsets)
        return {
            "text_no": text_idx,
            "at": trigger_offsets,
            "lead": lead_lengths,
            "trigger": trigger_hashes.view(np.int64),
        }

    def _trigger_starts(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the start offsets of triggers: windows whose first or last n-gram has the minimum rolling hash.

        Unlike a `hash % p == 0` test, these closed syncmers bound the phrase length on any input (Edgar, 2021).
        """
        last_offset = self.width - _GRAM_BYTES
        for chunk_start in range(0, len(data) - self.width + 1, MEGABYTE):
            hashes = (
                _byte_ngrams(
                    data[chunk_start : chunk_start + MEGABYTE + self.width - 1]
                )
                * _GOLDEN_RATIO
                >> 32
            ).astype(np.uint32)
            window_min, window_size = hashes, 1
            while window_size <= last_offset:
                step = min(window_size, last_offset + 1 - window_size)
                window_min = np.minimum(window_min[:-step], window_min[step:])
                window_size = window_size + step
            yield chunk_start + np.flatnonzero(
                (window_min == hashes[:-last_offset])
                | (window_min == hashes[last_offset:])
            )

    def ordered_suffixes(
        self, contexts: Texts, lead_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the suffix array for a batch of phrase occurrences, grouped by phrase suffix length.

        A context is a phrase starting at its first suffix, followed by the next `reach` bytes of the parse (or all
        remaining bytes). Each group is a tuple of the suffixes' offset before the trigger, their context indices in
        sorted order, and a mask marking the start of each run of suffixes that share their first `depth` bytes.
        Suffixes shorter than `depth` are skipped.
        """
        tail_lengths = np.diff(contexts.offsets) - lead_lengths - self.width
        columns = np.arange(self.depth + self.reach)
        aligned_contexts = np.zeros((len(contexts), len(columns)), np.uint8)
        aligned_contexts[
            (columns >= self.reach - lead_lengths[:, None])
            & (columns < self.depth + tail_lengths[:, None])
        ] = contexts.data

        # Sorting the dictionary phrases colexicographically (right to left) ranks suffixes of every length at once.
        phrase_rank, common_suffix_len = _ranks_and_lcp(
            aligned_contexts[:, self.depth - 1 :: -1]
        )
        parse_rank, common_prefix_len = _ranks_and_lcp(
            aligned_contexts[:, self.reach :]
        )
        for offset in range(lead_lengths.max() + 1):
            rows = np.flatnonzero(
                (lead_lengths >= offset) & (tail_lengths >= self.reach - offset)
            )
            dictionary_rank = np.cumsum(common_suffix_len < self.width + offset)[
                phrase_rank[rows]
            ]
            order = np.argsort(dictionary_rank * len(contexts) + parse_rank[rows])
            continuation_rank = np.cumsum(common_prefix_len < self.depth - offset)[
                parse_rank[rows[order]]
            ]
            yield offset, rows[order], is_run_start(
                dictionary_rank[order], continuation_rank
            )


def _byte_ngrams(data: np.ndarray) -> np.ndarray:
    """Return a view of `data` with each overlapping 8-byte window as one integer."""
    return np.ndarray(max(len(data) - _GRAM_BYTES + 1, 0), "<u8", data, strides=(1,))


def _ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's dense rank and the longest common prefix (LCP) array of the sorted distinct rows."""
    width = rows.shape[1]
    distinct, rank = np.unique(
        np.ascontiguousarray(rows).view(f"V{width}").ravel(), return_inverse=True
    )
    distinct = distinct.view(np.uint8).reshape(-1, width)
    return rank, np.concatenate([[0], (distinct[1:] != distinct[:-1]).argmax(axis=1)])
