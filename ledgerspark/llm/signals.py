"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm.batches import (
    NOT_WHITE_SPACE,
    Texts,
    byte_lookup_table,
    count_per_list,
    flatten_lists,
    list_array,
    numbered,
    parent_indices,
)

_CAPITALS = byte_lookup_table(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = byte_lookup_table(range(0x80, 0xC0))
# Treat every non-ASCII character as a letter.
_LETTERS = (
    _CAPITALS
    | byte_lookup_table(range(ord("a"), ord("z") + 1))
    | byte_lookup_table(range(0xC0, 0x100))
)


class Signals:
    """Named quality signals for a batch of texts. Each is cached, and computed lazily unless listed in `eager`."""

    def __init__(self, column: pa.Array, eager: Iterable[str] = ()) -> None:
        self._column = column
        self.texts = Texts.of(column)
        self._known: dict[str, np.ndarray | pa.Array] = {}
        for name in eager:
            self._known[name] = self[name]

    def __getitem__(self, name: str) -> np.ndarray | pa.Array:
        if name not in self._known:
            self._known[name] = _SIGNAL_FUNCTIONS[name](self)
        return self._known[name]

    def where(self, mask: np.ndarray) -> "Signals":
        """Return the signals for the texts selected by `mask`, preserving cached values."""
        subset = Signals(self._column.filter(mask))
        for name, values in self._known.items():
            subset._known[name] = (
                values[mask] if isinstance(values, np.ndarray) else values.filter(mask)
            )
        return subset

    def copy(self) -> "Signals":
        return self.where(np.ones(len(self.texts), bool))


def _make_byte_counter(lookup_table: np.ndarray) -> Callable[[Signals], np.ndarray]:
    def count_bytes(signals: Signals) -> np.ndarray:
        flags = signals.texts.flags(lookup_table)
        offsets = signals.texts.offsets.tolist()
        return np.array(
            [
                np.count_nonzero(flags[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            np.int64,
        )

    return count_bytes


def _words(signals: Signals) -> pa.ListArray:
    words = signals.texts.words()
    return list_array(words.offsets, words.values)


def _lines(signals: Signals) -> pa.ListArray:
    """Return the non-blank lines of each text."""
    lines = signals.texts.words(~byte_lookup_table(b"\n"))
    has_word = pc.match_substring_regex(lines.values, r"[^ \t-\r]").to_numpy(
        zero_copy_only=False
    )
    return list_array(
        np.searchsorted(np.flatnonzero(has_word), lines.offsets),
        lines.values.filter(has_word),
    )


def _count_repeated_lines(signals: Signals) -> np.ndarray:
    """Count the lines that duplicate an earlier line in the same text."""
    offsets, lines = flatten_lists(signals["lines"])
    distinct_keys = np.unique(parent_indices(offsets) << 32 | numbered(lines)[0])
    return np.diff(offsets) - np.bincount(
        distinct_keys >> 32, minlength=len(signals.texts)
    )


def _count_repeated_words(signals: Signals) -> np.ndarray:
    """Count the words covered by a word trigram that occurs more than once in the same text."""
    offsets, words = flatten_lists(signals["words"])
    word_ids = numbered(words)[0]
    text_no = parent_indices(offsets).astype(np.int32)
    starts = np.flatnonzero(text_no[:-2] == text_no[2:])
    trigrams = np.column_stack(
        [text_no[starts], word_ids[starts], word_ids[starts + 1], word_ids[starts + 2]]
    )
    trigram_ids, _ = numbered(
        pa.Array.from_buffers(
            pa.binary(16), len(starts), [None, pa.py_buffer(trigrams.ravel())]
        )
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeat_starts[:, None] + np.arange(3)] = True
    return count_per_list(is_covered, offsets)


_SIGNAL_FUNCTIONS: dict[str, Callable[[Signals], np.ndarray | pa.Array]] = {
    "words": _words,
    "lines": _lines,
    "n_words": lambda signals: np.diff(flatten_lists(signals["words"])[0]),
    "n_lines": lambda signals: np.diff(flatten_lists(signals["lines"])[0]),
    "word_chars": _make_byte_counter(NOT_WHITE_SPACE & ~_CONTINUATION_BYTES),
    "n_letters": _make_byte_counter(_LETTERS),
    "n_capitals": _make_byte_counter(_CAPITALS),
    "n_symbols": _make_byte_counter(byte_lookup_table(b"#*$%&|<>")),
    "n_dup_lines": _count_repeated_lines,
    "n_repeat_words": _count_repeated_words,
}
