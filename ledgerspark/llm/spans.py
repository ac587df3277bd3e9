"""Column expressions over arrays of character spans, with near-linear cost in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    floor,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    when,
)

_FIXED_WIDTH = "UTF-32"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if referenced inside higher-order functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum, in O(log n) passes (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return aggregate(sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge overlapping or adjacent `spans` and replace each merged span with `replacement`.

    `spans` must be sorted by `start`. Offsets are zero-based character positions, with `end` exclusive. Text with
    no spans is returned unchanged.
    """

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), _FIXED_WIDTH)

        def get_preceding_gap(span: Column, i: Column) -> Column:
            gap = when(
                span["start"] > max_ends[i - 1],
                slice_text(max_ends[i - 1], span["start"]),
            )
            return when(i == 0, slice_text(lit(0), span["start"])).otherwise(gap)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return array_join(
            concat(transform(spans, get_preceding_gap), array(suffix)), replacement
        )

    # UTF-32 uses four bytes per character, so substrings can be located without scanning from the start.
    ends = running(transform(spans, lambda span: span["end"]), greatest)
    rebuilt = evaluate_once(
        encode(text, _FIXED_WIDTH),
        lambda encoded: evaluate_once(
            ends, lambda max_ends: rebuild_text(encoded, max_ends)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)
