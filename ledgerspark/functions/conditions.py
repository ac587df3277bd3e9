"""Null-safe predicates. By the books' conventions, a null flag is false and a null array is empty."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    lit,
    when,
)

from ledgerspark.functions import ColumnOrName, column


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~column(left).eqNullSafe(column(right))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(column(text) != "", column(text))


def size_of(values: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(values), lit(0))


def is_in_array(value: ColumnOrName, values: ColumnOrName) -> Column:
    """Check whether an array contains the value. A null value never matches."""
    return is_true(array_contains(values, column(value)))


def is_not_in_array(value: ColumnOrName, values: ColumnOrName) -> Column:
    """Check whether the value is non-null and missing from an array."""
    return column(value).isNotNull() & ~is_in_array(value, values)


def contains_disallowed(values: Column, allowed: ColumnOrName) -> Column:
    """Check whether an array contains a null or a value that is not in `allowed`."""
    return size_of(array_except(values, coalesce(allowed, array()))) > 0


def contains_any(values: ColumnOrName, search_values: Sequence[str]) -> Column:
    """Check whether an array contains at least one of `search_values`."""
    return is_true(arrays_overlap(values, lit(list(search_values))))


def single_distinct_value(value: ColumnOrName) -> Column:
    """Aggregate a group to its only distinct non-null value, or null if it has none or several."""
    return when(F.min(value) == F.max(value), F.min(value))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null."""
    return coalesce(*_failed_rule_names(rules))


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules whose failure condition is true, or null if there are none."""
    return when(
        any_of(rules.values()), array_compact(array(*_failed_rule_names(rules)))
    )


def _failed_rule_names(rules: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in rules.items()]
