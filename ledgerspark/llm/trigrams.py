"""A trigram inverted index, and conversion of regular expressions to Boolean trigram queries (Cox, 2012)."""

import operator
import re
import warnings
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    substring,
    transform,
)
from pyspark.sql.functions import col

from ledgerspark.llm.corpus import ROW_KEY, row_key, text_or_empty

_MAX_EXACT_STRINGS = 24
_SUPPORTED_FLAGS = re.ASCII | re.IGNORECASE | re.MULTILINE | re.DOTALL
# Splits a text into chunks to keep rows small. Chunks overlap by two characters so that no trigram is lost.
_CHUNK_PATTERN = r"(?s)(?=(.{3,258})).{1,256}"


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset["Query | str"] = frozenset()

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def holds(self, trigrams: Column) -> Column:
        """Return a Boolean column that tests whether a text's `trigrams` array satisfies the query."""
        conditions = [
            array_contains(trigrams, t) if isinstance(t, str) else t.holds(trigrams)
            for t in self.terms
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            lit(self.needs_all),
        )


MATCH_ALL = Query(needs_all=True)


def regex_to_query(pattern: str) -> Query:
    """Build a query that matches the lower-cased form of every text in which `pattern` matches.

    Returns `MATCH_ALL` if the pattern has no required trigram, or uses syntax on which Java and Python differ.
    """
    try:
        with warnings.catch_warnings(action="ignore"):
            parsed = syntax.parse(pattern, re.ASCII)
        _check_flags(parsed.state.flags)
        return _as_query(_analyse_sequence(parsed))
    except (re.error, ValueError):
        return MATCH_ALL


def build_inverted_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an index from each `trigram` of lower-cased UTF-8 bytes to the row keys of the texts containing it.

    If `trigrams` is given, only their posting lists are built. Postings are deduplicated before the shuffle, which
    partitions by trigram and row key, so the posting list of a common trigram is spread across all tasks.
    """
    chunks = regexp_extract_all(lower(text_or_empty()), lit(_CHUNK_PATTERN), 1)
    postings = (
        docs.select(
            *row_key(),
            transform(chunks, lambda chunk: chunk.cast("binary")).alias("pieces"),
        )
        .select(*ROW_KEY, explode_outer("pieces").alias("piece"))
        .select(
            *ROW_KEY,
            "piece",
            explode(sequence(lit(1), length("piece") - 2)).alias("at"),
        )
        .select(substring("piece", col("at"), lit(3)).alias("trigram"), *ROW_KEY)
    )
    return (
        postings if trigrams is None else filter_postings(postings, trigrams)
    ).distinct()


def filter_postings(index: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Return the posting lists of the given trigrams."""
    return index.where(col("trigram").cast("string").isin(sorted(trigrams)))


# The analysis of a subpattern: either a small set of exact strings it can match, or a query every match satisfies.
_MatchInfo = frozenset[str] | Query


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required, exact_strings = [], frozenset([""])
    for node in nodes:
        match_info = _analyse_node(*node)
        if isinstance(match_info, Query):
            required, exact_strings = [*required, exact_strings, match_info], frozenset(
                [""]
            )
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], match_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_node(opcode: object, value: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_code_points([value])
        case syntax.IN:
            return _analyse_character_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset([""])
        case syntax.SUBPATTERN:
            _check_flags(value[1])
            return _analyse_sequence(value[3])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            repeated = _analyse_sequence([*body] * min(max(min_repeats, 1), 3))
            if min_repeats:
                return (
                    repeated if min_repeats == max_repeats <= 3 else _as_query(repeated)
                )
            return (
                _analyse_alternation([repeated, frozenset([""])])
                if max_repeats == 1
                else MATCH_ALL
            )
    return MATCH_ALL


def _analyse_character_class(members: list[tuple]) -> _MatchInfo:
    if any(
        opcode is syntax.LITERAL and chr(value) in "[&" for opcode, value in members
    ):
        raise ValueError("Java may read this as a union or intersection of classes.")
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    bounds = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    return _analyse_code_points(
        [code for low, high in bounds for code in range(low, high + 1)]
    )


def _analyse_code_points(code_points: list[int]) -> _MatchInfo:
    if len(code_points) > _MAX_EXACT_STRINGS // 3 or not all(
        32 <= code < 127 for code in code_points
    ):
        return MATCH_ALL
    return frozenset(chr(code).lower() for code in code_points)


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if not any(isinstance(branch, Query) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _check_flags(flags: int) -> None:
    if flags & ~int(_SUPPORTED_FLAGS):
        raise ValueError("Such a flag changes what a literal matches.")
