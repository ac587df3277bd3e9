"""Secret detection and redaction, using a trigram index to prefilter candidate texts for each rule."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    collect_set,
    concat,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.functions import col

from ledgerspark.llm import trigrams
from ledgerspark.llm.corpus import (
    ROW_KEY,
    nested,
    checkpoint_to_shared_storage,
    flatten_doc_and_result,
)
from ledgerspark.llm.spans import evaluate_once, replace_spans, running

_MATCHES_TYPE = "array<struct<start: int, rule_no: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of the Java regex `pattern`.

    The pattern must not match the empty string. A match whose capture `group` is shorter than `min_length`
    characters is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start` and `end` of each full match, sorted by start, then rule order.

    Offsets are zero-based character positions, with `end` exclusive. Each rule runs only on texts whose postings
    satisfy its trigram query, or on all texts if it has no required trigram. `index` may be the stored output of
    `trigrams.build_inverted_index` for the same documents; otherwise the required posting lists are built.

    All rows are preserved, including those with null or duplicate IDs. Null or empty text has no secrets, texts
    are scanned in full regardless of length, and an existing `secrets` column is replaced.
    """
    queries = {
        rule_no: trigrams.regex_to_query(rule.pattern)
        for rule_no, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_no: query
        for rule_no, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    joined = nested(docs).join(
        checkpoint_to_shared_storage(_find_candidates(docs, indexed_queries, index)),
        ROW_KEY,
        "left",
    )

    text = col("doc.text").cast("string")
    no_matches = array().cast(_MATCHES_TYPE)
    matches = [no_matches]
    for rule_no, rule in enumerate(rules):
        is_candidate = (
            array_contains("rule_nos", rule_no)
            if rule_no in indexed_queries
            else lit(True)
        )
        matches.append(
            when(
                is_candidate & text.rlike(rule.pattern),
                _find_match_spans(text, rule, rule_no),
            ).otherwise(no_matches)
        )

    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    secrets = transform(
        sort_array(concat(*matches)),
        lambda span: struct(
            kinds[span.rule_no].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    joined = joined.withColumn("rule_nos", coalesce("rule_nos", array()))
    return flatten_doc_and_result(
        joined.select("doc", struct(secrets.alias("secrets")).alias("result"))
    )


def redacted(replacement: str = "[REDACTED]") -> Column:
    """Return `text` with each merged secret span replaced by `replacement`. Use on the output of `find_secrets`."""
    return replace_spans(col("text"), col("secrets"), replacement)


def _find_candidates(
    docs: DataFrame, queries: dict[int, trigrams.Query], index: DataFrame | None
) -> DataFrame:
    """Return the keys of rows that satisfy any trigram query, with the matching `rule_nos`.

    A single aggregation by row key computes the posting list intersections and unions for all queries.
    """
    query_trigrams = set().union(*(query.trigrams for query in queries.values()))
    postings = (
        trigrams.build_inverted_index(docs, query_trigrams)
        if index is None
        else trigrams.filter_postings(index, query_trigrams)
    )
    doc_trigrams = postings.groupBy(*ROW_KEY).agg(
        collect_set(col("trigram").cast("string")).alias("present")
    )
    matched_rules = array(
        *(
            when(query.holds(col("present")), rule_no)
            for rule_no, query in queries.items()
        )
    )
    rule_nos = array_compact(matched_rules.cast("array<int>")).alias("rule_nos")
    return doc_trigrams.select(*ROW_KEY, rule_nos).where(size("rule_nos") > 0)


def _find_match_spans(text: Column, rule: Rule, rule_no: int) -> Column:
    """Return the spans of a rule's matches. End offsets are the cumulative sum of the gap and match lengths."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("checked"),
    )

    def to_span(segment: Column, end: Column) -> Column:
        span = struct(end - length(segment["whole"]), lit(rule_no), end)
        return when(length(segment["checked"]) >= rule.min_length, span)

    def build_spans(segments: Column) -> Column:
        lengths = transform(
            segments, lambda segment: length(segment["gap"]) + length(segment["whole"])
        )
        return array_compact(
            zip_with(segments, running(lengths, operator.add), to_span)
        )

    return evaluate_once(segments, build_spans).cast(_MATCHES_TYPE)
