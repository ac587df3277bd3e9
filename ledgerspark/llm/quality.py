"""Quality filtering with a short-circuit rule cascade, ordered by rejection rate per unit cost."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import MEGABYTE, make_text_udf, text_chunk_ranges
from ledgerspark.llm.corpus import text_or_empty, with_struct_fields
from ledgerspark.llm.signals import Signals


@dataclass(frozen=True)
class Rule:
    """A named quality rule. `rejects` returns a boolean mask of the texts that fail it."""

    name: str
    rejects: Callable[[Signals], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's standalone rejection rate and cost in CPU seconds per text, measured on a sample."""

    rule: Rule
    rejection: float
    cost: float


MIN_WORDS = 50

BASE_RULES = (
    Rule("too_few_words", lambda s: s["n_words"] < MIN_WORDS),
    Rule("repeated_phrases", lambda s: 2 * s["n_repeat_words"] > s["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    Rule("repeated_lines", lambda s: 2 * s["n_dup_lines"] > s["n_lines"]),
    Rule("shouting", lambda s: 2 * s["n_capitals"] > s["word_chars"]),
    Rule("few_letters", lambda s: 2 * s["n_letters"] < s["word_chars"]),
    Rule(
        "word_length",
        lambda s: (s["word_chars"] < 2 * s["n_words"])
        | (s["word_chars"] > 20 * s["n_words"]),
    ),
)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_docs: int = 2000,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_docs` random texts and sort by descending rejection rate per unit cost.

    Rules are measured independently. Signals in `report` are always computed, so they do not count towards a
    rule's cost. The input order is preserved for ties and when the table is empty.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunk_ranges(batch["text"], MEGABYTE):
                report_signals = Signals(batch["text"][start:stop], report)
                rows = []
                for rule_no, rule in enumerate(rules):
                    signals = report_signals.copy()
                    start_time = time.thread_time()
                    rejected = int(rule.rejects(signals).sum())
                    seconds = time.thread_time() - start_time
                    rows.append(
                        {
                            "rule_no": rule_no,
                            "texts": stop - start,
                            "rejected": rejected,
                            "seconds": seconds,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows)

    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_docs / max(docs.count(), 1)), seed=0
    )
    metrics = sample.mapInArrow(
        profile_rules, "rule_no long, texts long, rejected long, seconds double"
    )
    means = metrics.groupBy("rule_no").agg(
        F.sum("rejected") / F.sum("texts"), F.sum("seconds") / F.sum("texts")
    )
    stats_by_rule = {
        rule_no: stats for rule_no, *stats in means.orderBy("rule_no").take(len(rules))
    }
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(rule_no, (0.0, 0.0)))
        for rule_no, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection / max(estimate.cost, 1e-12)
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_docs: int = 2000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the signals in `report`, replacing existing columns with the same names.

    Rules run in the order returned by `estimate_rules`, each on only the texts that passed the earlier rules.
    The order affects `rejected_by` when a text fails several rules, but never `kept`. All rows are preserved and
    evaluated independently on their full text, without a shuffle. Null text is treated as empty, which the
    default rules reject.
    """
    cascade = [
        estimate.rule for estimate in estimate_rules(docs, rules, report, sample_docs)
    ]
    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} bigint" for name in report)]
    )
    return with_struct_fields(
        docs,
        make_text_udf(lambda texts: run_cascade(texts, cascade, report), schema)(
            text_or_empty()
        ),
    )


def run_cascade(
    texts: pa.Array, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> dict[str, np.ndarray]:
    """Apply the rules in order to a batch of texts, recording the first rule that rejects each text."""
    signals = Signals(texts, report)
    report_signals = {name: signals[name] for name in report}
    active_rows = np.arange(len(texts))
    rejected_by = np.full(len(texts), None)
    for rule in cascade:
        rejected = rule.rejects(signals)
        if rejected.any():
            rejected_by[active_rows[rejected]] = rule.name
            active_rows, signals = active_rows[~rejected], signals.where(~rejected)
    return {
        "kept": np.equal(rejected_by, None),
        "rejected_by": rejected_by,
        **report_signals,
    }
