"""Financial statements whose lines filter journal items by caller-supplied conditions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from graphlib import TopologicalSorter
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.functions import col

from ledgerspark.functions.money import TOTAL_TYPE, zero_if_null, total
from ledgerspark.operators import selection
from ledgerspark.operators.currency import translated
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books


@dataclass(frozen=True)
class Line:
    """A statement line that sums the items matching `condition` and the lines in `total_of`, then applies `sign`.

    `condition` is a Column or a Spark SQL expression. It can reference item columns and the `entry`, `account`
    and `company` structs. `total_of` maps the key of each included line to its sign.
    """

    key: str
    sign: int = 1
    condition: str | Column | None = None
    total_of: Mapping[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        return self.key

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a line from a JSON object containing its fields."""
        return cls(**json.loads(text))


def build_statement(
    books: Books, scope: Scope, period: Period, lines: Sequence[Line]
) -> DataFrame:
    """Compute the translated `amount` and `exigible_amount` (items whose tax is due) per company and line.

    All lines are aggregated in a single pass over the items. An item may contribute to multiple lines.
    """
    setup, weights = books.setup, _weights(lines)
    entries = selection.journal_entries(books, scope, period).select(
        "entry_id", struct("*").alias("entry")
    )
    items_in_any_state = selection.journal_items(
        books, replace(scope, state="all"), period
    )
    items = translated(items_in_any_state, setup).join(entries, "entry_id")
    items = setup.join(
        items,
        setup.accounts.select("account_key", struct("*").alias("account")),
        "account_key",
    )
    items = setup.join(
        items,
        setup.companies.select("company_key", struct("*").alias("company")),
        "company_key",
    )

    measures = {"amount": lit(True), "exigible_amount": col("tax_exigible")}
    aggregations = (
        total("balance", measure_filter & _line_condition(line)).alias(
            f"{measure}_{index}"
        )
        for measure, measure_filter in measures.items()
        for index, line in enumerate(lines)
    )
    totals = items.groupBy("company_key").agg(*aggregations)

    def line_total(measure: str, key: str) -> Column:
        terms = (
            weight * zero_if_null(f"{measure}_{index}")
            for index, weight in enumerate(weights[key])
            if weight
        )
        return sum(terms, lit(0)).cast(TOTAL_TYPE).alias(measure)

    line_structs = [
        struct(
            lit(line.key).alias("line_key"),
            *(line_total(m, line.key) for m in measures),
        )
        for line in lines
    ]
    companies = selection.filter_by_companies(setup.companies, scope).select(
        "company_key"
    )
    return setup.join(companies, totals, "company_key").select(
        "company_key", inline(array(*line_structs))
    )


def _line_condition(line: Line) -> Column:
    if line.condition is None:
        return lit(False)
    return expr(line.condition) if isinstance(line.condition, str) else line.condition


def _weights(lines: Sequence[Line]) -> dict[str, list[int]]:
    """Return the weights that express each line as a linear combination of all lines' directly matched balances.

    Raises `ValueError` if the totals have a circular dependency.
    """
    lines_by_key = {line.key: line for line in lines}
    if (
        not lines
        or len(lines_by_key) < len(lines)
        or any(key not in lines_by_key for line in lines for key in line.total_of)
    ):
        raise ValueError(
            "A statement needs lines with distinct keys, and its totals may only name those."
        )
    weights: dict[str, list[int]] = {}
    for key in TopologicalSorter(
        {line.key: line.total_of for line in lines}
    ).static_order():
        line = lines_by_key[key]
        weights[key] = [
            line.sign
            * (
                (source_line is line)
                + sum(
                    sign * weights[child][index]
                    for child, sign in line.total_of.items()
                )
            )
            for index, source_line in enumerate(lines)
        ]
    return weights
