"""Subtotals at named aggregation levels, computed with grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def aggregate_with_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate at several levels in one pass. `row_level` distinguishes subtotals from groups with a null key."""
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )

    def compute_grouping_id(level_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )

    row_level = coalesce(
        *(
            when(grouping_id() == compute_grouping_id(level_keys), name)
            for name, level_keys in levels.items()
        )
    )
    grouped = df.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    )
    result = grouped.agg(*measures, row_level.alias("row_level"))
    return result.select("row_level", *result.columns[:-1])
