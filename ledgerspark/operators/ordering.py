"""Skew-tolerant running totals, row numbering and pagination within groups."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    dense_rank,
    greatest,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.functions import col

from ledgerspark.functions.money import zero_if_null
from ledgerspark.joins import null_safe_join
from ledgerspark.workspace import materialize

NamedColumns = Mapping[str, Column]
NO_COLUMNS: NamedColumns = MappingProxyType({})

_PRECEDING_FRAME = Window.unboundedPreceding, -1
_CUMULATIVE_FRAME = Window.unboundedPreceding, Window.currentRow
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


class SortedGroups:
    """Rows sorted by `group` and then `order`, ascending with nulls first. `order` must have no ties.

    A regular window processes each group in a single task, and one account or partner can hold a third of a
    ledger. To avoid this skew, rows are range-partitioned into slices of similar size, ignoring group boundaries.
    Each slice is aggregated independently, then offset by the group's totals from preceding slices.

    Range boundaries are sampled, so the partitioned rows are materialized once, on construction, to give every
    consumer the same boundaries. Results preserve the sort order within and across partitions.
    """

    def __init__(
        self, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> None:
        self.group, self.order = list(group), list(order)
        partitioned = df.repartitionByRange(*group, *order)
        self.rows = materialize(
            partitioned.withColumn("slice_no", spark_partition_id())
        )
        self._slice_count = max(1, len(self.rows.inputFiles()))

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running(sums={name: lit(1)})

    def ranked(
        self, row_number_col: str, rank_col: str, by: Sequence[str]
    ) -> DataFrame:
        """Add a row number and a dense rank over `by` within each group. `by` must be a prefix of `order`."""
        local_window = Window.partitionBy(*self._piece)
        group_window = Window.partitionBy(*self.group).orderBy("slice_no")
        local_ranks = (
            self.rows.repartitionById(self._slice_count, "slice_no")
            .withColumn(
                row_number_col,
                row_number().over(local_window.orderBy(*self.order)).cast("bigint"),
            )
            .withColumn(
                rank_col, dense_rank().over(local_window.orderBy(*by)).cast("bigint")
            )
        )
        if self._slice_count == 1:
            return local_ranks.drop("slice_no")

        bounds = F.min(struct(*by)).alias("first"), F.max(struct(*by)).alias("last")
        slice_stats = (
            self.rows.groupBy(*self._piece, *by)
            .agg(count("*").alias(row_number_col))
            .groupBy(*self._piece)
            .agg(
                F.sum(row_number_col).alias(row_number_col),
                count("*").alias(rank_col),
                *bounds,
            )
            .withColumn(
                "continued",
                lag("last").over(group_window).eqNullSafe(col("first")).cast("int"),
            )
        )
        # A value that spans a slice boundary is counted in both slices, so subtract it from the rank offset.
        preceding_window = group_window.rowsBetween(*_PRECEDING_FRAME)
        cumulative_window = group_window.rowsBetween(*_CUMULATIVE_FRAME)
        offset_struct = struct(
            F.sum(row_number_col).over(preceding_window).alias(row_number_col),
            (
                F.sum(rank_col).over(preceding_window)
                - F.sum("continued").over(cumulative_window)
            ).alias(rank_col),
        )
        offsets = slice_stats.select(
            *self._piece, offset_struct.alias("carried")
        ).where(col(f"carried.{row_number_col}").isNotNull())
        adjusted_cols = {
            name: col(name) + zero_if_null(f"carried.{name}")
            for name in (row_number_col, rank_col)
        }
        joined = null_safe_join(local_ranks, broadcast(offsets), self._piece, "left")
        return joined.withColumns(adjusted_cols).drop("slice_no", "carried")

    def running(
        self,
        sums: NamedColumns = NO_COLUMNS,
        maxima: NamedColumns = NO_COLUMNS,
        totals: NamedColumns = NO_COLUMNS,
    ) -> DataFrame:
        """Add cumulative `sums` and `maxima` within each group, up to and including the current row.

        `totals` are sums over the whole group.
        """
        aggregates = {name: F.sum(value) for name, value in {**sums, **totals}.items()}
        aggregates |= {name: F.max(value) for name, value in maxima.items()}

        local_window = Window.partitionBy(*self._piece).orderBy(*self.order)
        frames = {
            name: local_window.rowsBetween(
                *(_UNBOUNDED_FRAME if name in totals else _CUMULATIVE_FRAME)
            )
            for name in aggregates
        }
        local_results = (
            self.rows.repartitionById(self._slice_count, "slice_no")
            .withColumns(
                {name: value.over(frames[name]) for name, value in aggregates.items()}
            )
            .withColumns({name: zero_if_null(name) for name in (*sums, *totals)})
        )
        if self._slice_count == 1:
            return local_results.drop("slice_no")

        slice_stats = self.rows.groupBy(*self._piece).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        # Only a slice's first and last groups can span a boundary, so at most two rows per slice are broadcast.
        offsets = broadcast(self._from_other_pieces(slice_stats, sums, maxima, totals))
        adjusted_cols = {
            name: col(name) + zero_if_null(f"carried.{name}")
            for name in (*sums, *totals)
        }
        adjusted_cols |= {name: greatest(name, f"carried.{name}") for name in maxima}
        return (
            null_safe_join(local_results, offsets, self._piece, "left")
            .withColumns(adjusted_cols)
            .drop("slice_no", "carried")
        )

    @property
    def _piece(self) -> list[str]:
        """The key columns that identify one group's rows within one slice."""
        return ["slice_no", *self.group]

    def _from_other_pieces(
        self,
        slice_stats: DataFrame,
        sums: NamedColumns,
        maxima: NamedColumns,
        totals: NamedColumns,
    ) -> DataFrame:
        """For each slice of a multi-slice group, compute the aggregates `carried` over from its other slices."""
        group_window = Window.partitionBy(*self.group).orderBy("slice_no")
        preceding_window = group_window.rowsBetween(*_PRECEDING_FRAME)
        unbounded_window = group_window.rowsBetween(*_UNBOUNDED_FRAME)
        offset_struct = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in sums),
            *(F.max(name).over(preceding_window).alias(name) for name in maxima),
            *(
                (F.sum(name).over(unbounded_window) - zero_if_null(name)).alias(name)
                for name in totals
            ),
        )
        spans_slices = count("*").over(unbounded_window) > 1
        return (
            slice_stats.select(
                *self._piece, offset_struct.alias("carried"), spans_slices.alias("cut")
            )
            .where("cut")
            .drop("cut")
        )


def paginate(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Return one page per group, with the row number as `line_no`. A limit of 0 or None means no limit."""
    if offset < 0 or (limit or 0) < 0:
        raise ValueError("A page's offset and limit cannot be negative.")
    top_k_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit and offset + limit <= top_k_threshold:
        # Within this threshold, Spark keeps only the top-k rows per group in each task before the shuffle.
        numbered = df.withColumn(
            "line_no", row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
    else:
        numbered = SortedGroups(df, group, order).numbered("line_no")
    if limit:
        numbered = numbered.where(col("line_no") <= offset + limit)
    return numbered.where(col("line_no") > offset).withColumn(
        "line_no", col("line_no").cast("bigint")
    )
