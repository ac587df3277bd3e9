"""Shard rows along a Hilbert curve, so that each file covers a narrow range of several dimensions at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    count,
    flatten,
    floor,
    getbit,
    grouping_id,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.functions import col

from ledgerspark.llm.corpus import (
    compute_partition_offsets,
    checkpoint_to_shared_storage,
    flatten_doc_and_result,
)
from ledgerspark.operators.ordering import SortedGroups

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 6,
    tie_break: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or overwrite the `curve_index`, `shard` and `slot` columns.

    Each column in `dimensions` can have any orderable type and is bucketed by exact quantiles into 2 ** `bits`
    cells, with nulls in the lowest. Rows are sorted by Hilbert index, then by `tie_break`, and split into
    `num_shards` contiguous shards whose row counts differ by at most one. `slot` is the zero-based position
    within a shard.

    All rows are preserved, including duplicates. A skewed value or cell spans multiple shards and tasks. If there
    are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1 or bits < 1 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "Sharding needs a shard, a dimension, and at most 63 bits for all dimensions together."
        )
    lower_bounds = _quantile_cuts(df, dimensions, 1 << bits)
    coordinates = array(
        *(
            _cell_index(
                col(name), df.schema[name].dataType.simpleString(), lower_bounds[name]
            )
            for name in dimensions
        )
    )
    indexed_df = df.select(
        struct("*").alias("doc"),
        curve_index(coordinates, bits).alias("curve_index"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = ["curve_index", *(col("doc")[name] for name in tie_break), "origin"]
    sorted_df = indexed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are sampled and can change on recomputation, so checkpoint before counting rows.
    partitioned_df = checkpoint_to_shared_storage(
        sorted_df.select(
            "doc",
            "curve_index",
            spark_partition_id().alias("slice_no"),
            (monotonically_increasing_id() % (1 << _ROW_BITS)).alias("row_no"),
        )
    )

    rank = col("first_no") + col("row_no")
    shard = call_function("div", rank * num_shards, col("total"))
    slot = rank - call_function(
        "div", shard * col("total") + (num_shards - 1), lit(num_shards)
    )
    result = struct("curve_index", shard.cast("int").alias("shard"), slot.alias("slot"))
    return flatten_doc_and_result(
        partitioned_df.join(
            compute_partition_offsets(partitioned_df, "slice_no"), "slice_no"
        ).select("doc", result.alias("result"))
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`, in Hilbert order.

    Queries that filter on any of the dimensions can then skip most files using min/max statistics.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def curve_index(coordinates: Column, bits: int) -> Column:
    """Compute the Hilbert index of an array of coordinates below 2 ** `bits`, using Skilling's method (2004)."""

    def reflect_or_swap(point: Column, level: Column, axis: Column) -> Column:
        """Invert the first axis's bits below `level`, or swap them with the same bits of `axis`."""
        low_mask = call_function("shiftleft", lit(1).cast("bigint"), level) - 1
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)
        should_reflect = getbit(point[axis], level) == 1

        def get_xor_mask(axis_idx: Column) -> Column:
            return (
                when(should_reflect & (axis_idx == 0), low_mask)
                .when(~should_reflect & axis_idx.isin(0, axis), swap_mask)
                .otherwise(0)
            )

        return transform(
            point, lambda value, axis_idx: value.bitwiseXOR(get_xor_mask(axis_idx))
        )

    def get_axis_indices(point: Column) -> Column:
        return sequence(lit(0), size(point) - 1)

    def interleave_and_decode(point: Column) -> Column:
        """Interleave the coordinate bits level by level and decode the resulting Gray code."""
        gray_bits = flatten(
            transform(
                levels,
                lambda level: transform(point, lambda value: getbit(value, level)),
            )
        )
        return aggregate(
            gray_bits, lit(0).cast("bigint"), lambda acc, bit: acc * 2 + (acc + bit) % 2
        )

    levels = sequence(lit(bits - 1), lit(0))
    return aggregate(
        levels,
        coordinates.cast("array<bigint>"),
        lambda point, level: aggregate(
            get_axis_indices(point),
            point,
            lambda acc, axis: reflect_or_swap(acc, level, axis),
        ),
        interleave_and_decode,
    )


def _quantile_cuts(
    df: DataFrame, dimensions: Sequence[str], num_cells: int
) -> dict[str, dict[int, object]]:
    """Return the lower bound of each non-empty cell per dimension. Values are assigned to cells by midpoint rank."""
    aliases = [f"dimension_{i}" for i in range(len(dimensions))]
    value_counts_df = (
        df.select(*dimensions)
        .toDF(*aliases)
        .groupingSets([[name] for name in aliases], *aliases)
        .agg(grouping_id().alias("axis"), count("*").alias("weight"))
    )
    cumulative_df = SortedGroups(value_counts_df, ["axis"], aliases).running(
        {"up_to": col("weight")}, totals={"total": col("weight")}
    )
    cell = floor((col("up_to") - col("weight") / 2) * num_cells / col("total")).alias(
        "cell"
    )
    cell_minimums = (
        cumulative_df.groupBy(cell)
        .agg(*map(F.min, aliases))
        .orderBy("cell")
        .take(num_cells)
    )
    return {
        name: {row.cell: row[i] for row in cell_minimums if row[i] is not None}
        for i, name in enumerate(dimensions, 1)
    }


def _cell_index(
    value: Column, value_type: str, lower_bounds: dict[int, object]
) -> Column:
    """Return the index of the last cell whose lower bound is at most `value`."""
    matching_bounds = F.filter(
        lit(list(lower_bounds.values())).cast(f"array<{value_type}>"),
        lambda bound: bound <= value,
    )
    return lit([0, *lower_bounds])[size(matching_bounds)]
