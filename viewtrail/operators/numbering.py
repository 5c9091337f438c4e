"""Consecutive row numbering without sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from viewtrail.functions.draws import draw_key
from viewtrail.operators.joins import MeasuredFrame, lookup_join
from viewtrail.storage import checkpoint

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
ROW_BITS = 33
# Estimated size of a (group, partition) offset row: a group ID or short name plus three numbers.
_RUN_BYTES = 64


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID `_range` and the position within it, `_place`.

    The checkpoint keeps the partition boundaries stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    return indexed_df.withColumns(
        {
            "_range": shiftright("_place", ROW_BITS).cast("int"),
            "_place": col("_place") % (1 << ROW_BITS),
        }
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a global row number ordered by `order_by`, beginning at `start`.

    Only one count per partition is collected, to convert partition-local positions into global ones.
    """
    indexed_df = _range_partition_and_sort(df, order_by)
    offset = _partition_offsets(dict(indexed_df.groupBy("_range").count().collect()))[
        col("_range")
    ]
    return indexed_df.withColumn(output_col, start + offset + col("_place")).drop(
        "_range", "_place"
    )


def compute_running_totals(
    df: DataFrame, order_by: str, count_cols: Sequence[str]
) -> DataFrame:
    """Replace each of `count_cols` with its inclusive cumulative sum, ordered by the unique column `order_by`."""
    partitioned_df = checkpoint(
        df.repartitionByRange(order_by).withColumn("_part", spark_partition_id())
    )
    partition_sums = (
        partitioned_df.groupBy("_part")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .collect()
    )
    window = Window.partitionBy("_part").orderBy(order_by)
    offsets = {
        name: _partition_offsets({row["_part"]: row[name] for row in partition_sums})[
            col("_part")
        ]
        for name in count_cols
    }
    return partitioned_df.withColumns(
        {name: offsets[name] + F.sum(name).over(window) for name in count_cols}
    ).drop("_part")


def _partition_offsets(partition_sums: Mapping[int, int]) -> Column:
    """Return the exclusive prefix sums of `partition_sums` as an array indexed by partition ID."""
    offsets = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(map(str, offsets))})").cast("array<bigint>")


def number_rows_by_group(
    df: DataFrame,
    group_col: str,
    max_groups: int,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add a per-group row number and `group_size`, for at most `max_groups` non-null groups of any size.

    Each group spans consecutive range partitions, so there are fewer (group, partition) runs than groups plus
    partitions. Each run's offset is computed from the preceding run lengths and joined back onto the rows.
    """
    indexed_df = _range_partition_and_sort(df, [group_col, *order_by])
    runs = indexed_df.groupBy(group_col, "_range").agg(
        F.min("_place").alias("first"), F.count("*").alias("length")
    )
    group_window = Window.partitionBy(group_col)
    running_count = F.sum("length").over(group_window.orderBy("_range"))
    offsets = runs.select(
        group_col,
        "_range",
        (start + running_count - col("length") - col("first")).alias("_shift"),
        F.sum("length").over(group_window).alias("group_size"),
    )
    max_runs = max_groups + indexed_df.rdd.getNumPartitions()
    joined_df = lookup_join(
        indexed_df,
        MeasuredFrame(offsets, max_runs, max_runs * _RUN_BYTES),
        [group_col, "_range"],
    )
    return joined_df.select(
        *df.columns, (col("_shift") + col("_place")).alias(output_col), "group_size"
    )


def take_ordered(df: DataFrame, order_by: Column, count: int) -> DataFrame:
    """Return the rows with the `count` smallest distinct values of `order_by`, without shuffling other columns."""
    smallest_values = (
        df.select(order_by.alias("value")).distinct().orderBy("value").limit(count)
    )
    return df.where(order_by <= lit(smallest_values.agg(F.max("value")).first()[0]))


def assign_batches(
    df: DataFrame, order_by: Sequence[Column | str], batch_size: int
) -> DataFrame:
    """Batch consecutive rows in `order_by` order, adding `batch_no` and `slot`. Only the last batch may be partial."""
    return (
        number_rows(df, order_by, "_row")
        .withColumns(
            {
                "batch_no": expr(f"_row div {batch_size}"),
                "slot": (col("_row") % batch_size).cast("int"),
            }
        )
        .drop("_row")
    )


def shuffle_into_batches(
    df: DataFrame, key: str, batch_size: int, seed: int
) -> DataFrame:
    """Assign rows to batches in a pseudorandom order determined only by the unique `key` and `seed`."""
    return assign_batches(df, [draw_key(seed, "shuffle", key), key], batch_size)
