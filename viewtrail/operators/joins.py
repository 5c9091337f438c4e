"""Lookup joins that handle any table size and key skew.

The lookup table is measured first and broadcast if it is small enough. Otherwise both sides are
shuffled, and hot keys are salted to distribute them across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
)

from viewtrail.config import BROADCAST_BYTES, GROUP_ROWS
from viewtrail.storage import checkpoint

# Caps the broadcast list of salted keys: a key must account for over a millionth of the rows to qualify.
MAX_SALTED_KEYS = 1_000_000
# Enough salt values to balance the load across shuffle partitions.
_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with its row count, size in bytes and any additional `counts` computed in the same pass."""

    frame: DataFrame
    rows: int
    bytes: int
    counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> MeasuredFrame:
        """Select or rename columns; the measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> MeasuredFrame:
        """Filter rows; the measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))


def row_bytes(frame: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes. Supports scalar, string and numeric array columns."""
    size = lit(8 + 8 * len(frame.columns)).cast("bigint")
    for name, data_type in ((column.name, column.dataType) for column in frame.schema):
        if isinstance(data_type, (StringType, BinaryType)):
            size += coalesce(octet_length(name), lit(0))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            element_bytes = (
                4 if isinstance(data_type.elementType, (FloatType, IntegerType)) else 8
            )
            size += element_bytes * coalesce(array_size(name), lit(0))
        elif not isinstance(data_type, AtomicType):
            raise TypeError(
                f"Cannot measure column {name} of type {data_type.simpleString()}"
            )
    return size


def measure(frame: DataFrame, **counts: Column) -> MeasuredFrame:
    """Compute the row count, byte size and `counts` aggregates in one pass. `frame` should be cheap to re-read."""
    stats = frame.agg(count("*"), F.sum(row_bytes(frame)), *counts.values()).first()
    num_rows, num_bytes, *extra_counts = (stat or 0 for stat in stats)
    return MeasuredFrame(frame, num_rows, num_bytes, dict(zip(counts, extra_counts)))


def materialize_and_measure(frame: DataFrame, **counts: Column) -> MeasuredFrame:
    """Checkpoint a derived DataFrame so that it is computed only once, then measure it."""
    return measure(checkpoint(frame), **counts)


def lookup_join(
    facts: DataFrame,
    lookup: MeasuredFrame,
    on: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` with `lookup` (inner, left, left_semi or left_anti), handling key skew in `facts`.

    Detecting hot keys requires a pass over `facts`. If it is an expensive selection from a
    `source` that is cheap to read, pass `source` to count the keys there instead.
    """
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.frame), list(on), how)

    group_rows = GROUP_ROWS.of(facts.sparkSession)
    max_salts = _SALTS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = (
        (facts if source is None else source)
        .groupBy(xxhash64(*on).alias("_key"))
        .count()
    )
    frequent_keys = checkpoint(key_counts.where(col("count") > group_rows))
    threshold = (frequent_keys.agg(F.sum("count")).first()[0] or 0) / MAX_SALTED_KEYS
    num_salts = least(ceil(col("count") / group_rows), lit(max_salts)).alias("_salts")
    hot_keys = frequent_keys.where(col("count") > threshold).select("_key", num_salts)

    def add_salt_count(frame: DataFrame) -> DataFrame:
        keyed = frame.withColumn("_key", xxhash64(*on))
        return (
            keyed.join(broadcast(hot_keys), "_key", "left")
            .fillna({"_salts": 1})
            .drop("_key")
        )

    # Cast the join keys: equal values only hash identically if their data types match.
    aligned = lookup.frame.withColumns(
        {name: col(name).cast(facts.schema[name].dataType) for name in on}
    )
    replicated = add_salt_count(aligned).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    # The salt is stable across task retries. Values separate rows in a partition; the partition ID separates duplicates.
    scalar_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    salted = add_salt_count(facts).withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *scalar_cols), "_salts")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_list_values(
    rows: DataFrame,
    row_key: Sequence[str],
    column: str,
    max_length: int,
    lookup: MeasuredFrame,
) -> DataFrame:
    """Map each element of an array column of up to `max_length` elements through a (key, value) lookup table.

    Rows with the same `row_key` must have the same array. A small table is joined once per position, with no shuffle.
    """
    (key, value), value_cols = lookup.frame.columns, [
        f"_value{pos}" for pos in range(max_length)
    ]
    if lookup.fits_broadcast:
        joined = rows
        for pos, name in enumerate(value_cols):
            values = lookup.select(col(key).alias("_entry"), col(value).alias(name))
            joined = lookup_join(
                joined.withColumn("_entry", get(column, pos)),
                values,
                ["_entry"],
                "left",
            )
    else:
        checkpointed = checkpoint(rows)
        entries = checkpointed.select(
            *row_key, posexplode(column).alias("_place", "_entry")
        )
        values = lookup_join(
            entries, lookup.select(col(key).alias("_entry"), value), ["_entry"]
        )
        pivot_exprs = [
            F.max(when(col("_place") == n, col(value))).alias(name)
            for n, name in enumerate(value_cols)
        ]
        pivoted = values.repartition(*row_key).groupBy(*row_key).agg(*pivot_exprs)
        joined = checkpointed.join(pivoted.hint("merge"), list(row_key), "left")
    return joined.withColumn(
        column, F.slice(array(*value_cols), 1, F.size(column))
    ).select(*rows.columns)


def compute_task_count(
    spark: SparkSession, work_units: int, units_per_task: int
) -> int:
    """Return the task count for `work_units`, rounded up to a multiple of the core count and capped at `work_units`.

    Use this for compute-heavy stages with small inputs, where adaptive query execution would create too few tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(work_units / units_per_task / cores)
    return max(min(work_units, cores * waves), 1)


def repartition_if_needed(frame: DataFrame, *key: str) -> DataFrame:
    """Hash-partition a materialized DataFrame across all cores before heavy work, unless partitions outnumber cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *key)
        if frame.rdd.getNumPartitions() <= cores
        else frame
    )
