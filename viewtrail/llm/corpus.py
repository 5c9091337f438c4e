"""Corpus table loading and column helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    sha2,
    split,
    transform,
    unhex,
    when,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def content_hash(column: str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text column, treating null as an empty string."""
    return unhex(sha2(text_or_empty(column), 256))


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(f"{prefix}{base_name}" in existing_names for base_name in base_names):
        prefix += "_"
    return [f"{prefix}{base_name}" for base_name in base_names]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `func` references it inside array functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def int_array_literal(values: Sequence[int]) -> Column:
    """Build a constant bigint array from a single string to avoid one JVM call per element."""
    return (split(lit(",".join(map(str, values))), ",") if values else array()).cast(
        "array<bigint>"
    )


def count_at_most(bounds: Sequence[int], value: Column) -> Column:
    """Count the `bounds` that are at most `value` using binary search. `bounds` must be in ascending order."""
    bounds_array = int_array_literal(bounds)
    strides = lit(
        [1 << bit for bit in reversed(range(max(len(bounds).bit_length(), 1)))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back onto a DataFrame whose join keys may be skewed.

    Adaptive query execution only splits a hot key if both sides come directly from a shuffle. The aggregate would
    otherwise keep its existing partitioning, so it is rebalanced.
    """
    return df.join(agg_df.hint("rebalance"), list(on), how)
