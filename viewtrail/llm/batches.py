"""Helpers for running NumPy code over size-bounded Arrow batches of text."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. A plain broadcast needs the class installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total weight, excluding the last element, is at most `limit`."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(weights) - weights) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
        if end > start
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already configures a byte limit.

    A task holds several off-heap copies of each batch, and a batch defaults to hundreds of megabytes of text.
    Spark reads the setting at execution time rather than when the plan is built, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` in the `text` column.

    Python workers are reused across tasks, so unused memory is released after the last slice.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in split_by_weight(sizes + 1, SLICE_BYTES)
        )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_arrow_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns declared in `output_ddl` using an Arrow UDF, replacing any with the same names.

    `func` receives batches of the named `inputs`, which must include `text`, and returns one array per output column.
    All other columns stay in the JVM.
    """
    limit_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(map(pa.RecordBatch.from_struct_array, batches)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(func(batch), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    input_struct = struct(*[column.alias(name) for name, column in inputs.items()])
    output_struct = arrow_udf(process_batches, schema)(input_struct)
    output_names = {name.lower() for name in schema.names}
    passthrough = [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in output_names
    ]
    # Using a generator prevents the optimiser from re-evaluating the UDF for each reference to an output column.
    return df.select(*passthrough, inline(array(output_struct)))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges [start, start + count) into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def group_values_by_row(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_ids` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any range [start, end)."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
