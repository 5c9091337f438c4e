"""Arrow/NumPy conversion helpers for Spark tasks, and array aggregation across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, np.ndarray | pa.Array]
PARTIAL_SUM_SCHEMA = "partial array<double>"


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        list_array.flatten()
        .to_numpy()
        .reshape(len(list_array), -1 if len(list_array) else 0)
    )


def bytes_and_offsets(binary_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a binary array and the n + 1 offsets that delimit its values."""
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )


def list_lengths(list_array: pa.Array) -> np.ndarray:
    return list_array.value_lengths().fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the rows of each contiguous segment. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def as_column(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert values to an Arrow array, mapping the first axis to rows and any other axes to nested lists."""
    if not isinstance(values, np.ndarray):
        return values
    if values.ndim == 1:
        return pa.array(values)
    num_rows, list_size = values.shape[:2]
    return as_lists(
        values.reshape(num_rows * list_size, *values.shape[2:]),
        np.full(num_rows, list_size),
    )


def as_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Split values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), as_column(values), mask=is_null
    )


def as_structs(columns: Columns) -> pa.Array:
    return pa.StructArray.from_arrays(
        [as_column(values) for values in columns.values()], list(columns)
    )


def as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting and casting columns to match `schema`."""
    return pa.record_batch(
        [as_column(columns[field.name]).cast(field.type) for field in schema],
        schema=schema,
    )


def with_computed_columns(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    added_schema: StructType | str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns in `added_schema`, computed per batch by `kernel`, and omit the input columns in `drop`."""
    keep_cols = [name for name in df.columns if name not in drop]
    schema = result_schema(df, keep_cols, added_schema)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield as_batch(
                    {**{name: batch[name] for name in keep_cols}, **kernel(batch)},
                    arrow_schema,
                )

    return df.mapInArrow(map_batches, schema)


def result_schema(
    df: DataFrame, keep_cols: Sequence[str], added_schema: StructType | str
) -> StructType:
    """Return a nullable schema with the `keep_cols` fields of `df`, followed by those in `added_schema`."""
    added_fields = (
        StructType.fromDDL(added_schema)
        if isinstance(added_schema, str)
        else added_schema
    )
    return StructType(
        [*(df.schema[name] for name in keep_cols), *added_fields]
    ).toNullable()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def partial_sum(values: np.ndarray) -> pa.RecordBatch:
    """Wrap a task's partial sum in a single-row batch for `reduce_partial_sums`."""
    return pa.record_batch(
        {"partial": as_column(values.astype(np.float64).reshape(1, -1))}
    )


def reduce_partial_sums(partials_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum per-task arrays element-wise in Spark, so only one array of `shape` is collected to the driver."""
    sums = (
        partials_df.select(posexplode("partial"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums["pos"].to_numpy()] = sums["sum"].to_numpy()
    return total
