"""Column expressions for building and inspecting arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    collect_list,
    exists,
    isnull,
    lit,
    named_struct,
    size,
    sort_array,
    when,
)


def collect_in_order(
    sort_key: Column | str, value: Column | str, condition: Column | None = None
) -> Column:
    """Collect a bounded group's values into an array ordered by `sort_key`, which must be unique in the group."""
    entry = named_struct(lit("place"), sort_key, lit("value"), value)
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["value"]


def is_full_list(array_col: Column | str, length: Column | int) -> Column:
    """Check that the array has exactly `length` elements and contains no nulls. Never returns null."""
    return coalesce(
        (array_size(array_col) == length) & ~exists(array_col, isnull), lit(False)
    )


def count_occurrences(array_col: Column | str, value: Column) -> Column:
    """Count the array elements equal to `value`."""
    return size(F.filter(array_col, lambda element: element == value))
