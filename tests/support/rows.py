"""Helpers for comparing results as lists of dictionaries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _is_inexact(value: object) -> bool:
    return isinstance(value, float | np.ndarray) or (
        isinstance(value, list) and any(map(_is_inexact, value[:1]))
    )


def _exact_fields(row: dict) -> dict:
    return {name: value for name, value in row.items() if not _is_inexact(value)}
