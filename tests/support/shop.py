"""A small e-commerce test dataset. All data is synthetic, including the corrupt and malformed rows."""

from __future__ import annotations

import datetime
import json
import random
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from viewtrail.schemas import SCHEMAS

PADDING_KEY = "0_0_0_0_0"
GUEST_USER_ID = 7
START_TIME = datetime.datetime(2025, 3, 1, 22, tzinfo=datetime.UTC)

USERS = [GUEST_USER_ID, 2**53 + 1, -3, *range(95, 112)]
# Case, whitespace and Unicode normal form are significant; the last two sort differently in UTF-16 and by code point.
USER_TYPES = [
    "new",
    "New",
    " new",
    "caf\u00e9",
    "cafe\u0301",
    "",
    "\u00a0",
    'a,"b"\n',
    "\uff21",
    "\U0001f600",
]
MEMBER_LEVELS = ["0", "1", "10", "2", " "]
NAMES = [
    "plain",
    '"quoted", too',
    "back\\slash\\",
    "two\nlines\r\nthree\r",
    " padded ",
    "NULL",
    "",
    None,
    "茶" * 5000,
]
EDGE_CASE_IDS = [None, "", " ", "\u3000", "0", "007", "4_5", "#1"]
EDGE_CASE_KEYS = [
    "",
    "_",
    "12",
    "12_1",
    "x_y_z_v_w",
    "9" * 19 + "_1_1_1_1",
    "١_1_1_1_1",
    "5\n_1",
    "3_1_1_1_1_1_1",
    PADDING_KEY,
]


def write_table(
    data_dir: Path, name: str, rows: Sequence[tuple], part: int = 0
) -> None:
    """Write `rows` as a Parquet part file in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")


def make_request_inputs(instances: Sequence[tuple]) -> dict:
    """Build ranking request inputs from (user_id, user_type, member_level, history, length, candidates) tuples."""
    names = (
        "user_id",
        "user_type",
        "member_level",
        "hist_item_id",
        "hist_len",
        "item_id",
    )
    return {
        name: [value if isinstance(value, list) else [value] for value in values]
        for name, values in zip(names, zip(*instances))
    }
