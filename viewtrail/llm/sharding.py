"""Shards of equal bytes by histogram sort, in built-in functions only.

Rows are ordered by a 64-bit key. Each round counts the exact rows and bytes between candidate boundaries, the
probes, and adds probes only where a splitter is still out of tolerance. The rows themselves move once, at the end.
(Kale and Krishnan, "A comparison based parallel sorting algorithm", 1993.)
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    xxhash64,
)

from viewtrail.llm.corpus import (
    count_at_most,
    int_array_literal,
    shuffle_partitions,
    unused_column_names,
    text_or_empty,
)
from viewtrail.llm.scratch import ScratchDirectory

_PROBES_PER_BIN = 128
# Enough cells to load the partitions of the exchange evenly.
_BINS_PER_PARTITION = 4
_ID_BITS = 24


class HistogramBin(NamedTuple):
    """The rows between two neighbouring probes: their smallest and largest key, their number and their bytes."""

    low: int
    high: int
    rows: int
    bytes: int


def document_key() -> Column:
    """A random order in which equal texts are neighbours, so that only a splitter can part them."""
    by_text = shiftleft(shiftright(xxhash64(text_or_empty()), _ID_BITS), _ID_BITS)
    return by_text + pmod(xxhash64("doc_id"), lit(1 << _ID_BITS))


def document_size() -> Column:
    """The UTF-8 bytes of a text, none for null, and one for its line end."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def _histogram(weights: DataFrame, probes: Sequence[int]) -> list[HistogramBin]:
    """The non-empty cells in key order. Each task sends one row per cell at most."""
    cells = weights.groupBy(count_at_most(probes, col("key")).alias("cell"))
    return sorted(
        HistogramBin(*row[1:])
        for row in cells.agg(
            F.min("key"), F.max("key"), count("*"), F.sum("size")
        ).collect()
    )


def _nearest_splitters(
    cells: Sequence[HistogramBin], shards: int, tolerance: float
) -> tuple[list[int], set[int]]:
    """The first cell of each shard after the first, and the cells inside which a better splitter has to be sought."""
    below = list(accumulate((cell.bytes for cell in cells), initial=0))
    splitters, unsettled = [], set()
    for shard in range(1, shards):
        target = below[-1] * shard / shards
        inside = min(bisect_right(below, target), len(cells)) - 1
        splitters.append(
            min(inside, inside + 1, key=lambda edge: abs(below[edge] - target))
        )
        if abs(below[splitters[-1]] - target) > tolerance * below[-1] / shards:
            unsettled.add(inside)
    return splitters, unsettled


def find_splitters(
    weights: DataFrame, shards: int, tolerance: float
) -> tuple[list[HistogramBin], list[int]]:
    """Refine the histogram of (key, size) rows until all splitters hold and no cell is too much for one task."""
    wanted_cells = _BINS_PER_PARTITION * max(
        shuffle_partitions(weights.sparkSession), shards
    )
    probes = [
        (step << 64) // (2 * wanted_cells) - (1 << 63)
        for step in range(2 * wanted_cells)
    ]
    while cells := _histogram(weights, probes):
        splitters, unsettled = _nearest_splitters(cells, shards, tolerance)
        most_rows = max(
            math.ceil(sum(cell.rows for cell in cells) / wanted_cells), _PROBES_PER_BIN
        )
        unsettled |= {
            number for number, cell in enumerate(cells) if cell.rows > most_rows
        }
        finer = {
            low + 1 + (high - low) * step // _PROBES_PER_BIN
            for low, high, _, _ in (cells[number] for number in unsettled)
            for step in range(_PROBES_PER_BIN)
            if low < high
        }
        if not finer:
            return cells, splitters
        probes = sorted(finer | {cell.low for cell in cells})
    return [], []


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `shard` and `slot`, a row's place there from 0 without gaps, in place of any columns of those names.

    Shards are consecutive ranges of the bigint `key`, by default `document_key`. Each boundary lies within
    `tolerance` of a shard's `size` from where equal shares would put it, or else at the nearest change of key.
    Slots follow the key and then `doc_id`. They are numbered cell by cell, so no task sees a whole shard.

    A null key or size counts as 0; under the defaults, null text is empty. Rows with equal keys, such as repeated
    rows, share a shard and get slots of their own. A row larger than a shard, or too few rows, leave shards empty.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    key = coalesce((document_key() if key is None else key).cast("bigint"), lit(0))
    size = coalesce((document_size() if size is None else size).cast("bigint"), lit(0))
    scratch = ScratchDirectory(rows.sparkSession, "shard-weights")
    weights = scratch.store(rows.select(key.alias("key"), size.alias("size")))
    cells, splitters = find_splitters(weights, shards, tolerance)
    scratch.discard(weights)

    rows_below = list(accumulate((cell.rows for cell in cells), initial=0))
    cell_shards = [bisect_right(splitters, number) for number in range(len(cells))]
    shard_starts = [rows_below[number] for number in (0, *splitters)]
    first_slots = [
        below - shard_starts[shard] for below, shard in zip(rows_below, cell_shards)
    ]

    order, cell = unused_column_names(rows, "key", "cell")
    placed = rows.withColumn(order, key).withColumn(
        cell, count_at_most([one.low for one in cells], col(order)) - 1
    )
    place = row_number().over(Window.partitionBy(cell).orderBy(order, "doc_id")) - 1
    shard = get(int_array_literal(cell_shards), col(cell)).cast("int")
    slot = get(int_array_literal(first_slots), col(cell)) + place
    return placed.withColumns({"shard": shard, "slot": slot}).drop(order, cell)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new folder, with a subfolder per shard and without another exchange."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
