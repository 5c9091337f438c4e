"""Build word-shingle sets with tokens sorted by ascending document frequency across the corpus.

Shingles are 64-bit hashes. A shingle unique to one text sorts first and can never match, so it only contributes to
the set size. Most shingles are therefore dropped right after the frequency count.

For the shuffle, (value, node) pairs are packed into one row per batch slice and bucket, which takes a third of the
bytes of one row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, size, xxhash64

from viewtrail.llm.batches import (
    with_arrow_columns,
    expand_ranges,
    group_values_by_row,
    run_start_mask,
    slice_text_batches,
)
from viewtrail.llm.corpus import shuffle_partitions
from viewtrail.llm.words import (
    WHITE_SPACE,
    Words,
    make_translation_table,
    mix64,
    sequence_hashes,
)

BITMAP_WORDS = 8
_TRANSLATION_TABLE = make_translation_table(WHITE_SPACE, lower_case=True)
_PACKED_BUCKETS_SCHEMA = "bucket bigint, values array<bigint>, node_steps array<bigint>"
_SETS_SCHEMA = "node bigint, size bigint, tokens array<bigint>, bitmap array<bigint>"
_SHINGLES_PER_BUCKET = 1 << 19
# A token stores a unique serial number in these low bits and the shingle's document frequency above them.
_SERIAL_BITS = 47
# Hot shingles and those at this cap sort last, regardless of true frequency. Any fixed order gives exact results.
_MAX_DOC_FREQUENCY = (1 << 16) - 1
# Sample one in this many (shingle, text) pairs. A shingle needs `_HOT_SAMPLE_THRESHOLD` samples to count as hot.
_DRAW_EVERY = 256
_HOT_SAMPLE_THRESHOLD = 16
_MAX_HOT_SHINGLES = 1 << 22


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, hash) arrays of each text's distinct shingles, sorted by row.

    A text with at least one but fewer than `length` words produces a single shingle.
    """
    words = Words.of(texts, _TRANSLATION_TABLE)
    # Zero-pad each text so that a short text still fills one shingle.
    padded_offsets = words.firsts + (length - 1) * np.arange(len(words.firsts))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], words.counts)[1]] = words.hashes()
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    rows, starts = expand_ranges(padded_offsets[:-1], counts)
    hashes = sequence_hashes(padded, length).view(np.int64)[starts]
    for row_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        row_hashes.sort()
    is_first = run_start_mask(rows, hashes)
    return rows[is_first], hashes[is_first]


def with_set_sizes(texts_df: DataFrame, length: int) -> DataFrame:
    """Add `size`, the number of distinct shingles in `text`, and `drawn`, a deterministic sample of those shingles."""

    def count_and_sample(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        rows, hashes = _hash_shingles(batch["text"], length)
        is_sampled = (
            mix64((hashes ^ batch["seed"].to_numpy()[rows]).view(np.uint64))
            % _DRAW_EVERY
            == 0
        )
        return np.bincount(rows, minlength=len(batch)), group_values_by_row(
            rows[is_sampled], hashes[is_sampled], len(batch)
        )

    return with_arrow_columns(
        texts_df,
        count_and_sample,
        "size bigint, drawn array<bigint>",
        text=col("text"),
        seed=xxhash64("text"),
    )


def build_ranked_sets(texts_df: DataFrame, length: int) -> DataFrame:
    """Return (node, size, tokens, bitmap) for each text that shares a shingle with another text.

    `texts_df` must hold distinct texts with a `node` column and the columns added by `with_set_sizes`.

    `tokens` holds the shared shingles, rarest first. Each token flips one bit of `bitmap`, so the Hamming distance
    between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    spark = texts_df.sparkSession
    num_shingles, num_samples = (
        count or 0
        for count in texts_df.agg(F.sum("size"), F.sum(size("drawn"))).first()
    )
    buckets = max(
        math.ceil(num_shingles / _SHINGLES_PER_BUCKET), shuffle_partitions(spark)
    )
    hot_shingles = spark.sparkContext.broadcast(
        _find_hot_shingles(texts_df, num_samples)
    )
    shingles_df = texts_df.select("node", "text").mapInArrow(
        partial(_partition_shingles, length, buckets, hot_shingles),
        _PACKED_BUCKETS_SCHEMA,
    )
    tokens_df = shingles_df.groupBy("bucket").applyInArrow(
        lambda packed: _rank_shingles(packed, buckets, hot_shingles.value),
        _PACKED_BUCKETS_SCHEMA,
    )
    sizes_df = texts_df.select(
        pmod("node", lit(buckets)).alias("bucket"), "node", "size"
    )
    return (
        tokens_df.groupBy("bucket")
        .cogroup(sizes_df.groupBy("bucket"))
        .applyInArrow(_assemble_sets, _SETS_SCHEMA)
    )


def _find_hot_shingles(texts_df: DataFrame, num_samples: int) -> np.ndarray:
    """Return the sorted hashes of shingles frequent enough to cause bucket skew.

    The threshold grows with `num_samples`, which bounds the number of hot shingles. Sampling only affects how
    shingles are partitioned and ranked, not which pairs match.
    """
    counts_df = texts_df.select(explode("drawn").alias("hash")).groupBy("hash").count()
    hot_df = counts_df.where(
        col("count") >= max(_HOT_SAMPLE_THRESHOLD, num_samples / _MAX_HOT_SHINGLES)
    ).select("hash")
    return np.sort(hot_df.toArrow()["hash"].to_numpy())


def _pack_buckets(
    buckets: np.ndarray, values: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    """Pack (value, node) pairs into one row per bucket. Nodes are delta-encoded, so sorted nodes give small values."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, nodes = buckets[order], nodes[order]
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    deltas = np.diff(nodes, prepend=0)
    deltas[bucket_starts] = nodes[bucket_starts]
    offsets = np.append(bucket_starts, len(nodes)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column) for column in (values[order], deltas)
    ]
    return pa.record_batch(
        [buckets[bucket_starts], *list_arrays], ["bucket", "values", "node_steps"]
    )


def _unpack_buckets(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, deltas = (
        pc.list_flatten(packed[name]).to_numpy() for name in ("values", "node_steps")
    )
    lengths = pc.list_value_length(packed["values"]).to_numpy()
    prefix_sums = np.cumsum(deltas)
    return values, prefix_sums - np.repeat(
        (prefix_sums - deltas)[np.cumsum(lengths) - lengths], lengths
    )


def _partition_shingles(
    length: int,
    buckets: int,
    hot_shingles: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by hash. Hot shingles are bucketed by node instead to avoid skew."""
    for batch in slice_text_batches(batches):
        rows, hashes = _hash_shingles(batch["text"], length)
        nodes = batch["node"].to_numpy()[rows]
        yield _pack_buckets(
            np.where(
                _find_sorted_indices(hot_shingles.value, hashes) >= 0, nodes, hashes
            )
            % buckets,
            hashes,
            nodes,
        )


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_array`, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)


def _rank_shingles(
    packed: pa.Table, buckets: int, hot_shingles: np.ndarray
) -> pa.Table:
    """Count the shingles in one bucket, encode the shared ones as tokens and rebucket them by node."""
    hashes, nodes = _unpack_buckets(packed)
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    serials = np.cumsum(counts > 1) * buckets + packed["bucket"][0].as_py()
    hot_indices = _find_sorted_indices(hot_shingles, unique_hashes)
    tokens = np.where(
        hot_indices >= 0,
        _MAX_DOC_FREQUENCY << _SERIAL_BITS | hot_indices,
        np.minimum(counts, _MAX_DOC_FREQUENCY - 1) << _SERIAL_BITS | serials,
    )[inverse]
    shared_indices = np.flatnonzero(tokens >> _SERIAL_BITS > 1)
    shared_indices = shared_indices[np.argsort(nodes[shared_indices])]
    return pa.table(
        _pack_buckets(
            nodes[shared_indices] % buckets,
            tokens[shared_indices],
            nodes[shared_indices],
        )
    )


def _assemble_sets(packed: pa.Table, sizes: pa.Table) -> pa.Table:
    tokens, nodes = _unpack_buckets(packed)
    order = np.lexsort((tokens, nodes))
    tokens, (nodes, rows) = tokens[order], np.unique(nodes[order], return_inverse=True)
    bits = (mix64(tokens.view(np.uint64)) % (64 * BITMAP_WORDS)).astype(np.int64)
    bitmaps = np.zeros(len(nodes) * BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(bitmaps, rows * BITMAP_WORDS + bits // 64, 1 << bits % 64)
    return pa.table(
        {
            "node": nodes,
            "size": sizes["size"].take(
                pc.index_in(nodes, sizes["node"].combine_chunks())
            ),
            "tokens": group_values_by_row(rows, tokens, len(nodes)),
            "bitmap": group_values_by_row(
                np.arange(len(bitmaps)) // BITMAP_WORDS, bitmaps, len(nodes)
            ),
        }
    )
