"""Exact substring deduplication across a corpus, using relative Lempel-Ziv parsing.

Parsing every document against every reference block would be quadratic in corpus size. Blocks are instead
partitioned by content, so that all matches for a given window are in the same block:

1. A window's anchor is its word n-gram with the smallest hash (its minimizer). Equal windows have equal anchors.
2. Consecutive windows that share an anchor form a passage. If the anchor is unique, so are those windows.
3. The remaining passages are partitioned into blocks by anchor, then indexed and factorized on their actual words.

Hashes are only used for routing, so a collision adds work but never a false match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from viewtrail.llm.batches import (
    SLICE_BYTES,
    with_arrow_columns,
    split_by_weight,
    range_coverage_mask,
    expand_ranges,
    limit_arrow_batches,
    group_values_by_row,
    counts_to_offsets,
    run_start_mask,
    slice_text_batches,
)
from viewtrail.llm.corpus import join_aggregate, shuffle_partitions, unused_column_names
from viewtrail.llm.relative_lz import ReferenceBlock
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.words import (
    WHITE_SPACE,
    Words,
    make_translation_table,
    sequence_hashes,
    collapse_spaces,
    concat_text_bytes,
)

_TRANSLATION_TABLE = make_translation_table(WHITE_SPACE, lower_case=False)
_ROW_KEY_COLUMNS = ["row_id", "row_hash"]
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_PASSAGES_PER_BLOCK = 4096
_POSITION_BITS = np.uint64(32)


def remove_repeated_passages(
    docs_df: DataFrame, window_size: int = 35, skew_threshold: int = 512
) -> DataFrame:
    """Remove from `text` every sequence of `window_size` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words are split on ASCII whitespace and compared
    exactly. Adds or replaces the columns `n_words`, `n_removed`, `removed_spans` (word positions, end exclusive) and
    `kept_text`, which preserves the original spacing.

    An anchor with more than `skew_threshold` passages would overload its block, so its windows are distributed across
    all blocks by window hash instead. This does not affect the result.

    Null text is treated as empty, and texts shorter than a window are unchanged. Identical rows count as duplicates
    of each other. `doc_id` may be null or non-unique, other columns pass through, and empty input gives empty output.
    """
    if window_size < 1:
        raise ValueError(f"A window needs at least one word, not {window_size}")
    limit_arrow_batches(docs_df.sparkSession)
    scratch = ScratchDirectory(docs_df.sparkSession, "repeated-passages")
    texts_df = docs_df.select(*_row_key(*_ROW_KEY_COLUMNS), "text")

    anchors_df = scratch.store(
        texts_df.mapInArrow(
            partial(_extract_anchors, window_size),
            "row_id bigint, row_hash int, anchor bigint, first int, windows int",
        )
    )
    candidates_df = scratch.store(_find_shared_anchors(anchors_df, skew_threshold))
    scratch.discard(anchors_df)
    passages_df = scratch.store(
        texts_df.join(candidates_df, _ROW_KEY_COLUMNS).mapInArrow(
            partial(_extract_passages, window_size),
            "row_id bigint, row_hash int, first int, route bigint, passage string",
        )
    )
    scratch.discard(candidates_df)
    spans_df = scratch.store(_find_duplicate_spans(passages_df, window_size))
    scratch.discard(passages_df)

    id_col, hash_col, spans_col = unused_column_names(
        docs_df, *_ROW_KEY_COLUMNS, "spans"
    )
    joined_df = docs_df.select("*", *_row_key(id_col, hash_col)).join(
        spans_df.toDF(id_col, hash_col, spans_col), [id_col, hash_col], "left"
    )
    output_schema = f"n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}, kept_text string"
    return with_arrow_columns(
        joined_df, _remove_spans, output_schema, text=col("text"), spans=col(spans_col)
    ).drop(id_col, hash_col, spans_col)


def _row_key(id_col: str, hash_col: str) -> list[Column]:
    """Build a non-null composite join key whose text hash distinguishes rows with the same `doc_id`."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(-1)).alias(id_col),
        F.hash("text").alias(hash_col),
    ]


def _anchor_length(window_size: int) -> int:
    """Return an n-gram length long enough to avoid chance repeats and short enough for many windows to share one."""
    return math.ceil(window_size / 3)


def _leftmost_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `span` hashes."""
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < span:
        step = min(width, span - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys.astype(np.uint32).astype(np.int64)


def _window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor position and anchor hash of the window starting at each word."""
    ngram_hashes = sequence_hashes(word_hashes, _anchor_length(window_size))
    positions = _leftmost_minima(
        ngram_hashes, window_size - _anchor_length(window_size) + 1
    )
    return positions, ngram_hashes[positions].view(np.int64)


def _extract_anchors(
    window_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per passage with its anchor hash, first window position and window count."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"], _TRANSLATION_TABLE)
        positions, hashes = _window_anchors(words.hashes(), window_size)
        rows, starts = expand_ranges(
            words.firsts[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        run_starts = np.flatnonzero(run_start_mask(positions[starts]))
        window_counts, rows, starts = (
            np.diff(run_starts, append=len(starts)),
            rows[run_starts],
            starts[run_starts],
        )
        columns = {
            "anchor": hashes[starts],
            "first": np.int32(starts - words.firsts[rows]),
            "windows": np.int32(window_counts),
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _ROW_KEY_COLUMNS} | columns
        )


def _find_shared_anchors(anchors_df: DataFrame, skew_threshold: int) -> DataFrame:
    """Collect each document's candidate passages, those whose anchor occurs more than once, into `marks`."""
    shared_df = anchors_df.groupBy("anchor").count().where(col("count") > 1)
    candidate = struct(
        "first", "windows", (col("count") > skew_threshold).alias("crowded")
    )
    candidates_df = join_aggregate(anchors_df, shared_df, ["anchor"]).select(
        *_ROW_KEY_COLUMNS, candidate.alias("mark")
    )
    return (
        candidates_df.repartition(*_ROW_KEY_COLUMNS)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(collect_set("mark").alias("marks"))
    )


def _extract_passages(
    window_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each candidate passage as single-spaced text, with the routing hash that determines its block."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"], _TRANSLATION_TABLE)
        first_windows, window_counts, is_skewed = (
            np.asarray(field) for field in batch["marks"].flatten().flatten()
        )
        candidate_indices, first_windows = expand_ranges(
            first_windows, np.where(is_skewed, window_counts, 1)
        )
        rows, is_skewed = (
            pc.list_parent_indices(batch["marks"]).to_numpy()[candidate_indices],
            is_skewed[candidate_indices],
        )
        starts = words.firsts[rows] + first_windows
        ends = (
            starts
            + np.where(is_skewed, 1, window_counts[candidate_indices])
            + window_size
            - 1
        )

        hashes = words.hashes()
        routing_hashes = _window_anchors(hashes, window_size)[1][starts]
        if is_skewed.any():
            routing_hashes[is_skewed] = sequence_hashes(hashes, window_size).view(
                np.int64
            )[starts[is_skewed]]

        text_bytes, word_offsets = collapse_spaces(
            words.data
        ).tobytes(), counts_to_offsets(words.ends - words.starts + 1)
        byte_starts, byte_ends = word_offsets[starts], word_offsets[ends] - 1
        for chunk in split_by_weight(byte_ends - byte_starts, SLICE_BYTES):
            passages = [
                text_bytes[start:end]
                for start, end in zip(
                    byte_starts[chunk].tolist(), byte_ends[chunk].tolist()
                )
            ]
            columns = {
                "first": np.int32(first_windows[chunk]),
                "route": routing_hashes[chunk],
                "passage": pa.array(passages).view(pa.string()),
            }
            yield pa.record_batch(
                {name: batch[name].take(rows[chunk]) for name in _ROW_KEY_COLUMNS}
                | columns
            )


def _find_duplicate_spans(passages_df: DataFrame, window_size: int) -> DataFrame:
    """Factorize each distinct passage once, then join the results back and collect the `spans` per document."""
    num_blocks = max(
        math.ceil(passages_df.count() / _PASSAGES_PER_BLOCK),
        4 * shuffle_partitions(passages_df.sparkSession),
    )
    keyed_df = passages_df.withColumn("digest", xxhash64("passage"))
    distinct_df = passages_df.groupBy("route", "passage").agg(
        (count("*") > 1).alias("is_copied")
    )
    factorized_df = (
        distinct_df.withColumns(
            {
                "digest": xxhash64("passage"),
                "block": pmod(xxhash64("route"), lit(num_blocks)),
            }
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: _factorize_block(block, window_size),
            "route bigint, digest bigint, start int, end int",
        )
    )
    span = struct(
        *[(col("first") + col(bound)).alias(bound) for bound in ("start", "end")]
    )
    spans_df = (
        keyed_df.drop("passage")
        .join(factorized_df, ["route", "digest"])
        .select(*_ROW_KEY_COLUMNS, span.alias("span"))
    )
    return (
        spans_df.repartition(*_ROW_KEY_COLUMNS)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(collect_set("span").alias("spans"))
    )


def _factorize_block(block: pa.Table, window_size: int) -> pa.Table:
    words = pc.split_pattern(block["passage"].combine_chunks(), " ")
    word_ids = pc.dictionary_encode(words.flatten()).indices.to_numpy()
    lengths = pc.list_value_length(words).to_numpy()
    passage_indices, starts, ends = ReferenceBlock(
        word_ids, lengths, block["is_copied"].to_numpy()
    ).duplicate_spans(window_size)
    keys = {name: block[name].take(passage_indices) for name in ("route", "digest")}
    return pa.table(keys | {"start": np.int32(starts), "end": np.int32(ends)})


def _remove_spans(
    part: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Merge each text's spans and remove the words they cover, including trailing whitespace."""
    words = Words.of(part["text"], _TRANSLATION_TABLE)
    starts, ends = (field.to_numpy() for field in part["spans"].flatten().flatten())
    # Pad each text by one position so that spans from adjacent texts do not merge.
    padded_offsets = words.firsts + np.arange(len(words.firsts))
    span_offsets = padded_offsets[pc.list_parent_indices(part["spans"]).to_numpy()]
    bounds = np.flatnonzero(
        np.diff(
            range_coverage_mask(
                starts + span_offsets, ends + span_offsets, padded_offsets[-1]
            ),
            prepend=False,
        )
    )
    rows = np.searchsorted(padded_offsets, bounds[::2], "right") - 1
    starts = bounds[::2] - padded_offsets[rows]
    ends = bounds[1::2] - padded_offsets[rows]
    spans = pa.StructArray.from_arrays(
        [np.int32(starts), np.int32(ends)], ["start", "end"]
    )

    data = concat_text_bytes(part["text"])[0]
    text_ends = words.text_starts[1:] - 1
    word_starts = np.append(words.starts, len(data))
    byte_starts = word_starts[words.firsts[rows] + starts]
    byte_ends = np.minimum(word_starts[words.firsts[rows] + ends], text_ends[rows])
    keep_mask = np.ones(len(data), bool)
    keep_mask[expand_ranges(byte_starts, byte_ends - byte_starts)[1]] = keep_mask[
        text_ends
    ] = False
    sizes = (
        np.diff(words.text_starts)
        - 1
        - np.bincount(rows, byte_ends - byte_starts, len(part)).astype(np.int64)
    )
    kept_texts = pa.StringArray.from_buffers(
        len(part),
        pa.py_buffer(np.int32(counts_to_offsets(sizes))),
        pa.py_buffer(data[keep_mask]),
    )
    removed_counts = np.bincount(rows, ends - starts, len(part)).astype(np.int64)
    return (
        words.counts,
        removed_counts,
        group_values_by_row(rows, spans, len(part)),
        kept_texts,
    )
