"""Benchmark contamination detection in training documents, using Wu-Manber search over normalised text."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from viewtrail.llm.batches import (
    with_arrow_columns,
    range_coverage_mask,
    expand_ranges,
    group_values_by_row,
    counts_to_offsets,
    broadcast_with_class,
)
from viewtrail.llm.corpus import content_hash, join_aggregate, unused_column_names
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.words import (
    SPACE,
    make_translation_table,
    collapse_spaces,
    concat_text_bytes,
)
from viewtrail.llm.wu_manber import PatternSet

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TRANSLATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)
_TEXT_MARK = 0
# Long items are split into overlapping parts of up to this many windows.
_WINDOWS_PER_PART = 1024
# Approximate search table overhead per window, excluding the pattern bytes.
_TABLE_BYTES = 100


class _BenchmarkWindowIndex:
    """Search index for one benchmark block, mapping each window pattern " word word ... " to the items containing it."""

    def __init__(self, parts: Sequence[tuple[str | None, str]], window: int) -> None:
        item_ids = sorted({item for item, _ in parts if item is not None})
        ranks = {item: rank for rank, item in enumerate(item_ids)}
        postings: dict[bytes, list[int]] = defaultdict(list)
        for item, text in parts:
            words = text.encode().lower().split(b" ")
            for i in range(max(len(words) - window, 0) + 1):
                postings[b" %b " % b" ".join(words[i : i + window])].extend(
                    [] if item is None else [ranks[item]]
                )
        self._patterns = PatternSet(list(postings))
        self._word_counts = np.array(
            [pattern.count(b" ") - 1 for pattern in postings], np.int64
        )
        self._holder_starts = counts_to_offsets(
            np.array([len(items) for items in postings.values()], np.int64)
        )
        self._holders = np.array(
            [rank for items in postings.values() for rank in items], np.int64
        )
        self._item_ids = pa.array(item_ids, pa.string())

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched word positions and sorted matching item IDs for each text."""
        raw, offsets = concat_text_bytes(texts, before="| ")
        data = _TRANSLATION_TABLE.take(raw)
        data[offsets[:-1]] = _TEXT_MARK
        data = collapse_spaces(data)
        # Word n of a text follows that text's n-th space, and each text ends with a trailing space.
        spaces = np.flatnonzero(data == SPACE)
        first_spaces = np.searchsorted(spaces, np.flatnonzero(data == _TEXT_MARK))

        positions, patterns = self._patterns.find(data)
        hit_starts = np.searchsorted(spaces, positions)
        hits = np.flatnonzero(
            range_coverage_mask(
                hit_starts, hit_starts + self._word_counts[patterns], len(spaces)
            )
        )
        hit_text_ids = np.searchsorted(first_spaces, hits, "right") - 1
        return (
            np.diff(first_spaces, append=len(spaces)) - 1,
            group_values_by_row(
                hit_text_ids, hits - first_spaces[hit_text_ids], len(texts)
            ),
            self._items_by_text(
                np.searchsorted(first_spaces, hit_starts, "right") - 1,
                patterns,
                len(texts),
            ),
        )

    def _items_by_text(
        self, text_ids: np.ndarray, patterns: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_ids, patterns = np.divmod(np.unique(text_ids << 32 | patterns), 1 << 32)
        starts = self._holder_starts[patterns]
        match_ids, entries = expand_ranges(
            starts, self._holder_starts[patterns + 1] - starts
        )
        text_ids, item_ranks = np.divmod(
            np.unique(text_ids[match_ids] << 32 | self._holders[entries]), 1 << 32
        )
        return group_values_by_row(text_ids, self._item_ids.take(item_ranks), num_texts)


def _split_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into single-spaced (item, text, bytes) parts covering every window. `bytes` estimates index size."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words"),
    ).where(size("words") > 0)
    starts = sequence(
        lit(1), greatest(size("words") - window + 1, lit(1)), lit(_WINDOWS_PER_PART)
    )
    parts = transform(
        starts, lambda start: F.slice("words", start, _WINDOWS_PER_PART + window - 1)
    )
    text = array_join("words", " ")
    return items.select("item", explode(parts).alias("words")).select(
        "item",
        text.alias("text"),
        (window * octet_length(text) + _TABLE_BYTES * size("words")).alias("bytes"),
    )


def _search_windows(docs: DataFrame, index: Broadcast) -> DataFrame:
    output_ddl = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
    return with_arrow_columns(
        docs,
        lambda batch: index.value.search(batch["text"]),
        output_ddl,
        text=col("text"),
    )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 64 << 20
) -> DataFrame:
    """Flag the words in each `text` that are covered by a matching window from `benchmark` (item_id, text).

    A window is an n-gram of `window` words from an item, or the whole item if it is shorter. Matching ignores ASCII
    punctuation and ASCII case. Adds `n_words`, `hit_words` (ascending zero-based positions), `item_ids` (distinct,
    sorted strings) and `contaminated`, replacing any columns with those names.

    The benchmark is split into blocks with an estimated index size of about `block_bytes`. Each block is broadcast
    and requires one scan of the documents. With a single block, the documents are not shuffled.

    Null and empty texts have no words in either input. Every document row, including duplicates, gets its own result
    and keeps its other columns. Benchmark items are deduplicated; an item with a null ID flags words but is omitted
    from `item_ids`. An empty benchmark flags nothing.
    """
    spark = docs.sparkSession
    parts = _split_benchmark_items(benchmark, window).distinct()
    num_blocks = max(
        math.ceil((parts.agg(F.sum("bytes")).first()[0] or 0) / block_bytes), 1
    )

    def broadcast_block(block_id: int) -> Broadcast:
        block_parts = parts.where(
            pmod(xxhash64("item", "text"), lit(num_blocks)) == block_id
        )
        return broadcast_with_class(
            spark,
            _BenchmarkWindowIndex(block_parts.select("item", "text").collect(), window),
        )

    result = _search_windows(docs, broadcast_block(0))
    if num_blocks > 1:
        scratch = ScratchDirectory(spark, "benchmark-hits")
        block_hits = []
        for index in map(broadcast_block, range(1, num_blocks)):
            hits = _search_windows(docs.select("text"), index).where(
                size("hit_words") > 0
            )
            block_hits.append(
                scratch.store(
                    hits.select(
                        content_hash().alias("blob"), "hit_words", "item_ids"
                    ).distinct()
                )
            )
            index.destroy()
        result = _merge_hits(result, reduce(DataFrame.union, block_hits))
    return result.withColumn("contaminated", size("hit_words") > 0)


def _merge_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge the remaining blocks' hits into `docs` by content hash. `hits` has at most one row per text and block."""
    hash_col, hits_col = unused_column_names(docs, "blob", "more")
    array_cols = ("hit_words", "item_ids")
    collected_hits = struct(
        *[flatten(collect_list(name)).alias(name) for name in array_cols]
    )
    hits_by_text = hits.groupBy(col("blob").alias(hash_col)).agg(
        collected_hits.alias(hits_col)
    )
    joined = join_aggregate(
        docs.withColumn(hash_col, content_hash()), hits_by_text, [hash_col], "left"
    )
    merged = {
        name: sort_array(array_union(name, coalesce(col(hits_col)[name], name)))
        for name in array_cols
    }
    return joined.withColumns(merged).drop(hash_col, hits_col)
