"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, which preserves as much context as possible. Packing is
global rather than per partition: the plan is computed from the histogram of chunk lengths, and each chunk is then
assigned a position based on its rank among chunks of the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from viewtrail.llm.batches import (
    with_arrow_columns,
    expand_ranges,
    group_values_by_row,
    counts_to_offsets,
    broadcast_with_class,
)
from viewtrail.llm.best_fit import Placement, best_fit_decreasing
from viewtrail.llm.corpus import int_array_literal, shuffle_partitions
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.tokenization import TOKEN_DTYPE, Encoder, binary_slices

_GROUPS_PER_PARTITION = 8


def tokenize_and_chunk(
    docs: DataFrame,
    window_size: int = 1024,
    vocabulary: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split the ids into `window_size` chunks plus a remainder.

    Returns (doc_id, start, length, doc_tokens, ids), with `ids` as binary; see `tokenization.TOKEN_DTYPE`. A null or
    empty text yields one chunk containing `eos_id`. Each row is a separate document, even if duplicated or missing
    an id. Other columns are ignored, and empty input gives empty output.
    """
    encoder = broadcast_with_class(docs.sparkSession, Encoder(vocabulary))
    eos_bytes = np.array([eos_id], TOKEN_DTYPE).tobytes()

    def chunk_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = pc.binary_join_element_wise(
            encoder.value.encode(batch["text"]), eos_bytes, b""
        )
        token_counts = (
            pc.binary_length(ids).to_numpy().astype(np.int64) // TOKEN_DTYPE.itemsize
        )
        row_indices, chunk_indices = expand_ranges(
            np.zeros(len(token_counts), np.int64), -(-token_counts // window_size)
        )
        starts = chunk_indices * window_size
        lengths = np.minimum(token_counts[row_indices] - starts, window_size)
        chunk_bytes = binary_slices(
            ids.buffers()[2], counts_to_offsets(lengths) * TOKEN_DTYPE.itemsize
        )
        chunks = pa.StructArray.from_arrays(
            [starts, lengths, token_counts[row_indices], chunk_bytes],
            ["start", "length", "doc_tokens", "ids"],
        )
        return [group_values_by_row(row_indices, chunks, len(batch))]

    output_schema = (
        "pieces array<struct<start:bigint,length:bigint,doc_tokens:bigint,ids:binary>>"
    )
    tokenized = with_arrow_columns(
        docs.select("doc_id", "text"), chunk_batch, output_schema, text=col("text")
    )
    return tokenized.select("doc_id", inline("pieces"))


def pack_chunks(chunks: DataFrame, window_size: int = 1024) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, both zero-based and without gaps.

    Chunks need `doc_id`, `start` and a `length` from 1 to `window_size`. Existing `sequence_id` and `offset` columns
    are replaced; other columns pass through the single shuffle. Chunks of equal length are ranked by a hash of their
    key, in groups small enough for one task, so the result is independent of row order and task retries.
    """
    spark = chunks.sparkSession
    materialized = ScratchDirectory(spark, "pieces").store(
        chunks.drop("sequence_id", "offset")
    )
    length_counts = dict(materialized.groupBy("length").count().collect())
    plan = spark.createDataFrame(
        pa.table(
            list(
                np.array(
                    list(best_fit_decreasing(length_counts, window_size)), np.int64
                )
                .reshape(-1, 6)
                .T
            ),
            Placement._fields,
        )
    )

    ranked = _rank_within_lengths(materialized, length_counts, window_size)
    join_condition = (
        (ranked.length == plan.length)
        & (ranked.rank >= plan.first_rank)
        & (ranked.rank < plan.end_rank)
    )
    relative_rank = ranked.rank - plan.first_rank
    # The plan is safe to broadcast because its size is bounded by the window size alone.
    return ranked.join(broadcast(plan), join_condition).select(
        "piece.*",
        (
            plan.first_window + call_function("div", relative_rank, plan.per_window)
        ).alias("sequence_id"),
        (plan.used + relative_rank % plan.per_window * plan.length).alias("offset"),
    )


def _rank_within_lengths(
    chunks: DataFrame, length_counts: dict[int, int], window_size: int
) -> DataFrame:
    """Rank chunks within each length, returning (piece, length, rank).

    Frequent lengths are salted to avoid skew. The group count is at most the number of lengths plus `target_groups`.
    """
    target_groups = _GROUPS_PER_PARTITION * shuffle_partitions(chunks.sparkSession)
    rows_per_group = max(sum(length_counts.values()) / target_groups, 1)
    salt_counts = int_array_literal(
        [
            math.ceil(length_counts.get(length, 1) / rows_per_group)
            for length in range(window_size + 1)
        ]
    )
    salt = pmod(
        xxhash64("doc_id", "start"), get(salt_counts, col("length").cast("int"))
    )
    salted = chunks.select(struct("*").alias("piece"), "length", salt.alias("salt"))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    # Sort longest first: the Parquet writer sizes pages from the rows seen so far, so growing rows would make huge pages.
    row_number = F.row_number().over(
        Window.partitionBy(-col("length"), "salt").orderBy(
            "piece.doc_id", "piece.start"
        )
    )
    numbered = salted.withColumn("place", row_number).join(
        broadcast(group_offsets), ["length", "salt"]
    )
    return numbered.select(
        "piece", "length", (col("earlier") + col("place") - 1).alias("rank")
    )


def assemble_sequences(
    packed: DataFrame, window_size: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its unpadded `length`, padded `ids`, and `pieces` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    padding = lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            rpad(
                aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
                window_size * TOKEN_DTYPE.itemsize,
                padding,
            ).alias("ids"),
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )
