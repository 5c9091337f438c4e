"""Chat training examples rendered from each participant's perspective.

A dialogue between n speakers produces n examples. In each, one speaker is the assistant and contributes to the
loss, and the others are users identified by name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    isnull,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtrail.llm.batches import (
    with_arrow_columns,
    expand_ranges,
    counts_to_offsets,
    broadcast_with_class,
)
from viewtrail.llm.corpus import text_or_empty
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.tokenization import TOKEN_DTYPE, Encoder, binary_slices
from viewtrail.llm.words import concat_text_bytes
from viewtrail.operators.joins import lookup_join, measure

# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def render_perspectives(turns: DataFrame, part_turns: int = 512) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as ChatML once per participant (each distinct non-system `role`).

    Returns (conv_id, part, piece, perspective, n_messages, text, loss_spans). Spans are end-exclusive code point
    ranges covering each assistant message and its end delimiter. Delimiters inside a message are escaped to prevent
    turn injection.

    To bound task memory, conversations are split into one `part` per `part_turns` turn numbers, each rendered
    independently for its own speakers. A part with more than twice that many messages is hash-bucketed into several
    `piece`s. Both are 0 for a typical conversation, and every message belongs to exactly one piece.

    Messages are ordered by turn, role and text; null turns sort last in part 0. Duplicate rows are dropped. Null text
    is treated as empty, a null or blank role becomes the speaker "unknown", and rows with a null `conv_id` form one
    conversation. A piece with only system messages has no training target and yields no row. Other columns are ignored.
    """
    speakers = array_remove(array_distinct(col("messages.speaker")), SYSTEM)
    perspectives = _group_dialogues(turns, part_turns).withColumn(
        "perspective", explode(speakers)
    )

    def format_message(message: Column) -> Column:
        speaker = message["speaker"]
        is_assistant = speaker == col("perspective")
        role = (
            when(is_assistant, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(concat(lit("user name="), speaker))
        )
        return struct(
            concat(lit(MESSAGE_START), role, lit("\n")).alias("head"),
            concat(message["content"], lit(MESSAGE_END)).alias("body"),
            is_assistant.alias("trained"),
        )

    return perspectives.withColumn(
        "framed", transform("messages", format_message)
    ).select(
        "conv_id",
        "part",
        "piece",
        "perspective",
        size("framed").alias("n_messages"),
        array_join(
            transform(
                "framed",
                lambda message: concat(message["head"], message["body"], lit("\n")),
            ),
            "",
        ).alias("text"),
        _loss_spans(col("framed")).alias("loss_spans"),
    )


def _group_dialogues(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group turns into (conv_id, part, piece, messages) rows with sorted, deduplicated, size-bounded message arrays."""
    speaker = btrim(regexp_replace("role", r"[\s<|>]+", "_"), lit("_"))
    messages = turns.select(
        "conv_id",
        coalesce(floor(col("turn") / part_turns), lit(0)).alias("part"),
        struct(
            isnull("turn").alias("unplaced"),
            "turn",
            coalesce(nullif(speaker, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
            replace(text_or_empty(), lit("<|"), lit("< |")).alias("content"),
        ).alias("message"),
    ).withColumns(
        {"part_key": xxhash64("conv_id", "part"), "digest": xxhash64("message")}
    )

    part_sizes = messages.groupBy("part_key").agg(
        count_distinct("digest").alias("size")
    )
    oversized_parts = part_sizes.where(col("size") > 2 * part_turns).select(
        "part_key", ceil(col("size") / part_turns).alias("pieces")
    )
    oversized_parts = measure(
        ScratchDirectory(turns.sparkSession, "crowded-parts").store(oversized_parts)
    )
    piece = pmod("digest", coalesce("pieces", lit(1))).alias("piece")
    grouped = lookup_join(messages, oversized_parts, ["part_key"], "left").groupBy(
        "conv_id", "part", piece
    )
    return grouped.agg(sort_array(collect_set("message")).alias("messages"))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["head"])
        end = start + length(message["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("length"),
            when(message["trained"], appended).otherwise(acc["spans"]).alias("spans"),
        )

    initial = struct(lit(0), array()).cast(
        "struct<length:int,spans:array<struct<start:int,end:int>>>"
    )
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])


def with_token_masks(examples: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `input_ids` and `loss_mask` to rendered examples, replacing any columns with those names.

    Spans are tokenised separately, so no token crosses a span boundary. Null text is treated as empty, and null
    `loss_spans` produce an all-false mask.
    """
    encoder = broadcast_with_class(examples.sparkSession, Encoder(vocabulary))

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        segments, is_loss_span, segment_offsets = _split_at_spans(
            batch["text"], batch["spans"]
        )
        encoded = encoder.value.encode(segments)
        lengths = pc.binary_length(encoded).to_numpy() // TOKEN_DTYPE.itemsize
        offsets = np.int32(counts_to_offsets(lengths)[segment_offsets])
        ids = np.frombuffer(encoded.buffers()[2], np.int32, lengths.sum())
        mask = np.repeat(is_loss_span, lengths)
        return pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(
            offsets, mask
        )

    output_ddl = "input_ids array<int>, loss_mask array<boolean>"
    return with_arrow_columns(
        examples, encode_batch, output_ddl, text=col("text"), spans=col("loss_spans")
    )


def _split_at_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at span boundaries. Returns the segments, a mask of which are spans, and per-text segment offsets."""
    data, _ = concat_text_bytes(texts, after="")
    # UTF-8 continuation bytes start with the bits 10.
    char_byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    text_starts = counts_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    segment_counts = 2 * pc.list_value_length(spans).fill_null(0).to_numpy() + 1
    row_ids, positions = expand_ranges(np.zeros(len(texts), np.int64), segment_counts)
    starts = text_starts[row_ids]
    starts[positions > 0] += np.column_stack(
        [bounds.to_numpy() for bounds in spans.flatten().flatten()]
    ).ravel()
    segments = binary_slices(
        data, char_byte_offsets[np.append(starts, text_starts[-1])]
    )
    return (
        segments.view(pa.string()),
        positions % 2 == 1,
        counts_to_offsets(segment_counts),
    )
