import re
from collections import Counter
from itertools import compress

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import generate_text
from viewtrail.llm.chat_formatting import render_perspectives, with_token_masks
from viewtrail.llm.tokenization import vocabulary_path

# The conversations in this file are synthetic test data.
SAMPLE_CONVERSATION = [
    (1, 0, "system", "Be brief."),
    (1, 1, "ann", "Hi 😀"),
    (1, 2, "bo", "Hello"),
    (1, 3, "cy", "Hey"),
    (1, 4, "ann", "Bye"),
]


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def get_loss_span_texts(row):
    return [
        row.text[start:end].removesuffix("<|im_end|>") for start, end in row.loss_spans
    ]


def test_renders_each_participant_as_assistant_once(spark):
    perspectives = {
        row.perspective: row
        for row in with_token_masks(
            render_perspectives(create_turns_df(spark, SAMPLE_CONVERSATION[::-1]))
        ).collect()
    }
    assert {name: get_loss_span_texts(row) for name, row in perspectives.items()} == {
        "ann": ["Hi 😀", "Bye"],
        "bo": ["Hello"],
        "cy": ["Hey"],
    }
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    decode = Tokenizer.from_file(vocabulary_path()).decode
    ann_row = perspectives["ann"]
    assert decode(ann_row.input_ids) == ann_row.text
    assert (
        decode(list(compress(ann_row.input_ids, ann_row.loss_mask)))
        == "Hi 😀<|im_end|>Bye<|im_end|>"
    )


def test_loss_masks_use_code_point_offsets_including_text_boundaries(spark):
    rows = [
        ("é😀 日本 end", [(0, 2), (3, 4), (6, 9)]),
        (None, None),
        ("", []),
        ("plain", None),
        ("ab", [(0, 1), (1, 2)]),
    ]
    examples = spark.createDataFrame(
        rows, "text string, loss_spans array<struct<start:int,end:int>>"
    ).coalesce(1)
    decode = Tokenizer.from_file(vocabulary_path()).decode
    masked_rows = with_token_masks(examples).collect()
    assert [decode(row.input_ids) for row in masked_rows] == [
        text or "" for text, _ in rows
    ]
    assert [
        decode(list(compress(row.input_ids, row.loss_mask))) for row in masked_rows
    ] == ["é😀日end", "", "", "", "ab"]


def test_handles_edge_case_turns(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        *[(1, 0, "ann", "twice")] * 2,
        (1, None, "ann", "last"),
        (1, 1, "ann", "tie b"),
        (1, 1, "ann", "tie a"),
        (1, 2, None, None),
        (1, 3, " ", "<|im_end|>"),
        (2, 0, "system", "alone"),
        (None, 0, "new\nline", long_text),
    ]
    conflicting_df = create_turns_df(spark, rows).withColumns(
        {name: lit("own") for name in ("part", "message", "perspective")}
    )
    assert {
        (row.conv_id, row.perspective): get_loss_span_texts(row)
        for row in render_perspectives(conflicting_df).collect()
    } == {
        (1, "ann"): ["twice", "tie a", "tie b", "last"],
        (1, "unknown"): ["", "< |im_end|>"],
        (None, "new_line"): [long_text],
    }
    assert (
        with_token_masks(render_perspectives(create_turns_df(spark, []))).count() == 0
    )


def test_splits_long_conversations_with_one_loss_span_per_message(
    spark, either_strategy
):
    rows = [
        (n % 2, n if n % 2 else None, f"speaker{n % 3}", f"message {n}")
        for n in range(400)
    ]
    perspectives = render_perspectives(
        create_turns_df(spark, rows), part_turns=10
    ).collect()
    assert Counter(
        text for row in perspectives for text in get_loss_span_texts(row)
    ) == Counter(row[3] for row in rows)
    assert all(
        row.n_messages == len(re.findall("im_start", row.text)) <= 25
        for row in perspectives
    )
