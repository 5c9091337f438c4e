from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    split_words,
    generate_text,
    expected_deduplicated_words,
)
from viewtrail.llm.relative_lz import ReferenceBlock
from viewtrail.llm.substring_dedup import remove_repeated_passages


def make_reference_block(passages, duplicate_flags=None):
    words = np.array([ord(char) for passage in passages for char in passage])
    return ReferenceBlock(
        words,
        np.array(list(map(len, passages))),
        np.array(duplicate_flags or [False] * len(passages)),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=40), st.booleans()), min_size=1
    ),
    st.integers(1, 8),
)
def test_factors_cover_exactly_the_repeated_windows(entries, window):
    passages, duplicate_flags = map(list, zip(*entries))
    spans = zip(
        *make_reference_block(passages, duplicate_flags).duplicate_spans(window)
    )
    removed_positions = {
        (i, pos) for i, start, end in spans for pos in range(start, end)
    }
    remaining_words = [
        [char for pos, char in enumerate(passage) if (i, pos) not in removed_positions]
        for i, passage in enumerate(passages)
    ]
    texts = [
        " ".join(passage)
        for passage in passages
        + [passage for passage, is_duplicate in entries if is_duplicate]
    ]
    assert (
        remaining_words
        == [words for _, words in expected_deduplicated_words(texts, window)][
            : len(passages)
        ]
    )


def test_detects_duplicate_spanning_two_short_factors():
    block = make_reference_block(["xabcd", "xab", "abcd"])
    assert [factor for factor in zip(*block.factors()) if factor[0] < 5] == [
        (0, 3),
        (3, 5),
    ]
    assert list(zip(*block.duplicate_spans(4))) == [(0, 1, 5), (2, 0, 4)]


@pytest.mark.parametrize("window, crowd", [(35, 512), (35, 3), (4, 8)])
def test_deduplication_matches_brute_force(spark, window, crowd):
    shared_passage = generate_text(1, 60)
    texts = [
        *(
            f"{generate_text(10 + n, n)}\n{shared_passage}  {generate_text(50 + n, 20 - n)}"
            for n in range(21)
        ),
        *(
            f"{generate_text(100 + n, 40)} {generate_text(n // 2 + 2, 33 + n // 2)} {generate_text(200 + n, 9)}"
            for n in range(8)
        ),
        f"{generate_text(7, 40)} between {generate_text(7, 40)}",
        "again " * 36,
        "once " * 35,
        "ping pong " * 100,
        shared_passage.upper(),
        generate_text(8, 400, vocabulary=2),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_rows = remove_repeated_passages(
        create_documents_df(spark, rows, clashing=True), window, crowd
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    for row, (num_words, expected_words) in zip(
        result_rows,
        expected_deduplicated_words([row.text for row in result_rows], window),
    ):
        assert (row.n_words, row.n_removed, split_words(row.kept_text)) == (
            num_words,
            num_words - len(expected_words),
            expected_words,
        )
        assert sum(end - start for start, end in row.removed_spans) == row.n_removed
        assert row.n_removed or row.kept_text == (row.text or "")
        assert row["_row_id"] == "own"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
