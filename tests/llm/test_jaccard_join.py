import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_row_counts,
    find_connected_components,
    create_documents_df,
    expected_near_duplicate_rows,
    make_edge_case_rows,
    generate_text,
    shingle_set,
    find_similar_pairs,
)
from tests.support.settings import override_conf
from viewtrail.llm import jaccard_join, prefix_filter, shingle_sets
from viewtrail.llm.components import connected_components
from viewtrail.llm.jaccard_join import JaccardJoin
from viewtrail.llm.scratch import ScratchDirectory

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def generate_near_duplicate_texts(seed, num_texts, num_words):
    """Generate texts that each differ from an earlier one by a word or two, so similarities straddle any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).split()]
    while len(texts) < num_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(50)}"]
        texts.append(words)
    return list(dict.fromkeys(map(" ".join, texts)))


TEXTS = [
    text
    for seed, num_words in enumerate([12, 45, 70, 110])
    for text in generate_near_duplicate_texts(seed, 40, num_words)
]
# The first two texts have 17 and 20 shingles, giving a Jaccard similarity of exactly 0.85.
EDGE_CASE_TEXTS = [
    generate_text(9, 20),
    generate_text(9, 23),
    "a b",
    "A\tb",
    "a b c",
    "É",
    "é",
    "",
    " ",
]
ROWS = [
    *enumerate(
        random.Random(0).sample(
            TEXTS * 2 + EDGE_CASE_TEXTS, 2 * len(TEXTS) + len(EDGE_CASE_TEXTS)
        )
    ),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(create_documents_df(spark, ROWS, clashing=True), 4, 0.85)


def test_components_match_brute_force(join):
    assert collect_row_counts(
        join.components(), *RESULT_COLUMNS
    ) == expected_near_duplicate_rows(ROWS, 4, 0.85)


def test_deduplication_keeps_one_row_per_component(join):
    representatives = Counter(
        doc_id
        for doc_id, _, component_id in expected_near_duplicate_rows(ROWS, 4, 0.85)
        if doc_id == component_id
    )
    deduplicated_rows = join.without_duplicates().collect()
    assert Counter(
        row.doc_id for row in deduplicated_rows
    ) == representatives + Counter([909])
    assert all(
        (row.doc_id, row.text) in ROWS and row["_blob"] == "own"
        for row in deduplicated_rows
    )


def test_hot_shingles_tiling_and_extra_pivots_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "_DRAW_EVERY", 2)
    monkeypatch.setattr(prefix_filter, "_TILE_POSTINGS", 5)
    monkeypatch.setattr(jaccard_join, "_COMPARISONS_PER_POSTING", 0)
    skewed_join = JaccardJoin(create_documents_df(spark, enumerate(TEXTS)))
    expected = find_similar_pairs([shingle_set(text, 5) for text in TEXTS], 0.8)
    assert sorted(skewed_join.pairs().collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert collect_row_counts(
        skewed_join.components(), *RESULT_COLUMNS
    ) == expected_near_duplicate_rows(list(enumerate(TEXTS)), 5, 0.8)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    verified_pairs = []
    original_verify = prefix_filter.verify

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(prefix_filter, "verify", verify_spy)
    words = generate_text(1, 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]]))
        for n in range(600)
    ]
    assert collect_row_counts(
        JaccardJoin(create_documents_df(spark, rows)).components(), "component_id"
    ) == {(0,): 600}
    assert len(set(verified_pairs)) == len(verified_pairs) < 20 * 600


@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), min_size=1))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = prefix_filter.suffix_overlap_bound(
        np.array(sorted(left)), np.array(sorted(right))
    )
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_connected_components_handles_long_paths_and_hubs_across_partitions(spark):
    nodes = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[201:300]),
    ]
    with override_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)
        labels = connected_components(
            edges_df, ScratchDirectory(spark, "test")
        ).collect()
    assert sorted(labels) == [
        (node, min(component))
        for node, component in enumerate(find_connected_components(400, edges))
        if node != min(component)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_join = JaccardJoin(create_documents_df(spark, []))
    assert (
        empty_join.components().count() == empty_join.without_duplicates().count() == 0
    )
