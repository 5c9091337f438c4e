import re
import zlib

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    sliding_windows,
)
from viewtrail.llm.fingerprints import (
    closed_syncmers,
    fingerprint_similarity,
    matching_positions,
    with_fingerprints,
)


def spark_hash(words):
    digest = 42
    for word in words:
        digest = xxhash.xxh64_intdigest(
            zlib.crc32(word.encode()).to_bytes(8, "little"), seed=digest
        )
    return digest - (digest >> 63 << 64)


def syncmer_positions(text, k, s):
    smer_hashes = [spark_hash(smer) for smer in sliding_windows(text.split(), s)]
    return [
        pos
        for pos, kmer in enumerate(sliding_windows(smer_hashes, k - s + 1))
        if min(kmer) in (kmer[0], kmer[-1])
    ]


@pytest.mark.parametrize("k, s", [(6, 2), (9, 4), (2, 1)])
def test_anchors_match_closed_syncmers(spark, k, s):
    texts = [
        generate_text(seed, 5 + 30 * seed, vocabulary=[3, 1000][seed % 2])
        for seed in range(10)
    ]
    for row in with_fingerprints(
        create_documents_df(spark, enumerate(texts)), k, s
    ).collect():
        assert [anchor.position for anchor in row.anchors] == (
            syncmer_positions(row.text, k, s) or [0]
        )


def test_passage_anchors_are_context_independent(spark):
    passage = generate_text(1, 200)
    rows = [
        (
            f"{generate_text(2, 30)} {passage}",
            f"{generate_text(3, 100)}\n{passage} {generate_text(4, 70)}",
            generate_text(5, 200),
        )
    ]
    left, right, unrelated = (closed_syncmers(col(name)) for name in "abc")
    columns = (
        matching_positions(left, right),
        fingerprint_similarity(left, right),
        fingerprint_similarity(left, unrelated),
        fingerprint_similarity(left, left),
    )
    pairs, overlap_score, unrelated_score, self_score = (
        spark.createDataFrame(rows, list("abc")).select(*columns).first()
    )
    assert pairs == [(pos + 30, pos + 100) for pos in syncmer_positions(passage, 6, 2)]
    assert (overlap_score, unrelated_score, self_score) == (
        pytest.approx(0.5, abs=0.1),
        0,
        1,
    )


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    result = with_fingerprints(
        create_documents_df(spark, make_edge_case_rows(), clashing=True)
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    rows = result.collect()
    anchors = {row.doc_id: row.anchors for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.anchors and row.score == "own" for row in rows
    )
    assert anchors[900] == anchors[901] != anchors[903]
    assert anchors[905][-1].position > 59_980
    assert with_fingerprints(create_documents_df(spark, [])).count() == 0


def test_closed_syncmers_requires_s_less_than_k(spark):
    with pytest.raises(ValueError, match="s < k"):
        closed_syncmers(col("text"), 3, 3)
