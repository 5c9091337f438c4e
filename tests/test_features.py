"""Tests for custom feature definitions that the stored models do not use."""

import pytest

from tests.support.rows import rows_of
from viewtrail.operators.embeddings import EmbeddingTable
from viewtrail.operators.encoding import embed, encode
from viewtrail.operators.features import DenseFeature, SparseFeature, select_features

FEATURES = [
    SparseFeature("size", dtype="int"),
    SparseFeature(
        "shirts", vocabulary="shirt", attributes=("colour", "size"), separator="|"
    ),
    DenseFeature("price", "double"),
]


@pytest.fixture
def rows(spark):
    values = [
        (1, 38, ["red|40", "blue", None], 9.5),
        (2, None, [], None),
        (3, 40, None, 1.0),
    ]
    return spark.createDataFrame(
        values, "id int, size int, shirts array<string>, price double"
    )


@pytest.fixture
def tokens(spark):
    vocabulary = [
        ("size", "38", 1),
        ("size", "40", 2),
        ("colour", "red", 2**60 + 1),
        ("shirt", "red|40", 7),
    ]
    values = [
        (*token, [float(index)])
        for index, token in enumerate([*vocabulary, ("size", None, 0)], 1)
    ]
    return spark.createDataFrame(
        values, "feature string, token string, vocab_id bigint, vec array<float>"
    )


@pytest.mark.parametrize(
    "combiner, known, unknown", [("mean", [3], [0]), ("concat", [3, 2, 4], [0, 5, 0])]
)
def test_combiners_handle_known_and_unknown_tokens(
    rows, tokens, combiner, known, unknown
):
    table = EmbeddingTable.of(tokens, dict.fromkeys(["size", "colour", "shirt"], 1))
    (row,) = rows_of(embed(rows.where("id = 1"), FEATURES, table, combiner=combiner))
    assert row["shirts"] == [
        {"n_known": 3, "vec": known},
        *[{"n_known": 0, "vec": unknown}] * 2,
    ]


def test_invalid_feature_definitions_are_rejected(rows, tokens):
    with pytest.raises(ValueError, match="cannot be a string"):
        DenseFeature("name", "string")
    with pytest.raises(ValueError, match="only a string feature"):
        SparseFeature("size", attributes=("colour",), dtype="int")
    with pytest.raises(ValueError, match="declared as string, but the rows have int"):
        select_features(rows, [SparseFeature("size")])
    with pytest.raises(ValueError, match="vectors of 1 values where the model takes 8"):
        EmbeddingTable.of(tokens, {"size": 8})
