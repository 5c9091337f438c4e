import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, make_edge_case_rows
from viewtrail.llm.sentences import Sentences
from viewtrail.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from viewtrail.llm.toxicity import (
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity_model,
)

# The insults, their obfuscated variants and the surrounding sentences are synthetic test data.
INSULTS = ["numbskull", "blockhead", "dunderpate"]
OBFUSCATED_INSULTS = [
    "numbxskull",
    "b.l.o.c.k.h.e.a.d",
    "D U N D E R P A T E",
    "blockheead",
]
SYLLABLES = "ka lo mi ra te su no vi pa ge".split()


def generate_sentences(seed, num_sentences, insult=""):
    rng = random.Random(seed)
    sentences = [
        ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(8)]
        for _ in range(num_sentences)
    ]
    sentences[-1].insert(4, insult)
    return ". ".join(map(" ".join, sentences))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_sentences(n, 1 + n % 7, INSULTS[n % 3] if n % 4 == 0 else ""))
        for n in range(400)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (900, 1),
        (901, 0),
        (904, 0),
        (1, None),
        (None, 1),
        (4, 0),
    ]
    return train_toxicity_model(
        create_documents_df(spark, rows + make_edge_case_rows()),
        labels(spark, label_rows),
        ToxicityTrainingConfig(rounds=2, landmarks=64),
    )


def test_kernel_counts_gapped_subsequences():
    def extract_features(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if (gaps := positions[-1] - positions[0] - 2) <= 2:
                weights["".join(f"^{word}$"[pos] for pos in positions)] += 0.5**gaps
        return {
            key: value / np.linalg.norm(list(weights.values()))
            for key, value in weights.items()
        }

    words = ["cart", "cat", "chart", "éclat", "a"]
    kernel = SubsequenceKernel(3, 2, 0.5)
    vectors = [extract_features(word) for word in words]
    expected = [
        [
            sum(value * right.get(key, 0) for key, value in left.items())
            for right in vectors
        ]
        for left in vectors
    ]
    landmarks = Landmarks(kernel, pa.array(words))
    embeddings = landmarks.embed(landmarks.similarities(pa.array(words)))
    assert np.allclose(embeddings @ embeddings.T, expected, atol=1e-5)
    direction = np.arange(landmarks.dimensions) - 1.5
    assert np.allclose(
        kernel.project(pa.array(words), landmarks.slot_weights(direction)),
        embeddings @ direction,
        atol=1e-4,
    )


def test_svm_maximizes_margin():
    weights, bias = fit_svm(
        np.array([[-5.0], [1], [3], [9]], np.float32),
        np.array([0, 0, 1, 1], bool),
        cost=1e4,
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.01)


def test_sentence_splitting_normalizes_simple_obfuscation():
    sentences = Sentences.of(
        pa.array(
            ["Hi, YOU f.o.o.l! a b\nÉ c h o now", None, "...", "w " * 30 + "xx " * 30]
        )
    )
    texts = sentences.texts(np.arange(len(sentences.owners))).to_pylist()
    assert texts == [
        "hi you fool",
        "a b",
        "écho now",
        "w" * 30 + " xx" * 23,
        " ".join(["xx"] * 7),
    ]
    assert sentences.owners.tolist() == [0, 0, 0, 3, 3]


def test_flags_unseen_and_obfuscated_toxic_texts_but_not_clean_texts(spark, model):
    toxic_texts = [
        generate_sentences(1000 + n, 5, insult)
        for n, insult in enumerate(INSULTS + OBFUSCATED_INSULTS)
    ]
    toxic_texts.append(
        f"{generate_sentences(1, 5000)}. {generate_sentences(2, 1, ' '.join(INSULTS))}"
    )
    docs = create_documents_df(
        spark,
        enumerate(
            toxic_texts + [generate_sentences(2000 + n, 1 + n) for n in range(60)]
        ),
    )
    assert [
        row.doc_id for row in score_toxicity(docs, model).collect() if row.score >= 0.5
    ] == list(range(len(toxic_texts)))


def test_edge_case_rows_score_below_threshold(spark, model):
    rows = score_toxicity(
        create_documents_df(spark, make_edge_case_rows(), clashing=True), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert rows[0].score == rows[1].score == model.probabilities(pa.array([""]))[0]
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("marks, share", [([], 1 / 3), ([(0, 0), (1, 0)], 1 / 5)])
def test_predicts_constant_score_when_a_class_is_missing(spark, marks, share):
    constant_model = train_toxicity_model(
        create_documents_df(spark, enumerate(["some words", "more"])),
        labels(spark, marks),
    )
    assert constant_model.probabilities(pa.array(["", INSULTS[0]])) == pytest.approx(
        [share] * 2
    )
