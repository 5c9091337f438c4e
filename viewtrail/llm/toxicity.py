"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence kernel.

Labels are given per document, but the SVM is trained on sentences, which makes this multiple-instance learning. Every
sentence of a clean document is clean, and a toxic document contains at least one toxic sentence. Each training round
therefore selects, from every sampled document, the sentences that the previous model scores highest, and assigns them
the document's label. Rows that are single labelled sentences are the simplest case. (Andrews et al., "Support vector
machines for multiple-instance learning", 2002.)
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    octet_length,
    when,
    xxhash64,
)

from viewtrail.llm.batches import (
    with_arrow_columns,
    group_values_by_row,
    broadcast_with_class,
)
from viewtrail.llm.corpus import text_or_empty
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.sentences import Sentences
from viewtrail.llm.string_kernel import NUM_SLOTS, Landmarks, SubsequenceKernel, fit_svm

# Longer words are scored but excluded from training, which bounds the byte size of a training sentence.
_MAX_TRAINING_WORD_LENGTH = 64
# Thresholds that a cue word must exceed: its toxic-to-clean frequency ratio and its log-likelihood ratio.
_CUE_ODDS, _CUE_EVIDENCE = 8, 6
_SENTENCES_PER_BATCH = 8192
_OBFUSCATION_INTERVAL = 3
# Prior for the coefficient of the maximum margin. With few labels, it keeps calibration close to the SVM's decision.
_MARGIN_SLOPE = 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. At most `documents_per_label` documents are sampled per label. Each round trains only on
    selected sentences: up to `toxic_sentences` per toxic document and `clean_sentences` more per clean document.
    """

    documents_per_label: int = 2500
    toxic_sentences: int = 8
    clean_sentences: int = 3
    rounds: int = 3
    landmarks: int = 512
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size SVM, stored as one weight per subsequence slot, and the logistic `calibration` coefficients that
    convert a document's sentence margins into a probability."""

    kernel: SubsequenceKernel
    slot_weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def margins(self, sentences: Sentences) -> np.ndarray:
        return (
            sentences.sums(self.kernel.project(sentences.vocabulary, self.slot_weights))
            + self.bias
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return calibration features per text: max margin, log1p of soft toxic and total sentence counts, intercept."""
        sentences = Sentences.of(texts)
        margins = self.margins(sentences)
        max_margins = np.full(len(texts), -2.0)
        np.maximum.at(max_margins, sentences.owners, margins)
        soft_toxic_counts = np.bincount(
            sentences.owners, np.clip(margins + 0.5, 0, 1), len(texts)
        )
        sentence_counts = np.bincount(sentences.owners, minlength=len(texts))
        return np.column_stack(
            [
                max_margins,
                np.log1p(soft_toxic_counts),
                np.log1p(sentence_counts),
                np.ones(len(texts)),
            ]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid((self.evidence(texts) * self.calibration).sum(axis=1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that the whole `text` is toxic.

    Scores depend only on the text. Null and empty texts are both scored as having no sentences. Rows are scored
    independently, without a shuffle: duplicates are kept, empty input gives empty output, and other columns pass through.
    """
    broadcast_model = broadcast_with_class(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        lambda batch: [broadcast_model.value.probabilities(batch["text"])],
        "score double",
        text=col("text"),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents (doc_id, text) labelled 0 or 1 in `labels` (doc_id, toxic).

    Null ids and labels are ignored, a document with both labels is toxic, and texts are deduplicated per label.
    Unless both labels occur on texts with words, the model predicts the smoothed toxic rate for every text.
    """
    valid_labels = labels.where(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    label_counts = {False: 0, True: 0} | dict(
        valid_labels.groupBy("toxic").count().collect()
    )
    prior_log_odds = math.log((label_counts[True] + 1) / (label_counts[False] + 2))
    model = ToxicityModel(
        config.kernel,
        np.zeros(NUM_SLOTS, np.float32),
        0.0,
        np.array([0, 0, 0, prior_log_odds]),
    )

    scratch = ScratchDirectory(docs.sparkSession, "toxicity-sample")
    sample = scratch.store(
        _sample_per_label(docs, valid_labels, config.documents_per_label)
    )
    cues = _select_cue_words(sample, config.landmarks // 2)
    score_fn = partial(_cue_margins, cues)
    clean = set()
    for _ in range(config.rounds):
        toxic, hard_negatives = _most_toxic_sentences(sample, score_fn, config)
        clean |= hard_negatives
        if not toxic or not clean:
            break
        model = _fit_classifier(
            model, cues["word"].to_pylist(), sorted(toxic), sorted(clean), config
        )
        score_fn = model.margins
    else:
        model = _calibrate_model(
            model, sample, label_counts, set(cues["word"].to_pylist())
        )
    scratch.discard(sample)
    return model


def _sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return a stratified (text, toxic) sample, taking the documents with the smallest id hashes for each label."""
    clean, toxic = (
        labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (False, True)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(clean.union(toxic)), "doc_id")
        .drop("doc_id")
    )
    return sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    ).distinct()


def _select_cue_words(sample: DataFrame, max_words: int) -> pa.Table:
    """Return (word, evidence) for the words most indicative of toxicity. They rank sentences in the first round."""

    def extract_distinct_words(batch: pa.RecordBatch) -> list[pa.Array]:
        sentences = Sentences.of(batch["text"])
        doc_indices = np.repeat(sentences.owners, np.diff(sentences.starts))
        row_indices, word_ids = np.divmod(
            np.unique(doc_indices << 32 | sentences.words), 1 << 32
        )
        return [
            group_values_by_row(
                row_indices, sentences.vocabulary.take(word_ids), len(batch)
            )
        ]

    toxic_rate = sample.agg((count_if("toxic") + 1) / (count("*") + 2)).first()[0]
    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic"))
    llr_terms = [
        coalesce(n * log(n / (count("*") * p)), lit(0))
        for n, p in ((toxic_count, toxic_rate), (clean_count, 1 - toxic_rate))
    ]
    return (
        with_arrow_columns(
            sample, extract_distinct_words, "words array<string>", text=col("text")
        )
        .select("toxic", explode("words").alias("word"))
        .where(octet_length("word") <= _MAX_TRAINING_WORD_LENGTH)
        .groupBy("word")
        .agg(
            when(
                toxic_count / toxic_rate > _CUE_ODDS * clean_count / (1 - toxic_rate),
                sum(llr_terms),
            ).alias("evidence")
        )
        .where(col("evidence") > _CUE_EVIDENCE)
        .orderBy(desc("evidence"), "word")
        .limit(max_words)
        .toArrow()
    )


def _cue_margins(cues: pa.Table, sentences: Sentences) -> np.ndarray:
    cue_indices = pc.index_in(sentences.vocabulary, cues["word"].combine_chunks())
    return sentences.sums(
        cues["evidence"].combine_chunks().take(cue_indices).fill_null(0).to_numpy()
    )


def _most_toxic_sentences(
    sample: DataFrame,
    score_fn: Callable[[Sentences], np.ndarray],
    config: ToxicityTrainingConfig,
) -> tuple[set[str], set[str]]:
    """Return the top-scoring sentences of the toxic and of the clean documents.

    After a toxic document's top sentence, further ones are selected only if they exceed a score threshold.
    """

    def select_sentences(batch: pa.RecordBatch) -> list[pa.Array]:
        sentences = Sentences.of(batch["text"])
        margins = score_fn(sentences)
        long_word_counts = sentences.sums(
            pc.binary_length(sentences.vocabulary).to_numpy()
            > _MAX_TRAINING_WORD_LENGTH
        )
        order = np.lexsort((-margins, sentences.owners))
        order = order[long_word_counts[order] == 0]
        doc_indices = sentences.owners[order]
        ranks = np.arange(len(order)) - np.searchsorted(doc_indices, doc_indices)
        is_toxic_candidate = (ranks == 0) | (
            (ranks < config.toxic_sentences) & (margins[order] > 0.5)
        )
        is_selected = np.where(
            np.asarray(batch["toxic"])[doc_indices],
            is_toxic_candidate,
            ranks < config.clean_sentences,
        )
        return [
            group_values_by_row(
                doc_indices[is_selected],
                sentences.texts(order[is_selected]),
                len(batch),
            )
        ]

    selected = with_arrow_columns(
        sample,
        select_sentences,
        "sentences array<string>",
        text=col("text"),
        toxic=col("toxic"),
    )
    rows = selected.select("toxic", explode("sentences")).collect()
    return {text for toxic, text in rows if toxic}, {
        text for toxic, text in rows if not toxic
    }


def _fit_classifier(
    model: ToxicityModel,
    cues: list[str],
    toxic: list[str],
    clean: list[str],
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    landmarks = Landmarks(
        config.kernel,
        _select_landmark_words(model, cues, toxic, clean, config.landmarks),
    )
    toxic = toxic + _obfuscate_cue_words(toxic[::_OBFUSCATION_INTERVAL], set(cues))
    texts = pa.array(toxic + clean)
    features = np.empty((len(texts), landmarks.dimensions), np.float32)
    for start in range(0, len(texts), _SENTENCES_PER_BATCH):
        sentences = Sentences.one_each(texts[start : start + _SENTENCES_PER_BATCH])
        features[start : start + _SENTENCES_PER_BATCH] = landmarks.embed(
            sentences.sums(landmarks.similarities(sentences.vocabulary))
        )
    weights, bias = fit_svm(features, np.arange(len(texts)) < len(toxic), config.cost)
    return replace(model, slot_weights=landmarks.slot_weights(weights), bias=bias)


def _obfuscate_cue_words(texts: list[str], cues: set[str]) -> list[str]:
    """Return copies with a character inserted into each cue word, as data augmentation for misspelled insults."""

    def obfuscate(text: str) -> str:
        seed = zlib.crc32(text.encode())
        words = text.split(" ")
        insertions = [
            (word, 1 + seed % len(word) if word in cues else 0) for word in words
        ]
        return " ".join(
            f"{word[:offset]}0{word[offset:]}" if offset else word
            for word, offset in insertions
        )

    return list(map(obfuscate, texts))


def _select_landmark_words(
    model: ToxicityModel,
    cues: list[str],
    toxic: list[str],
    clean: list[str],
    max_words: int,
) -> pa.Array:
    """Return the cue words, the most frequent words per label, and the clean words the previous model scores highest."""
    words = list(cues)
    for texts in (toxic, clean):
        sentences = Sentences.one_each(pa.array(texts))
        frequencies = np.bincount(sentences.words)
        words += sentences.vocabulary.take(
            np.argsort(-frequencies, kind="stable")[: max_words // 8]
        ).to_pylist()
    weighted_scores = model.kernel.project(
        sentences.vocabulary, model.slot_weights
    ) * np.sqrt(frequencies)
    words += sentences.vocabulary.take(
        np.lexsort((-frequencies, -weighted_scores))[:max_words]
    ).to_pylist()
    return pa.array(list(dict.fromkeys(words))[:max_words])


def _calibrate_model(
    model: ToxicityModel,
    sample: DataFrame,
    label_counts: dict[bool, int],
    cues: set[str],
) -> ToxicityModel:
    """Fit the calibration by ridge logistic regression, reweighting the sample to the true class proportions.

    Some toxic documents are obfuscated; otherwise the threshold would sit just below an unobfuscated insult's margin.
    """

    def compute_features(batch: pa.RecordBatch) -> np.ndarray:
        obfuscated = pa.array(
            _obfuscate_cue_words(
                batch["text"].filter(batch["disguise"]).to_pylist(), cues
            ),
            batch["text"].type,
        )
        return model.evidence(
            pc.replace_with_mask(batch["text"], batch["disguise"], obfuscated)
        ).T

    feature_schema = "worst double, suspect double, sentences double, one double"
    should_obfuscate = col("toxic") & (xxhash64("text") % _OBFUSCATION_INTERVAL == 0)
    scored = with_arrow_columns(
        sample,
        compute_features,
        feature_schema,
        text=text_or_empty(),
        disguise=should_obfuscate,
    )
    rows = np.array(sorted(scored.drop("text").collect()), float)
    labels, features = rows[:, 0], rows[:, 1:]
    toxic_rate = label_counts[True] / sum(label_counts.values())
    weights = np.where(
        labels, toxic_rate / labels.mean(), (1 - toxic_rate) / (1 - labels.mean())
    )
    coefficients = np.zeros(features.shape[1])
    prior_mean = np.array([_MARGIN_SLOPE, 0, 0, 0])
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (weights * (labels - predicted)) + prior_mean - coefficients,
        )
    return replace(model, calibration=coefficients)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
