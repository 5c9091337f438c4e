"""Numerically stable probability and loss functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    transform,
    when,
)

PROBABILITY_FLOOR = 1e-7


def sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def softplus(score: Column) -> Column:
    """Compute ln(1 + exp(score)), the cross-entropy of a logit with label 0."""
    return greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))


def log_sum_exp(scores: Column | str) -> Column:
    """Compute the log of the softmax denominator over an array of scores."""
    return aggregate(
        scores,
        lit(float("-inf")),
        lambda acc, score: greatest(acc, score) + log1p(exp(-F.abs(acc - score))),
    )


def log_loss(prob: Column, label: Column) -> Column:
    """Compute the binary cross-entropy of a prediction, clipping the probability away from 0 and 1."""
    clipped = clip_probability(prob)
    return -log(when(label == 1, clipped).otherwise(1 - clipped))


def clip_probability(prob: Column) -> Column:
    return least(greatest(prob, lit(PROBABILITY_FLOOR)), lit(1 - PROBABILITY_FLOOR))


def nce_loss(logits: Column | str, num_positives: int = 1) -> Column:
    """Compute the contrastive loss over an array of logits whose first `num_positives` entries are positives."""
    losses = transform(
        logits,
        lambda logit, i: softplus(when(i < num_positives, -logit).otherwise(logit)),
    )
    return aggregate(losses, lit(0.0), lambda acc, loss: acc + loss)
