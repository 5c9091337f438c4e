"""Dynamic routing to aggregate a user's history into a few interest capsules.

The routing logits, shaped (interest, position), are shared across a batch of examples, and each
iteration adds the batch's total agreement to them. When the batch is a whole DataFrame, each iteration
is therefore one aggregation with a fixed-size result shaped like the logits. Small batches contained
in a single row, such as the instances of a request, are routed locally within the task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from viewtrail.models.inputs import HISTORY_FEATURE
from viewtrail.models.layers import project, softmax, squash, sequence_mask
from viewtrail.models.parameters import Model
from viewtrail.operators.embeddings import Batch, EmbeddedRows
from viewtrail.operators.features import SparseFeature
from viewtrail.tensors import segment_sum

ROUTING_ITERATIONS = 3


def get_history_and_mask(
    batch: Batch, dtype: type = np.float64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded history embeddings and a mask of the non-padding positions."""
    lengths = batch.numbers("hist_len")
    item_vectors = batch.averaged(HISTORY_FEATURE.name, dtype)
    history = item_vectors.reshape(len(lengths), -1, item_vectors.shape[1])
    mask = sequence_mask(lengths, history.shape[1])
    history[~mask] = 0
    return history, mask


def compute_routing_weights(logits: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the masked softmax of the logits over history positions, per example and interest."""
    return softmax(logits, mask[:, None, :])


def compute_capsules(
    projected: np.ndarray, mask: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Return the squashed weighted sums of each projected history, shaped (example, interest, dim)."""
    return squash(compute_routing_weights(logits, mask) @ projected)


def compute_agreement(
    projected: np.ndarray, mask: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Compute each example's logit update: the dot products of its capsules with its projected history."""
    return compute_capsules(projected, mask, logits) @ projected.transpose(0, 2, 1)


def route_table(
    examples: DataFrame,
    model: Model,
    features: Sequence[SparseFeature] = (),
    updates: int = ROUTING_ITERATIONS - 1,
) -> tuple[EmbeddedRows, list[np.ndarray]]:
    """Route all examples as one batch.

    Returns the examples with embeddings attached for the history and any additional `features`, and
    the logits before routing and after each update. The final capsules are computed before the last
    iteration's update, so that update is skipped by default.
    """
    embedded_rows = model.embeddings.attach(
        examples, [HISTORY_FEATURE, *features], sift=True
    ).for_many_passes()
    bilinear = model.layers["bilinear"]
    logit_trace = [model.layers["routing"]]

    def sum_agreement(batch: Batch) -> np.ndarray:
        history, mask = get_history_and_mask(batch)
        return compute_agreement(project(history, bilinear), mask, logit_trace[-1]).sum(
            axis=0
        )

    history_rows = embedded_rows.only(HISTORY_FEATURE.name, "hist_len")
    for _ in range(updates):
        logit_trace.append(
            logit_trace[-1] + history_rows.total(sum_agreement, logit_trace[-1].shape)
        )
    return embedded_rows, logit_trace


def route_groups(
    projected: np.ndarray,
    mask: np.ndarray,
    initial_logits: np.ndarray,
    group_sizes: np.ndarray,
) -> np.ndarray:
    """Route consecutive groups of `group_sizes` examples separately; return each example's final-iteration logits."""
    logits = initial_logits
    for _ in range(ROUTING_ITERATIONS - 1):
        logits = logits + np.repeat(
            segment_sum(compute_agreement(projected, mask, logits), group_sizes),
            group_sizes,
            axis=0,
        )
    return logits
