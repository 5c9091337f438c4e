"""NumPy layers and activations shared by the model kernels. Vectors lie along the last axis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

# The score of a masked position: its softmax weight is zero, unless every position is masked.
MASKED_SCORE = -(2.0**32) + 1


def dense(
    inputs: np.ndarray, layers: Mapping[str, np.ndarray], name: str
) -> np.ndarray:
    """Apply the dense layer `name`: multiply by its weight matrix and add its bias."""
    return project(inputs, layers[name]) + layers[f"{name}_bias"][0]


def project(inputs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply every vector by `matrix` in a single matrix product."""
    return (inputs.reshape(-1, len(matrix)) @ matrix).reshape(
        *inputs.shape[:-1], matrix.shape[1]
    )


def relu_layers(
    inputs: np.ndarray, layers: Mapping[str, np.ndarray], names: Sequence[str]
) -> np.ndarray:
    for name in names:
        inputs = np.maximum(dense(inputs, layers, name), 0)
    return inputs


def sigmoid(scores: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-scores))


def softmax(scores: np.ndarray, valid_mask: np.ndarray | bool = True) -> np.ndarray:
    """Compute a masked softmax over the valid positions. The result is uniform if no position is valid."""
    scores = np.where(valid_mask, scores, MASKED_SCORE + scores.min(initial=0))
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def squared_norm(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)[..., None]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length; a zero vector stays zero."""
    return vectors / np.sqrt(np.maximum(squared_norm(vectors), 1e-12))


def squash(vectors: np.ndarray) -> np.ndarray:
    """Apply the capsule squash activation, which preserves direction and maps the norm into [0, 1)."""
    squared = squared_norm(vectors)
    return vectors * (squared / (1 + squared) / np.sqrt(squared + 1e-8))


def sequence_mask(lengths: np.ndarray, max_length: int) -> np.ndarray:
    """Return a (sequence, position) mask that is true for positions within each sequence's length."""
    return np.arange(max_length) < lengths[:, None]


def pool(sequences: np.ndarray, valid_mask: np.ndarray, mode: str) -> np.ndarray:
    """Apply 'sum', 'mean' or 'max' pooling over each sequence's valid positions."""
    if mode == "max":
        return np.where(valid_mask[..., None], sequences, -1e9).max(axis=1)
    total = np.einsum("bt,btd->bd", valid_mask.astype(sequences.dtype), sequences)
    if mode == "sum":
        return total
    if mode == "mean":
        return total / (
            valid_mask.sum(axis=1, keepdims=True, dtype=sequences.dtype) + 1e-8
        )
    raise ValueError(f"Unknown pooling mode {mode!r}")
