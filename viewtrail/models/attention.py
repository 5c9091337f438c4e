"""Self-attention encoding of user histories, and candidate-aware attention pooling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from viewtrail.models.layers import dense, sigmoid, project, softmax, squared_norm
from viewtrail.models.parameters import Layers
from viewtrail.tensors import lengths_to_offsets

_POSITION_BASE = 10_000
_NORM_EPSILON = 1e-3


def positional_encoding(
    num_positions: int, width: int, zero_first: bool = False
) -> np.ndarray:
    """Return sinusoidal encodings (sine in even dimensions, cosine in odd), scaled by the square root of `width`."""
    dims = np.arange(width)
    angles = np.arange(num_positions)[:, None] / _POSITION_BASE ** (
        (dims - dims % 2) / width
    )
    encoding = np.where(dims % 2, np.cos(angles), np.sin(angles)) * np.sqrt(width)
    encoding[: int(zero_first)] = 0
    return encoding


@dataclass(frozen=True)
class AttentionBlock:
    """Multi-head self-attention followed by a feed-forward sublayer.

    Attributes:
        heads: Number of attention heads, which split the width equally.
        additive: Use additive attention, tanh(query + key), instead of scaled dot-product attention.
        blinded: Mask the diagonal so that a position does not attend to itself.
        positional: Add the positional encoding to the input.
        zero_first: Zero the positional encoding of the first position.
        residual: Add a residual connection around each sublayer.
        normalised: Apply layer normalisation, with shared parameters, after each sublayer.
        feed_forward: Include the feed-forward sublayer.
        values_from_keys: Project the values from the projected keys, matching how the stored ranker was trained.
    """

    heads: int = 4
    additive: bool = False
    blinded: bool = False
    positional: bool = True
    zero_first: bool = False
    residual: bool = True
    normalised: bool = True
    feed_forward: bool = True
    values_from_keys: bool = True

    def shapes(self, width: int) -> dict[str, tuple[int, int]]:
        """Return the block's tensor shapes for item embeddings of the given width."""
        return {
            **dict.fromkeys(("wq", "wk", "wv"), (width, width)),
            "ff1": (width, 4 * width),
            "ff2": (4 * width, width),
            **dict.fromkeys(("norm_gain", "norm_shift"), (1, width)),
            **dict.fromkeys(("add_b", "add_v"), (1, width // self.heads)),
        }

    def encode(
        self, items: np.ndarray, valid_mask: np.ndarray, layers: Layers
    ) -> np.ndarray:
        """Encode an (example, position, width) array. Invalid positions are masked as both queries and keys."""
        state = (
            items + positional_encoding(*items.shape[1:], self.zero_first)
            if self.positional
            else items
        )
        state = self._settle(state, self._attend(state, valid_mask, layers), layers)
        if self.feed_forward:
            hidden = project(state, layers["ff1"])
            state = self._settle(
                state, project(np.maximum(hidden, 0, out=hidden), layers["ff2"]), layers
            )
        return state

    def _attend(
        self, state: np.ndarray, valid_mask: np.ndarray, layers: Layers
    ) -> np.ndarray:
        def split_heads(vectors: np.ndarray) -> np.ndarray:
            return vectors.reshape(*vectors.shape[:2], self.heads, -1).transpose(
                0, 2, 1, 3
            )

        keys = project(state, layers["wk"])
        values = split_heads(
            project(keys if self.values_from_keys else state, layers["wv"])
        )
        scores = self._scores(
            split_heads(project(state, layers["wq"])), split_heads(keys), layers
        )
        attention_mask = valid_mask[:, None, None, :]
        if self.blinded:
            attention_mask = attention_mask & ~np.eye(valid_mask.shape[1], dtype=bool)
        weights = softmax(scores, attention_mask) * valid_mask[:, None, :, None]
        return (weights @ values).transpose(0, 2, 1, 3).reshape(state.shape)

    def _scores(
        self, queries: np.ndarray, keys: np.ndarray, layers: Layers
    ) -> np.ndarray:
        if not self.additive:
            return queries @ keys.swapaxes(-1, -2) / np.sqrt(keys.shape[-1])
        # Process one example at a time: its (head, query, key, dimension) tensor already fills the CPU cache.
        pairs = zip(queries + layers["add_b"][0], keys)
        return np.stack(
            [
                np.tanh(query[:, :, None] + key[:, None]) @ layers["add_v"][0]
                for query, key in pairs
            ]
        )

    def _settle(
        self, inputs: np.ndarray, outputs: np.ndarray, layers: Layers
    ) -> np.ndarray:
        if self.residual:
            outputs += inputs
        if self.normalised:
            outputs -= outputs.mean(axis=-1, keepdims=True)
            outputs /= np.sqrt(
                squared_norm(outputs) / outputs.shape[-1] + _NORM_EPSILON
            )
            outputs *= layers["norm_gain"][0]
            outputs += layers["norm_shift"][0]
        return outputs


def candidate_attention_pool(
    encoded: np.ndarray,
    valid_mask: np.ndarray,
    candidates: np.ndarray,
    candidate_counts: np.ndarray,
    layers: Layers,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weights and the pooled history for each candidate.

    Example i has `candidate_counts[i]` consecutive rows in `candidates`.

    The input to the first scoring layer is [q, h, q - h, q * h]. Its weights are regrouped so that terms that
    depend only on q or only on h are computed once, rather than once per (candidate, position) pair.
    """
    w_query, w_position, w_difference, w_product = np.split(layers["pool1"], 4)
    query_terms = candidates @ (w_query + w_difference) + layers["pool1_bias"]
    position_terms = project(encoded, w_position - w_difference)
    weights = np.zeros((len(candidates), valid_mask.shape[1]))
    pooled = np.zeros_like(candidates)
    offsets = lengths_to_offsets(candidate_counts)
    for example, candidate_slice in enumerate(map(slice, offsets, offsets[1:])):
        hidden = project(
            candidates[candidate_slice, None] * encoded[example], w_product
        )
        hidden += query_terms[candidate_slice, None]
        hidden += position_terms[example]
        scores = dense(
            sigmoid(dense(sigmoid(hidden), layers, "pool2")), layers, "pool3"
        )[..., 0]
        weights[candidate_slice] = softmax(scores, valid_mask[example])
        pooled[candidate_slice] = weights[candidate_slice] @ encoded[example]
    return weights, pooled
