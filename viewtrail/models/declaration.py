"""A declarative click ranker, specified by its features, attention blocks and layer sizes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from viewtrail.models.attention import AttentionBlock, candidate_attention_pool
from viewtrail.models.inputs import HISTORY_FEATURE, LABELS_FEATURE, USER_FEATURES
from viewtrail.models.layers import dense, pool, relu_layers, sequence_mask
from viewtrail.models.parameters import Architecture, Layers, dense_layer_shapes
from viewtrail.operators.embeddings import Batch
from viewtrail.operators.features import (
    DenseFeature,
    Feature,
    SparseFeature,
    sparse_features,
)


def block_prefix(block_index: int) -> str:
    """Return the tensor name prefix for the attention block at this zero-based index."""
    return f"block{block_index + 1}_" if block_index else ""


def _output_width(feature: Feature) -> int:
    if feature.width is None:
        raise ValueError(f"{feature.name} needs a width to be a model's input")
    is_concatenated = (
        isinstance(feature, SparseFeature) and feature.combiner == "concat"
    )
    return feature.width * (len(feature.slots) if is_concatenated else 1)


def _feature_vectors(batch: Batch, feature: Feature) -> np.ndarray:
    """Return one vector per feature value, or per row if the feature is pooled. Empty lists pool to zeros."""
    if isinstance(feature, DenseFeature):
        return (
            batch.numbers(feature.name)
            .reshape(len(batch), feature.width)
            .astype(np.float64)
        )
    name = feature.name
    values = (
        batch.averaged(name)
        if feature.combiner == "mean"
        else batch.concatenated(name, fallback=True)
    )
    if not feature.pooling:
        return values
    valid_mask = sequence_mask(batch.lengths(name), batch.lengths(name).max(initial=1))
    padded = np.zeros((*valid_mask.shape, values.shape[1]))
    padded[valid_mask] = values
    return pool(padded, valid_mask, feature.pooling) * valid_mask[:, :1]


@dataclass(frozen=True)
class RankerSpec:
    """Specification of a ranker whose dense layers take the `user`, `candidate`, pooled `history` and `extra` features.

    The history is encoded by the attention `blocks` in order and then pooled for each candidate. Any other list
    feature that is not pooled must have one entry per candidate. The defaults match the stored ranker.
    """

    user: tuple[Feature, ...] = USER_FEATURES
    candidate: SparseFeature = LABELS_FEATURE
    history: SparseFeature = HISTORY_FEATURE
    extra: tuple[Feature, ...] = ()
    blocks: tuple[AttentionBlock, ...] = (AttentionBlock(),)
    hidden_sizes: tuple[int, ...] = (200, 80)

    @property
    def features(self) -> tuple[Feature, ...]:
        return (*self.user, self.candidate, self.history, *self.extra)

    @property
    def architecture(self) -> Architecture:
        """The required embedding widths and tensor shapes, which a model is validated against on load."""
        widths = {}
        item_width = _output_width(self.history)
        for feature in sparse_features(self.features):
            for slot in feature.slots:
                if widths.setdefault(slot, feature.width) != feature.width:
                    raise ValueError(
                        f"{slot} is declared both {widths[slot]} and {feature.width} wide"
                    )
        if _output_width(self.candidate) != item_width or any(
            item_width % block.heads for block in self.blocks
        ):
            raise ValueError(
                "History and candidate must be equally wide, and every block's heads must divide that"
            )
        shapes = {
            block_prefix(block_index) + name: shape
            for block_index, block in enumerate(self.blocks)
            for name, shape in block.shapes(item_width).items()
        }
        shapes |= dense_layer_shapes(
            ("pool1", "pool2", "pool3"), (4 * item_width, 64, 16, 1)
        )
        sizes = (sum(map(_output_width, self.features)), *self.hidden_sizes, 1)
        return Architecture(
            widths, shapes | dense_layer_shapes(self._layer_names, sizes)
        )

    @property
    def _layer_names(self) -> tuple[str, ...]:
        return tuple(
            f"click{layer_index + 1}"
            for layer_index in range(len(self.hidden_sizes) + 1)
        )

    def score(self, batch: Batch, layers: Layers) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's logit and the `extra` feature values used to compute it."""
        encoded = _feature_vectors(batch, self.history).reshape(
            len(batch), -1, _output_width(self.history)
        )
        valid_mask = sequence_mask(batch.numbers("hist_len"), encoded.shape[1])
        candidate_counts = batch.lengths(self.candidate.name)
        for block_index, block in enumerate(self.blocks):
            block_layers = {
                name: layers[block_prefix(block_index) + name]
                for name in block.shapes(encoded.shape[2])
            }
            encoded = block.encode(encoded, valid_mask, block_layers)
        candidates = _feature_vectors(batch, self.candidate)
        _, pooled_history = candidate_attention_pool(
            encoded, valid_mask, candidates, candidate_counts, layers
        )

        def align_to_candidates(feature: Feature) -> np.ndarray:
            is_per_candidate = (
                isinstance(feature, SparseFeature)
                and not feature.pooling
                and batch.is_list(feature.name)
            )
            return (
                _feature_vectors(batch, feature)
                if is_per_candidate
                else np.repeat(
                    _feature_vectors(batch, feature), candidate_counts, axis=0
                )
            )

        extra = np.hstack([candidates[:, :0], *map(align_to_candidates, self.extra)])
        *hidden_names, output_name = self._layer_names
        inputs = np.hstack(
            [*map(align_to_candidates, self.user), candidates, pooled_history, extra]
        )
        return (
            dense(relu_layers(inputs, layers, hidden_names), layers, output_name)[:, 0],
            extra,
        )
