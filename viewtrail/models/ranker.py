"""Click-through rate (CTR) ranking model.

An item vector is the concatenation of its key fields' embeddings. The history is encoded with self-attention
once per example, pooled once per candidate, and fed to dense layers with the user features and the candidate.
These steps run in a single kernel, so the large intermediate tensors stay local to the task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    col,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
)

from viewtrail.functions.keys import get_product_id
from viewtrail.functions.losses import sigmoid
from viewtrail.models.attention import AttentionBlock, candidate_attention_pool
from viewtrail.models.declaration import RankerSpec
from viewtrail.models.inputs import (
    HISTORY_FEATURE,
    ITEM_FEATURE,
    ITEM_WIDTHS,
    LABELS_FEATURE,
)
from viewtrail.models.layers import sequence_mask
from viewtrail.models.parameters import Layers, Model
from viewtrail.operators.embeddings import Batch, EmbeddingTable
from viewtrail.operators.examples import click_label, with_target_product
from viewtrail.operators.features import DenseFeature, select_features, sparse_features
from viewtrail.tensors import Columns, as_lists, as_structs

RANKER_BLOCK = AttentionBlock()
_WIDTH = sum(ITEM_WIDTHS.values())
STORED_RANKER = RankerSpec()
ARCHITECTURE = STORED_RANKER.architecture
# An example with its retrieved items counts as about four rows, so enlarge blocks to preserve embedding reuse.
_RERANK_BLOCK_SCALE = 4


def _encode_history(
    batch: Batch, block: AttentionBlock, layers: Layers
) -> tuple[np.ndarray, np.ndarray]:
    history = batch.concatenated(HISTORY_FEATURE.name, fallback=True).reshape(
        len(batch), -1, _WIDTH
    )
    mask = sequence_mask(batch.numbers("hist_len"), history.shape[1])
    return block.encode(history, mask, layers), mask


def with_item_vectors(items: DataFrame, embeddings: EmbeddingTable) -> DataFrame:
    """Add the ranker embedding `vec` and the in-vocabulary token count `n_known` for each `item_id`."""

    def embed_items(batch: Batch) -> Columns:
        return {
            "n_known": batch.known(ITEM_FEATURE.name).sum(axis=1),
            "vec": batch.concatenated(ITEM_FEATURE.name, fallback=True),
        }

    return embeddings.attach(items, [ITEM_FEATURE]).compute(
        embed_items, "n_known int, vec array<double>", items.columns
    )


def encode_history_positions(
    examples: DataFrame, model: Model, block: AttentionBlock = RANKER_BLOCK
) -> DataFrame:
    """Return the attention block's output for each non-padding position in each example's history."""
    layers = model.layers

    def encode_batch(batch: Batch) -> Columns:
        encoded, mask = _encode_history(batch, block, layers)
        return {"vecs": as_lists(encoded[mask], mask.sum(axis=1))}

    embedded_rows = model.embeddings.attach(
        examples.select("example_id", HISTORY_FEATURE.name, "hist_len"),
        [HISTORY_FEATURE],
    )
    encoded_df = embedded_rows.compute(
        encode_batch, "vecs array<array<double>>", ["example_id"]
    )
    return encoded_df.select("example_id", posexplode("vecs").alias("pos", "vec"))


def summarize_histories(
    examples: DataFrame, model: Model, block: AttentionBlock, mode: str = "mean"
) -> DataFrame:
    """Pool the attention block's output by 'mean' or 'sum' over all positions, including padding."""
    layers = model.layers
    pool_fn = {"mean": np.mean, "sum": np.sum}[mode]
    embedded_rows = model.embeddings.attach(
        examples.select("example_id", HISTORY_FEATURE.name, "hist_len"),
        [HISTORY_FEATURE],
    )
    return embedded_rows.compute(
        lambda batch: {
            "vec": pool_fn(_encode_history(batch, block, layers)[0], axis=1)
        },
        "vec array<double>",
        ["example_id"],
    )


def pool_history_by_candidate(
    examples: DataFrame, model: Model, block: AttentionBlock = RANKER_BLOCK
) -> DataFrame:
    """Return the attention `weights` and the attention-pooled history for each example and label."""
    layers = model.layers

    def pool_batch(batch: Batch) -> Columns:
        encoded, mask = _encode_history(batch, block, layers)
        label_counts = batch.lengths(LABELS_FEATURE.name)
        weights, pooled = candidate_attention_pool(
            encoded,
            mask,
            batch.concatenated(LABELS_FEATURE.name, fallback=True),
            label_counts,
            layers,
        )
        repeated_mask = np.repeat(mask, label_counts, axis=0)
        return {
            "weights": as_lists(
                as_lists(weights[repeated_mask], repeated_mask.sum(axis=1)),
                label_counts,
            ),
            "vec": as_lists(pooled, label_counts),
        }

    input_df = examples.select(
        "example_id", HISTORY_FEATURE.name, "hist_len", LABELS_FEATURE.name
    )
    return (
        model.embeddings.attach(input_df, [HISTORY_FEATURE, LABELS_FEATURE])
        .compute(
            pool_batch,
            "weights array<array<double>>, vec array<array<double>>",
            ["example_id"],
        )
        .select(
            "example_id",
            posexplode(arrays_zip("weights", "vec")).alias("label_no", "pooled"),
        )
        .select("example_id", "label_no", "pooled.*")
    )


def with_click_logits(
    examples: DataFrame, model: Model, keep: Sequence[str], block_scale: int = 1
) -> DataFrame:
    """Return the `keep` columns and a `logits` array aligned with each example's variable-length `label_ids`."""
    layers = model.layers
    return model.embeddings.attach(
        examples, STORED_RANKER.features, block_scale=block_scale
    ).compute(
        lambda batch: {
            "logits": as_lists(
                STORED_RANKER.score(batch, layers)[0],
                batch.lengths(LABELS_FEATURE.name),
            )
        },
        "logits array<double>",
        keep,
    )


def score_with_declared_ranker(
    examples: DataFrame, vectors: DataFrame, weights: DataFrame, spec: RankerSpec
) -> DataFrame:
    """Return the `extra` inputs and click `prob` per example and candidate, using the ranker defined by `spec`.

    The example columns, the (feature, token, vec) `vectors` and the `weights` are validated against `spec` first.
    """
    model = Model.of(vectors, weights, spec.architecture)
    features = list(dict.fromkeys([*spec.features, DenseFeature("hist_len")]))
    layers = model.layers

    def score_batch(batch: Batch) -> Columns:
        (logits, extra_inputs), candidate_counts = spec.score(
            batch, layers
        ), batch.lengths(spec.candidate.name)
        return {
            "scored": as_lists(
                as_structs({"extra": extra_inputs, "logit": logits}), candidate_counts
            )
        }

    return (
        model.embeddings.attach(
            select_features(examples, features, "example_id"), sparse_features(features)
        )
        .compute(
            score_batch,
            "scored array<struct<extra: array<double>, logit: double>>",
            ["example_id"],
        )
        .select("example_id", posexplode("scored").alias("label_no", "scored"))
        .select(
            "example_id",
            "label_no",
            "scored.extra",
            sigmoid(col("scored.logit")).alias("prob"),
        )
    )


def score_clicks(
    examples: DataFrame, model: Model, keep: Sequence[str] = ("example_id",)
) -> DataFrame:
    """Return one row per example and label with `y`, the `logit` (the regression output) and the click `prob`."""
    scored_labels = arrays_zip(
        col(LABELS_FEATURE.name).alias("item_id"), col("logits").alias("logit")
    )
    return (
        with_click_logits(examples, model, [*keep, LABELS_FEATURE.name])
        .select(*keep, posexplode(scored_labels).alias("label_no", "scored"))
        .select(
            *keep,
            "label_no",
            "scored.item_id",
            click_label().alias("y"),
            "scored.logit",
        )
        .withColumn("prob", sigmoid(col("logit")))
    )


def round_logit(logit: Column) -> Column:
    """Round a logit to 12 decimals, since floating-point error in a matmul can differ for identical candidates."""
    return rint(logit * 1e12) / 1e12


def rerank(examples: DataFrame, model: Model, top_k: int) -> DataFrame:
    """Return each example's `top_k` candidates by click probability; `retrieved` must list them best first."""
    input_df = with_target_product(examples).withColumn(
        LABELS_FEATURE.name, array_distinct("retrieved")
    )
    ranks = transform(
        LABELS_FEATURE.name, lambda key: array_position("retrieved", key).cast("int")
    )
    keep = ["example_id", "target_product", LABELS_FEATURE.name, "ranks"]
    scored_df = with_click_logits(
        input_df.withColumn("ranks", ranks).drop("retrieved"),
        model,
        keep,
        _RERANK_BLOCK_SCALE,
    )

    def build_sort_key(logit: Column, index: Column) -> Column:
        return struct(
            (-sigmoid(round_logit(logit))).alias("minus_prob"),
            col("ranks")[index].alias("retrieval_rank"),
            col(LABELS_FEATURE.name)[index].alias("item_id"),
        )

    top_items = F.slice(sort_array(transform("logits", build_sort_key)), 1, top_k)
    return scored_df.select(
        "example_id", "target_product", posexplode(top_items).alias("place", "best")
    ).select(
        "example_id",
        (col("place") + 1).alias("rank"),
        "best.item_id",
        "best.retrieval_rank",
        (-col("best.minus_prob")).alias("prob"),
        (get_product_id("best.item_id") == col("target_product")).alias("is_target"),
    )
