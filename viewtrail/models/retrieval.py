"""Multi-interest retrieval model.

An item vector is the mean embedding of its key's in-vocabulary tokens. A user has one vector per interest
capsule of their history, computed by feeding the capsule and the user features through dense layers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    exp,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    transform,
    zeroifnull,
)

from viewtrail.config import DEFAULT_DATASET
from viewtrail.functions.keys import get_product_id
from viewtrail.functions.losses import log_sum_exp
from viewtrail.models import routing
from viewtrail.models.inputs import (
    HISTORY_FEATURE,
    ITEM_FEATURE,
    ITEM_WIDTHS,
    LABELS_FEATURE,
    KEY_FIELD_WIDTH,
    RETRIEVAL_FEATURES,
    USER_FEATURES,
    USER_WIDTHS,
)
from viewtrail.models.layers import (
    l2_normalise,
    pool,
    project,
    relu_layers,
    softmax,
    sequence_mask,
)
from viewtrail.models.parameters import Architecture, Layers, Model, dense_layer_shapes
from viewtrail.operators.embeddings import Batch, EmbeddingTable
from viewtrail.operators.encoding import embed
from viewtrail.operators.examples import target_key, with_input_names
from viewtrail.operators.features import sparse_features
from viewtrail.schemas import USER_FIELDS
from viewtrail.tensors import (
    Columns,
    as_lists,
    lengths_to_segment_ids,
    positions_in_segments,
    create_small_dataframe,
)

POOLING_MODES = ("sum", "mean", "max")
_HISTORY_COLUMNS = ("hist_ids", "hist_len")
_VECTOR_LIST_TYPE = "array<array<double>>"


@dataclass(frozen=True)
class UserTower:
    """Network that maps user features, history and capsules to interest vectors.

    Attributes:
        layer_names: Names of the dense layers, in order.
        layer_sizes: Output size of each layer; the last must equal the item embedding dimension.
        pools_history: Whether to use the mean-pooled history as an input alongside the capsule.
        uses_fallback: Whether out-of-vocabulary user features use their fallback embedding instead of zeros.
        interests: Number of capsules per history.
        history_length: History sequence length, including padding.
    """

    layer_names: tuple[str, ...] = ("user1", "user2")
    layer_sizes: tuple[int, ...] = (64, KEY_FIELD_WIDTH)
    pools_history: bool = True
    uses_fallback: bool = True
    interests: int = 5
    history_length: int = DEFAULT_DATASET.history_length

    def __post_init__(self) -> None:
        if self.layer_sizes[-1:] != (KEY_FIELD_WIDTH,):
            raise ValueError(
                f"The last user layer must be {KEY_FIELD_WIDTH} wide, like an item; got {self.layer_sizes}"
            )

    @classmethod
    def shaped(
        cls, interests: int, history_length: int, layer_sizes: Sequence[int]
    ) -> UserTower:
        layer_names = tuple(
            f"user{layer_no}" for layer_no in range(1, len(layer_sizes) + 1)
        )
        return cls(
            layer_names,
            tuple(layer_sizes),
            interests=interests,
            history_length=history_length,
        )

    @classmethod
    def from_shapes(cls, shapes: Mapping[str, tuple[int, int]]) -> UserTower:
        """Infer the tower from its tensor shapes, so a saved model needs no separate config."""
        if "routing" not in shapes:
            raise ValueError(
                f"A retrieval model has routing logits, but these tensors are {sorted(shapes)}"
            )
        layer_sizes = [
            shapes[name][1]
            for layer_no in range(1, len(shapes))
            if (name := f"user{layer_no}") in shapes
        ]
        return cls.shaped(*shapes["routing"], layer_sizes)

    @classmethod
    def of(cls, layers: Layers) -> UserTower:
        return cls.from_shapes({name: tensor.shape for name, tensor in layers.items()})

    @property
    def architecture(self) -> Architecture:
        input_dim = sum(USER_WIDTHS.values()) + KEY_FIELD_WIDTH * (
            2 if self.pools_history else 1
        )
        shapes = {
            "routing": (self.interests, self.history_length),
            "bilinear": (KEY_FIELD_WIDTH, KEY_FIELD_WIDTH),
        }
        return Architecture(
            USER_WIDTHS | ITEM_WIDTHS,
            shapes
            | dense_layer_shapes(self.layer_names, (input_dim, *self.layer_sizes)),
        )

    def layer_inputs(
        self, batch: Batch, history: np.ndarray, mask: np.ndarray, capsules: np.ndarray
    ) -> np.ndarray:
        """Concatenate the user embeddings, optional mean-pooled history and capsule per example and interest."""
        context = batch.concatenated(
            *USER_FIELDS, fallback=self.uses_fallback, dtype=history.dtype
        )
        if self.pools_history:
            context = np.hstack([context, pool(history, mask, "mean")])
        return np.concatenate(
            [np.repeat(context[:, None], self.interests, axis=1), capsules], axis=2
        )

    def raw_vectors(
        self,
        batch: Batch,
        layers: Layers,
        logits: np.ndarray | None = None,
        groups: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute unnormalised interest vectors from routing `logits`, or by routing within `groups` if omitted."""
        history, mask = routing.get_history_and_mask(batch)
        projected = project(history, layers["bilinear"])
        if logits is None:
            logits = routing.route_groups(projected, mask, layers["routing"], groups)
        inputs = self.layer_inputs(
            batch, history, mask, routing.compute_capsules(projected, mask, logits)
        )
        return relu_layers(inputs, layers, self.layer_names)


CURRENT_TOWER = UserTower()
LEGACY_TOWER = UserTower(
    ("legacy1",), (KEY_FIELD_WIDTH,), pools_history=False, uses_fallback=False
)


def _explode_interests(df: DataFrame, *array_columns: str) -> DataFrame:
    """Explode parallel per-interest array columns into one row per interest."""
    other_columns = [name for name in df.columns if name not in array_columns]
    exploded_df = df.select(
        *other_columns,
        posexplode(arrays_zip(*array_columns)).alias("interest", "_entry"),
    )
    return exploded_df.select(*other_columns, "interest", "_entry.*")


def with_item_vectors(items: DataFrame, embeddings: EmbeddingTable) -> DataFrame:
    """Add `product_id` and the L2-normalised embedding `vec` for each `item_id`."""
    keyed_df = items.withColumn("product_id", get_product_id("item_id"))
    return embeddings.attach(keyed_df, [ITEM_FEATURE]).compute(
        lambda batch: {"vec": l2_normalise(batch.averaged(ITEM_FEATURE.name))},
        "vec array<double>",
        keyed_df.columns,
    )


def lookup_example_embeddings(
    examples: DataFrame, embeddings: EmbeddingTable
) -> DataFrame:
    """Return one row per embedding lookup for each example, with its in-vocabulary token count."""
    feature_names = [feature.name for feature in sparse_features(RETRIEVAL_FEATURES)]
    return (
        embed(
            with_input_names(examples), RETRIEVAL_FEATURES, embeddings, ["example_id"]
        )
        .unpivot("example_id", feature_names, "input_name", "entries")
        .select("example_id", "input_name", posexplode("entries").alias("pos", "entry"))
        .select("example_id", "input_name", "pos", "entry.*")
    )


def pool_history_embeddings(
    examples: DataFrame,
    embeddings: EmbeddingTable,
    modes: Sequence[str] = POOLING_MODES,
) -> DataFrame:
    """Pool each example's history embeddings into one `<mode>_vec` column per pooling mode."""

    def pool_batch(batch: Batch) -> Columns:
        history, mask = routing.get_history_and_mask(batch)
        return {f"{mode}_vec": pool(history, mask, mode) for mode in modes}

    embedded_rows = embeddings.attach(
        examples.select("example_id", *_HISTORY_COLUMNS), [HISTORY_FEATURE]
    )
    return embedded_rows.compute(
        pool_batch,
        ", ".join(f"{mode}_vec array<double>" for mode in modes),
        ["example_id"],
    )


def compute_interest_capsules(examples: DataFrame, model: Model) -> DataFrame:
    """Compute each example's interest capsules, routing all examples as one batch."""
    embedded_rows, logit_trace = routing.route_table(
        examples.select("example_id", *_HISTORY_COLUMNS), model
    )
    bilinear = model.layers["bilinear"]
    logits = logit_trace[-1]

    def encode_batch(batch: Batch) -> Columns:
        history, mask = routing.get_history_and_mask(batch)
        return {
            "capsule": routing.compute_capsules(
                project(history, bilinear), mask, logits
            )
        }

    return _explode_interests(
        embedded_rows.compute(
            encode_batch, f"capsule {_VECTOR_LIST_TYPE}", ["example_id"]
        ),
        "capsule",
    )


def trace_routing_logits(examples: DataFrame, model: Model) -> DataFrame:
    """Return each shared logit before routing and after every update, with its contributing example count."""
    _, logit_trace = routing.route_table(
        examples.select(*_HISTORY_COLUMNS), model, updates=routing.ROUTING_ITERATIONS
    )
    logits_df = create_small_dataframe(
        examples.sparkSession,
        [(*index, float(logit)) for index, logit in np.ndenumerate(logit_trace)],
        "round_no int, interest int, pos int, logit double",
    )
    position_counts_df = (
        examples.groupBy("hist_len")
        .count()
        .select(explode(sequence(lit(0), col("hist_len") - 1)).alias("pos"), "count")
        .groupBy("pos")
        .agg(F.sum("count").alias("n_examples"))
    )
    return logits_df.join(position_counts_df, "pos", "left").select(
        *logits_df.columns, zeroifnull("n_examples").alias("n_examples")
    )


def compute_interest_vectors(
    examples: DataFrame,
    model: Model,
    tower: UserTower | None = None,
    keep: Sequence[str] = ("example_id",),
) -> DataFrame:
    """Return each example's interest vectors as the arrays `raw_vec` and `vec` (L2-normalised).

    All examples are routed as one batch.
    """
    columns = dict.fromkeys([*keep, *USER_FIELDS, *_HISTORY_COLUMNS])
    embedded_rows, logit_trace = routing.route_table(
        examples.select(*columns), model, USER_FEATURES
    )
    layers, logits, tower = (
        model.layers,
        logit_trace[-1],
        tower or UserTower.of(model.layers),
    )

    def encode_batch(batch: Batch) -> Columns:
        raw_vectors = tower.raw_vectors(batch, layers, logits)
        return {"raw_vec": raw_vectors, "vec": l2_normalise(raw_vectors)}

    return embedded_rows.compute(
        encode_batch, f"raw_vec {_VECTOR_LIST_TYPE}, vec {_VECTOR_LIST_TYPE}", keep
    )


def interest_count(max_interests: int) -> Column:
    """Return the number of active interests: floor(log2(1 + hist_len)), clamped to [1, `max_interests`]."""
    return least(
        greatest(length(F.bin(col("hist_len") + 1)) - 1, lit(1)), lit(max_interests)
    )


def compute_interest_rows(
    examples: DataFrame,
    model: Model,
    tower: UserTower | None = None,
    keep: Sequence[str] = ("example_id",),
) -> DataFrame:
    """Explode the output of `compute_interest_vectors` into one row per interest."""
    return _explode_interests(
        compute_interest_vectors(examples, model, tower, keep), "raw_vec", "vec"
    )


def compute_label_attention(
    examples: DataFrame,
    model: Model,
    tower: UserTower | None = None,
    power: float = 10,
    limit_by_length: bool = True,
) -> DataFrame:
    """Apply label-aware attention, weighting each example's interests by softmax(dot(interest, target) ** `power`).

    Returns both the weighted sum, `attended`, and the unweighted sum, `summed`. The stored model scores with `summed`.
    """
    tower = tower or UserTower.of(model.layers)
    n_interests = (
        interest_count(tower.interests) if limit_by_length else lit(tower.interests)
    )
    input_df = examples.select(
        "example_id",
        *USER_FIELDS,
        *_HISTORY_COLUMNS,
        target_key().alias(ITEM_FEATURE.name),
        n_interests.alias("n_interests"),
    )
    embedded_rows, logit_trace = routing.route_table(
        input_df, model, [*USER_FEATURES, ITEM_FEATURE]
    )
    layers, logits = model.layers, logit_trace[-1]

    def apply_attention(batch: Batch) -> Columns:
        interests = tower.raw_vectors(batch, layers, logits)
        scores = (
            np.einsum("bkd,bd->bk", interests, batch.averaged(ITEM_FEATURE.name))
            ** power
        )
        weights = softmax(
            scores, sequence_mask(batch.numbers("n_interests"), tower.interests)
        )
        return {
            "weights": weights,
            "attended": np.einsum("bk,bkd->bd", weights, interests),
            "summed": interests.sum(1),
        }

    schema = "weights array<double>, attended array<double>, summed array<double>"
    return embedded_rows.compute(apply_attention, schema, ["example_id", "n_interests"])


def score_labels(
    examples: DataFrame,
    model: Model,
    tower: UserTower | None = None,
    keep: Sequence[str] = ("example_id",),
    route_per_example: bool = False,
    with_cosines: bool = False,
) -> DataFrame:
    """Score each example's labels against its summed interests, returning `logits`, `probs`, `loss` and `correct`.

    All examples are routed as one batch unless `route_per_example` is set, which matches training. `with_cosines`
    adds `cosines`: the interest-label cosine similarities used by vector search, ordered by interest.
    """
    layers, features, tower = (
        model.layers,
        [*USER_FEATURES, LABELS_FEATURE],
        tower or UserTower.of(model.layers),
    )
    score_columns = ["logits", "cosines"] if with_cosines else ["logits"]
    if route_per_example:
        embedded_rows, routing_logits = (
            model.embeddings.attach(examples, [HISTORY_FEATURE, *features]),
            None,
        )
    else:
        embedded_rows, (*_, routing_logits) = routing.route_table(
            examples, model, features
        )

    def score_batch(batch: Batch) -> Columns:
        interests = tower.raw_vectors(
            batch, layers, routing_logits, groups=np.ones(len(batch), int)
        )
        label_vectors = batch.averaged(LABELS_FEATURE.name).reshape(
            len(batch), -1, KEY_FIELD_WIDTH
        )
        scores = {
            "logits": np.einsum("bld,bd->bl", label_vectors, interests.sum(axis=1))
        }
        if with_cosines:
            cosines = np.einsum(
                "bkd,bld->bkl", l2_normalise(interests), l2_normalise(label_vectors)
            )
            scores["cosines"] = cosines.reshape(len(batch), -1)
        return scores

    target_logit = get("logits", 0)
    return (
        embedded_rows.compute(
            score_batch,
            ", ".join(f"{name} array<double>" for name in score_columns),
            keep,
        )
        .withColumn("_log_total", log_sum_exp("logits"))
        .select(
            *keep,
            *score_columns,
            transform("logits", lambda logit: exp(logit - col("_log_total"))).alias(
                "probs"
            ),
            (col("_log_total") - target_logit).alias("loss"),
            (target_logit >= array_max("logits")).alias("correct"),
        )
    )


def _select_request_inputs(
    requests: DataFrame, keep: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return requests.select(
        *keep,
        *USER_FIELDS,
        flatten("hist_item_id").alias(HISTORY_FEATURE.name),
        "hist_len",
        *extra_columns,
    )


def compute_request_interests(requests: DataFrame, model: Model) -> DataFrame:
    """Return the L2-normalised `vec` per instance and interest of valid requests, routing each request as one batch."""
    layers = model.layers
    tower = UserTower.of(model.layers)

    def encode_batch(batch: Batch) -> Columns:
        instance_counts = batch.lengths("user_id")
        return {
            "vecs": as_lists(
                l2_normalise(tower.raw_vectors(batch, layers, groups=instance_counts)),
                instance_counts,
            )
        }

    embedded_rows = model.embeddings.attach(
        _select_request_inputs(requests, ["request_id"]),
        [*USER_FEATURES, HISTORY_FEATURE],
    )
    vectors_df = embedded_rows.compute(
        encode_batch, f"vecs array<{_VECTOR_LIST_TYPE}>", ["request_id"]
    )
    return _explode_interests(
        vectors_df.select("request_id", posexplode("vecs").alias("instance_no", "vec")),
        "vec",
    )


def rank_candidates(
    requests: DataFrame,
    model: Model,
    tower: UserTower | None = None,
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Rank the candidates of valid requests by cosine similarity, per instance and interest.

    Each request stays in one row until it is scored. Its instances form one routing batch, which avoids a shuffle.
    """
    input_df = _select_request_inputs(
        requests, keep, flatten("item_id").alias(ITEM_FEATURE.name)
    )
    layers, tower = model.layers, tower or UserTower.of(model.layers)

    def rank_batch(batch: Batch) -> Columns:
        instance_counts = batch.lengths("user_id")
        interests = l2_normalise(
            tower.raw_vectors(batch, layers, groups=instance_counts)
        )
        candidate_counts = np.repeat(
            batch.lengths(ITEM_FEATURE.name) // instance_counts, instance_counts
        )
        instance_ids = lengths_to_segment_ids(candidate_counts)
        scores = np.einsum(
            "ckd,cd->ck",
            interests[instance_ids],
            l2_normalise(batch.averaged(ITEM_FEATURE.name)),
        ).ravel()
        # A stable sort within each (instance, interest) preserves the input order of tied candidates.
        order = np.lexsort(
            (
                -scores,
                (
                    instance_ids[:, None] * tower.interests + np.arange(tower.interests)
                ).ravel(),
            )
        )
        positions = positions_in_segments(candidate_counts)
        ranked = {
            "probs": scores[order],
            "indices": positions[order // tower.interests],
        }
        lengths = np.repeat(candidate_counts, tower.interests)
        return {
            name: as_lists(as_lists(values, lengths), instance_counts * tower.interests)
            for name, values in ranked.items()
        }

    embedded_rows = model.embeddings.attach(
        input_df, [*USER_FEATURES, HISTORY_FEATURE, ITEM_FEATURE]
    )
    return (
        embedded_rows.compute(
            rank_batch, f"probs {_VECTOR_LIST_TYPE}, indices array<array<int>>", keep
        )
        .select(
            *keep, posexplode(arrays_zip("probs", "indices")).alias("_list", "_ranking")
        )
        .select(
            *keep,
            (col("_list") / tower.interests).cast("int").alias("instance_no"),
            (col("_list") % tower.interests).alias("interest"),
            "_ranking.*",
        )
    )
