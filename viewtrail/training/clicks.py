"""Click model training on pointwise rows with Spark ML.

The model is a logistic regression on hashed categorical features and on match features that compare a
candidate's item key fields with the history. Feature hashing keeps the model size independent of vocabulary
size and handles unseen tokens. Match features are not hashed, so they cannot collide with tokens.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    greatest,
    lit,
    reverse,
    sqrt,
    try_divide,
    zeroifnull,
)

from viewtrail.config import DEFAULT_DATASET
from viewtrail.functions.arrays import count_occurrences
from viewtrail.functions.keys import ITEM_KEY_FIELDS
from viewtrail.functions.losses import clip_probability
from viewtrail.operators.examples import to_pointwise_rows
from viewtrail.schemas import USER_FIELDS
from viewtrail.storage import checkpoint, list_child_names, is_complete, mark_complete

LABEL = "y"
HASH_BITS = 16
_VERSION_NAME = re.compile(r"model-(\d{6})")


def _feature_columns() -> dict[str, Column]:
    """Build features using only the user fields, the history (newest first, unpadded) and the row's candidate."""
    features = {}
    for field in ITEM_KEY_FIELDS:
        token = col(field)
        history = col(f"hist_{field}")
        seq_length = col("seq_length")
        features[field] = token
        features[f"{field}_share"] = sqrt(
            count_occurrences(history, token) / greatest(seq_length, lit(1))
        )
        features[f"{field}_recency"] = zeroifnull(
            try_divide(lit(1), sqrt(array_position(history, token)))
        )
    for user_field in USER_FIELDS:
        features[f"{user_field}_taste"] = concat_ws("_", "first_class_id", user_field)
    return features


def _build_feature_rows(
    examples_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    reversed_history_df = examples_df.withColumn(
        "hist_ids", reverse(F.slice("hist_ids", 1, col("hist_len")))
    )
    feature_cols = [expr.alias(name) for name, expr in _feature_columns().items()]
    return to_pointwise_rows(reversed_history_df, keep_cols).select(
        *keep_cols, "label_no", LABEL, *feature_cols
    )


def fit_click_model(
    examples_df: DataFrame,
    hash_bits: int = HASH_BITS,
    reg_param: float = 1e-3,
    max_iter: int = 30,
) -> PipelineModel | None:
    """Fit the click model on one row per valid example and label, or return None if there are no such rows.

    Tokens are hashed into 2 ** `hash_bits` buckets, ideally a few times the number of products and active users.
    """
    features_df = _build_feature_rows(examples_df).drop("label_no")
    token_cols = [name for name, dtype in features_df.dtypes if dtype == "string"]
    stages = [
        FeatureHasher(
            inputCols=token_cols, outputCol="tokens", numFeatures=1 << hash_bits
        ),
        VectorAssembler(
            inputCols=[*features_df.drop(LABEL, *token_cols).columns, "tokens"],
            outputCol="features",
        ),
    ]
    # Replace the assembler's column metadata, which names every feature and would be serialized with each task.
    features_col = col("features").alias("features", metadata={"unnamed": True})
    encoded_df = checkpoint(
        PipelineModel(stages).transform(features_df).select(LABEL, features_col)
    )
    if encoded_df.isEmpty():
        return None
    classifier = LogisticRegression(
        labelCol=LABEL,
        regParam=reg_param,
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    return PipelineModel([*stages, classifier.fit(encoded_df)])


def _versions(spark: SparkSession, path: str) -> list[re.Match]:
    return list(
        filter(None, map(_VERSION_NAME.fullmatch, list_child_names(spark, path)))
    )


def save_click_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model as a new version under `path`. Earlier versions are kept, so a failed save cannot corrupt them."""
    next_version = (
        max((int(match[1]) for match in _versions(spark, path)), default=0) + 1
    )
    version_path = f"{path}/model-{next_version:06d}"
    model.save(version_path)
    mark_complete(spark, version_path)


def load_click_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest fully written model version under `path`."""
    for match in reversed(_versions(spark, path)):
        if is_complete(spark, f"{path}/{match[0]}"):
            return PipelineModel.load(f"{path}/{match[0]}")
    raise FileNotFoundError(f"There is no click model in {path}")


def predict_clicks(
    model: PipelineModel | None,
    examples_df: DataFrame,
    keep_cols: Sequence[str] = ("example_id",),
) -> DataFrame:
    """Return `y` and the click `prob` in (0, 1) per example and label, using the base rate if `model` is None."""
    if model is None:
        return to_pointwise_rows(examples_df, keep_cols).select(
            *keep_cols, "label_no", LABEL, lit(1 / DEFAULT_DATASET.labels).alias("prob")
        )
    prob = clip_probability(vector_to_array(col("probability"))[1])
    return model.transform(_build_feature_rows(examples_df, keep_cols)).select(
        *keep_cols, "label_no", LABEL, prob.alias("prob")
    )
