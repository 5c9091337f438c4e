"""Encode the tokens of declared features as vocabulary IDs or embedding vectors.

An example holds over a hundred tokens. Exploding, joining and regrouping them would shuffle every
example, so this module uses the same task-local lookup as the models.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from viewtrail.operators.embeddings import Batch, EmbeddingTable
from viewtrail.operators.features import (
    Feature,
    select_features,
    sparse_features,
    vocabulary_names,
)
from viewtrail.tensors import Columns, as_lists, as_structs

COMBINERS = ("mean", "concat")


def encode(
    df: DataFrame,
    features: Sequence[Feature],
    vocabularies: DataFrame,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace each sparse feature with a flat list of its slots' IDs, using 0 for out-of-vocabulary tokens.

    `vocabularies` has (feature, token, vocab_id) rows. Dense features and `keep_cols` pass through unchanged.
    """
    df = select_features(df, features, *keep_cols)
    sparse = sparse_features(features)
    id_vectors = vocabularies.withColumn("vec", array("vocab_id"))
    table = EmbeddingTable.of(id_vectors, dict.fromkeys(vocabulary_names(features), 1))

    def encode_batch(batch: Batch) -> Columns:
        encoded = {
            name: batch.concatenated(name, dtype=np.int64) for name in batch.features
        }
        return {
            name: as_lists(ids.ravel(), batch.lengths(name) * ids.shape[1])
            for name, ids in encoded.items()
        }

    names = [feature.name for feature in sparse]
    output_ddl = ", ".join(f"{name} array<bigint>" for name in names)
    return (
        table.attach(df, sparse)
        .compute(encode_batch, output_ddl, df.drop(*names).columns)
        .select(*df.columns)
    )


def embed(
    df: DataFrame,
    features: Sequence[Feature],
    table: EmbeddingTable,
    keep_cols: Sequence[str] = (),
    combiner: str = "mean",
) -> DataFrame:
    """Replace each sparse feature with a list of (n_known, vec) structs, one per value.

    A composite key is embedded as the 'mean' of its known slot vectors or the 'concat' of all of them.
    Unknown tokens that need a vector use the vocabulary's fallback.
    """
    if combiner not in COMBINERS:
        raise ValueError(f"The combiner must be one of {COMBINERS}, not {combiner!r}")
    df = select_features(df, features, *keep_cols)
    sparse = sparse_features(features)

    def embed_batch(batch: Batch) -> Columns:
        columns = {}
        for name, feature in batch.features.items():
            is_averaged = combiner == "mean" and feature.attributes
            vectors = (
                batch.averaged(name)
                if is_averaged
                else batch.concatenated(name, fallback=True)
            )
            entries = as_structs(
                {"n_known": batch.known(name).sum(axis=1), "vec": vectors}
            )
            columns[name] = as_lists(entries, batch.lengths(name))
        return columns

    names = [feature.name for feature in sparse]
    output_ddl = ", ".join(
        f"{name} array<struct<n_known: int, vec: array<double>>>" for name in names
    )
    return (
        table.attach(df, sparse)
        .compute(embed_batch, output_ddl, df.drop(*names).columns)
        .select(*df.columns)
    )
