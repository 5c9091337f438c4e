"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from viewtrail.llm.corpus import join_aggregate
from viewtrail.llm.scratch import ScratchDirectory

_LABELS_SCHEMA = "node bigint, label bigint"


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return (node, label) for each non-root node of two-column `edges`, labelled with its component's smallest node.

    Each iteration contracts every partition's edges into stars, repartitions by node and applies pointer jumping.
    Contraction leaves a node with at most one outgoing edge per partition, so high-degree nodes do not cause skew.
    """
    pointers = edges.toDF("node", "label").mapInArrow(
        _contract_partition, _LABELS_SCHEMA
    )
    while True:
        stars = scratch.store(
            pointers.repartition("node").mapInArrow(_contract_partition, _LABELS_SCHEMA)
        )
        if _has_converged(stars):
            return stars
        parents = stars.groupBy(col("node").alias("label")).agg(
            F.min("label").alias("parent")
        )
        with_parents = join_aggregate(stars, parents, ["label"], "left")
        pointers = with_parents.select(
            "node", coalesce("parent", "label").alias("label")
        )


def _has_converged(stars: DataFrame) -> bool:
    """Check that every node has exactly one label and every label is a root."""
    roles = stars.select("node", lit(1).alias("labels"), lit(0).alias("leads")).union(
        stars.select("label", lit(0), lit(1))
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("labels") + F.max("leads")).alias("ties")
    )
    return role_counts.where(col("ties") > 1).count() == 0


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each non-root node directly to the smallest node in its partition-local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    labels = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = labels != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[has_parent], "label": nodes[labels[has_parent]]}
    )
