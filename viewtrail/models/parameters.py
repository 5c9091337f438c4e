"""Loading and saving models: an embedding table that grows with the data, and dense layers of fixed size."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from viewtrail.operators.embeddings import EmbeddingTable
from viewtrail.schemas import SCHEMAS
from viewtrail.session import run_concurrently
from viewtrail.storage import is_complete
from viewtrail.tensors import as_column, as_matrix

Layers = Mapping[str, np.ndarray]
EMBEDDING_SCHEMA = "feature string, token string, vec array<float>"


@dataclass(frozen=True)
class Architecture:
    """A model's required parameters: embedding widths by vocabulary, and tensor shapes by name."""

    widths: Mapping[str, int]
    shapes: Mapping[str, tuple[int, int]]

    def without(self, vocabularies: Collection[str]) -> Architecture:
        """Return a copy that excludes `vocabularies`, for jobs that never look them up."""
        return replace(
            self,
            widths={
                name: width
                for name, width in self.widths.items()
                if name not in vocabularies
            },
        )


def dense_layer_shapes(
    names: tuple[str, ...], sizes: tuple[int, ...]
) -> dict[str, tuple[int, int]]:
    """Return the weight and bias shapes of stacked dense layers, given the input size and each layer's output size."""
    shapes = {}
    for name, input_size, output_size in zip(names, sizes[:-1], sizes[1:], strict=True):
        shapes |= {name: (input_size, output_size), f"{name}_bias": (1, output_size)}
    return shapes


def get_tensor_shapes(weights: DataFrame) -> dict[str, tuple[int, int]]:
    """Infer the shape of each tensor from (tensor_name, row_no, vec) rows."""
    shapes_df = weights.groupBy("tensor_name").agg(count("*"), F.max(size("vec")))
    return {name: (num_rows, width) for name, num_rows, width in shapes_df.collect()}


def collect_layers(weights: DataFrame, shapes: Mapping[str, tuple[int, int]]) -> Layers:
    """Assemble tensors from (tensor_name, row_no, vec) rows. `shapes` limits the rows collected to the driver."""
    if not shapes:
        return {}
    expected_rows = sum(num_rows for num_rows, _ in shapes.values())
    required_weights = weights.where(col("tensor_name").isin(*shapes))
    table = (
        required_weights.orderBy("tensor_name", "row_no")
        .limit(expected_rows + 1)
        .toArrow()
    )
    layers = {
        name: as_matrix(table.filter(pc.equal(table["tensor_name"], name))["vec"])
        for name in shapes
    }
    mismatched = {
        name: tensor.shape
        for name, tensor in layers.items()
        if tensor.shape != shapes[name]
    }
    if mismatched:
        raise ValueError(
            f"Tensors are missing or misshapen: found {mismatched}, expected {[shapes[n] for n in mismatched]}"
        )
    return {name: tensor.astype(np.float64) for name, tensor in layers.items()}


def layers_to_arrow(layers: Layers) -> pa.Table:
    """Convert tensors to an Arrow table of (tensor_name, row_no, vec) rows."""
    schema = pa.schema(
        {
            "tensor_name": pa.string(),
            "row_no": pa.int32(),
            "vec": pa.list_(pa.float32()),
        }
    )
    batches = [
        pa.record_batch(
            [
                [name] * len(tensor),
                range(len(tensor)),
                as_column(tensor.astype(np.float32)),
            ],
            schema,
        )
        for name, tensor in layers.items()
    ]
    return pa.Table.from_batches(batches, schema)


@dataclass(frozen=True)
class Model:
    """Model parameters, loaded and ready for scoring."""

    embeddings: EmbeddingTable
    layers: Layers

    @classmethod
    def of(
        cls, embeddings: DataFrame, weights: DataFrame, architecture: Architecture
    ) -> Model:
        """Build a model from (feature, token, vec) and (tensor_name, row_no, vec) rows, validated against `architecture`."""
        table, layers = run_concurrently(
            embeddings.sparkSession,
            lambda: EmbeddingTable.of(embeddings, architecture.widths),
            lambda: collect_layers(weights, architecture.shapes),
        )
        return cls(table, layers)

    @classmethod
    def load(cls, spark: SparkSession, path: str, architecture: Architecture) -> Model:
        """Load a model from a checkpoint or a serving bundle."""
        return cls.of(*read_parameters(spark, path), architecture)

    def save(self, path: str) -> None:
        embeddings = self.embeddings.frame
        write_parameters(
            embeddings,
            embeddings.sparkSession.createDataFrame(layers_to_arrow(self.layers)),
            path,
        )


def write_parameters(embeddings: DataFrame, weights: DataFrame, path: str) -> None:
    """Overwrite the model at `path` with the given embeddings and layer weights."""
    run_concurrently(
        embeddings.sparkSession,
        lambda: embeddings.write.mode("overwrite").parquet(f"{path}/embeddings"),
        lambda: weights.write.mode("overwrite").parquet(f"{path}/layers"),
    )


def has_parameters(spark: SparkSession, path: str) -> bool:
    """Return whether `write_parameters` completed successfully at `path`."""
    return is_complete(spark, f"{path}/embeddings") and is_complete(
        spark, f"{path}/layers"
    )


def read_parameters(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the embeddings and layer weights saved by `write_parameters`."""
    return (
        spark.read.schema(EMBEDDING_SCHEMA).parquet(f"{path}/embeddings"),
        spark.read.schema(SCHEMAS["layer_weights"]).parquet(f"{path}/layers"),
    )
