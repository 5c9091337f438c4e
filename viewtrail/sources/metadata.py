"""Read and write the dataset metadata used by model jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from viewtrail.config import DEFAULT_DATASET, DatasetConfig
from viewtrail.storage import exists
from viewtrail.tensors import create_small_dataframe

_SHAPE = "context_length int, neg_sample_num int"
_SCHEMA = f"feature string, vocab_size bigint, vocab_path string, {_SHAPE}"


def write_metadata(
    vocab_sizes: DataFrame,
    vocab_paths: Mapping[str, str],
    config: DatasetConfig,
    path: str,
) -> None:
    """Write one JSON line per (feature, vocab_size) row, including the vocabulary path and example shape."""
    vocab_path_map = create_map(
        *[lit(text) for entry in vocab_paths.items() for text in entry]
    )
    metadata_df = vocab_sizes.withColumns(
        {
            "vocab_path": vocab_path_map[col("feature")],
            "context_length": lit(config.history_length),
            "neg_sample_num": lit(config.negatives),
        }
    )
    metadata_df.write.mode("overwrite").json(path)


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).option("mode", "FAILFAST").json(path)


def write_shape(spark: SparkSession, config: DatasetConfig, base_dir: str) -> None:
    """Save the example shape (history length and negative sample count) in a dataset or model directory."""
    shape_df = create_small_dataframe(
        spark, [(config.history_length, config.negatives)], _SHAPE
    )
    shape_df.write.mode("overwrite").json(f"{base_dir}/shape")


def read_shape(spark: SparkSession, base_dir: str) -> DatasetConfig:
    """Read the example shape saved by `write_shape`, falling back to the default config if it is missing."""
    if not exists(spark, f"{base_dir}/shape"):
        return DEFAULT_DATASET
    history_length, num_negatives = (
        spark.read.schema(_SHAPE)
        .option("mode", "FAILFAST")
        .json(f"{base_dir}/shape")
        .first()
    )
    return DatasetConfig(history_length=history_length, negatives=num_negatives)
