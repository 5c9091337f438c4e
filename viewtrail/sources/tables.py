"""Read and write the input tables by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viewtrail.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Overwrite a table with `df` conformed to the declared schema, filling missing columns with nulls."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.mode("overwrite").parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The file source requires a directory or glob; the braces form a glob that also matches a single file.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )


def read_stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ID and attribute embedding tables into a single lookup table."""
    return read_table(spark, data_dir, "id_embeddings").unionByName(
        read_table(spark, data_dir, "attr_embeddings")
    )


def read_stored_vectors(
    spark: SparkSession, data_dir: str, vector_column: str
) -> DataFrame:
    """Return (feature, token, vocab_id, vec) for stored tokens whose `vector_column` is not null."""
    tokens = read_stored_tokens(spark, data_dir).where(col(vector_column).isNotNull())
    return tokens.select(
        "feature", "token", "vocab_id", col(vector_column).alias("vec")
    )


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select `columns`, raising a ValueError that lists any missing from `source`."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{source} lacks the required columns {missing_columns}; it returns {df.columns}"
        )
    return df.select(*columns)
