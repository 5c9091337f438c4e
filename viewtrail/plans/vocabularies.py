"""Vocabulary maintenance jobs for a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtrail.config import DEFAULT_DATASET, DatasetConfig
from viewtrail.operators import vocabularies
from viewtrail.plans.inputs import read_current_tokens, read_log
from viewtrail.session import run_concurrently
from viewtrail.sources.keyed_table import KeyedTable
from viewtrail.sources.tables import read_stored_tokens, read_table
from viewtrail.storage import resolve_output_folder

_EXTENDED_SCHEMA = "feature string, token string, vocab_id bigint, is_new boolean"


def pair_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ID maps to the same product in the stored item and product vocabularies."""
    return vocabularies.pair_by_id(read_table(spark, data_dir, "id_embeddings"))


def extend_vocabularies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: DatasetConfig = DEFAULT_DATASET,
) -> DataFrame:
    """Upsert new log tokens into a copy of the stored vocabularies, preserving IDs so saved vectors stay valid."""
    path = f"{resolve_output_folder(spark, output_dir, 'extended')}/vocabularies"
    table = KeyedTable(spark, path, _EXTENDED_SCHEMA, vocabularies.TOKEN_KEY)
    stored_tokens = read_stored_tokens(spark, data_dir).where(
        col("feature").isin(*vocabularies.FEATURES) & col("token").isNotNull()
    )
    _, current_tokens = run_concurrently(
        spark,
        lambda: table.seed(
            stored_tokens.select(
                "feature", "token", "vocab_id", lit(False).alias("is_new")
            )
        ),
        lambda: read_current_tokens(spark, data_dir, config),
    )
    new_tokens = vocabularies.new_tokens(table.read(), current_tokens)
    table.upsert(new_tokens.withColumn("is_new", lit(True)))
    return table.read()


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-vocabulary (OOV) traffic. A rising OOV rate means the model needs retraining."""
    return vocabularies.coverage(
        *read_log(spark, data_dir), read_stored_tokens(spark, data_dir)
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw feature to size embedding tables in advance."""
    return vocabularies.approximate_sizes(*read_log(spark, data_dir))
