"""Jobs that expose each stage of the pipeline from the raw view log to training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtrail.config import DEFAULT_DATASET, DatasetConfig
from viewtrail.functions.keys import padding_token
from viewtrail.operators import interactions, samples
from viewtrail.operators.catalog import (
    get_distinct_keys,
    get_product_keys,
    get_product_tokens,
)
from viewtrail.operators.interactions import FilteredViewLog, get_catalog_products
from viewtrail.operators.sequences import user_steps
from viewtrail.plans.inputs import read_filtered_log, read_log
from viewtrail.sources.tables import read_table, write_table


def item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the composite keys of every product, flagging the one used in samples."""
    return get_distinct_keys(read_table(spark, data_dir, "product_catalog"))


def active_users(
    spark: SparkSession, data_dir: str, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """List the users who meet the minimum view count for training."""
    return interactions.get_active_users(
        read_table(spark, data_dir, "product_views"), config.min_user_views
    )


def product_popularity(
    spark: SparkSession, data_dir: str, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """Rank the catalog products that meet the minimum view count, most viewed first."""
    views, catalog = read_log(spark, data_dir)
    popular_products = interactions.get_popular_products(
        views, get_catalog_products(catalog), config.min_product_views
    )
    return interactions.with_popularity_rank(popular_products)


def filter_interactions(
    spark: SparkSession, data_dir: str, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """Filter the view log to active users and popular catalog products."""
    return read_filtered_log(spark, data_dir, config).views()


def user_profiles(
    spark: SparkSession, data_dir: str, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """List all profiles of each user in the filtered log; a user's samples are repeated once per profile."""
    return interactions.with_profile_counts(
        read_filtered_log(spark, data_dir, config).profiles()
    )


def user_sequences(
    spark: SparkSession, data_dir: str, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """Number each user's distinct views in the filtered log chronologically."""
    steps = user_steps(read_filtered_log(spark, data_dir, config))
    return steps.select("user_id", "pos", "event_time", "product_id", "n_steps")


def history_windows(
    spark: SparkSession,
    data_dir: str,
    config: DatasetConfig = DEFAULT_DATASET,
    feature: str = "item_id",
    padding: str | None = None,
) -> DataFrame:
    """Pair every step that has enough history with a fixed-length window of the preceding items.

    Items are represented by their `feature` token: an item or store key, the product ID, or an attribute such as
    brand_id. Short windows are padded with `padding`, which defaults to an all-zero key, 0 or '0' to match the feature.
    """
    views, catalog = read_log(spark, data_dir)
    filtered_log = FilteredViewLog.of(
        views, get_product_tokens(catalog, feature), config
    )
    return samples.history_windows(
        filtered_log, config, padding_token(feature) if padding is None else padding
    )


def sample_negatives(
    spark: SparkSession, data_dir: str, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """Sample negatives for each target by popularity, excluding products viewed shortly before or after it."""
    return samples.negative_products(
        read_filtered_log(spark, data_dir, config, ranked=True), config
    )


def split_samples(
    spark: SparkSession, data_dir: str, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """Deterministically assign every target to the train or test set."""
    return samples.split_targets(read_filtered_log(spark, data_dir, config), config)


def skipgram_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: DatasetConfig = DEFAULT_DATASET,
) -> DataFrame:
    """Build skip-gram pairs for the similarity model: store keys viewed close together, with two negatives per pair.

    If `output_dir` is given, the pairs are also written there as the `context_pairs` table used for training.
    """
    views, catalog = read_log(spark, data_dir)
    filtered_log = FilteredViewLog.of(
        views, get_product_keys(catalog, with_store=True), config, ranked=True
    )
    pairs = samples.skipgram_pairs(filtered_log, seed=config.seed)
    if output_dir:
        write_table(samples.as_context_pairs(pairs), output_dir, "context_pairs")
    return pairs
