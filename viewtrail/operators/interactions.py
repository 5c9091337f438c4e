"""Filter the view log to the users, products and views eligible for training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, xxhash64

from viewtrail.config import DEFAULT_DATASET, DatasetConfig
from viewtrail.operators.catalog import drop_drafts
from viewtrail.operators.joins import (
    MeasuredFrame,
    lookup_join,
    measure,
    materialize_and_measure,
)
from viewtrail.operators.numbering import number_rows
from viewtrail.schemas import USER_FIELDS, VIEW_COLUMNS
from viewtrail.session import run_concurrently
from viewtrail.storage import checkpoint


def filter_identified_views(views: DataFrame) -> DataFrame:
    """Return views with a non-null user and product ID. All other views are excluded from every count."""
    return views.where(col("user_id").isNotNull() & col("product_id").isNotNull())


def get_active_users(
    views: DataFrame, min_views: int, *extra_aggs: Column
) -> DataFrame:
    """Return users with at least `min_views` views, including repeats, with the `product_cnt` and `extra_aggs`."""
    counts = (
        filter_identified_views(views)
        .groupBy("user_id")
        .agg(count("*").alias("product_cnt"), *extra_aggs)
    )
    return counts.where(col("product_cnt") >= min_views)


def get_catalog_products(catalog: DataFrame) -> DataFrame:
    """Return each distinct `product_id` in the catalog, excluding drafts."""
    return drop_drafts(catalog).select("product_id").distinct()


def get_popular_products(
    views: DataFrame, products: DataFrame, min_views: int
) -> DataFrame:
    """Filter `products` (one row each) to those with at least `min_views` views, adding the count as `user_cnt`."""
    counts = (
        filter_identified_views(views)
        .groupBy("product_id")
        .agg(count("*").alias("user_cnt"))
    )
    return counts.where(col("user_cnt") >= min_views).join(products, "product_id")


def with_popularity_rank(products: DataFrame) -> DataFrame:
    """Add `rank`, starting at 1 for the most viewed product."""
    return number_rows(products, [desc("user_cnt"), "product_id"], "rank", start=1)


@dataclass(frozen=True)
class FilteredViewLog:
    """The view log with the users and products that meet the activity thresholds.

    Both thresholds are applied once, to the raw counts, so a user may have few views left after filtering.

    Attributes:
        log: All views with a non-null user and product ID.
        users: The active users with their `load`, an upper bound on the rows their steps can generate. Its
            sum and maximum are recorded as the metrics `load` and `heaviest`.
        products: The catalog products that meet the popularity threshold.
    """

    log: DataFrame
    users: MeasuredFrame
    products: MeasuredFrame

    @classmethod
    def of(
        cls,
        views: DataFrame,
        products: DataFrame,
        config: DatasetConfig = DEFAULT_DATASET,
        ranked: bool = False,
        per_profile: bool = False,
    ) -> FilteredViewLog:
        """Build the log. `products` has one row per catalog product; its columns are kept, plus `rank` if `ranked`.

        Set `per_profile` if every step will be repeated for each of its user's profiles, so `load` accounts for it.
        """

        def measure_users() -> MeasuredFrame:
            multiplier = count_distinct(xxhash64(*USER_FIELDS)) if per_profile else 1
            active = get_active_users(
                views, config.min_user_views, (count("*") * multiplier).alias("load")
            )
            return materialize_and_measure(
                active, load=F.sum("load"), heaviest=F.max("load")
            )

        def measure_products() -> MeasuredFrame:
            popular = get_popular_products(views, products, config.min_product_views)
            return (
                measure(with_popularity_rank(popular))
                if ranked
                else materialize_and_measure(popular)
            )

        return cls(
            filter_identified_views(views),
            *run_concurrently(views.sparkSession, measure_users, measure_products),
        )

    def views(self) -> DataFrame:
        """Return active users' views of popular products, unchanged and without deduplication."""
        popular_views = lookup_join(
            self.log, self.products.select("product_id"), ["product_id"], "left_semi"
        )
        filtered = lookup_join(
            popular_views,
            self.users.select("user_id"),
            ["user_id"],
            "left_semi",
            source=self.log,
        )
        return filtered.select(*VIEW_COLUMNS)

    def profiles(self) -> DataFrame:
        """Return the distinct user profiles in the filtered views."""
        return self.views().select(*USER_FIELDS).distinct()


def with_profile_counts(profiles: DataFrame) -> DataFrame:
    """Add `n_profiles`, the user's profile count, which is how many times each of their samples is repeated."""
    profiles = checkpoint(profiles)
    counts = materialize_and_measure(
        profiles.groupBy("user_id").agg(count("*").alias("n_profiles"))
    )
    return lookup_join(profiles, counts, ["user_id"])
