"""Streaming queries over the product view log.

No watermark is used because late-arriving views must always be counted. State is instead bounded
per key: a count and a timestamp per product, and the most recent history steps per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from viewtrail.functions.dates import utc_date
from viewtrail.operators.catalog import get_product_keys
from viewtrail.operators.histories import (
    latest_steps,
    merge_latest_steps,
    with_history_input,
)
from viewtrail.operators.interactions import (
    get_catalog_products,
    filter_identified_views,
)
from viewtrail.operators.joins import lookup_join, materialize_and_measure
from viewtrail.sources.keyed_table import KeyedTable
from viewtrail.storage import checkpoint

POPULARITY_SCHEMA = (
    "product_id bigint, user_cnt bigint, last_viewed timestamp, qualifies boolean"
)
HISTORY_SCHEMA = (
    "user_id bigint, steps array<struct<event_time: timestamp, product_id: bigint, item_id: string>>, "
    "hist_ids array<string>, hist_len int, last_viewed timestamp"
)


def append_partitioned_by_day(views: DataFrame, path: str) -> DataStreamWriter:
    """Append views to Parquet partitioned by UTC date. The file sink's metadata log ensures exactly-once output."""
    views_with_date = views.withColumn("view_date", utc_date("event_time"))
    return (
        views_with_date.writeStream.format("parquet")
        .partitionBy("view_date")
        .option("path", path)
    )


def track_popularity(
    views: DataFrame, catalog: DataFrame, table: KeyedTable, min_views: int
) -> DataStreamWriter:
    """Maintain each product's view count, last view time and training eligibility."""
    catalog_products = materialize_and_measure(
        get_catalog_products(catalog).withColumn("listed", lit(True))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_eligible = (col("user_cnt") >= min_views) & col("listed").isNotNull()
        # Evaluating the batch commits Spark's state store, so checkpoint it even if the table already has this batch.
        products = lookup_join(
            checkpoint(batch_df), catalog_products, ["product_id"], "left"
        )
        table.upsert(
            products.withColumn("qualifies", is_eligible).drop("listed"), batch_id
        )

    agg_exprs = count("*").alias("user_cnt"), F.max("event_time").alias("last_viewed")
    return (
        filter_identified_views(views)
        .groupBy("product_id")
        .agg(*agg_exprs)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )


def track_histories(
    views: DataFrame, catalog: DataFrame, table: KeyedTable, history_length: int
) -> DataStreamWriter:
    """Maintain each user's latest `history_length` steps. Older steps can never re-enter the history and are dropped.

    The table itself serves as the state store. A stateful operator would shuffle all of a user's new
    views to one task, whereas here each batch is first reduced to `history_length` steps per user.
    """
    product_keys = materialize_and_measure(get_product_keys(catalog))

    def merge_histories(df: DataFrame) -> DataFrame:
        return with_history_input(
            merge_latest_steps(df, history_length), history_length
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            latest_steps(
                filter_identified_views(batch_df), product_keys, history_length
            ),
            batch_id,
            merge_histories,
        )

    return views.writeStream.foreachBatch(upsert_batch)
