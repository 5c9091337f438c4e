"""Streaming jobs that process all available input and return the resulting table.

Rerunning a job with the same `output_dir` resumes from its checkpoint and reads only new files.
With a trigger `interval` such as '1 minute', the job runs until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from viewtrail.config import DEFAULT_DATASET, DatasetConfig
from viewtrail.plans.inputs import load_ranker_model, load_retrieval_model
from viewtrail.schemas import SCHEMAS
from viewtrail.sources.keyed_table import KeyedTable
from viewtrail.sources.tables import read_table, stream_table
from viewtrail.storage import resolve_output_folder
from viewtrail.streaming import scoring, views
from viewtrail.streaming.runner import run_stream
from viewtrail.streaming.scoring import BatchPartitionedTable, ProcessedRequestStore


def stream_land_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest views into a date-partitioned table and return daily counts of rows, distinct users and products."""
    output_path = resolve_output_folder(spark, output_dir, "landed-views")
    run_stream(
        views.append_partitioned_by_day(
            stream_table(spark, data_dir, "product_views"), f"{output_path}/views"
        ),
        output_path,
        interval,
    )
    ingested_df = spark.read.schema(
        f"{SCHEMAS['product_views']}, view_date date"
    ).parquet(f"{output_path}/views")
    return ingested_df.groupBy("view_date").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("product_id").alias("n_products"),
    )


def stream_product_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: DatasetConfig = DEFAULT_DATASET,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each product's view count and training eligibility."""
    output_path = resolve_output_folder(spark, output_dir, "popularity")
    table = KeyedTable(
        spark, f"{output_path}/products", views.POPULARITY_SCHEMA, ["product_id"]
    )
    view_stream = stream_table(spark, data_dir, "product_views")
    catalog = read_table(spark, data_dir, "product_catalog")
    run_stream(
        views.track_popularity(view_stream, catalog, table, config.min_product_views),
        output_path,
        interval,
    )
    return table.read()


def stream_latest_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: DatasetConfig = DEFAULT_DATASET,
    interval: str | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Maintain each user's latest views in the history format used by ranking requests.

    A micro-batch reads only the buckets that contain its users, so increase `buckets` if batches are small.
    """
    output_path = resolve_output_folder(spark, output_dir, "histories")
    table = KeyedTable(
        spark, f"{output_path}/users", views.HISTORY_SCHEMA, ["user_id"], buckets
    )
    view_stream = stream_table(spark, data_dir, "product_views")
    catalog = read_table(spark, data_dir, "product_catalog")
    run_stream(
        views.track_histories(view_stream, catalog, table, config.history_length),
        output_path,
        interval,
    )
    return table.read().drop("steps")


def stream_rank_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and score incoming ranking requests, quarantining malformed ones."""
    output_path = resolve_output_folder(spark, output_dir, "rankings")
    answer_table = BatchPartitionedTable(
        spark, f"{output_path}/answers", scoring.ANSWER_SCHEMA
    )
    quarantine_table = BatchPartitionedTable(
        spark, f"{output_path}/quarantine", scoring.QUARANTINE_SCHEMA
    )
    request_stream = stream_table(spark, data_dir, "rank_requests")
    model = load_retrieval_model(spark, data_dir, model_dir)
    processed_store = ProcessedRequestStore(spark, f"{output_path}/handled")
    run_stream(
        scoring.answer_requests(
            request_stream, model, answer_table, quarantine_table, processed_store
        ),
        output_path,
        interval,
    )
    return answer_table.read()


def stream_click_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the click ranker's loss per user type as labelled examples arrive."""
    output_path = resolve_output_folder(spark, output_dir, "click-loss")
    table = KeyedTable(
        spark, f"{output_path}/user_types", scoring.CLICK_LOSS_SCHEMA, ["user_type"]
    )
    example_stream = stream_table(spark, data_dir, "test_examples")
    model = load_ranker_model(spark, data_dir)
    run_stream(
        scoring.monitor_click_loss(example_stream, model, table), output_path, interval
    )
    # Every example has exactly one positive row, so n_positive is the example count.
    return table.read().select(
        "user_type", col("n_positive").alias("examples"), "mean_prob", "log_loss"
    )
