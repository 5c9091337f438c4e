"""Streaming queries that score incoming requests and examples with a stored model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from viewtrail.config import DatasetConfig
from viewtrail.functions.dates import utc_date
from viewtrail.models.parameters import Model
from viewtrail.models.ranker import score_clicks
from viewtrail.models.retrieval import UserTower, rank_candidates
from viewtrail.operators.examples import filter_valid_examples
from viewtrail.operators.joins import repartition_if_needed
from viewtrail.operators.metrics import click_means, click_totals
from viewtrail.operators.requests import parse_requests
from viewtrail.schemas import SCHEMAS
from viewtrail.session import run_concurrently
from viewtrail.sources.keyed_table import KeyedTable
from viewtrail.storage import checkpoint, exists, make_folder

CLICK_LOSS_SCHEMA = (
    "user_type string, n_rows bigint, n_positive bigint, prob_sum double, loss_sum double, "
    "mean_prob double, log_loss double"
)
ANSWER_SCHEMA = "request_id bigint, instance_no int, interest int, received_at timestamp, probs array<double>, indices array<int>"
QUARANTINE_SCHEMA = SCHEMAS["rank_requests"]


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table partitioned by micro-batch. Writes are idempotent: a replayed batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_no={batch_id}")

    def read(self) -> DataFrame:
        make_folder(self.spark, self.path)
        return (
            self.spark.read.schema(f"{self.schema}, batch_no bigint")
            .parquet(self.path)
            .drop("batch_no")
        )


@dataclass(frozen=True)
class ProcessedRequestStore:
    """Processed request IDs for deduplication, partitioned by received date and micro-batch.

    Duplicate requests have the same `received_at`, so each batch lists and reads only the partitions for its own dates.
    """

    spark: SparkSession
    path: str

    def add(self, requests: DataFrame, batch_id: int) -> None:
        request_ids = requests.select(
            "request_id", _received_date().alias("day"), lit(batch_id).alias("batch_no")
        )
        writer = request_ids.hint("rebalance", "day").write.partitionBy(
            "day", "batch_no"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def new_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch by `request_id` and exclude requests processed by earlier batches."""
        deduplicated_df = batch_df.dropDuplicates(["request_id"])
        partition_paths = [
            f"{self.path}/day={day}"
            for (day,) in batch_df.select(_received_date()).distinct().collect()
        ]
        if not (
            existing_paths := [
                path for path in partition_paths if exists(self.spark, path)
            ]
        ):
            return deduplicated_df
        reader = self.spark.read.schema("request_id bigint, day date, batch_no bigint")
        processed_ids = reader.option("basePath", self.path).parquet(*existing_paths)
        return deduplicated_df.join(
            processed_ids.where(col("batch_no") < batch_id), "request_id", "left_anti"
        )


def _received_date() -> Column:
    return utc_date("received_at").cast("string")


def answer_requests(
    requests: DataFrame,
    model: Model,
    answer_table: BatchPartitionedTable,
    quarantine_table: BatchPartitionedTable,
    processed_store: ProcessedRequestStore,
) -> DataStreamWriter:
    """Rank valid requests and quarantine malformed ones exactly once, no matter how late duplicates arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(
            parse_requests(processed_store.new_in(batch_df, batch_id), config)
        )
        accepted_df = parsed_df.where("accepted")
        rejected_df = parsed_df.where(~col("accepted")).select(*batch_df.columns)
        ranked_df = rank_candidates(
            repartition_if_needed(accepted_df, "request_id"),
            model,
            keep=["request_id", "received_at"],
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: answer_table.write(ranked_df, batch_id),
            lambda: quarantine_table.write(rejected_df, batch_id),
            lambda: processed_store.add(parsed_df, batch_id),
        )

    config = DatasetConfig(history_length=UserTower.of(model.layers).history_length)
    return requests.writeStream.foreachBatch(process_batch)


def monitor_click_loss(
    examples: DataFrame, model: Model, table: KeyedTable
) -> DataStreamWriter:
    """Maintain the click ranker's loss per user type as running totals and derived means."""

    def merge_metrics(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("n_rows", "n_positive", "prob_sum", "loss_sum")
        ]
        return df.groupBy("user_type").agg(*sum_exprs).select("*", *click_means())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = score_clicks(
            repartition_if_needed(filter_valid_examples(batch_df), "example_id"),
            model,
            keep=["user_type"],
        )
        table.upsert(
            scores.groupBy("user_type").agg(*click_totals()), batch_id, merge_metrics
        )

    return examples.writeStream.foreachBatch(upsert_batch)
