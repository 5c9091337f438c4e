"""Click model jobs, from ranker embedding lookups to the full two-stage recommendation pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtrail.config import TOP_K
from viewtrail.models import ranker
from viewtrail.models.attention import AttentionBlock
from viewtrail.operators.joins import repartition_if_needed
from viewtrail.operators.metrics import area_under_curve, click_means, click_totals
from viewtrail.operators.requests import instance_rows
from viewtrail.plans.inputs import (
    read_item_vocabulary,
    read_logged_requests,
    retrieve_merged_top_k,
    load_item_embeddings,
    load_ranker_model,
    read_valid_examples,
)
from viewtrail.schemas import USER_FIELDS
from viewtrail.session import run_concurrently
from viewtrail.storage import checkpoint
from viewtrail.training.clicks import load_click_model, predict_clicks

ADDITIVE_BLOCK = AttentionBlock(additive=True, blinded=True, normalised=False)


def ranker_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranker vector for every item in the vocabulary."""
    embeddings = load_item_embeddings(spark, data_dir, vector_column="ranker_vec")
    return ranker.with_item_vectors(
        read_item_vocabulary(spark, data_dir).select("item_id"), embeddings
    )


def self_attention_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every history position of each valid test example with self-attention."""
    model = load_ranker_model(spark, data_dir, without=USER_FIELDS)
    return ranker.encode_history_positions(
        read_valid_examples(spark, data_dir, "test"), model
    )


def additive_attention_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each valid test example's history with the additive, masked, unnormalised attention block."""
    model = load_ranker_model(spark, data_dir, without=USER_FIELDS)
    return ranker.summarize_histories(
        read_valid_examples(spark, data_dir, "test"), model, ADDITIVE_BLOCK
    )


def candidate_attention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attention over the history positions for each label of each valid test example."""
    model = load_ranker_model(spark, data_dir, without=USER_FIELDS)
    return ranker.pool_history_by_candidate(
        read_valid_examples(spark, data_dir, "test"), model
    )


def click_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click probability for each label of each valid test example."""
    return ranker.score_clicks(
        read_valid_examples(spark, data_dir, "test"), load_ranker_model(spark, data_dir)
    )


def click_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranker's log loss (cross-entropy) on the test examples."""
    return (
        click_scores(spark, data_dir)
        .agg(*click_totals())
        .select("n_rows", "n_positive", *click_means())
    )


def click_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranker's AUC on the test examples, since loss alone does not measure ranking quality."""
    return area_under_curve(
        click_scores(spark, data_dir), ranker.round_logit(col("logit"))
    )


def score_with_click_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score test example labels and request candidates with a model saved by `train_click_model`."""
    model = load_click_model(spark, model_dir)
    test_examples = read_valid_examples(spark, data_dir, "test").withColumnRenamed(
        "example_id", "source_id"
    )
    instances = instance_rows(
        read_logged_requests(spark, data_dir).where("accepted")
    ).drop("status")
    requests = instances.withColumnsRenamed(
        {"request_id": "source_id", "hist_item_id": "hist_ids", "item_id": "label_ids"}
    )
    combined_df = test_examples.withColumns(
        {"source": lit("test"), "instance_no": lit(0)}
    ).unionByName(requests.withColumn("source", lit("request")))
    key_columns = ["source", "source_id", "instance_no"]
    scored_df = predict_clicks(model, combined_df, [*key_columns, "label_id"])
    return scored_df.select(
        *key_columns,
        col("label_no").alias("candidate_no"),
        col("label_id").alias("item_id"),
        "prob",
    )


def retrieve_then_rank(
    spark: SparkSession, data_dir: str, candidates: int = TOP_K, k: int = 10
) -> DataFrame:
    """Recommend in two stages: retrieve candidates by interest, then keep the top `k` by click probability."""

    def retrieve_candidates() -> DataFrame:
        top_k_df = retrieve_merged_top_k(spark, data_dir, candidates)
        retrieved_df = top_k_df.select(
            "example_id", col("hits.item_id").alias("retrieved")
        )
        return checkpoint(
            read_valid_examples(spark, data_dir, "test").join(
                retrieved_df.hint("merge"), "example_id"
            )
        )

    examples, model = run_concurrently(
        spark, retrieve_candidates, lambda: load_ranker_model(spark, data_dir)
    )
    return ranker.rerank(repartition_if_needed(examples, "example_id"), model, k)
