"""Jobs that run the stored retrieval model, from embedding lookups to loss evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtrail.models import retrieval
from viewtrail.models.inputs import ITEM_WIDTHS, USER_WIDTHS
from viewtrail.models.retrieval import LEGACY_TOWER
from viewtrail.operators.embeddings import EmbeddingTable
from viewtrail.operators.metrics import softmax_by_segment
from viewtrail.plans.inputs import (
    read_item_vocabulary,
    load_item_embeddings,
    read_valid_examples,
    load_retrieval_model,
)
from viewtrail.schemas import USER_FIELDS
from viewtrail.sources.tables import read_stored_vectors
from viewtrail.storage import resolve_output_folder, replace_table

_SEGMENTS = ("user_type", "member_level")


def item_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export the L2-normalised retrieval vector for every item in the vocabulary."""
    vectors = retrieval.with_item_vectors(
        read_item_vocabulary(spark, data_dir),
        load_item_embeddings(spark, data_dir, model_dir),
    )
    return replace_table(
        vectors, resolve_output_folder(spark, output_dir, "item-vectors")
    )


def example_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all of the model's input embeddings for each valid test example."""
    embeddings = EmbeddingTable.of(
        read_stored_vectors(spark, data_dir, "retrieval_vec"), USER_WIDTHS | ITEM_WIDTHS
    )
    return retrieval.lookup_example_embeddings(
        read_valid_examples(spark, data_dir, "test"), embeddings
    )


def pool_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sum, mean and max pooling to the item vectors in each valid training example's history."""
    return retrieval.pool_history_embeddings(
        read_valid_examples(spark, data_dir, "train"),
        load_item_embeddings(spark, data_dir),
    )


def interest_capsules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest capsules from each valid test example's history."""
    model = load_retrieval_model(spark, data_dir, without=USER_FIELDS)
    return retrieval.compute_interest_capsules(
        read_valid_examples(spark, data_dir, "test"), model
    )


def routing_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace updates to the shared routing logits, treating all valid training examples as one batch."""
    model = load_retrieval_model(spark, data_dir, without=USER_FIELDS)
    return retrieval.trace_routing_logits(
        read_valid_examples(spark, data_dir, "train"), model
    )


def user_interest_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export one query vector per interest for each valid test example."""
    examples = read_valid_examples(spark, data_dir, "test")
    model = load_retrieval_model(spark, data_dir, model_dir)
    return replace_table(
        retrieval.compute_interest_rows(examples, model),
        resolve_output_folder(spark, output_dir, "user-vectors"),
    )


def legacy_interest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest vectors with the legacy single-layer user tower."""
    model = load_retrieval_model(spark, data_dir, tower=LEGACY_TOWER)
    return retrieval.compute_interest_rows(
        read_valid_examples(spark, data_dir, "test"), model, LEGACY_TOWER
    ).drop("raw_vec")


def label_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label-aware attention between each valid test example's target and its interests."""
    return retrieval.compute_label_attention(
        read_valid_examples(spark, data_dir, "test"),
        load_retrieval_model(spark, data_dir),
    )


def sampled_softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid test example's target against its negative samples."""
    return retrieval.score_labels(
        read_valid_examples(spark, data_dir, "test"),
        load_retrieval_model(spark, data_dir),
    )


def sampled_softmax_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute validation loss and accuracy overall, by user type and by member level."""
    examples = read_valid_examples(spark, data_dir, "test")
    model = load_retrieval_model(spark, data_dir, model_dir)
    return softmax_by_segment(
        retrieval.score_labels(examples, model, keep=_SEGMENTS), _SEGMENTS
    )
