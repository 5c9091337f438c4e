"""Shared job inputs: the filtered view log, valid examples, models, and search queries and corpora."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtrail.config import DEFAULT_DATASET, DatasetConfig
from viewtrail.models import ranker, retrieval
from viewtrail.models.inputs import ITEM_WIDTHS
from viewtrail.models.parameters import (
    Model,
    has_parameters,
    read_parameters,
    get_tensor_shapes,
)
from viewtrail.models.retrieval import CURRENT_TOWER, UserTower
from viewtrail.operators.catalog import with_display_names
from viewtrail.operators.embeddings import EmbeddingTable, repartition_compressed
from viewtrail.operators.examples import (
    is_valid_pair,
    filter_valid_examples,
    with_target_product,
)
from viewtrail.operators.interactions import FilteredViewLog, get_catalog_products
from viewtrail.operators.joins import materialize_and_measure, repartition_if_needed
from viewtrail.operators.requests import once_each, parse_requests
from viewtrail.operators.search import SearchCorpus, search_top_k
from viewtrail.operators.vocabularies import ordered_tokens
from viewtrail.session import run_concurrently
from viewtrail.sources.metadata import read_shape
from viewtrail.sources.tables import read_table, read_stored_vectors
from viewtrail.storage import shuffle_cleanup
from viewtrail.training.checkpoints import CheckpointManager


def read_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the view log and the product catalog."""
    return read_table(spark, data_dir, "product_views"), read_table(
        spark, data_dir, "product_catalog"
    )


def read_filtered_log(
    spark: SparkSession,
    data_dir: str,
    config: DatasetConfig = DEFAULT_DATASET,
    ranked: bool = False,
) -> FilteredViewLog:
    """Read the view log filtered to users and products that meet the thresholds, for jobs that need no item keys."""
    views, catalog = read_log(spark, data_dir)
    return FilteredViewLog.of(views, get_catalog_products(catalog), config, ranked)


def read_current_tokens(
    spark: SparkSession, data_dir: str, config: DatasetConfig
) -> DataFrame:
    """Return the tokens of the filtered users and products, before vocabulary IDs are assigned."""
    filtered_log = read_filtered_log(spark, data_dir, config)
    return ordered_tokens(
        filtered_log.profiles(),
        read_table(spark, data_dir, "product_catalog"),
        filtered_log.products,
    )


def read_valid_examples(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the 'train' or 'test' examples that are valid for the dataset's shape, partitioned across all cores."""
    examples = repartition_if_needed(
        read_table(spark, data_dir, f"{split}_examples"), "example_id"
    )
    return filter_valid_examples(examples, read_shape(spark, data_dir))


def read_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training examples without repartitioning, since training partitions them itself.

    Raises ValueError if the table is non-empty but no example is valid for the dataset's shape.
    """
    raw_examples = read_table(spark, data_dir, "train_examples")
    shape = read_shape(spark, data_dir)
    valid_examples = filter_valid_examples(raw_examples, shape)
    if valid_examples.isEmpty() and not raw_examples.isEmpty():
        expected_shape = (
            f"{shape.history_length} history keys and {shape.labels} labels"
        )
        raise ValueError(
            f"No training example in {data_dir} is valid with {expected_shape}"
        )
    return valid_examples


def read_logged_requests(
    spark: SparkSession,
    data_dir: str,
    history_length: int = DEFAULT_DATASET.history_length,
) -> DataFrame:
    """Read, deduplicate and parse the logged ranking requests."""
    return parse_requests(
        once_each(read_table(spark, data_dir, "rank_requests")),
        DatasetConfig(history_length=history_length),
    )


def read_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid context pairs without repartitioning, since training partitions them itself."""
    return read_table(spark, data_dir, "context_pairs").where(is_valid_pair())


def read_valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid context pairs, partitioned across all cores."""
    return repartition_if_needed(read_training_pairs(spark, data_dir), "pair_id")


def read_model_tables(
    spark: SparkSession, data_dir: str, vector_column: str, model_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read embeddings and layer weights from `model_dir` if given, otherwise from the input tables using `vector_column`.

    `model_dir` may be a bundle, a checkpoint, or a training job's directory, in which case its best checkpoint is used.
    """
    if model_dir is None:
        return read_stored_vectors(spark, data_dir, vector_column), read_table(
            spark, data_dir, "layer_weights"
        )
    is_saved_model = has_parameters(spark, model_dir)
    return read_parameters(
        spark,
        (
            model_dir
            if is_saved_model
            else CheckpointManager(spark, model_dir).latest().path
        ),
    )


def load_retrieval_tower(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> UserTower:
    """Return the user tower that the model in `model_dir` was trained with, or `CURRENT_TOWER` if none is given."""
    if model_dir is None:
        return CURRENT_TOWER
    return UserTower.from_shapes(
        get_tensor_shapes(
            read_model_tables(spark, data_dir, "retrieval_vec", model_dir)[1]
        )
    )


def load_retrieval_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    tower: UserTower | None = None,
    without: Sequence[str] = (),
) -> Model:
    """Load the retrieval model, skipping the vocabularies in `without`."""
    tower = tower or load_retrieval_tower(spark, data_dir, model_dir)
    return Model.of(
        *read_model_tables(spark, data_dir, "retrieval_vec", model_dir),
        tower.architecture.without(without),
    )


def load_ranker_model(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> Model:
    """Load the click ranker, skipping the vocabularies in `without`."""
    return Model.of(
        *read_model_tables(spark, data_dir, "ranker_vec"),
        ranker.ARCHITECTURE.without(without),
    )


def load_item_embeddings(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    vector_column: str = "retrieval_vec",
) -> EmbeddingTable:
    """Load only a model's item embeddings."""
    return EmbeddingTable.of(
        read_model_tables(spark, data_dir, vector_column, model_dir)[0], ITEM_WIDTHS
    )


def read_item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (item_id, vocab_id) for every item that the models can recommend.

    The rows are repartitioned because they are tiny and usually co-located, so the scan alone yields
    far too few tasks for computing their vectors.
    """
    tokens = read_table(spark, data_dir, "id_embeddings")
    items = tokens.where(col("feature") == "item_id").select(
        col("token").alias("item_id"), "vocab_id"
    )
    return items.repartition(max(tokens.rdd.getNumPartitions(), 1), "vocab_id")


def build_search_corpus(
    spark: SparkSession,
    data_dir: str,
    embeddings: EmbeddingTable,
    include_names: bool = False,
) -> SearchCorpus:
    """Build a corpus of item retrieval vectors, optionally with catalog names. Ties go to the smaller vocabulary ID."""
    items = read_item_vocabulary(spark, data_dir)
    if include_names:
        items = with_display_names(
            items, read_table(spark, data_dir, "product_catalog")
        )
    return SearchCorpus(
        materialize_and_measure(retrieval.with_item_vectors(items, embeddings)),
        "vocab_id",
    )


def build_queries_and_corpus(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    keep_cols: Sequence[str] = ("example_id",),
    tower: UserTower | None = None,
    per_interest: bool = True,
    include_names: bool = False,
) -> tuple[DataFrame, SearchCorpus]:
    """Build the queries for the valid test examples and the corpus to search.

    Each example yields one query per interest if `per_interest` is set, or a single multi-vector query otherwise.
    """
    model = load_retrieval_model(spark, data_dir, model_dir, tower)
    shape = read_shape(spark, data_dir)
    expected_length = model.layers["routing"].shape[1]
    actual_length = shape.history_length
    if expected_length != actual_length:
        raise ValueError(
            f"The model takes histories of {expected_length} keys, but those in {data_dir} have {actual_length}"
        )
    valid_examples = filter_valid_examples(
        read_table(spark, data_dir, "test_examples"), shape
    )
    # Extract the target first to avoid shuffling the labels.
    projected = with_target_product(valid_examples).drop(
        *{"label_ids", "target_product"}.difference(keep_cols)
    )
    # Join-based lookups materialize the examples. Otherwise every routing pass would have to recompress them.
    examples = (
        repartition_compressed if model.embeddings.joined else repartition_if_needed
    )(projected, "example_id")
    compute_vectors = (
        retrieval.compute_interest_rows
        if per_interest
        else retrieval.compute_interest_vectors
    )
    with shuffle_cleanup(spark):
        queries, corpus = run_concurrently(
            spark,
            lambda: compute_vectors(examples, model, tower, keep_cols).drop("raw_vec"),
            lambda: build_search_corpus(
                spark, data_dir, model.embeddings, include_names
            ),
        )
    return queries, corpus


def retrieve_merged_top_k(
    spark: SparkSession, data_dir: str, k: int, model_dir: str | None = None
) -> DataFrame:
    """Retrieve each valid test example's top `k` `hits` across all its interests, in one search to avoid a shuffle."""
    queries, corpus = build_queries_and_corpus(
        spark, data_dir, model_dir, per_interest=False
    )
    return search_top_k(queries, corpus.showing("item_id"), k, repeats=True)
