"""Validate labelled examples and reshape them into model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    isnull,
    posexplode,
    reverse,
    size,
    transform,
    when,
)

from viewtrail.config import DEFAULT_DATASET, DatasetConfig
from viewtrail.functions.arrays import is_full_list
from viewtrail.functions.keys import (
    ITEM_KEY_FIELDS,
    get_product_id,
    get_key_field,
    split_key,
    padding_key,
    get_numeric_product_id,
)
from viewtrail.operators.joins import lookup_join, measure
from viewtrail.operators.numbering import number_rows, compute_running_totals
from viewtrail.schemas import USER_FIELDS
from viewtrail.storage import checkpoint_to_parquet

VALID = "valid"
# Context keys per pair: one positive seen near the target, followed by two negatives.
PAIR_CONTEXTS = 3


def validation_status(config: DatasetConfig = DEFAULT_DATASET) -> Column:
    """Return an example's first schema violation, or 'valid' if it has none."""
    user_id_is_null, user_type_is_null, member_level_is_null = map(isnull, USER_FIELDS)
    return (
        when(user_id_is_null | user_type_is_null | member_level_is_null, "bad_user")
        .when(~is_full_list("hist_ids", config.history_length), "bad_history")
        .when(~is_full_list("label_ids", config.labels), "bad_labels")
        .when(col("hist_len").between(1, config.history_length), VALID)
        .otherwise("bad_length")
    )


def filter_valid_examples(
    examples: DataFrame, config: DatasetConfig = DEFAULT_DATASET
) -> DataFrame:
    """Return the examples that pass schema validation."""
    return examples.where(validation_status(config) == VALID)


def with_example_id(records: DataFrame) -> DataFrame:
    """Add `example_id`, the zero-based record index across all files, ordered by file path."""
    checkpointed = checkpoint_to_parquet(records, "records")
    file_counts = checkpointed.groupBy("file_path").agg(
        count("*").alias("_size"), count("*").alias("_end")
    )
    joined = lookup_join(
        checkpointed,
        measure(compute_running_totals(file_counts, "file_path", ["_end"])),
        ["file_path"],
    )
    return joined.select(
        (col("_end") - col("_size") + col("record_no")).alias("example_id"),
        *records.columns,
    )


def is_valid_pair() -> Column:
    """Check that a context pair has a target and all of its context keys."""
    return col("target_id").isNotNull() & is_full_list("context_ids", PAIR_CONTEXTS)


def target_key() -> Column:
    """Return the key of the clicked item, which is the example's first label."""
    return get("label_ids", 0)


def with_input_names(examples: DataFrame) -> DataFrame:
    """Add the history, target and negatives under the retrieval model's input names."""
    negatives = F.slice("label_ids", 2, size("label_ids"))
    return examples.withColumns(
        {
            "hist_item_id": col("hist_ids"),
            "item_id": target_key(),
            "neg_item_id": negatives,
        }
    )


def with_target_product(examples: DataFrame) -> DataFrame:
    """Add `target_product`, the ground truth for evaluating retrieved items."""
    return examples.withColumn("target_product", get_product_id(target_key()))


def rank_targets_by_popularity(examples: DataFrame) -> DataFrame:
    """Assign each `target_product` a one-based `popular_rank` by descending frequency, breaking ties by code point."""
    counts = with_target_product(examples).groupBy("target_product").count()
    return number_rows(
        counts, [desc("count"), "target_product"], "popular_rank", start=1
    ).drop("count")


def get_distinct_item_ids(examples: DataFrame) -> DataFrame:
    """Return each distinct `item_id` in the examples' histories and labels, excluding padding."""
    keys = array_remove(
        concat(F.slice("hist_ids", 1, col("hist_len")), "label_ids"), padding_key()
    )
    return examples.select(explode(keys).alias("item_id")).distinct()


def click_label(label_index_col: str = "label_no") -> Column:
    """Return 1 for the first label (the clicked item) and 0 for the negatives."""
    return (col(label_index_col) == 0).cast("int")


def to_retrieval_inputs(examples: DataFrame) -> DataFrame:
    """Split labels into target and negatives, and reverse histories that a legacy writer left-padded."""
    is_left_padded = (element_at("hist_ids", 1) == padding_key()) & (
        element_at("hist_ids", -1) != padding_key()
    )
    return with_input_names(examples).select(
        "example_id",
        *USER_FIELDS,
        when(is_left_padded, reverse("hist_ids"))
        .otherwise(col("hist_ids"))
        .alias("hist_item_id"),
        "hist_len",
        "item_id",
        "neg_item_id",
        is_left_padded.alias("was_reversed"),
    )


def to_pointwise_rows(
    examples: DataFrame, keep_cols: Sequence[str] = ("example_id",)
) -> DataFrame:
    """Explode examples into one row per label, splitting history and label keys into one column per field.

    `keep_cols` lists additional columns to keep, and may include `label_id`, the label's full key.
    """

    def get_history_field(index: int) -> Column:
        return transform("hist_ids", lambda key: get_key_field(key, index))

    history_columns = {
        f"hist_{field}": get_history_field(index)
        for index, field in enumerate(ITEM_KEY_FIELDS)
    }
    return (
        examples.withColumns(history_columns)
        .select("*", posexplode("label_ids").alias("label_no", "label_id"))
        .select(
            *keep_cols,
            "label_no",
            *USER_FIELDS,
            *history_columns,
            col("hist_len").alias("seq_length"),
            *[
                get_key_field("label_id", index).alias(field)
                for index, field in enumerate(ITEM_KEY_FIELDS)
            ],
            click_label().alias("y"),
        )
    )


def count_item_occurrences(examples: DataFrame) -> DataFrame:
    """Return each distinct item key with its fields and its counts as history entry, target and negative."""
    position = col("place")
    num_labels = col("labels")
    return (
        examples.select(
            size("label_ids").alias("labels"),
            posexplode(concat("label_ids", "hist_ids")).alias("place", "item_id"),
        )
        .groupBy("item_id")
        .agg(
            split_key("item_id").alias("pieces"),
            get_numeric_product_id("item_id").alias("product_no"),
            count_if(position >= num_labels).alias("n_history"),
            count_if(position == 0).alias("n_target"),
            count_if((position > 0) & (position < num_labels)).alias("n_negative"),
        )
    )


def explode_histories(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per history entry, in order, followed by a row for the target."""
    keys = array_append(F.slice("hist_ids", 1, col("hist_len")), target_key())
    return examples.select(
        "example_id", "hist_len", posexplode(keys).alias("pos", "item_id")
    ).select(
        "example_id",
        "pos",
        (col("pos") == col("hist_len")).alias("is_target"),
        "item_id",
    )
