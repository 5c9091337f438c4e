"""Derive keys and display names from the catalog, which may contain multiple rows per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, spark_partition_id, struct

from viewtrail.functions.keys import (
    CATALOG_COLUMN_BY_FIELD,
    composite_key,
    get_product_id,
    item_key,
    store_key,
)
from viewtrail.functions.text import empty_to_null
from viewtrail.operators.joins import (
    MeasuredFrame,
    lookup_join,
    materialize_and_measure,
)
from viewtrail.operators.numbering import number_rows
from viewtrail.schemas import CATALOG_COLUMNS
from viewtrail.storage import checkpoint

NAME_COLUMNS = (
    "product_name",
    "category_name1",
    "category_name2",
    "category_name3",
    "brand_name",
)


def drop_drafts(catalog: DataFrame) -> DataFrame:
    """Filter out draft rows, which have a null `product_id`."""
    return catalog.where(col("product_id").isNotNull())


def get_distinct_keys(catalog: DataFrame) -> DataFrame:
    """Return distinct (item key, store key) pairs with row counts, flagging each product's canonical item key."""
    keys_df = (
        drop_drafts(catalog)
        .groupBy(
            item_key().alias("item_id"),
            store_key().alias("store_item_id"),
            "product_id",
        )
        .agg(count("*").alias("n_rows"))
    )
    canonical_keys = materialize_and_measure(
        get_product_keys(catalog).withColumnRenamed("item_id", "_greatest")
    )
    return lookup_join(keys_df, canonical_keys, ["product_id"]).select(
        *keys_df.columns, (col("item_id") == col("_greatest")).alias("is_greatest")
    )


def get_product_keys(catalog: DataFrame, with_store: bool = False) -> DataFrame:
    """Return one row per product with its canonical key (the maximum item or store key) as `item_id`."""
    key = store_key() if with_store else item_key()
    return drop_drafts(catalog).groupBy("product_id").agg(F.max(key).alias("item_id"))


def get_product_tokens(catalog: DataFrame, feature: str) -> DataFrame:
    """Return one row per product with its `feature` token (a key, the product ID or an attribute) as `item_id`.

    Attributes are taken from the row with the maximum item key and formatted as in a composite key.
    """
    if feature in ("item_id", "store_item_id"):
        return get_product_keys(catalog, with_store=feature == "store_item_id")
    if feature not in CATALOG_COLUMN_BY_FIELD:
        raise ValueError(
            f"{feature} is none of item_id, store_item_id, {', '.join(CATALOG_COLUMN_BY_FIELD)}"
        )
    token = (
        col(feature)
        if feature == "product_id"
        else composite_key(CATALOG_COLUMN_BY_FIELD[feature])
    )
    max_key_struct = F.max(struct(item_key(), token.alias("token")))
    return (
        drop_drafts(catalog)
        .groupBy("product_id")
        .agg(max_key_struct["token"].alias("item_id"))
    )


def with_display_names(
    df: DataFrame, catalog: DataFrame, key_column: str = "item_id"
) -> DataFrame:
    """Add the display names from each product's first SKU, or nulls if the product is not in the catalog."""
    nulls_last_fields = [
        field
        for name in ("sku_id", *NAME_COLUMNS)
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    names_df = (
        drop_drafts(catalog)
        .groupBy("product_id")
        .agg(F.min(struct(*nulls_last_fields)).alias("unit"))
        .select(
            col("product_id").cast("string").alias("_product"),
            *[f"unit.{name}" for name in NAME_COLUMNS],
        )
    )
    name_lookup = materialize_and_measure(names_df)
    keyed_df = df.withColumn("_product", get_product_id(key_column))
    # The shuffle join reads its input twice, so checkpoint it to avoid recomputing what may be an entire search.
    fact_df = keyed_df if name_lookup.fits_broadcast else checkpoint(keyed_df)
    return lookup_join(fact_df, name_lookup, ["_product"], "left").drop("_product")


def build_item_list(catalog: DataFrame, products: MeasuredFrame) -> DataFrame:
    """Return all catalog rows for the given products, numbered by descending `user_cnt`."""
    joined_df = lookup_join(
        catalog.select(*CATALOG_COLUMNS),
        products.select("product_id", "user_cnt"),
        ["product_id"],
    )
    keyed_df = joined_df.withColumns(
        {
            "item_id": item_key(),
            **{name: empty_to_null(col(name)) for name in ("sku_id", "product_name")},
        }
    )
    # Duplicate rows can be numbered in any order, so salt with the partition ID to spread them across partitions.
    salted_df = keyed_df.withColumn("_origin", spark_partition_id())
    sort_keys = [
        desc("user_cnt"),
        "product_id",
        "item_id",
        "sku_id",
        "product_name",
        *CATALOG_COLUMNS[3:],
        "_origin",
    ]
    return number_rows(salted_df, sort_keys, "row_no").select(
        "row_no", "user_cnt", "item_id", *CATALOG_COLUMNS
    )
