"""Composite item keys: a product ID and its attributes concatenated into one token."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    concat_ws,
    lit,
    size,
    split,
    substring_index,
    when,
)

SEPARATOR = "_"
MISSING_FIELD_VALUE = "None"

# Feature names of the fields in each key, in order.
ITEM_KEY_FIELDS = (
    "product_id",
    "first_class_id",
    "second_class_id",
    "third_class_id",
    "brand_id",
)
STORE_KEY_FIELDS = (
    "product_id",
    "store_id",
    "first_class_id",
    "second_class_id",
    "third_class_id",
    "brand_id",
)
_KEY_FIELDS = {"item_id": ITEM_KEY_FIELDS, "store_item_id": STORE_KEY_FIELDS}

CATALOG_COLUMN_BY_FIELD = {
    "product_id": "product_id",
    "store_id": "store_id",
    "first_class_id": "category_id1",
    "second_class_id": "category_id2",
    "third_class_id": "category_id3",
    "brand_id": "brand_id",
}


def padding_key(num_fields: int = len(ITEM_KEY_FIELDS)) -> str:
    """Return the key used to pad unused history positions, with a zero in every field."""
    return SEPARATOR.join("0" * num_fields)


def padding_token(feature: str) -> str:
    """Return a feature's padding token: an all-zero key for composite features, otherwise a single zero."""
    return padding_key(len(_KEY_FIELDS.get(feature, [feature])))


def composite_key(*columns: str) -> Column:
    """Concatenate columns into a key. Null and empty values get a placeholder to preserve field positions."""
    values = [col(name).cast("string") for name in columns]
    return concat_ws(
        SEPARATOR,
        *[when(value != "", value).otherwise(MISSING_FIELD_VALUE) for value in values],
    )


def item_key() -> Column:
    """Build the item key for a catalogue row."""
    return composite_key(*[CATALOG_COLUMN_BY_FIELD[field] for field in ITEM_KEY_FIELDS])


def store_key() -> Column:
    """Build the store key for a catalogue row: the item key with the store ID inserted as the second field."""
    return composite_key(
        *[CATALOG_COLUMN_BY_FIELD[field] for field in STORE_KEY_FIELDS]
    )


def split_key(
    key: Column | str,
    num_fields: int = len(ITEM_KEY_FIELDS),
    separator: str = SEPARATOR,
) -> Column:
    """Split a key into exactly `num_fields` fields, truncating or padding with empty strings as needed."""
    padded = concat(key, lit(separator * num_fields))
    return F.slice(split(padded, re.escape(separator), num_fields + 1), 1, num_fields)


def get_key_field(key: Column | str, index: int) -> Column:
    """Return the field that `split_key` gives at `index`, without splitting the whole key."""
    prefix = substring_index(concat(key, lit(SEPARATOR * index)), SEPARATOR, index + 1)
    return substring_index(prefix, SEPARATOR, -1)


def get_product_id(key: Column | str) -> Column:
    """Extract the product ID from a key as a string."""
    return substring_index(key, SEPARATOR, 1)


def get_numeric_product_id(key: Column | str) -> Column:
    """Extract the product ID as a bigint. Returns null unless it is 1 to 18 digits, so the cast cannot overflow."""
    product_id = get_product_id(key)
    return when(product_id.rlike(r"\A[0-9]{1,18}\z"), product_id.cast("bigint"))


def pad_keys(keys: str, length: int, padding: Column | None = None) -> Column:
    """Right-pad an array column to `length`, using the item padding key by default."""
    pad_count = length - size(keys)
    pad_values = array_repeat(
        lit(padding_key()) if padding is None else padding, pad_count
    )
    return when(pad_count > 0, concat(keys, pad_values)).otherwise(col(keys))
