"""Feature definitions: a model's input columns and the vocabularies of their tokens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType

from viewtrail.functions.keys import SEPARATOR, split_key


@dataclass(frozen=True)
class SparseFeature:
    """A column of tokens or token lists.

    Attributes:
        name: The column name.
        vocabulary: The vocabulary used for token lookup, defaulting to `name`. Features may share one.
        attributes: For composite keys, the vocabulary of each key field, in order.
        masked: Whether a composite key is represented only by its fields, with no slot for the full key.
        separator: The delimiter between key fields.
        dtype: The token data type. Non-string tokens are cast to strings for lookup.
        width: The embedding dimension of each slot, for models built from feature definitions.
        combiner: How a value's slot vectors are combined: 'concat', using the fallback vector for unknown
            tokens, or the 'mean' of the known ones.
        pooling: How a list's vectors are pooled: 'sum', 'mean' or 'max'. If None, each entry keeps its own vector.
    """

    name: str
    vocabulary: str | None = None
    attributes: tuple[str, ...] = ()
    masked: bool = False
    separator: str = SEPARATOR
    dtype: str = "string"
    width: int | None = None
    combiner: str = "concat"
    pooling: str | None = None

    def __post_init__(self) -> None:
        if self.combiner not in ("concat", "mean") or self.pooling not in (
            None,
            "sum",
            "mean",
            "max",
        ):
            raise ValueError(
                f"{self.name}: unknown combiner {self.combiner!r} or pooling {self.pooling!r}"
            )
        if self.attributes and self.dtype != "string":
            raise ValueError(f"{self.name}: only a string feature can have attributes")
        if self.masked and not self.attributes:
            raise ValueError(
                f"{self.name}: a masked feature needs attributes to stand for it"
            )

    @property
    def slots(self) -> tuple[str, ...]:
        """The vocabularies used to look up a value: one per key field, then the feature's own unless masked."""
        return (
            self.attributes
            if self.masked
            else (*self.attributes, self.vocabulary or self.name)
        )

    def values(self, df: DataFrame) -> Column:
        """Return the column as an array of strings, wrapping scalars in a single-element array."""
        is_list = isinstance(df.schema[self.name].dataType, ArrayType)
        return (col(self.name) if is_list else array(self.name)).cast("array<string>")

    def tokens(self, value_col: str) -> Column:
        """Return an array of (feature, token) structs, one per slot of the value in `value_col`."""
        fields = (
            [split_key(value_col, len(self.attributes), self.separator)]
            if self.attributes
            else []
        )
        tokens = concat(*fields, *([] if self.masked else [array(value_col)]))
        return arrays_zip(lit(list(self.slots)).alias("feature"), tokens.alias("token"))


@dataclass(frozen=True)
class DenseFeature:
    """A numeric column passed to the model unchanged: a scalar or a list of `width` numbers."""

    name: str
    dtype: str = "int"
    width: int = 1

    def __post_init__(self) -> None:
        if self.dtype == "string":
            raise ValueError(f"{self.name}: a dense feature cannot be a string")


Feature = SparseFeature | DenseFeature


def sparse_features(features: Sequence[Feature]) -> list[SparseFeature]:
    return [feature for feature in features if isinstance(feature, SparseFeature)]


def vocabulary_names(features: Sequence[Feature]) -> list[str]:
    """Return the distinct vocabulary names used by the features, in order of first use."""
    return list(
        dict.fromkeys(
            slot for feature in sparse_features(features) for slot in feature.slots
        )
    )


def select_features(
    df: DataFrame, features: Sequence[Feature], *keep_cols: str
) -> DataFrame:
    """Select `keep_cols` and the feature columns, after validating that each feature exists with its declared type."""
    for feature in features:
        actual_dtype = dict(df.dtypes).get(feature.name)
        if actual_dtype not in (feature.dtype, f"array<{feature.dtype}>"):
            raise ValueError(
                f"{feature.name} is declared as {feature.dtype}, but the rows have {actual_dtype}"
            )
    return df.select(*keep_cols, *[feature.name for feature in features])


def get_distinct_tokens(
    df: DataFrame, features: Sequence[SparseFeature], *group_cols: str
) -> DataFrame:
    """Return the distinct (feature, token) pairs in `df` for each combination of `group_cols`."""
    inputs = posexplode(array(*[feature.values(df) for feature in features])).alias(
        "_input", "_values"
    )
    values = (
        df.select(*group_cols, inputs)
        .select(*group_cols, "_input", explode("_values").alias("_value"))
        .distinct()
    )
    slots = [
        when(col("_input") == index, feature.tokens("_value"))
        for index, feature in enumerate(features)
    ]
    return (
        values.select(*group_cols, inline(coalesce(*slots)))
        .where(col("token").isNotNull())
        .distinct()
    )
