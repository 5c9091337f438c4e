"""Generate and verify Jaccard join candidate pairs using prefix, length, positional and suffix filters.

Sets are (node, size, tokens, bitmap) rows from `shingle_sets.build_ranked_sets`. A posting is one token of a set's
prefix, with `rest` counting the tokens from that position onward. (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008.)
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from viewtrail.llm.corpus import join_aggregate
from viewtrail.llm.shingle_sets import BITMAP_WORDS

PAIR_COLUMNS = ["node", "other"]
_TILE_POSTINGS = 512
_SUFFIX_PARTS = 8


def prefix_length(threshold: Fraction) -> Column:
    """Return the number of shared tokens in a set's prefix. A set with none cannot match any other set."""
    min_overlap = (
        call_function(
            "div", col("size") * threshold.numerator - 1, lit(threshold.denominator)
        )
        + 1
    )
    return (size("tokens") - min_overlap + 1).cast("int")


def prefix_postings(
    sets: DataFrame, labels: DataFrame | None, threshold: Fraction
) -> DataFrame:
    """Return (token, rest, node, size, shared, bitmap, label) postings. Sets sharing a label are already connected."""
    prefix = F.slice("tokens", 1, prefix_length(threshold))
    prefixes = sets.select(
        "node", "size", "bitmap", size("tokens").alias("shared"), prefix.alias("prefix")
    )
    label = col("node") if labels is None else coalesce("label", "node")
    return (
        (prefixes if labels is None else prefixes.join(labels, "node", "left"))
        .select("*", posexplode("prefix").alias("place", "token"))
        .withColumns({"rest": col("shared") - col("place"), "label": label})
        .drop("prefix", "place")
    )


def _passes_length_and_position_filters(
    one: Column, other: Column, threshold: Fraction
) -> Column:
    """Check that two postings have different labels and pass the length and positional filters.

    The positional filter treats the postings' token as the first one their sets have in common.
    """
    p, q = threshold.numerator, threshold.denominator
    passes_length = q * least(one["size"], other["size"]) >= p * greatest(
        one["size"], other["size"]
    )
    passes_position = (p + q) * least(one["rest"], other["rest"]).cast(
        "bigint"
    ) >= p * (one["size"] + other["size"])
    return (one["label"] != other["label"]) & passes_length & passes_position


def _passes_bitmap_filter(one: Column, other: Column, threshold: Fraction) -> Column:
    """Check whether two sets can reach the threshold, using bitmap Hamming distance as a lower bound on differing tokens."""
    p, q = threshold.numerator, threshold.denominator
    hamming_distance = sum(
        bit_count(one["bitmap"][i].bitwiseXOR(other["bitmap"][i]))
        for i in range(BITMAP_WORDS)
    )
    twice_max_overlap = (one["shared"] + other["shared"] - hamming_distance).cast(
        "bigint"
    )
    return (p + q) * twice_max_overlap >= 2 * p * (one["size"] + other["size"])


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    node_cols = ("one.node", "other.node")
    return joined.select(
        least(*node_cols).alias("node"), greatest(*node_cols).alias("other")
    ).distinct()


def pivot_pairs(
    postings: DataFrame, pivot_order: Column, threshold: Fraction
) -> DataFrame:
    """Generate candidates in linear time by pairing each token's sets with one pivot, the first by `pivot_order`."""
    fields = ("node", "size", "rest", "label")
    pivots = postings.groupBy("token").agg(
        F.min(struct(pivot_order.alias("preference"), *fields)).alias("other")
    )
    joined = join_aggregate(
        postings.select("token", struct(*fields).alias("one")), pivots, ["token"]
    )
    return _distinct_pairs(
        joined.where(
            _passes_length_and_position_filters(col("one"), col("other"), threshold)
        )
    )


def unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of tokens with multiple labels, adding each token's posting count (`total`), most
    frequent label (`major`), and count of postings with any other label (`minor`)."""
    label_counts = postings.groupBy("token", "label").count()
    token_stats = label_counts.groupBy("token").agg(
        F.sum("count").alias("total"),
        F.max(struct("count", "label"))["label"].alias("major"),
        (F.sum("count") - F.max("count")).alias("minor"),
    )
    return join_aggregate(postings, token_stats.where(col("minor") > 0), ["token"])


def remaining_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all candidate pairs from `unresolved_postings` that have different labels and pass the filters.

    Postings with a token's most frequent label are not compared with each other. Long posting lists are tiled.
    """
    posting = struct("node", "size", "rest", "label", "shared", "bitmap")

    def assign_tiles(
        df: DataFrame, alias: str, own_count_col: str, other_count_col: str
    ) -> DataFrame:
        tile_counts = {
            name: ceil(col(name) / _TILE_POSTINGS)
            for name in (own_count_col, other_count_col)
        }
        return df.select(
            "token",
            "major",
            posting.alias(alias),
            pmod(xxhash64("node"), tile_counts[own_count_col]).alias(
                f"{own_count_col}_tile"
            ),
            explode(
                sequence(lit(0).cast("bigint"), tile_counts[other_count_col] - 1)
            ).alias(f"{other_count_col}_tile"),
        )

    minority = assign_tiles(
        postings.where(col("label") != col("major")), "one", "minor", "total"
    )
    joined = minority.join(
        assign_tiles(postings, "other", "total", "minor"),
        ["token", "major", "minor_tile", "total_tile"],
    )
    one, other = col("one"), col("other")
    is_canonical_order = (other["label"] == col("major")) | (
        one["node"] < other["node"]
    )
    return _distinct_pairs(
        joined.where(
            is_canonical_order
            & _passes_length_and_position_filters(one, other, threshold)
            & _passes_bitmap_filter(one, other, threshold)
        )
    )


def verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, other, similarity) with each pair's exact Jaccard similarity, or null if below the threshold."""
    token_sets = sets.select("node", "size", "tokens")
    joined = pairs.join(token_sets, "node").join(
        token_sets.toDF("other", "other_size", "other_tokens"), "other"
    )
    return joined.mapInArrow(
        partial(_verify_batches, threshold),
        "node bigint, other bigint, similarity double",
    )


def _verify_batches(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total_sizes = (
            batch["size"].to_numpy() + batch["other_size"].to_numpy()
        ).tolist()
        node_tokens, other_tokens = (
            (tokens.values.to_numpy() for tokens in batch[name])
            for name in ("tokens", "other_tokens")
        )
        similarities = pa.array(
            map(
                partial(_similarity, threshold), node_tokens, other_tokens, total_sizes
            ),
            pa.float64(),
        )
        yield batch.select(PAIR_COLUMNS).append_column("similarity", similarities)


def _similarity(
    threshold: Fraction, one: np.ndarray, other: np.ndarray, total_size: int
) -> float | None:
    min_overlap = -(
        -threshold.numerator
        * total_size
        // (threshold.numerator + threshold.denominator)
    )
    if suffix_overlap_bound(one, other) < min_overlap:
        return None
    overlap = np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def suffix_overlap_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted token arrays.

    Both arrays are split at the same tokens, and each pair of segments overlaps by at most the shorter one's length.
    """
    other_splits = np.arange(_SUFFIX_PARTS + 1) * len(other) // _SUFFIX_PARTS
    one_splits = np.append(one.searchsorted(other[other_splits[:-1]]), len(one))
    return int(
        np.minimum(
            other_splits[1:] - other_splits[:-1], one_splits[1:] - one_splits[:-1]
        ).sum()
    )
