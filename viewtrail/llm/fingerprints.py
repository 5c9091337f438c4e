"""Document fingerprints from closed syncmers, in built-in functions only.

A k-mer of words is a closed syncmer if the smallest of its s-mers is its first or its last. That depends on the
k-mer alone, so a passage yields the same anchors in any context, and any k - s consecutive k-mers hold one.
(Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers", 2021.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    crc32,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtrail.llm.corpus import bind_once

# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u3040-\u9FFF]"


def _word_codes(text: Column) -> Column:
    """A number for each word. Splitting at a plain space is several times cheaper than matching words."""
    spaced = regexp_replace(
        regexp_replace(text, r"[\x09-\x0D]", " "), _UNSPACED_SCRIPT_PATTERN, " $0 "
    )
    return transform(array_remove(split(spaced, " "), ""), lambda word: crc32(word))


def closed_syncmers(text: Column, k: int = 6, s: int = 2) -> Column:
    """The anchors of a whole text in order: (position, hash), the word where a syncmer starts and its hash.

    A text too short to hold a syncmer, an empty one included, has the hash of all its words as its only anchor.
    Null is empty. An edge that ties for the smallest s-mer counts as smallest.
    """
    if not 0 < s < k:
        raise ValueError(f"Closed syncmers need 0 < s < k, not s={s} and k={k}")
    last = k - s

    def anchor(position: Column, value: Column) -> Column:
        return struct(position.alias("position"), value.alias("hash"))

    def smer_hashes(words: Column) -> Column:
        heads = F.slice(words, 1, greatest(size(words) - s + 1, lit(0)))
        return transform(
            heads,
            lambda word, at: xxhash64(word, *[words[at + n] for n in range(1, s)]),
        )

    def select(smers: Column) -> Column:
        def if_closed(first: Column, at: Column) -> Column:
            inner = [smers[at + n] for n in range(1, last)] or [first]
            is_closed = least(first, smers[at + last]) <= (
                least(*inner) if len(inner) > 1 else inner[0]
            )
            covering = [smers[at + n] for n in (*range(s, last, s), last)]
            return when(is_closed, anchor(at, xxhash64(first, *covering)))

        heads = F.slice(smers, 1, greatest(size(smers) - last, lit(0)))
        return F.filter(transform(heads, if_closed), lambda found: found.isNotNull())

    def anchors_of(words: Column) -> Column:
        whole = array(anchor(lit(0), xxhash64(words)))
        return bind_once(
            bind_once(smer_hashes(words), select),
            lambda found: when(size(found) > 0, found).otherwise(whole),
        )

    return bind_once(_word_codes(coalesce(text, lit(""))), anchors_of)


def with_fingerprints(docs: DataFrame, k: int = 6, s: int = 2) -> DataFrame:
    """Add `anchors`, the closed syncmers of `text`, in place of any column of that name.

    Each row is handled alone and without a shuffle: repeated rows stay, no rows give none, and nulls in other
    columns pass through.
    """
    return docs.withColumn("anchors", closed_syncmers(col("text"), k, s))


def fingerprint_similarity(anchors: Column, others: Column) -> Column:
    """The Jaccard similarity of two fingerprints' anchors, wherever they lie."""
    own, other = anchors["hash"], others["hash"]
    return size(array_intersect(own, other)) / size(array_union(own, other))


def matching_positions(anchors: Column, others: Column) -> Column:
    """(position, other_position) for each anchor that two fingerprints share, by position.

    A shared passage shows as a run with a constant difference. An anchor that repeats is matched once: its last
    occurrence in the first text with its first in the other.
    """

    def tagged(found: Column, side: int) -> Column:
        return transform(
            found,
            lambda one: struct(
                one["hash"].alias("hash"),
                lit(side).alias("side"),
                one["position"].alias("at"),
            ),
        )

    def pair_neighbours(merged: Column) -> Column:
        def with_next(one: Column, place: Column) -> Column:
            after = get(merged, place + 1)
            is_shared = (one["hash"] == after["hash"]) & (one["side"] < after["side"])
            return when(
                is_shared,
                struct(
                    one["at"].alias("position"), after["at"].alias("other_position")
                ),
            )

        return sort_array(
            F.filter(transform(merged, with_next), lambda pair: pair.isNotNull())
        )

    return bind_once(
        sort_array(concat(tagged(anchors, 0), tagged(others, 1))), pair_neighbours
    )


def fingerprint_digest(anchors: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits, for comparing whole fingerprints."""
    return lower(lpad(F.hex(xxhash64(anchors)), 16, "0"))
