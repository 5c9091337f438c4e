"""Near-duplicate detection using an exact n-gram Jaccard self-join and connected components."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewtrail.llm import prefix_filter
from viewtrail.llm.components import connected_components
from viewtrail.llm.corpus import (
    content_hash,
    join_aggregate,
    unused_column_names,
    text_or_empty,
)
from viewtrail.llm.prefix_filter import PAIR_COLUMNS
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.shingle_sets import build_ranked_sets, with_set_sizes

# At about this many comparisons per posting, comparing all remaining pairs is as cheap as another pivot round.
_COMPARISONS_PER_POSTING = 32


class JaccardJoin:
    """Matches documents (doc_id, text) whose `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is one shingle.
    A null or empty text has no shingles and matches nothing, not even its duplicates. Identical texts are
    deduplicated before the join, so duplicate rows share a result. `doc_id` may be null or non-unique; a component
    with only null ids gets a null id. Other columns are ignored, and empty input gives empty output.

    The constructor eagerly shingles and ranks the corpus; each method then computes the edges it needs.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0 and at most at 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._scratch = ScratchDirectory(docs.sparkSession, "jaccard-join")

        distinct_texts = docs.groupBy(text_or_empty().alias("text")).agg(
            F.min("doc_id").alias("first_id")
        )
        # Node ids only need to be unique, and are stable once the table is written.
        with_ids = distinct_texts.withColumns(
            {"blob": content_hash(), "node": monotonically_increasing_id()}
        )
        texts = self._scratch.store(with_set_sizes(with_ids, shingle_words))
        self._nodes = self._scratch.store(
            texts.select("node", "blob", "first_id", "size")
        )
        self._sets = self._scratch.store(
            build_ranked_sets(texts, shingle_words).where(
                prefix_filter.prefix_length(self._threshold) > 0
            )
        )
        self._scratch.discard(texts)

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id) per input row, identifying each component by its smallest id."""
        members = self._docs.select("doc_id", content_hash().alias("blob")).join(
            self._groups, "blob"
        )
        component_id = when(col("size") > 0, col("component_id")).otherwise(
            col("doc_id")
        )
        return members.select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def without_duplicates(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the smallest id per component and all input columns."""
        blob_col, id_col = join_keys = unused_column_names(self._docs, "blob", "id")
        keyed_docs = self._docs.withColumns(
            {blob_col: content_hash(), id_col: xxhash64("doc_id")}
        )
        representatives = self._groups.where("leads AND size > 0").select(
            col("blob").alias(blob_col), xxhash64("first_id").alias(id_col)
        )
        blank_docs = self._docs.where(~text_or_empty().rlike(r"[^\x20\x09-\x0D]"))
        return (
            keyed_docs.join(representatives, join_keys, "left_semi")
            .dropDuplicates(join_keys)
            .drop(*join_keys)
            .union(blank_docs)
        )

    def pairs(self) -> DataFrame:
        """Return (doc_id, other_id, similarity) for each matching pair of distinct texts, using their smallest ids.

        A cluster of n near duplicates has up to n * (n - 1) / 2 pairs; `components` avoids that quadratic cost.
        """
        postings = self._scratch.store(
            prefix_filter.unresolved_postings(self._postings(None))
        )
        edges = self._verified(
            prefix_filter.remaining_pairs(postings, self._threshold)
        ).dropna()
        self._scratch.discard(postings)
        ids = self._nodes.select("node", "first_id")
        edges_with_ids = edges.join(ids, "node").join(
            ids.toDF("other", "second_id"), "other"
        )
        sorted_ids = sort_array(array("first_id", "second_id"))
        return edges_with_ids.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        )

    @cached_property
    def _groups(self) -> DataFrame:
        """One row per distinct text, with its component's smallest id. `leads` marks the component's representative."""
        nodes = self._nodes.join(self._connect(), "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
        sort_key = struct(isnull("first_id"), "first_id", "blob")
        joined = join_aggregate(
            nodes,
            nodes.groupBy("label").agg(F.min(sort_key).alias("leader")),
            ["label"],
        )
        is_representative = col("blob") == col("leader.blob")
        return self._scratch.store(
            joined.select(
                "blob",
                "first_id",
                "size",
                col("leader.first_id").alias("component_id"),
                is_representative.alias("leads"),
            )
        )

    def _connect(self) -> DataFrame:
        """Label the nodes by component without comparing sets that are already known to be connected.

        Comparing each set with one pivot per prefix token connects a large cluster of near duplicates in linear time.
        Pivot rounds repeat while they are cost-effective. All remaining cross-component candidates are then verified,
        so no edge that could change a component is missed, and no pair is verified twice.
        """
        threshold = self._threshold
        scratch = self._scratch
        # Pivot on the set with the fewest rarer tokens, as it is closest to what the cluster has in common.
        checked_pairs = self._verified(
            prefix_filter.pivot_pairs(
                self._postings(None), col("size") - col("rest"), threshold
            )
        )
        labels = connected_components(
            checked_pairs.dropna().select(*PAIR_COLUMNS), scratch
        )
        prev_comparisons = math.inf
        for iteration in count():
            postings = scratch.store(
                prefix_filter.unresolved_postings(self._postings(labels))
            )
            n_postings, n_comparisons = postings.agg(
                F.count("*"), coalesce(F.sum("minor"), lit(0))
            ).first()
            is_last = (
                n_comparisons <= _COMPARISONS_PER_POSTING * n_postings
                or 2 * n_comparisons > prev_comparisons
            )
            if is_last:
                candidates = prefix_filter.remaining_pairs(postings, threshold)
            else:
                minority_first = struct(
                    col("label") == col("major"), xxhash64("node", lit(iteration))
                )
                candidates = prefix_filter.pivot_pairs(
                    postings, minority_first, threshold
                )
            new_pairs = self._verified(
                candidates.join(checked_pairs, PAIR_COLUMNS, "left_anti")
            )
            scratch.discard(postings)
            edges = new_pairs.dropna().select(*PAIR_COLUMNS)
            if edges.count():
                labels = connected_components(labels.union(edges), scratch)
            if is_last:
                return labels
            checked_pairs = checked_pairs.union(new_pairs)
            prev_comparisons = n_comparisons

    def _postings(self, labels: DataFrame | None) -> DataFrame:
        return prefix_filter.prefix_postings(self._sets, labels, self._threshold)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return self._scratch.store(
            prefix_filter.verify(pairs, self._sets, self._threshold)
        )
