"""Task-local top-k search: score a batch of queries against bounded blocks of items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtrail.tensors import (
    as_lists,
    as_matrix,
    as_structs,
    list_lengths,
    lengths_to_segment_ids,
    positions_in_segments,
)

_ITEMS_PER_SLAB = 16_384
_QUERIES_PER_PASS = 2_048
_MAX_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class RankingConfig:
    """Options that control which items are returned for each query.

    Attributes:
        k: Maximum number of hits per query.
        apart: Optional exclusion column. Items with the same value as the query in this column are skipped.
        repeats: For multi-vector queries, whether to rank an item once per vector instead of by its maximum score.
    """

    k: int
    apart: str | None = None
    repeats: bool = False


def to_query_tensor(vec: pa.Array, width: int) -> np.ndarray:
    """Convert a column with one vector or a list of vectors per query to a (query, vector, element) tensor."""
    return as_matrix(
        vec.flatten() if pa.types.is_list(vec.type.value_type) else vec
    ).reshape(len(vec), -1, width)


class ItemScan:
    """Top-k search over an in-memory table of items.

    A float32 pass selects every candidate for a query's top k, allowing for worst-case rounding error.
    Only those candidates are rescored in float64 and sorted.
    """

    def __init__(
        self, items: pa.Table, tie_break: str, ranking: RankingConfig, by_cell: bool
    ) -> None:
        items = items.sort_by(tie_break)
        self.ranking, self.by_cell = ranking, by_cell
        self.fields = {
            name: items[name].combine_chunks()
            for name in items.column_names
            if name != "vec"
        }
        self.vectors = as_matrix(items["vec"])
        self.longest = np.linalg.norm(self.vectors, axis=1).max(initial=0)
        self.groups = (
            self.fields[ranking.apart].dictionary_encode(null_encoding="encode")
            if ranking.apart
            else None
        )
        cells = items["cell"].to_numpy() if by_cell else np.zeros(len(items), int)
        eligible_idx = self._eligible() if len(items) else cells
        self.slabs = [
            (cell, slab, self.vectors[slab].astype(np.float32))
            for cell, positions in _positions_by_value(cells[eligible_idx]).items()
            for slab in np.array_split(
                eligible_idx[positions], -(-len(positions) // _ITEMS_PER_SLAB)
            )
        ]

    def _eligible(self) -> np.ndarray:
        """Return indices of items that can reach a top k. Duplicate vectors always tie, so only the first few can."""
        buffers = [None, pa.py_buffer(self.vectors)]
        vector_bytes = pa.Array.from_buffers(
            pa.binary(self.vectors[0].nbytes), len(self.vectors), buffers
        )
        vector_ids = (
            vector_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        k = self.ranking.k
        if self.groups is None:
            return np.flatnonzero(_count_prior_occurrences(vector_ids) < k)
        # A query excludes one group, so keeping 2k duplicates with at most k per group still leaves it k.
        capped_idx = np.flatnonzero(
            _count_prior_occurrences(
                vector_ids * len(vector_ids) + self.groups.indices.to_numpy()
            )
            < k
        )
        return capped_idx[_count_prior_occurrences(vector_ids[capped_idx]) < 2 * k]

    def hits(self, queries: pa.RecordBatch) -> pa.Array:
        """Return each query's top-k hits as a list of item columns plus `score`, in descending score order."""
        return pa.concat_arrays(
            [
                self._best(queries[chunk])
                for chunk in _chunk_slices(len(queries), _QUERIES_PER_PASS)
            ]
        )

    def _best(self, queries: pa.RecordBatch) -> pa.Array:
        counts, item_idx, scores = self.ranked(queries)
        fields = {name: values.take(item_idx) for name, values in self.fields.items()}
        return as_lists(as_structs({**fields, "score": scores}), counts)

    def ranked(
        self, queries: pa.RecordBatch, prior_scores: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the hit count per query, and the item indices and scores of all hits flattened in query order.

        `prior_scores` holds each query's top-k scores from other items. Items that cannot enter that top k may be pruned.
        """
        query_idx = np.zeros(0, int)
        item_idx = np.zeros(0, int)
        scores = np.zeros((1, 0))
        if self.slabs:
            vectors = to_query_tensor(queries["vec"], self.vectors.shape[1])
            query_idx, item_idx = self._contenders(queries, vectors, prior_scores)
            scores = np.empty((vectors.shape[1], len(query_idx)))
            for chunk in _chunk_slices(
                len(query_idx), _MAX_VALUES_PER_CHUNK // 16 // vectors[0].size + 1
            ):
                scores[:, chunk] = np.einsum(
                    "cmd,cd->mc",
                    vectors[query_idx[chunk]],
                    self.vectors[item_idx[chunk]],
                )
        if not self.ranking.repeats:
            scores = scores.max(axis=0, keepdims=True)
        query_idx = np.tile(query_idx, len(scores))
        item_idx = np.tile(item_idx, len(scores))
        flat_scores = scores.ravel()

        score_ranks = np.unique(-flat_scores, return_inverse=True)[1]
        order = np.argsort(
            (query_idx * len(flat_scores) + score_ranks) * len(self.vectors) + item_idx
        )
        counts = np.bincount(query_idx, minlength=len(queries))
        top_k = order[positions_in_segments(counts) < self.ranking.k]
        return np.minimum(counts, self.ranking.k), item_idx[top_k], flat_scores[top_k]

    def _contenders(
        self,
        queries: pa.RecordBatch,
        vectors: np.ndarray,
        prior_scores: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, item) pairs whose float32 score is at least the query's k-th best minus a rounding tolerance."""
        float32_info = np.finfo(np.float32)
        k = self.ranking.k
        exclusion_col = self.ranking.apart
        norms = np.linalg.norm(vectors, axis=2).max(axis=1)
        tolerance = (
            2 * (vectors.shape[2] + 2) * float32_info.eps * self.longest * norms
        ).astype(np.float32)
        top_scores = np.full((len(queries), k), float32_info.min)
        if prior_scores is not None:
            rounded_down = np.nextafter(
                prior_scores[norms > 0].astype(np.float32), -np.inf
            )
            top_scores[norms > 0] = np.maximum(rounded_down, float32_info.min)
        query_groups = (
            pc.index_in(queries[exclusion_col], self.groups.dictionary)
            .fill_null(-1)
            .to_numpy()
            if exclusion_col
            else None
        )
        candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))]
        for rows, slab, scores in self._rough_scores(queries, vectors):
            # All items tie for a zero query vector, so rank them in tie-break order.
            scores[:, norms[rows] == 0] = -slab[:, None]
            if exclusion_col:
                scores[
                    query_groups[rows] == self.groups.indices.to_numpy()[slab, None]
                ] = -np.inf
            # The k-th largest maximum over disjoint item buckets is a cheap lower bound on the k-th best score,
            # so only buckets that reach it are scanned. Each leftover item forms its own bucket.
            bucket_size = min(max(len(slab) // (4 * k), 1), 16)
            num_buckets = len(slab) // bucket_size
            maxima = np.vstack(
                [
                    scores[: bucket_size * num_buckets]
                    .reshape(bucket_size, num_buckets, -1)
                    .max(axis=0),
                    scores[bucket_size * num_buckets :],
                ]
            )
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], maxima.T]), -k, axis=1
            )[:, -k:]
            threshold = top_scores[rows, 0] - tolerance[rows]
            selected_idx = (
                np.flatnonzero(maxima[:num_buckets] >= threshold)
                + num_buckets * len(rows) * np.arange(bucket_size)[:, None]
            )
            flat_idx = np.concatenate(
                [
                    selected_idx.ravel(),
                    np.arange(bucket_size * num_buckets * len(rows), scores.size),
                ],
                dtype=np.int32,
            )
            item_idx = flat_idx // len(rows)
            row_idx = flat_idx - item_idx * len(rows)
            pair_scores = scores.take(flat_idx)
            candidate_idx = np.flatnonzero(pair_scores >= threshold.take(row_idx))
            candidates.append(
                (
                    rows[row_idx[candidate_idx]],
                    slab[item_idx[candidate_idx]],
                    pair_scores[candidate_idx],
                )
            )
        query_idx, item_idx, pair_scores = map(np.concatenate, zip(*candidates))
        is_candidate = pair_scores >= (top_scores[:, 0] - tolerance)[query_idx]
        return query_idx[is_candidate], item_idx[is_candidate]

    def _rough_scores(
        self, queries: pa.RecordBatch, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query rows, item indices and float32 (item, query) scores per slab, for the queries probing its cell."""
        queries_by_cell = {0: np.arange(len(queries))}
        if self.by_cell:
            query_idx = lengths_to_segment_ids(list_lengths(queries["cells"]))
            cells = queries["cells"].flatten().to_numpy()
            queries_by_cell = {
                cell: query_idx[positions]
                for cell, positions in _positions_by_value(cells).items()
            }
        vectors_f32 = np.ascontiguousarray(vectors.swapaxes(0, 1), np.float32)
        for cell, slab, item_matrix in self.slabs:
            rows = queries_by_cell.get(cell, [])
            for chunk in _chunk_slices(len(rows), _MAX_VALUES_PER_CHUNK // len(slab)):
                scores = item_matrix @ vectors_f32[0, rows[chunk]].T
                for query_matrix in vectors_f32[1:]:
                    np.maximum(
                        scores, item_matrix @ query_matrix[rows[chunk]].T, out=scores
                    )
                yield rows[chunk], slab, scores


class TopKAccumulator:
    """Maintain the running top k for a block of queries while items are streamed one shard at a time.

    `listed` holds the items currently in any query's top k, in tie-break order. Each query has a row of `places`
    (indices into `listed`) and a row of `scores`, where unfilled slots are negative infinity.
    """

    def __init__(
        self,
        queries: pa.RecordBatch,
        fields: pa.Schema,
        tie_break: str,
        ranking: RankingConfig,
        by_cell: bool,
    ) -> None:
        self.queries = queries
        self.tie_break = tie_break
        self.ranking = ranking
        self.by_cell = by_cell
        self.listed = fields.empty_table()
        self.scores = np.full((len(queries), ranking.k), -np.inf)
        self.places = np.zeros(self.scores.shape, np.int32)

    def add(self, items: pa.Table) -> None:
        """Score additional items and merge them into the running top k."""
        query_idx = self._searching(items)
        if not len(query_idx):
            return
        scan = ItemScan(items, self.tie_break, self.ranking, self.by_cell)
        candidates = pa.concat_tables(
            [self.listed, pa.table(scan.fields).cast(self.listed.schema)]
        )
        order = pc.sort_indices(candidates[self.tie_break]).to_numpy()
        inverse_order = np.argsort(order).astype(np.int32)
        self.places, new_item_positions = (
            inverse_order[self.places],
            inverse_order[len(self.listed) :],
        )
        for chunk in _chunk_slices(len(query_idx), _QUERIES_PER_PASS):
            rows = query_idx[chunk]
            counts, item_idx, scores = scan.ranked(
                self.queries.take(rows), self.scores[rows]
            )
            self._merge(
                rows[counts > 0],
                counts[counts > 0],
                new_item_positions[item_idx],
                scores,
            )
        in_top_k = np.zeros(len(candidates), bool)
        in_top_k[self.places[self.scores > -np.inf]] = True
        self.listed, self.places = (
            candidates.take(order[in_top_k]),
            (np.cumsum(in_top_k, dtype=np.int32) - 1)[self.places],
        )

    def _searching(self, items: pa.Table) -> np.ndarray:
        """Return the indices of the queries that need to scan any of these items."""
        if not self.by_cell:
            return np.arange(len(self.queries))
        cells = self.queries["cells"]
        cell_has_items = pc.is_in(cells.flatten(), items["cell"].unique())
        return pc.list_parent_indices(cells).filter(cell_has_items).unique().to_numpy()

    def _merge(
        self, rows: np.ndarray, counts: np.ndarray, place: np.ndarray, score: np.ndarray
    ) -> None:
        k = self.ranking.k
        pad_width = ((0, 0), (0, counts.max(initial=0)))
        slots = (lengths_to_segment_ids(counts), k + positions_in_segments(counts))
        scores = np.pad(self.scores[rows], pad_width, constant_values=-np.inf)
        positions = np.pad(self.places[rows], pad_width)
        scores[slots], positions[slots] = score, place
        top_k = np.lexsort((positions, -scores))[:, :k]
        self.scores[rows], self.places[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(positions, top_k, 1)

    def hits(self) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """Yield (queries, hits) in batches, equivalent to `ItemScan.hits` over all added items."""
        columns = {
            name: self.listed[name].combine_chunks()
            for name in self.listed.column_names
        }
        for chunk in _chunk_slices(len(self.queries), _QUERIES_PER_PASS):
            is_hit = self.scores[chunk] > -np.inf
            fields = {
                name: values.take(self.places[chunk][is_hit])
                for name, values in columns.items()
            }
            hits = as_structs({**fields, "score": self.scores[chunk][is_hit]})
            yield self.queries[chunk], as_lists(hits, is_hit.sum(axis=1))


def _chunk_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each element's value."""
    prior_counts = np.empty(len(values), int)
    prior_counts[np.argsort(values, kind="stable")] = positions_in_segments(
        np.unique(values, return_counts=True)[1]
    )
    return prior_counts
