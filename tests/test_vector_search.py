"""Tests for the search operators on edge cases: duplicate vectors, zero vectors and near ties."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support.rows import rows_of
from viewtrail.operators import item_scan, search
from viewtrail.operators.item_scan import ItemScan, RankingConfig, TopKAccumulator
from viewtrail.operators.joins import measure
from viewtrail.operators.search import SearchCorpus
from viewtrail.tensors import as_column

RNG = np.random.default_rng(2)
ITEMS = RNG.normal(size=(601, 8))
ITEMS[::3] = ITEMS[0]
# With this quantisation, scores are exact in double precision for any summation order, but not in single precision.
QUANTISATION_STEP = 2.0**-26
ITEMS = (
    np.rint(ITEMS / np.linalg.norm(ITEMS, axis=1, keepdims=True) / QUANTISATION_STEP)
    * QUANTISATION_STEP
)
ITEMS[1:60:3] = ITEMS[1] + QUANTISATION_STEP * RNG.integers(-1, 2, size=(20, 8))
ITEMS[[5, 8]] = 0
GROUPS = np.where(np.arange(len(ITEMS)) < 200, 0, np.arange(len(ITEMS)) % 7)


def make_vector_table(vectors, id_col="id"):
    return pa.table(
        {
            id_col: range(len(vectors)),
            "group": GROUPS[: len(vectors)],
            "vec": as_column(vectors),
        }
    )


def brute_force_top_k(query_vectors, k, excluded_group=None, allow_duplicates=False):
    scores = [[float(vector @ item) for vector in query_vectors] for item in ITEMS]
    candidates = [
        (-score, n)
        for n, row in enumerate(scores)
        for score in (row if allow_duplicates else [max(row)])
    ]
    return [n for _, n in sorted(candidates) if GROUPS[n] != excluded_group][:k]


@pytest.mark.parametrize("k", [1, 7, 250, 1000])
@pytest.mark.parametrize(
    "apart, repeats", [(None, False), ("group", False), (None, True)]
)
@pytest.mark.parametrize("slab", [50, 16_384])
def test_item_scan_matches_brute_force_top_k(monkeypatch, k, apart, repeats, slab):
    monkeypatch.setattr(item_scan, "_ITEMS_PER_SLAB", slab)
    queries = np.concatenate(
        [ITEMS[:24].reshape(-1, 2, 8), np.zeros((1, 2, 8)), 2**20 * ITEMS[None, 1:3]]
    )
    scan = ItemScan(
        make_vector_table(ITEMS).take(RNG.permutation(len(ITEMS))),
        "id",
        RankingConfig(k, apart, repeats),
        False,
    )
    for query, hits in zip(
        queries,
        scan.hits(make_vector_table(queries).to_batches()[0]).to_pylist(),
        strict=True,
    ):
        assert [hit["id"] for hit in hits] == brute_force_top_k(
            query, k, 0 if apart else None, repeats
        )


@pytest.mark.parametrize("k", [1, 7, 250, 1000])
@pytest.mark.parametrize(
    "apart, repeats", [(None, False), ("group", False), (None, True)]
)
def test_accumulator_retains_top_k_across_shards(k, apart, repeats):
    queries = np.concatenate(
        [ITEMS[:24].reshape(-1, 2, 8), np.zeros((1, 2, 8)), 2**20 * ITEMS[None, 1:3]]
    )
    items = make_vector_table(ITEMS)
    item_schema = items.drop_columns("vec").schema
    ranking_config = RankingConfig(k, apart, repeats)
    accumulator = TopKAccumulator(
        make_vector_table(queries).to_batches()[0],
        item_schema,
        "id",
        ranking_config,
        False,
    )
    for shard_indices in np.array_split(
        np.random.default_rng(k).permutation(len(ITEMS)), 5
    ):
        accumulator.add(items.take(shard_indices))
    ((_, hit_lists),) = accumulator.hits()
    for query, hits in zip(queries, hit_lists.to_pylist(), strict=True):
        assert [hit["id"] for hit in hits] == brute_force_top_k(
            query, k, 0 if apart else None, repeats
        )


def test_read_shards_yields_all_items_in_chunks(spark):
    (shard,) = SearchCorpus(
        measure(spark.createDataFrame(make_vector_table(ITEMS))), "id"
    ).shards
    chunks = list(search._read_shards([shard]))
    assert max(map(len, chunks)) < len(ITEMS) / 2
    assert sorted(pa.concat_tables(chunks)["id"].to_pylist()) == list(range(len(ITEMS)))
