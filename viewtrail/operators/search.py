"""Top-k search by inner product.

Scores are computed as matrix products inside each task, which emits only the top k per query. Items are
scanned in the queries' partitions: from a broadcast if they fit the limit, and otherwise from shards in shared
storage, which each block of queries reads one at a time while maintaining a running top k. Neither item
replicas nor per-shard results are shuffled. A task reads one band (a bounded group of shards); only with
multiple bands are the queries replicated to each band and their results merged. Queries can be restricted to
a few index cells, which makes scoring sub-quadratic for large searches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from viewtrail.config import BLOCK_ROWS, GROUP_ROWS
from viewtrail.operators.item_scan import ItemScan, RankingConfig, TopKAccumulator
from viewtrail.operators.joins import MeasuredFrame, compute_task_count
from viewtrail.storage import (
    checkpoint,
    list_child_names,
    resolve_arrow_path,
    resolve_output_folder,
    qualify_path,
)
from viewtrail.tensors import (
    Columns,
    as_batch,
    as_lists,
    list_lengths,
    lengths_to_segment_ids,
    positions_in_segments,
    result_schema,
    with_computed_columns,
)

# Maps a column of query vectors to the list of index cells to probe for each query.
CellSelector = Callable[[pa.Array], pa.Array]

_SHARDS_PER_BAND = 32
_PIECES_PER_SHARD = 3
# Shards hold proportionally fewer rows when the average item is larger than this.
_ITEM_BYTES = 400
# Number of query blocks that share a single read of a shard.
_BLOCKS_PER_SCAN = 4


@dataclass(frozen=True)
class SearchCorpus:
    """The items to search, as rows with a `vec` column. Score ties go to the smaller unique `tie_break` value.

    Indexed items also have a `cell` column, and `cell_sizes` holds the item count per cell.
    """

    table: MeasuredFrame
    tie_break: str
    cell_sizes: np.ndarray | None = None

    def showing(self, *columns: str) -> SearchCorpus:
        """Return a corpus whose hits include only these item columns and the tie-break column."""
        return replace(
            self,
            table=self.table.select(*dict.fromkeys([*columns, self.tie_break, "vec"])),
        )

    @cached_property
    def shared(self) -> Broadcast | None:
        """The items as a broadcast variable, or None if they exceed the broadcast limit."""
        df = self.table.frame
        return (
            df.sparkSession.sparkContext.broadcast(df.toArrow())
            if self.table.fits_broadcast
            else None
        )

    @cached_property
    def shard_rows(self) -> int:
        """The number of items in a full shard."""
        table = self.table
        return math.ceil(
            GROUP_ROWS.of(table.frame.sparkSession)
            * min(_ITEM_BYTES * table.rows / table.bytes, 1)
        )

    @cached_property
    def shards(self) -> list[str]:
        """Paths of size-bounded Parquet shards in shared storage, written on first access and clustered by cell if indexed."""
        table = self.table
        spark = self.table.frame.sparkSession
        num_shards = math.ceil(table.rows / self.shard_rows)
        shard_dir = qualify_path(
            spark, resolve_output_folder(spark, None, "item-shards")
        )
        if self.cell_sizes is None:
            # Any item can go in any shard, so no shuffle is needed.
            table.frame.coalesce(num_shards).write.option(
                "maxRecordsPerFile", self.shard_rows
            ).parquet(shard_dir)
        else:
            clustered = table.frame.repartitionByRange(
                num_shards, "cell", self.tie_break
            ).sortWithinPartitions("cell")
            clustered.write.parquet(shard_dir)
        return [
            f"{shard_dir}/{name}"
            for name in list_child_names(spark, shard_dir)
            if name.endswith(".parquet")
        ]

    @property
    def bands(self) -> list[list[str]]:
        """Groups of consecutive shards read by a task. Their number depends on the item count, as shards may not be full."""
        num_bands = math.ceil(self.table.rows / (self.shard_rows * _SHARDS_PER_BAND))
        return [
            band.tolist()
            for band in np.array_split(self.shards, num_bands)
            if len(band)
        ]

    @property
    def searched_in_place(self) -> bool:
        """Whether searching this corpus preserves the partitioning and order of the queries."""
        return self.table.fits_broadcast or len(self.bands) <= 1


def search_top_k(
    queries: DataFrame,
    corpus: SearchCorpus,
    k: int,
    exclusion_col: str | None = None,
    repeats: bool = False,
    cell_selector: CellSelector | None = None,
) -> DataFrame:
    """Replace each query's `vec` with `hits`: its top `k` items and their `score`, in descending score order.

    If `vec` is a list of vectors, an item is ranked by its maximum score or, with `repeats`, once per vector.
    `cell_selector` restricts each query to the selected cells. `exclusion_col` skips items with the same value
    as the query in that column. The columns other than `vec` must uniquely identify the query.
    """
    ranking = RankingConfig(k, exclusion_col, repeats)
    tie_break = corpus.tie_break
    hit_type = StructType(
        [*corpus.table.frame.drop("vec").schema, StructField("score", DoubleType())]
    )
    hits_schema = StructType([StructField("hits", ArrayType(hit_type))])
    broadcast_items = corpus.shared
    if broadcast_items is None:
        return _search_shards(queries, corpus, ranking, cell_selector, hits_schema)

    scan_cache: list[ItemScan] = []

    def search_batch(batch: pa.RecordBatch) -> Columns:
        if not scan_cache:
            scan_cache.append(
                ItemScan(
                    broadcast_items.value,
                    tie_break,
                    ranking,
                    by_cell=cell_selector is not None,
                )
            )
        return {
            "hits": scan_cache[0].hits(
                batch.append_column("cells", cell_selector(batch["vec"]))
                if cell_selector
                else batch
            )
        }

    return with_computed_columns(queries, search_batch, hits_schema, drop=["vec"])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least `min_rows` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _read_shards(uris: Sequence[str]) -> Iterator[pa.Table]:
    """Read shards in chunks, because preparing items for a scan takes several times their size in memory."""
    chunk_rows = 0
    for filesystem, path in map(resolve_arrow_path, uris):
        with filesystem.open_input_file(path) as source:
            shard = pq.ParquetFile(source, buffer_size=1 << 20)
            chunk_rows = max(
                chunk_rows, shard.metadata.num_rows // _PIECES_PER_SHARD + 1
            )
            for chunk in shard.iter_batches(chunk_rows, use_threads=False):
                yield pa.table(chunk)


def _search_shards(
    queries: DataFrame,
    corpus: SearchCorpus,
    ranking: RankingConfig,
    cell_selector: CellSelector | None,
    hits_schema: StructType,
) -> DataFrame:
    """Search without a broadcast. A task holds one query block, its running top k and one shard chunk in memory."""
    spark = queries.sparkSession
    tie_break = corpus.tie_break
    key_cols = queries.drop("vec").columns
    bands = corpus.bands
    block_rows = BLOCK_ROWS.of(spark) * _BLOCKS_PER_SCAN
    schema = result_schema(queries, key_cols, hits_schema)
    arrow_schema = to_arrow_schema(schema)
    item_schema = to_arrow_schema(corpus.table.frame.drop("vec").schema.toNullable())

    def search_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        routed = (
            block.append_column(
                "cells", cell_selector(block["vec"]).cast(pa.list_(pa.int32()))
            )
            if cell_selector
            else block
        )
        accumulator = TopKAccumulator(
            routed, item_schema, tie_break, ranking, by_cell=cell_selector is not None
        )
        for chunk in _read_shards(bands[block["_band"][0].as_py()]):
            accumulator.add(chunk)
        for batch, hits in accumulator.hits():
            yield as_batch(
                {**{name: batch[name] for name in key_cols}, "hits": hits}, arrow_schema
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches, block_rows):
            yield from search_block(block)
            pa.default_memory_pool().release_unused()

    if corpus.searched_in_place:
        return queries.withColumn("_band", lit(0)).mapInArrow(search_partition, schema)

    checkpointed = checkpoint(queries)
    tasks_per_band = compute_task_count(
        spark, math.ceil(checkpointed.count() / BLOCK_ROWS.of(spark)), _BLOCKS_PER_SCAN
    )
    replicated = checkpointed.withColumn(
        "_band", explode(sequence(lit(0), lit(len(bands) - 1)))
    )
    partition_id = (
        col("_band") * tasks_per_band + pmod(xxhash64(*key_cols), lit(tasks_per_band))
    ).cast("int")
    band_hits = replicated.repartitionById(
        len(bands) * tasks_per_band, partition_id
    ).mapInArrow(search_partition, schema)
    grouped_hits = (
        band_hits.repartition(len(bands) * tasks_per_band, *key_cols)
        .groupBy(*key_cols)
        .agg(collect_list("hits").alias("_lists"))
    )
    return with_computed_columns(
        grouped_hits,
        lambda batch: {"hits": _merge_top_k(batch["_lists"], tie_break, ranking.k)},
        hits_schema,
        drop=["_lists"],
    )


def _merge_top_k(hit_lists: pa.Array, tie_break: str, k: int) -> pa.Array:
    """Merge the per-band hit lists into each query's overall top `k`."""
    query_idx = np.repeat(
        lengths_to_segment_ids(list_lengths(hit_lists)),
        list_lengths(hit_lists.flatten()),
    )
    hits = hit_lists.flatten().flatten()
    counts = np.bincount(query_idx, minlength=len(hit_lists))
    sort_keys = pa.record_batch(
        {"query": query_idx, "score": hits.field("score"), "tie": hits.field(tie_break)}
    )
    order = pc.sort_indices(
        sort_keys,
        [("query", "ascending"), ("score", "descending"), ("tie", "ascending")],
    )
    return as_lists(
        hits.take(order.filter(positions_in_segments(counts) < k)),
        np.minimum(counts, k),
    )


def explode_hits(results: DataFrame, *fields: str) -> DataFrame:
    """Explode `hits` into one row per hit, with its 1-based `rank`, the given fields and its `score`."""
    key_cols = results.drop("hits").columns
    return results.select(*key_cols, posexplode("hits").alias("_place", "_hit")).select(
        *key_cols,
        (col("_place") + 1).alias("rank"),
        *[f"_hit.{name}" for name in (*fields, "score")],
    )
