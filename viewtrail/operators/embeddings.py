"""Co-locate rows and their token embeddings in the same task.

Each example looks up over a hundred vectors, mostly for the same few frequent tokens. A row-level
join would be heavily skewed and shuffle many times the size of the examples. Instead:

* Vocabularies whose measured size fits the broadcast limit are broadcast. If all of them fit, the
  rows are not shuffled at all.
* For the rest, the rows are split into blocks. Each block's distinct tokens are joined with the
  embedding table, and the result is co-partitioned with the block. A vector is shuffled once per block
  that uses it, however often it occurs there. Rows are stored and shuffled in a compressed columnar format.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    call_function,
    col,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtrail.config import BLOCK_ROWS, BROADCAST_BYTES
from viewtrail.operators.features import SparseFeature, vocabulary_names
from viewtrail.operators.joins import row_bytes, repartition_if_needed
from viewtrail.schemas import TOKEN_KEY
from viewtrail.storage import checkpoint
from viewtrail.tensors import (
    PARTIAL_SUM_SCHEMA,
    Columns,
    as_batch,
    as_matrix,
    list_lengths,
    partial_sum,
    result_schema,
    lengths_to_offsets,
    reduce_partial_sums,
)

# Values per kernel call, kept small enough for the tensors to fit in the CPU cache.
_VALUES_PER_CHUNK = 2_048
# When sizing blocks, a row with more values than this (such as a request) counts as multiple rows.
_VALUES_PER_ROW = 32
_VECTORS_PER_BATCH = 8_192
# Bytes of rows a task buffers before splitting them by block. Above the block limit, chunks are too small to compress.
_BYTES_PER_SHUFFLE_CHUNK = 48 << 20
_BLOCKS_PER_SHUFFLE_CHUNK = 512
# The token bitmap gets one word per this many bytes of the broadcast limit, which keeps it well below the limit.
_LIMIT_BYTES_PER_WORD = 256
_PACKED_SCHEMA = "_block int, _rows binary"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their embeddings. Token i maps to row i + 1 of `vectors`; row 0 is all zeros, for unknown tokens."""

    tokens: pa.Array
    vectors: np.ndarray
    fallback: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, name: str, dim: int) -> Vocabulary:
        """Build one feature's vocabulary from a (feature, token, vec) table, where a null token marks the fallback.

        Vectors dominate a task's memory usage, so they are copied in small batches.
        """
        token_keys = table.select(TOKEN_KEY)
        tokens = (
            token_keys.filter(pc.equal(token_keys["feature"], name))["token"]
            .drop_null()
            .combine_chunks()
        )
        vectors = np.zeros(
            (len(tokens) + 1, dim), table["vec"].type.value_type.to_pandas_dtype()
        )
        fallback, end = np.zeros_like(vectors[0]), 1
        for batch in table.to_batches(_VECTORS_PER_BATCH):
            rows = batch.filter(pc.equal(batch["feature"], name))
            matrix = as_matrix(rows["vec"]).reshape(len(rows), dim)
            has_token = rows["token"].is_valid().to_numpy(zero_copy_only=False)
            start, end = end, end + has_token.sum()
            vectors[start:end] = matrix[has_token]
            fallback += matrix[~has_token].sum(axis=0)
        return cls(tokens, vectors, fallback)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens.to_numpy(zero_copy_only=False), dtype=object)

    def rows_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's row index in `vectors`. The hash index is built once and reused across batches."""
        encoded = tokens.dictionary_encode(null_encoding="encode")
        distinct_tokens = pd.Index(
            encoded.dictionary.to_numpy(zero_copy_only=False), dtype=object
        )
        return self._index.get_indexer(distinct_tokens)[encoded.indices.to_numpy()] + 1


@dataclass(frozen=True)
class Batch:
    """A batch of rows within a task, with tokens resolved to vocabulary indices.

    For each sparse feature, `places` is a matrix of vocabulary row indices, with one row per value
    (lists are flattened) and one column per slot. `starts` holds the offset of each input row's
    first value.
    """

    rows: pa.RecordBatch
    features: Mapping[str, SparseFeature]
    vocabularies: Mapping[str, Vocabulary]
    places: Mapping[str, np.ndarray]
    starts: Mapping[str, np.ndarray]

    @classmethod
    def resolve(
        cls,
        rows: pa.RecordBatch,
        features: Sequence[SparseFeature],
        vocabularies: Mapping[str, Vocabulary],
    ) -> Batch:
        """Resolve the tokens in `rows` to vocabulary indices. Each distinct value is split and looked up once."""
        indices, offsets = {}, {}
        for feature in features:
            column = rows[feature.name]
            is_list = pa.types.is_list(column.type)
            offsets[feature.name] = (
                lengths_to_offsets(list_lengths(column))
                if is_list
                else np.arange(len(column) + 1)
            )
            values = (column.flatten() if is_list else column).dictionary_encode(
                null_encoding="encode"
            )
            slot_indices = [
                vocabularies[slot].rows_of(tokens)
                for slot, tokens in zip(
                    feature.slots,
                    _slot_tokens(feature, values.dictionary.cast(pa.string())),
                )
            ]
            indices[feature.name] = np.stack(slot_indices, axis=1)[
                values.indices.to_numpy()
            ]
        return cls(
            rows,
            {feature.name: feature for feature in features},
            vocabularies,
            indices,
            offsets,
        )

    def __len__(self) -> int:
        return self.rows.num_rows

    def slice(self, start: int, end: int) -> Batch:
        """Return the rows from `start` (inclusive) to `end` (exclusive)."""
        sliced_offsets = {
            name: offsets[start : end + 1] for name, offsets in self.starts.items()
        }
        indices = {
            name: self.places[name][bounds[0] : bounds[-1]]
            for name, bounds in sliced_offsets.items()
        }
        rebased_offsets = {
            name: bounds - bounds[0] for name, bounds in sliced_offsets.items()
        }
        return Batch(
            self.rows[start:end],
            self.features,
            self.vocabularies,
            indices,
            rebased_offsets,
        )

    def chunks(self) -> Iterator[Batch]:
        """Split the batch at row boundaries into chunks with roughly equal value counts."""
        chunk_ids = sum(self.starts.values())[:-1] // _VALUES_PER_CHUNK
        bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(self)]
        return map(self.slice, bounds, bounds[1:])

    def numbers(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array, flattening lists."""
        return (
            self.rows[name].flatten() if self.is_list(name) else self.rows[name]
        ).to_numpy()

    def is_list(self, name: str) -> bool:
        return pa.types.is_list(self.rows[name].type)

    def lengths(self, name: str) -> np.ndarray:
        """Return the number of values per row for a feature."""
        return np.diff(self.starts[name])

    def known(self, name: str) -> np.ndarray:
        """Return a (value, slot) mask of the tokens that have an embedding."""
        return self.places[name] > 0

    def slot_vectors(self, name: str, fallback: bool = False) -> list[np.ndarray]:
        """Return one matrix per slot in the stored dtype. Unknown tokens get zeros or their vocabulary's fallback."""
        matrices = []
        for slot, indices in zip(self.features[name].slots, self.places[name].T):
            matrices.append(self.vocabularies[slot].vectors.take(indices, axis=0))
            if fallback:
                matrices[-1][indices == 0] = self.vocabularies[slot].fallback
        return matrices

    def concatenated(
        self, *names: str, fallback: bool = False, dtype: type = np.float64
    ) -> np.ndarray:
        """Concatenate the embeddings of all slots of the named features column-wise."""
        return np.hstack(
            [matrix for name in names for matrix in self.slot_vectors(name, fallback)],
            dtype=dtype,
        )

    def averaged(self, name: str, dtype: type = np.float64) -> np.ndarray:
        """Return each value's mean embedding over its known slots, or zeros if it has none."""
        first, *others = self.slot_vectors(name)
        total = first.astype(dtype)
        for matrix in others:
            total += matrix
        total /= np.maximum(self.known(name).sum(axis=1, keepdims=True), 1)
        return total


def _slot_tokens(feature: SparseFeature, values: pa.Array) -> list[pa.Array]:
    """Split a batch's distinct values into per-slot tokens. This is the Arrow equivalent of `SparseFeature.tokens`."""
    num_attributes = len(feature.attributes)
    padded = pc.binary_join_element_wise(values, feature.separator * num_attributes, "")
    parts = pc.split_pattern(padded, feature.separator, max_splits=num_attributes)
    return [pc.list_element(parts, i) for i in range(num_attributes)] + (
        [] if feature.masked else [values]
    )


@dataclass(frozen=True)
class EmbeddingTable:
    """A (feature, token, vec) table that broadcasts as many vocabularies as fit the limit, by measured size."""

    frame: DataFrame
    widths: Mapping[str, int]
    shared: Broadcast
    joined: Sequence[str]

    @classmethod
    def of(cls, frame: DataFrame, dims: Mapping[str, int]) -> EmbeddingTable:
        """Build the table for the vocabularies in `dims`, which maps each name to its embedding dimension."""
        spark = frame.sparkSession
        frame = frame.where(col("feature").isin(*dims) & col("vec").isNotNull()).select(
            *TOKEN_KEY, "vec"
        )
        sizes = frame.groupBy("feature", F.size("vec").alias("width")).agg(
            F.sum(row_bytes(frame)).alias("bytes")
        )
        remaining_bytes = BROADCAST_BYTES.of(spark)
        joined_names = []
        for name, dim, size in sorted(sizes.collect(), key=lambda row: row["bytes"]):
            if dim != dims[name]:
                raise ValueError(
                    f"{name} has vectors of {dim} values where the model takes {dims[name]}"
                )
            remaining_bytes -= size
            if remaining_bytes < 0:
                joined_names.append(name)
        return cls._with_broadcast(frame, dims, joined_names)

    def with_vectors(self, frame: DataFrame) -> EmbeddingTable:
        """Return a table with new vectors for the same tokens. The size is unchanged, so it is not measured again."""
        return self._with_broadcast(
            frame.where(col("feature").isin(*self.widths)), self.widths, self.joined
        )

    @classmethod
    def _with_broadcast(
        cls, frame: DataFrame, dims: Mapping[str, int], joined_names: Sequence[str]
    ) -> EmbeddingTable:
        broadcast_table = frame.where(
            ~col("feature").isin(joined_names) | col("token").isNull()
        ).toArrow()
        return cls(
            frame,
            dict(dims),
            frame.sparkSession.sparkContext.broadcast(broadcast_table),
            joined_names,
        )

    def attach(
        self,
        rows: DataFrame,
        features: Sequence[SparseFeature],
        by_partition: bool = False,
        block_scale: int = 1,
        sift: bool = False,
    ) -> EmbeddedRows:
        """Prepare `rows` for kernels that read the embeddings of `features`.

        With `by_partition`, each partition becomes one batch; the caller must bound its size. Otherwise `block_scale`
        multiplies the block size: larger blocks reuse each joined vector across more rows but need more task memory.
        `sift` prefilters unused vectors before the shuffle, at the cost of an extra pass over the blocks.
        """
        if not self._missing(features):
            return EmbeddedRows(self, rows, features, by_partition)
        weight = lit(0) if by_partition else _row_value_count(rows, features)
        packed = _pack_partitions(
            rows,
            weight,
            _VALUES_PER_ROW * BLOCK_ROWS.of(rows.sparkSession) * block_scale,
        )
        return self._join(packed, rows, features, by_partition, sift)

    def deal(
        self,
        rows: DataFrame,
        features: Sequence[SparseFeature],
        sort_key: str,
        num_batches: int,
    ) -> EmbeddedRows:
        """Like `attach`, but hash-partition the rows into `num_batches` batches, each sorted by `sort_key`.

        Rows are shuffled in a compressed columnar format. The caller must bound the batch size.
        """
        if num_batches > _BLOCKS_PER_SHUFFLE_CHUNK:
            shuffled = rows.repartition(num_batches, sort_key).sortWithinPartitions(
                sort_key
            )
            return self.attach(shuffled.drop(sort_key), features, by_partition=True)
        packed = _shuffle_into_sorted_blocks(rows, sort_key, num_batches)
        unpacked = rows.drop(sort_key)
        if self._missing(features):
            return self._join(packed, unpacked, features, by_partition=True)
        blocks = packed.withColumn("feature", lit(None).cast("string"))
        return EmbeddedRows(self, unpacked, features, by_partition=True, blocks=blocks)

    def _missing(self, features: Sequence[SparseFeature]) -> list[SparseFeature]:
        return [
            feature for feature in features if set(feature.slots) & set(self.joined)
        ]

    def _join(
        self,
        packed: DataFrame,
        rows: DataFrame,
        features: Sequence[SparseFeature],
        by_partition: bool,
        sift: bool = False,
    ) -> EmbeddedRows:
        """Co-partition each `packed` block of `rows` with the non-broadcast vectors it needs."""
        spark = rows.sparkSession
        checkpointed = checkpoint(packed)
        join_features = self._missing(features)
        joined_names = [
            name for name in vocabulary_names(features) if name in self.joined
        ]
        num_partitions = max(checkpointed.rdd.getNumPartitions(), 1)
        is_joined = col("feature").isin(joined_names)
        # Block IDs are assigned to tasks round-robin, which keeps the load as balanced as the input.
        blocks = checkpointed.withColumn(
            "_block",
            (spark_partition_id() + num_partitions * col("_block")).cast("int"),
        )
        tokens = _tokens_by_block(blocks, join_features, joined_names)
        vectors = self.frame.where(is_joined)
        block_vectors = tokens.join(
            (_prefilter_vectors(vectors, tokens) if sift else vectors).hint("merge"),
            TOKEN_KEY,
        )
        combined = blocks.unionByName(block_vectors, allowMissingColumns=True)
        partitioned = combined.repartitionById(
            max(num_partitions, spark.sparkContext.defaultParallelism), "_block"
        )
        unpacked = _unpack_blocks(blocks, rows)
        return EmbeddedRows(
            self,
            unpacked,
            features,
            by_partition,
            partitioned.sortWithinPartitions("_block"),
        )


def _row_value_count(rows: DataFrame, features: Sequence[SparseFeature]) -> Column:
    num_values = sum(
        zeroifnull(array_size(feature.values(rows))) for feature in features
    )
    return greatest(num_values, lit(_VALUES_PER_ROW))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield each block's ID and rows. Rows with the same `_block` must be contiguous in the input."""

    def split_by_block(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = np.flatnonzero(np.diff(rows["_block"].to_numpy(), prepend=-1))
        return (rows[start:end] for start, end in pairwise([*offsets, len(rows)]))

    chunks = (chunk for rows in batches for chunk in split_by_block(rows))
    for block_id, block_chunks in groupby(
        chunks, lambda chunk: chunk["_block"][0].as_py()
    ):
        yield block_id, pa.Table.from_batches(block_chunks)


def _tokens_by_block(
    blocks: DataFrame, features: Sequence[SparseFeature], joined_names: Sequence[str]
) -> DataFrame:
    """Return each block's distinct tokens in the joined vocabularies. A block is one row, so no shuffle is needed."""
    schema = result_schema(blocks, ["_block"], "feature string, token string")
    arrow_schema = to_arrow_schema(schema)
    columns = list(dict.fromkeys(feature.name for feature in features))

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _iter_blocks(batches):
            rows = _unpack_block(block, columns)
            tokens_by_slot: dict[str, list[pa.Array]] = {}
            for feature in features:
                column = rows[feature.name]
                values = (
                    pc.list_flatten(column) if pa.types.is_list(column.type) else column
                ).unique()
                for slot, tokens in zip(
                    feature.slots, _slot_tokens(feature, values.cast(pa.string()))
                ):
                    tokens_by_slot.setdefault(slot, []).append(tokens)
            for slot in tokens_by_slot.keys() & set(joined_names):
                tokens = pa.chunked_array(tokens_by_slot[slot]).unique().drop_null()
                key_columns = {
                    "_block": pa.repeat(block_id, len(tokens)),
                    "feature": pa.repeat(slot, len(tokens)),
                }
                yield as_batch({**key_columns, "token": tokens}, arrow_schema)

    return blocks.mapInArrow(extract_tokens, schema)


def _prefilter_vectors(vectors: DataFrame, tokens: DataFrame) -> DataFrame:
    """Filter `vectors` with a broadcast bitmap of `tokens`. All matches are kept, along with any hash collisions."""
    num_words = BROADCAST_BYTES.of(vectors.sparkSession) // _LIMIT_BYTES_PER_WORD
    if num_words < 1:
        return vectors
    word_index = pmod(xxhash64(*TOKEN_KEY), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(*TOKEN_KEY), lit(64))
    )
    bitmap = checkpoint(
        tokens.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return vectors.join(F.broadcast(bitmap), is_set, "left_semi")


def _pack_partitions(rows: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Split each partition into blocks of about `block_weight`, with a partition-local ID in `_block`.

    Each block is one row whose `_rows` column holds Parquet bytes. Dictionary encoding stores repeated keys once.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_weight = 0
        for batch in batches:
            weights = batch["_weight"].to_numpy()
            offsets = total_weight + np.cumsum(weights) - weights
            total_weight = total_weight + weights.sum()
            yield batch.drop_columns("_weight").append_column(
                "_block", pa.array(offsets // block_weight)
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _iter_blocks(assign_block_ids(batches)):
            yield _pack_block(block_id, block)

    return rows.withColumn("_weight", weight).mapInArrow(pack, _PACKED_SCHEMA)


def _shuffle_packed_chunks(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Hash-partition `rows` by `key` into `num_partitions` partitions of packed chunks."""
    columns = rows.columns

    def flush_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        block_ids = combined["_block"].to_numpy()
        for block_id in np.unique(block_ids):
            yield _pack_block(
                block_id,
                pa.table(
                    combined.select(columns).take(np.flatnonzero(block_ids == block_id))
                ),
            )

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BYTES_PER_SHUFFLE_CHUNK:
                yield from flush_buffer(buffer)
                buffered_bytes = 0
        if buffer:
            yield from flush_buffer(buffer)

    packed = rows.withColumn(
        "_block", pmod(F.hash(key), lit(num_partitions))
    ).mapInArrow(pack_chunks, _PACKED_SCHEMA)
    return packed.repartitionById(num_partitions, "_block")


def _shuffle_into_sorted_blocks(
    rows: DataFrame, sort_key: str, num_partitions: int
) -> DataFrame:
    """Hash-partition `rows` by `sort_key` and pack each partition into one block sorted by that key."""
    columns = rows.columns

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in _iter_blocks(batches):
            yield _pack_block(
                0,
                pa.table(
                    _unpack_block(chunks, columns)
                    .sort_by(sort_key)
                    .drop_columns(sort_key)
                ),
            )
            pa.default_memory_pool().release_unused()

    return _shuffle_packed_chunks(rows, sort_key, num_partitions).mapInArrow(
        merge_chunks, _PACKED_SCHEMA
    )


def repartition_compressed(rows: DataFrame, key: str) -> DataFrame:
    """Like `repartition_if_needed`, but shuffle compressed columns. Spark cannot prune them, so all are shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    columns = rows.columns
    schema = rows.schema.toNullable()
    if not rows.rdd.getNumPartitions() <= cores <= _BLOCKS_PER_SHUFFLE_CHUNK:
        return repartition_if_needed(rows, key)
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batches:
            for i in range(len(chunks)):
                yield _unpack_block(pa.table(chunks.slice(i, 1)), columns).cast(
                    arrow_schema
                )

    return _shuffle_packed_chunks(rows, key, cores).mapInArrow(unpack, schema)


def _pack_block(block_id: int, rows: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows, sink, compression="zstd", dictionary_pagesize_limit=rows.nbytes
    )
    return pa.record_batch(
        {"_block": np.int32([block_id]), "_rows": [sink.getvalue().to_pybytes()]}
    )


def _unpack_block(block: pa.Table, columns: Sequence[str]) -> pa.RecordBatch:
    files = (
        pq.ParquetFile(pa.BufferReader(packed.as_buffer()))
        for packed in block["_rows"].drop_null()
    )
    return pa.concat_batches(
        [
            rows
            for file in files
            for rows in file.read(columns, use_threads=False).to_batches()
        ]
    )


def _unpack_blocks(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Deserialize `rows` from their packed blocks, adding each row's `_block` ID."""
    columns = rows.columns
    schema = result_schema(rows, rows.columns, "_block int")
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _iter_blocks(batches):
            block_rows = _unpack_block(block, columns)
            yield block_rows.append_column(
                "_block", pa.repeat(block_id, len(block_rows))
            ).cast(arrow_schema)

    return blocks.mapInArrow(unpack, schema)


@dataclass(frozen=True)
class EmbeddedRows:
    """Rows whose embeddings are available locally in each task. Can be reused for any number of kernels.

    Unless the rows are processed in place, `blocks` holds the packed blocks co-partitioned with any joined vectors.
    """

    table: EmbeddingTable
    rows: DataFrame
    features: Sequence[SparseFeature]
    by_partition: bool
    blocks: DataFrame | None = None

    def for_many_passes(self) -> EmbeddedRows:
        """Checkpoint the blocks with their vectors so that later kernels do not repeat the join or shuffle."""
        return (
            self
            if self.blocks is None
            else replace(self, blocks=checkpoint(self.blocks))
        )

    def only(self, *columns: str) -> EmbeddedRows:
        """Project the rows and features to the columns a kernel reads."""
        return replace(
            self,
            rows=self.rows.select(*columns),
            features=[f for f in self.features if f.name in columns],
        )

    def map_batches(
        self,
        func: Callable[[Iterator[Batch]], Iterator[pa.RecordBatch]],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to the resolved rows: in place if all vectors are broadcast, otherwise block by block."""
        features = self.features
        by_partition = self.by_partition
        columns = self.rows.drop("_block").columns
        broadcast = self.table.shared
        joined_names = self.table.joined
        dims = {
            slot: self.table.widths[slot]
            for feature in features
            for slot in feature.slots
        }
        vocab_cache: dict[str, Vocabulary] = {}

        def get_broadcast_vocabs() -> dict[str, Vocabulary]:
            if not vocab_cache:
                vocab_cache.update(
                    {
                        name: Vocabulary.of(broadcast.value, name, dim)
                        for name, dim in dims.items()
                    }
                )
            return vocab_cache

        def map_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if by_partition and (partition_batches := list(batches)):
                batches = iter([pa.concat_batches(partition_batches)])
            return func(
                Batch.resolve(rows, features, get_broadcast_vocabs())
                for rows in batches
                if rows.num_rows
            )

        def resolve_block(block: pa.Table) -> Batch:
            vocabularies = dict(get_broadcast_vocabs())
            block_vectors = block.drop_columns("_rows")
            for name in dims.keys() & set(joined_names):
                block_vocab = Vocabulary.of(block_vectors, name, dims[name])
                vocabularies[name] = Vocabulary(
                    block_vocab.tokens, block_vocab.vectors, vocabularies[name].fallback
                )
            return Batch.resolve(_unpack_block(block, columns), features, vocabularies)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for result in func(
                resolve_block(block) for _, block in _iter_blocks(batches)
            ):
                yield result.cast(arrow_schema)

        if self.blocks is None:
            return self.rows.mapInArrow(map_in_place, schema)
        arrow_schema = to_arrow_schema(schema)
        filtered_blocks = self.blocks.where(
            col("_rows").isNotNull() | col("feature").isin(*dims)
        )
        # Unlike a cogroup, which returns one table per block, this streams results as they are computed.
        return filtered_blocks.mapInArrow(map_blocks, schema)

    def compute(
        self, kernel: Callable[[Batch], Columns], output_ddl: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return the `keep` columns followed by the per-row outputs of `kernel`, as declared in `output_ddl`."""
        schema = result_schema(self.rows, keep, output_ddl)
        arrow_schema = to_arrow_schema(schema)

        def apply_kernel(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in batch.chunks():
                    yield as_batch(
                        {**{name: chunk.rows[name] for name in keep}, **kernel(chunk)},
                        arrow_schema,
                    )

        return self.map_batches(apply_kernel, schema)

    def total(
        self, kernel: Callable[[Batch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum an array of fixed `shape` over all rows. `kernel` returns the partial sum for one chunk of rows."""

        def sum_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
            yield partial_sum(
                sum(
                    (kernel(chunk) for batch in batches for chunk in batch.chunks()),
                    np.zeros(shape),
                )
            )

        return reduce_partial_sums(
            self.map_batches(sum_partition, StructType.fromDDL(PARTIAL_SUM_SCHEMA)),
            shape,
        )
