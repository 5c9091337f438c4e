"""Tests for per-task memory bounds: Arrow batches, Parquet row groups and pages."""

from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lpad, sha2, spark_partition_id

from tests.support.settings import override_conf
from viewtrail.llm.batches import (
    BATCH_BYTES_CONF_KEY,
    SLICE_BYTES,
    with_arrow_columns,
    split_by_weight,
    limit_arrow_batches,
)
from viewtrail.llm.packing import pack_chunks
from viewtrail.llm.scratch import ROW_GROUP_BYTES, ScratchDirectory


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_split_by_weight_covers_input_and_respects_limit(weights, limit):
    groups = [
        weights[group_slice]
        for group_slice in split_by_weight(np.array(weights, np.int64), limit)
    ]
    assert sum(groups, []) == weights
    assert all(group and sum(group[:-1]) <= limit for group in groups)


def test_arrow_batches_are_bounded_by_slice_bytes(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    texts_df = spark.range(1000, numPartitions=1).select(
        lpad(col("id").cast("string"), 10_000, "x").alias("text")
    )
    with override_conf(spark, {BATCH_BYTES_CONF_KEY: SLICE_BYTES}):
        spark.conf.unset(BATCH_BYTES_CONF_KEY)
        passthrough_df = with_arrow_columns(
            texts_df, lambda batch: [batch["text"]], "text string", text=col("text")
        )
        batch_sizes = passthrough_df.mapInArrow(
            measure_batches, "rows bigint, bytes bigint"
        ).collect()
    assert sum(size.rows for size in batch_sizes) == 1000
    assert max(size.bytes for size in batch_sizes) < 1.1 * SLICE_BYTES


def test_preserves_batch_size_configured_on_session(spark):
    with override_conf(spark, {BATCH_BYTES_CONF_KEY: "32m"}):
        limit_arrow_batches(spark)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "32m"


def test_scratch_tables_have_bounded_row_groups(spark):
    hashes_df = spark.range(ROW_GROUP_BYTES // 12, numPartitions=1).select(
        sha2(col("id").cast("string"), 256)
    )
    (file_uri,) = (
        ScratchDirectory(spark, "test").store(hashes_df.toDF("text")).inputFiles()
    )
    metadata = pq.read_metadata(urlparse(file_uri).path)
    sizes = [
        metadata.row_group(n).column(0).total_compressed_size
        for n in range(metadata.num_row_groups)
    ]
    assert len(sizes) > 1 and max(sizes) < 1.1 * ROW_GROUP_BYTES


def test_packed_chunks_are_sorted_longest_first_within_partitions(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 64 AS length"
    )
    rows = (
        pack_chunks(chunks_df, 64)
        .select(spark_partition_id(), -col("length"))
        .collect()
    )
    assert len(rows) == 500 and rows == sorted(rows)
