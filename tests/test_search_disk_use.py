"""Tests for the shuffle and intermediate storage usage of the search jobs."""

import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, expr, lit, rand, spark_partition_id, when

from tests.support.settings import override_conf
from tests.test_disk_use import list_shuffle_files
from viewtrail.config import BROADCAST_BYTES, GROUP_ROWS
from viewtrail.models import routing
from viewtrail.models.inputs import HISTORY_FEATURE, ITEM_WIDTHS, KEY_FIELD_WIDTH
from viewtrail.models.parameters import Model
from viewtrail.operators.embeddings import EmbeddingTable, repartition_compressed
from viewtrail.operators.features import SparseFeature
from viewtrail.operators.joins import measure, repartition_if_needed
from viewtrail.operators.search import SearchCorpus
from viewtrail.sources.tables import read_table
from viewtrail.storage import resolve_arrow_path


def wait_for_shuffle_cleanup(spark, files_before):
    """Wait briefly for Spark's asynchronous shuffle cleanup and return any new shuffle files that remain."""
    deadline = time.monotonic() + 2
    while (
        remaining_files := list_shuffle_files(spark) - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining_files


def test_lookup_shuffles_only_referenced_vocabularies(spark):
    vectors_df = spark.range(20_000).select(
        when(col("id") < 10, "item").otherwise("user").alias("feature"),
        col("id").cast("string").alias("token"),
        array("id", *map(rand, range(7))).cast("array<float>").alias("vec"),
    )
    with override_conf(spark, {BROADCAST_BYTES.key: 0}):
        table = EmbeddingTable.of(vectors_df, {"item": 8, "user": 8})
    files_before = list_shuffle_files(spark)
    embedded = table.attach(
        spark.range(10).selectExpr("string(id) AS item"), [SparseFeature("item")]
    )
    result_df = embedded.compute(
        lambda batch: {"value": batch.concatenated("item")[:, 0]}, "value double", []
    )
    assert sorted(value for (value,) in result_df.collect()) == list(range(10))
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < 20_000
    )


def test_skewed_partitions_form_one_group_of_bounded_shards_without_shuffle(spark):
    ids_df = spark.range(3_000, numPartitions=1).union(
        spark.range(3_000, 3_200, numPartitions=8)
    )
    corpus = SearchCorpus(
        measure(ids_df.select("id", array(rand(1), rand(2)).alias("vec"))), "id"
    )
    files_before = list_shuffle_files(spark)
    with override_conf(spark, {BROADCAST_BYTES.key: 0, GROUP_ROWS.key: 100}):
        assert corpus.searched_in_place
    assert not list_shuffle_files(spark) - files_before
    ids_by_shard = [
        pq.read_table(resolve_arrow_path(shard)[1])["id"].to_pylist()
        for shard in corpus.shards
    ]
    assert max(map(len, ids_by_shard)) <= 100
    assert sorted(item_id for shard in ids_by_shard for item_id in shard) == list(
        range(3_200)
    )


def test_routing_does_not_shuffle_unreferenced_embeddings(spark):
    vectors_df = spark.range(20_000).select(
        lit("product_id").alias("feature"),
        col("id").cast("string").alias("token"),
        array("id", *map(rand, range(1, KEY_FIELD_WIDTH)))
        .cast("array<float>")
        .alias("vec"),
    )
    histories_df = spark.range(300).selectExpr(
        "id", "array(concat(id * 70, '_1_2_3_4')) AS hist_ids", "1 AS hist_len"
    )
    layers = {"bilinear": np.eye(KEY_FIELD_WIDTH), "routing": np.zeros((1, 1))}
    with override_conf(spark, {BROADCAST_BYTES.key: 100_000}):
        model = Model(EmbeddingTable.of(vectors_df, ITEM_WIDTHS), layers)
        files_before = list_shuffle_files(spark)
        embedded, _ = routing.route_table(histories_df, model, updates=0)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < 300_000
    )
    result_df = embedded.compute(
        lambda batch: {"value": batch.averaged(HISTORY_FEATURE.name)[:, 0]},
        "value double",
        ["id"],
    )
    assert sorted(result_df.collect()) == [
        (n, n * 70 if n * 70 < 20_000 else 0) for n in range(300)
    ]


def test_compressed_repartition_matches_plain_partitioning_with_smaller_shuffle(spark):
    keys = expr(
        "transform(sequence(1, 20), place -> md5(string(pmod(xxhash64(id, place), 2000))))"
    ).alias("keys")
    df = spark.range(9_000, numPartitions=1).select(
        "id", keys, expr("if(id % 2 = 0, '', NULL)").alias("text")
    )

    def collect_rows_and_shuffle_bytes(repartition_fn):
        files_before = list_shuffle_files(spark)
        result_df = repartition_fn(df, "id").withColumn("part", spark_partition_id())
        return sorted(result_df.collect()), sum(
            file.stat().st_size for file in list_shuffle_files(spark) - files_before
        )

    (compressed, compressed_size), (plain, plain_size) = map(
        collect_rows_and_shuffle_bytes, (repartition_compressed, repartition_if_needed)
    )
    assert compressed == plain and len(plain) == 9_000
    assert compressed_size < plain_size / 2
