"""Data skew tests: a hot key holding a third of the rows must be split across tasks without changing the result."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    desc,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.support.rows import rows_of
from tests.support.settings import LOW_LIMIT_CONF, override_conf
from viewtrail.config import GROUP_ROWS
from viewtrail.operators.embeddings import EmbeddingTable
from viewtrail.operators.features import SparseFeature
from viewtrail.operators.interactions import FilteredViewLog
from viewtrail.operators.joins import (
    lookup_join,
    measure,
    compute_task_count,
    lookup_list_values,
)
from viewtrail.operators.numbering import (
    number_rows,
    number_rows_by_group,
    compute_running_totals,
)

NUM_ROWS = 3_000
TWELVE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 12,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 100)
    return spark.range(NUM_ROWS, numPartitions=12).withColumn("key", key)


@pytest.fixture
def kept(spark, skewed):
    views_df = skewed.select(
        col("key").alias("user_id"),
        timestamp_seconds(lit(0)).alias("event_time"),
        (col("id") % 997).alias("product_id"),
    )
    products_df = spark.range(997).select(
        col("id").alias("product_id"), col("id").cast("string").alias("item_id")
    )
    return FilteredViewLog.of(
        views_df.union(views_df).union(views_df).union(views_df).union(views_df),
        products_df,
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("partitions", [12, 1])
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, partitions):
    with override_conf(spark, LOW_LIMIT_CONF | TWELVE_PARTITIONS_CONF):
        joined_df = lookup_join(
            skewed.coalesce(partitions), measure(spark.range(100).toDF("key")), ["key"]
        )
        assert largest_partition_fraction(joined_df) < 0.25


def test_table_is_broadcast_only_within_size_threshold(spark, skewed, capsys):
    table = measure(
        spark.range(100).select(col("id").alias("key"), lit("x" * 1000).alias("text"))
    )
    assert table.rows == 100 and table.bytes >= 100_000
    for threshold, expect_sort_merge in [(table.bytes, False), (table.bytes - 1, True)]:
        with override_conf(spark, {"spark.viewtrail.broadcastBytes": threshold}):
            assert (
                "SortMergeJoin"
                in get_explain_output(lookup_join(skewed, table, ["key"]), capsys)
            ) == expect_sort_merge


def test_task_count_scales_with_workload_without_upper_bound(spark):
    assert [
        compute_task_count(spark, units, 512) for units in (0, 2, 100, 512 * 3 * 10**5)
    ] == [1, 2, 3, 3 * 10**5]


def test_keys_per_block_are_bounded_for_wide_rows(spark):
    df = spark.range(60, numPartitions=2).select(
        array_repeat(lit("a"), col("id").cast("int") * 4).alias("keys")
    )
    vectors_df = spark.createDataFrame(
        [("keys", "a", [1.0])], "feature string, token string, vec array<float>"
    )
    with override_conf(spark, LOW_LIMIT_CONF):
        blocks_df = (
            EmbeddingTable.of(vectors_df, {"keys": 1})
            .attach(df, [SparseFeature("keys")])
            .rows
        )
    assert (
        max(
            size
            for _, size in blocks_df.groupBy("_block")
            .agg(F.sum(F.size("keys")))
            .collect()
        )
        <= 16 * 32 + 240
    )


def test_row_numbering_across_range_partitions(spark, skewed):
    non_null_df = skewed.where(col("key").isNotNull())
    ordered = sorted((row["key"], -row["id"]) for row in non_null_df.collect())
    keys = [key for key, _ in ordered]
    with override_conf(spark, TWELVE_PARTITIONS_CONF):
        global_df = number_rows(non_null_df, ["key", desc("id")], "n", start=1)
        per_group_df = number_rows_by_group(non_null_df, "key", 100, [desc("id")], "n")
        assert (
            largest_partition_fraction(global_df) < 0.25
            and largest_partition_fraction(per_group_df) < 0.25
        )
    assert {row["id"]: row["n"] for row in global_df.collect()} == {
        -neg_id: n for n, (_, neg_id) in enumerate(ordered, 1)
    }
    assert {
        row["id"]: (row["n"], row["group_size"]) for row in per_group_df.collect()
    } == {
        -neg_id: (n - keys.index(key), keys.count(key))
        for n, (key, neg_id) in enumerate(ordered)
    }


def test_running_totals_across_range_partitions(spark):
    with override_conf(spark, TWELVE_PARTITIONS_CONF):
        totals_df = compute_running_totals(
            spark.range(200).withColumn("sum", col("id")), "id", ["sum"]
        )
        assert dict(totals_df.collect()) == {n: n * (n + 1) // 2 for n in range(200)}


@pytest.mark.usefixtures("either_strategy")
def test_list_lookup_preserves_element_order(spark):
    df = spark.createDataFrame(
        [(1, [3, 1, 3]), (2, []), (3, [9, 2]), (3, [9, 2])],
        "id int, entries array<bigint>",
    )
    lookup_table = measure(
        spark.range(5).withColumn("text", concat(lit("t"), "id")).toDF("number", "text")
    )
    actual = sorted(
        map(tuple, lookup_list_values(df, ["id"], "entries", 3, lookup_table).collect())
    )
    assert actual == [
        (1, ["t3", "t1", "t3"]),
        (2, []),
        (3, [None, "t2"]),
        (3, [None, "t2"]),
    ]
