"""Tests for recovery from failed tasks and interrupted jobs. All failures are injected by the tests."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, timestamp_seconds
from viewtrail import storage
from viewtrail.sources import keyed_table
from viewtrail.sources.keyed_table import KeyedTable
from viewtrail.streaming.scoring import ProcessedRequestStore
from viewtrail.training.checkpoints import CheckpointManager


def sum_totals_by_id(rows):
    return rows.groupBy("id").agg(F.sum("total").alias("total"))


def test_upsert_is_atomic_and_idempotent_per_version(spark, tmp_path):
    def make_increments(start, end):
        return spark.range(start, end).withColumn("total", lit(1).cast("bigint"))

    table = KeyedTable(spark, str(tmp_path), "id bigint, total bigint", ["id"])
    assert table.read().count() == 0
    for version, key_range in [
        (0, (0, 3000)),
        (0, (0, 3000)),
        (1, (5, 8)),
        (1, (5, 8)),
    ]:
        table.upsert(make_increments(*key_range), version, sum_totals_by_id)
    with pytest.raises(PySparkException, match="job lost"):
        table.upsert(
            make_increments(0, 3000).where(
                assert_true(col("id") < 2999, "job lost").isNull()
            ),
            2,
        )
    table.upsert(make_increments(7, 9), 2, sum_totals_by_id)
    expected_totals = Counter([*range(3000), 5, 6, 7, 7, 8])
    assert dict(table.read().collect()) == expected_totals
    with pytest.raises(ValueError, match="cannot go back"):
        table.upsert(make_increments(0, 1), 0, sum_totals_by_id)

    for key_range in [(1000, 4000), (7, 8)]:
        table.upsert(make_increments(*key_range), combine=sum_totals_by_id)
        expected_totals.update(range(*key_range))
    assert dict(table.read().collect()) == expected_totals
    version_types = [
        version_dir.name.split("-")[1] for version_dir in sorted(tmp_path.iterdir())
    ]
    assert version_types == ["snapshot", "changes", "changes", "changes", "snapshot"]


def test_incomplete_checkpoint_is_skipped(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CheckpointManager(spark, str(tmp_path)).latest()
    for component in (
        "0009-epoch-0002/embeddings",
        "0009-epoch-0002/layers",
        "0010-epoch-0003/layers",
    ):
        (tmp_path / f"checkpoint-{component}").mkdir(parents=True)
        (tmp_path / f"checkpoint-{component}" / "_SUCCESS").touch()
    assert CheckpointManager(spark, str(tmp_path)).latest() == (
        str(tmp_path / "checkpoint-0009-epoch-0002"),
        2,
    )


def test_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.viewtrail.unset")
    with pytest.raises(RuntimeError, match="that all executors share"):
        storage.get_shared_root(spark)


def test_upserts_prune_buckets_and_do_not_rewrite_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MAX_PENDING_CHANGES", 2)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, total bigint", ["id"], buckets=4
    )
    table.seed(spark.range(20_000).withColumn("total", col("id")))
    target_file = (
        table._scan(table._current_versions()).where("id = 7").first()["_file"]
    )
    other_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("part-*")
        if f"/{file.parent.name}/" not in target_file
    }
    for file in other_files:
        file.write_bytes(b"unreadable")
    for _ in range(4):
        table.upsert(
            spark.range(7, 8).withColumn("total", col("id")), combine=sum_totals_by_id
        )
    for file, content in other_files.items():
        file.write_bytes(content)
    assert (
        other_files
        and table.read().where("total != id").collect() == [(7, 35)]
        and table.read().count() == 20_000
    )
    version_types = [
        version_dir.name.split("-")[1] for version_dir in sorted(tmp_path.iterdir())
    ]
    assert version_types == ["snapshot", "changes", "changes", "merged", "changes"]


def test_late_duplicate_lookup_reads_only_its_day_partition(spark, tmp_path):
    def make_requests(*ids):
        return (
            spark.range(30)
            .where(col("id").isin(*ids))
            .toDF("request_id")
            .withColumn("received_at", timestamp_seconds(col("request_id") * 43_200))
        )

    store = ProcessedRequestStore(spark, str(tmp_path))
    for batch_no, ids in enumerate([(0, 2), (4, 6), (8,), (9,)]):
        store.add(make_requests(*ids), batch_no)
    for file in (other_day_files := list(tmp_path.glob("day=1970-01-0[2-4]/*/part-*"))):
        file.write_bytes(b"unreadable")
    assert len(other_day_files) == 3
    assert sorted(
        row.request_id
        for row in store.new_in(make_requests(0, 1, 8, 9, 20), 3).collect()
    ) == [1, 9, 20]
