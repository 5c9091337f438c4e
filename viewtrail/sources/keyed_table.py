"""Upsert support for plain Parquet tables with one row per key."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from viewtrail.operators.joins import lookup_join, measure
from viewtrail.storage import checkpoint, list_child_names, is_complete, get_size_bytes

_VERSION_NAME = re.compile(r"(\d{10})-(snapshot|merged|changes)")
_MAX_PENDING_CHANGES = 30


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as numbered versions: a full snapshot followed by one delta per upsert.

    An upsert writes only the changed rows until the deltas reach half the snapshot's size, which
    triggers a new snapshot. In between, many small deltas are compacted into one version without
    rewriting the snapshot. Committed versions are immutable, so readers and restarted jobs never see
    a partial upsert. Versions older than the latest snapshot are no longer read and may be expired.

    With multiple `buckets`, each version is hash-partitioned by key, and an upsert reads only the
    buckets that contain its keys.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    buckets: int = 1

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions = self._current_versions()
        snapshot = self._scan(versions[:1]).drop("_file")
        return (
            self._overlay(snapshot, self._newest(self._scan(versions[1:])))
            if versions[1:]
            else snapshot
        )

    def seed(self, rows: DataFrame) -> None:
        """Initialise the table with `rows` if it has no committed versions."""
        if not self._current_versions():
            self.upsert(rows)

    def upsert(
        self,
        changes: DataFrame,
        version: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert `changes` (one row per key) as `version`, which defaults to the next version.

        Replaying the latest version is a no-op. Incoming rows replace existing ones unless `combine` is given.
        It receives the changes unioned with the existing rows for the same keys and must return one row per key.
        """
        versions = self._current_versions()
        latest_version = int(_VERSION_NAME.match(versions[-1])[1]) if versions else -1
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {version}"
            )
        if version == latest_version:
            return

        if combine and versions:
            changes = checkpoint(changes)
            candidate_rows = self._scan(
                versions, skipped=self._untouched_buckets(changes)
            )
            existing_rows = lookup_join(
                candidate_rows,
                measure(changes.select(*self.key)),
                self.key,
                "left_semi",
            )
            changes = changes.unionByName(
                self._newest(existing_rows), allowMissingColumns=True
            )
        output_df = combine(changes) if combine else changes
        version_type = "snapshot" if self._is_snapshot_due(versions) else "changes"
        if version_type == "snapshot" and versions:
            output_df = self._overlay(self.read(), checkpoint(output_df))
        elif len(versions) > _MAX_PENDING_CHANGES:
            version_type = "merged"
            output_df = self._overlay(
                self._newest(self._scan(versions[1:])), checkpoint(output_df)
            )
        writer = output_df.write
        if self.buckets > 1:
            bucket_column = self._bucket_column
            writer = (
                output_df.withColumn(bucket_column, self._bucket())
                .hint("rebalance", bucket_column)
                .write.partitionBy(bucket_column)
            )
        version_path = f"{self.path}/{version:010d}-{version_type}"
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            version_path
        )

    @property
    def _bucket_column(self) -> str:
        """Partition column name. Includes the bucket count so data written with another count is never pruned."""
        return f"bucket_of_{self.buckets}"

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(*[col(name).cast("string") for name in self.key]),
            lit(self.buckets),
        )

    def _untouched_buckets(self, changes: DataFrame) -> set[str]:
        if self.buckets == 1:
            return set()
        affected_buckets = {
            bucket for (bucket,) in changes.select(self._bucket()).distinct().collect()
        }
        return {
            f"{self._bucket_column}={bucket}"
            for bucket in range(self.buckets)
            if bucket not in affected_buckets
        }

    def _current_versions(self) -> list[str]:
        """List the latest committed snapshot and the committed, non-superseded deltas after it, oldest first."""
        versions = []
        for name in reversed(list_child_names(self.spark, self.path)):
            is_superseded = (
                versions
                and versions[0].endswith("merged")
                and not name.endswith("snapshot")
            )
            if (
                _VERSION_NAME.fullmatch(name)
                and not is_superseded
                and is_complete(self.spark, f"{self.path}/{name}")
            ):
                versions.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return versions

    def _is_snapshot_due(self, versions: Sequence[str]) -> bool:
        sizes = [get_size_bytes(self.spark, f"{self.path}/{name}") for name in versions]
        return 2 * sum(sizes[1:]) >= sum(sizes[:1])

    def _scan(
        self, versions: Sequence[str], skipped: Collection[str] = ()
    ) -> DataFrame:
        """Read `versions`, pruning `skipped` partitions, and add a `_file` path column that sorts by version."""
        paths = [f"{self.path}/{name}" for name in versions]
        if skipped:
            children = [
                (path, name)
                for path in paths
                for name in list_child_names(self.spark, path)
            ]
            paths = [
                f"{path}/{name}"
                for path, name in children
                if name not in skipped and name[0] not in "._"
            ]
        if not paths:
            return self.spark.createDataFrame([], f"{self.schema}, _file string")
        rows = (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return rows.withColumn("_file", col("_metadata.file_path"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_file"))
        )
        return (
            rows.withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .drop("_age", "_file")
        )

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return rows.join(changes, list(self.key), "left_anti").unionByName(changes)
