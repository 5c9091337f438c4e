"""Intermediate tables on the cluster's shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewtrail.storage import shuffle_cleanup, get_shared_root

# Writers and readers buffer a whole row group, and readers also use off-heap buffers that outlive their task.
ROW_GROUP_BYTES = 8 << 20
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": ROW_GROUP_BYTES,
}


class ScratchDirectory:
    """A unique directory for one operation's intermediate tables. It only deletes tables that it wrote."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as compressed Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with shuffle_cleanup(self._spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        materialized = self._spark.read.schema(df.schema).parquet(path)
        self._paths[materialized] = path
        return materialized

    def discard(self, *tables: DataFrame) -> None:
        """Delete stored tables. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
