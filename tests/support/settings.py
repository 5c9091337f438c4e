"""Helpers for temporarily overriding the Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from viewtrail import config

# Low thresholds that force small test tables through the large-table code paths.
LOW_LIMIT_CONF = {
    config.BROADCAST_BYTES.key: 0,
    config.GROUP_ROWS.key: 57,
    config.BLOCK_ROWS.key: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@contextmanager
def override_conf(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
