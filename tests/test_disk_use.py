"""Tests for the shared storage and shuffle disk usage of the steps before and after training."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, expr
from viewtrail.operators import embeddings
from viewtrail.operators.examples import with_example_id
from viewtrail.operators.features import SparseFeature
from viewtrail.storage import get_shared_root, get_size_bytes

KEY = SparseFeature("key")


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_example_ids_are_assigned_from_compressed_copy(spark):
    records_df = spark.range(6_000).select(
        expr("string(id div 2000)").alias("file_path"),
        (col("id") % 2_000).alias("record_no"),
        array_repeat(expr("concat(id % 7, '_1_2_3_4')"), 20).alias("hist_ids"),
        "id",
    )
    bytes_before = get_size_bytes(spark, get_shared_root(spark))
    numbered_df = with_example_id(records_df)
    assert get_size_bytes(spark, get_shared_root(spark)) - bytes_before < 500_000
    assert numbered_df.where("example_id = id").count() == numbered_df.count() == 6_000
