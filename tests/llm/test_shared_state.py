"""Tests for broadcast objects and scratch table cleanup in shared storage."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

from viewtrail.llm.batches import broadcast_with_class
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.wu_manber import PatternSet

WORKER_SCRIPT = """
import pickle, sys, numpy
sys.modules["viewtrail"] = None
print(*pickle.load(open(sys.argv[1], "rb")).find(numpy.frombuffer(b"a needle", "u1")))
"""


def test_broadcast_object_works_without_package_installed(spark):
    broadcast = broadcast_with_class(spark, PatternSet([b"needle"]))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", WORKER_SCRIPT, broadcast._path], text=True
        )
        == "[2] [0]\n"
    )


def test_only_discarded_tables_are_removed(spark):
    scratch = ScratchDirectory(spark, "test")
    retained_df = scratch.store(spark.range(3))
    discarded_df = scratch.store(spark.range(5))
    paths = [Path(urlparse(file_uri).path) for file_uri in discarded_df.inputFiles()]
    scratch.discard(discarded_df)
    assert paths and not any(map(Path.exists, paths)) and retained_df.count() == 3
