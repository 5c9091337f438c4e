"""Dataset parameters and the size thresholds that operators use to choose an execution strategy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DatasetConfig:
    """Parameters for filtering view events and generating training samples."""

    min_user_views: int = 10
    min_product_views: int = 10
    history_length: int = 20
    min_history: int = 10
    negatives: int = 5
    test_share: float = 0.1
    seed: int = 42

    @property
    def labels(self) -> int:
        """Number of labels per sample: the target plus its negatives."""
        return 1 + self.negatives

    @property
    def lookahead(self) -> int:
        """Number of steps after the target whose products are excluded from its negative samples."""
        return max(self.history_length // 2 - 1, 0)


DEFAULT_DATASET = DatasetConfig()
TRAIN_BATCH_SIZE = 128
TEST_BATCH_SIZE = 1024
TOP_K = 100


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in bytes, of a table that can be broadcast.
BROADCAST_BYTES = Limit("spark.viewtrail.broadcastBytes", 64 << 20)
# Skew threshold: a key with more rows than this is split across multiple tasks.
GROUP_ROWS = Limit("spark.viewtrail.groupRows", 100_000)
# Rows per grouped Python call when looking up embeddings or scoring against an item shard.
BLOCK_ROWS = Limit("spark.viewtrail.blockRows", 8_192)
# Maximum users per product, or products per user, aggregated for one row of a matrix factorisation.
MAX_FACTOR_PARTNERS = Limit("spark.viewtrail.factorPartners", 2_048)
# Record files are compressed if the dataset's sample count may exceed this threshold.
MAX_PLAIN_RECORDS = Limit("spark.viewtrail.plainRecords", 2_000_000)
