"""Row-count thresholds at which operators switch strategy, configurable per Spark session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RowLimit:
    """A row-count threshold whose default can be overridden by the Spark config ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SLICE_ROWS = RowLimit("spark.kilocast.sliceRows", 25_000)
"""Groups with at most this many rows are too small to benefit from splitting across tasks."""

BROADCAST_ROWS = RowLimit("spark.kilocast.broadcastRows", 500_000)
"""A lookup table with more rows than this is shuffled instead of broadcast."""

MEMORY_ROWS = RowLimit("spark.kilocast.memoryRows", 1_000_000)
"""Maximum rows per group that a task may hold in memory when Spark cannot spill them to disk."""
