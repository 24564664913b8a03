"""Partitioned Parquet tables with in-place updates and recovery from interrupted writes."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.schema import DATE
from kilocast.storage import files
from kilocast.storage.scratch import literal_table

DEFAULT_BUCKETS = 16


def partition_by_period(period: str) -> dict[str, Column]:
    """Return a partition spec by sale ``week`` or ``month``, for mostly recent updates."""
    return {f"sale_{period}": F.trunc(DATE, period)}


def partition_by_bucket(columns: Sequence[str], num_buckets: int) -> dict[str, Column]:
    """Return a partition spec that hashes ``columns``, for updates not clustered by date."""
    return {
        f"bucket_of_{num_buckets}": F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
    }


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table whose updates read and write only the affected partitions.

    ``partitioning`` defines derived partition columns, each of which must have low, bounded
    cardinality. Spark overwrites a partition by deleting it and then moving the new one in, so an
    interruption between those steps would lose data. Replacement partitions are therefore written
    to ``_staged`` first, and an interrupted overwrite is completed at the start of the next update.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Mapping[str, Column]

    def read(self) -> DataFrame:
        """Read all rows. Results may be incomplete if an update is running or was interrupted."""
        return self._scan().select(*StructType.fromDDL(self.schema).names)

    def read_for_update(
        self, touched_by: DataFrame | None = None, partitions: Column | None = None
    ) -> DataFrame:
        """Recover interrupted updates, then read the table with optional partition pruning.

        ``touched_by`` limits the scan to the partitions its rows belong to, and ``partitions`` is
        a partition filter predicate. Only the table's writer should call this method.
        """
        self._finish_stopped_updates()
        existing = (
            self._scan() if partitions is None else self._scan().filter(partitions)
        )
        if (
            touched_by is not None
            and self.partitioning
            and files.exists(self.spark, self.path)
        ):
            affected = (
                touched_by.select(*self.partitioning.values()).distinct().collect()
            )
            for i, name in enumerate(self.partitioning):
                existing = existing.filter(
                    F.col(name).isin({partition[i] for partition in affected})
                )
        return existing.select(*StructType.fromDDL(self.schema).names)

    def load_once(self, load_fn: Callable[[], DataFrame]) -> None:
        """Run the initial load unless it has already completed."""
        marker = f"{self.path}/_LOADED"
        if not files.exists(self.spark, marker):
            self._write(self._arranged(load_fn()), "overwrite")
            files.create_document(self.spark, marker, {})

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. An interruption may leave a partial write."""
        self._finish_stopped_updates()
        self._write(self._arranged(df), "append")

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose ``key`` is not yet in the table, without rewriting existing data."""
        # Use a sort-merge join: a broadcast would collect existing keys on the driver per insert.
        existing = self.read_for_update(touched_by=df).hint("merge")
        self.append(df.join(existing, list(key), "left_anti"))

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that match on ``key`` using null-safe equality."""

        def replace_matching(existing: DataFrame) -> DataFrame:
            update_keys = df.select(F.struct(*key).alias("_key"))
            unchanged = existing.join(
                update_keys, F.struct(*key) == F.col("_key"), "left_anti"
            )
            return unchanged.unionByName(df)

        self.rewrite(df, replace_matching)

    def rewrite(
        self, changes: DataFrame | None, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn`` applied to their rows.

        If ``changes`` is None, all partitions are rewritten. ``merge_fn`` must be idempotent and
        leave at least one row in each partition.
        """
        is_new = not files.exists(self.spark, self.path)
        merged = self._arranged(merge_fn(self.read_for_update(touched_by=changes)))
        if is_new:
            self._write(merged, "overwrite")
            return
        staging_dir = f"{self.path}/_staged/{uuid4().hex}"
        merged.write.parquet(f"{staging_dir}/rows")
        files.create_document(self.spark, f"{staging_dir}/ready", {})
        self._write(
            self.spark.read.schema(merged.schema).parquet(f"{staging_dir}/rows"),
            "overwrite",
        )
        # Delete the marker first so partially deleted staging data is never treated as ready.
        for cleanup_path in (f"{staging_dir}/ready", staging_dir):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    def _scan(self) -> DataFrame:
        empty_df = literal_table(self.spark, [], self.schema).withColumns(
            dict(self.partitioning)
        )
        if not files.exists(self.spark, self.path):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self.path)

    def _finish_stopped_updates(self) -> None:
        for name in files.list_names(self.spark, f"{self.path}/_staged"):
            staging_dir = f"{self.path}/_staged/{name}"
            markers = files.list_names(self.spark, staging_dir)
            if "ready" in markers and "applied" not in markers:
                self._write(self.spark.read.parquet(f"{staging_dir}/rows"), "overwrite")
                files.create_document(self.spark, f"{staging_dir}/applied", {})

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema, add the partition columns and rebalance.

        Rebalancing avoids small files while still splitting large partitions across tasks.
        """
        typed = df.to(StructType.fromDDL(self.schema))
        return typed.withColumns(dict(self.partitioning)).hint(
            "rebalance", *self.partitioning
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {
            "partitionOverwriteMode": "dynamic",
            # Otherwise writes share a temporary folder and would commit a killed job's files too.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        df.write.options(**options).parquet(self.path, mode, list(self.partitioning))
