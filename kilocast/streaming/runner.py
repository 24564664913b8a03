"""Helpers for reading file streams and processing micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from kilocast.operators.skew import get_shuffle_partitions
from kilocast.session import configured
from kilocast.sources.folders import normalize_file_uri
from kilocast.sources.outputs import Outputs
from kilocast.storage import files, scratch
from kilocast.storage.tables import PartitionedTable

FILES_PER_BATCH = 10_000
"""Maximum files per micro-batch, which limits the work lost if a backlog run is interrupted."""

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_file_stream(
    spark: SparkSession,
    schema: str,
    files_per_batch: int,
    load_fn: Callable[[DataStreamReader], DataFrame],
) -> DataFrame:
    """Create a file stream with ``load_fn``, including files past Spark's default one-week max age.

    By default Spark runs one task per new file to fetch its size, each reporting to the driver.
    On every batch, a source reads its listing parallelism from the session that defined it. The
    source is therefore defined in a copy of ``spark`` with lower parallelism and passed back
    through a global temporary view.
    """
    source_session = spark.newSession()
    for key, value in {
        _LISTING_PARALLELISM_SETTING: get_shuffle_partitions(spark),
        **spark.conf.getAll,
    }.items():
        if source_session.conf.get(key, None) != value:
            # Application-wide settings are immutable and do not need to be copied.
            with suppress(AnalysisException):
                source_session.conf.set(key, value)
    reader = source_session.readStream.schema(schema)
    view_name = f"arriving_{uuid4().hex}"
    stream = load_fn(
        reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
    )
    stream.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        source_session.catalog.dropGlobalTempView(view_name)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # File streams require a folder or a glob, so use a glob that matches only this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return read_file_stream(
        spark, schema, files_per_batch, lambda reader: reader.parquet(path)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, regardless of how late its duplicates arrive.

    Streaming deduplication shuffles every row before dropping any, so a heavily duplicated key
    would overload one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    writer: DataStreamWriter, outputs: Outputs, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``trigger_interval``, or uses ``availableNow`` if None.

    The state store defaults to RocksDB unless already configured, because it must retain every ID
    seen. The query copies the session config at startup, so the caller's config is left unchanged.
    """
    spark = outputs.spark
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    defaults = (
        {STATE_STORE_SETTING: _ROCKSDB_PROVIDER}
        if spark.conf.get(STATE_STORE_SETTING, None) is None
        else {}
    )
    with configured(spark, defaults):
        return writer.trigger(**trigger).start(
            checkpointLocation=_checkpoint_path(outputs, name)
        )


def list_batch_files(outputs: Outputs, name: str, batch_id: int) -> DataFrame:
    """Return the ``file_path`` of each input file in a micro-batch, including files with no rows.

    Paths are read from the checkpoint to avoid listing the source folder again.
    """
    spark = outputs.spark
    checkpoint = _checkpoint_path(outputs, name)
    offset_json = files.read_text(
        spark, f"{checkpoint}/offsets/{batch_id}"
    ).splitlines()[-1]
    log_offset = json.loads(offset_json)["logOffset"]
    path = f"{checkpoint}/sources/0/{log_offset}"
    source_log = spark.read.json(
        path if files.exists(spark, path) else f"{path}.compact",
        "path string, batchId bigint",
    )
    return source_log.filter(F.col("batchId") == log_offset).select(
        normalize_file_uri("path").alias("file_path")
    )


def foreach_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Apply ``batch_fn`` to each micro-batch. It must be idempotent for a given batch ID."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch.scope(stream.sparkSession):
            batch_fn(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def materialize_batch(
    batch: DataFrame, spark: SparkSession, **options: str
) -> DataFrame:
    """Materialize a micro-batch and read it back in ``spark``, the session that started the stream.

    This runs stateful operators only once and lets downstream steps use adaptive query execution,
    which is disabled in a stateful stream's own session.
    """
    return Outputs.at(spark, None).write_table("batch", batch, **options)


def filter_unapplied_rows(
    existing: DataFrame, updates: DataFrame, batch_id: int, key: Sequence[str]
) -> DataFrame:
    """Return the per-key ``updates`` not yet applied to ``existing``, tagged with ``batch_id``.

    Each existing row records the last ``batch_id`` applied to it, so replaying a batch is a no-op.
    """
    applied = existing.filter(F.col("batch_id") >= batch_id)
    return updates.join(applied, list(key), "left_anti").withColumn(
        "batch_id", F.lit(batch_id)
    )


def merge_batch_aggregates(
    df: DataFrame, key: Sequence[str], merge_exprs: Mapping[str, Column]
) -> DataFrame:
    """Merge per-batch aggregates into one row per key using ``merge_exprs``."""
    aggregates = {**merge_exprs, "batch_id": F.max("batch_id")}
    return df.groupBy(*key).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )


def upsert_aggregates(
    table: PartitionedTable,
    updates: DataFrame,
    batch_id: int,
    key: Sequence[str],
    merge_exprs: Mapping[str, Column],
) -> None:
    """Merge a batch's aggregates into ``table`` by key, rewriting only the affected partitions."""

    def merge(existing: DataFrame) -> DataFrame:
        return merge_batch_aggregates(
            existing.unionByName(
                filter_unapplied_rows(existing, updates, batch_id, key)
            ),
            key,
            merge_exprs,
        )

    table.rewrite(updates, merge)


def read_batches(outputs: Outputs, name: str, schema: str) -> DataFrame:
    """Read the output of all micro-batches, or return an empty DataFrame if none has run yet."""
    empty_df = scratch.literal_table(outputs.spark, [], schema)
    if not files.exists(outputs.spark, outputs.path(name)):
        return empty_df
    return (
        outputs.spark.read.schema(schema)
        .parquet(outputs.path(name))
        .select(*empty_df.columns)
    )


def _checkpoint_path(outputs: Outputs, name: str) -> str:
    return outputs.path(f"_checkpoints/{name}")
