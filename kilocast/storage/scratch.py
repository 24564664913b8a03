"""Scratch space in the cluster's shared folder.

Reused intermediate results are materialized here instead of being cached on executors, so they
survive executor loss. Every folder has a unique name, and only folders created by this module
are ever deleted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilocast.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_folder:
        return configured_folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{Path(tempfile.gettempdir()).as_posix()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when its ``scope`` exits, or at shutdown if unscoped."""
    tracked_folders = _scoped_folders.get()
    folder = _make_folder(spark, label, remove_at_exit=tracked_folders is None)
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete folders created in the block on exit, so streaming jobs do not accumulate them."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, **write_options: str | int) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation."""
    spark = rows.sparkSession
    path = f"{new_folder(spark, 'table')}/rows"
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is set, so long model fits can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _make_folder(spark, "lineage", remove_at_exit=True)
        )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Spark job."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _make_folder(spark: SparkSession, label: str, remove_at_exit: bool) -> str:
    folder = f"{get_shared_folder(spark)}/kilocast-{label}-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if remove_at_exit:
        fs.deleteOnExit(hadoop_path)
    return folder
