"""Read folders of uploaded files and extract archive tables that store one file per row.

A file named ``id-<number>.<extension>`` uses that number as its ID. Any other file uses a hash of
its path, which is stable across runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilocast.operators.skew import (
    join_lookup_table,
    repartition_for_compute,
    get_shuffle_partitions,
)
from kilocast.session import configured
from kilocast.storage import files
from kilocast.storage.scratch import literal_table, materialize, new_folder

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})


def folder_options(extension: str) -> dict[str, str]:
    """Return reader options for a recursive, case-insensitive file lookup by extension."""
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"*.{extension_glob}"}


def normalize_file_uri(uri: Column | str) -> Column:
    """Percent-decode a URI and normalize its ``file:`` prefix, which varies across Spark APIs."""
    single_slash_uri = F.regexp_replace(uri, "^file:/+", "file:/")
    return F.url_decode(F.replace(single_slash_uri, F.lit("+"), F.lit("%2B")))


def file_id(path: Column | str) -> Column:
    """Parse the file ID from ``path``, falling back to a hash of the path."""
    parsed_id = F.regexp_extract(path, r"/id-(-?\d+)\.\w+\z", 1).try_cast("bigint")
    return F.coalesce(parsed_id, F.xxhash64(path))


def with_file_ids(binary_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``file_path`` and ``content`` for a ``binaryFile`` table or stream."""
    path = normalize_file_uri("_metadata.file_path")
    return binary_df.select(
        file_id(path).alias("file_id"), path.alias("file_path"), "content"
    )


def to_empty_file_rows(paths_df: DataFrame) -> DataFrame:
    """Return a row with empty content per ``file_path``, in the ``with_file_ids`` schema."""
    empty_content = F.lit(b"").alias("content")
    return paths_df.select(
        file_id("file_path").alias("file_id"), "file_path", empty_content
    )


def read_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read all files with ``extension``, including empty ones, in the ``with_file_ids`` schema.

    The scan is coalesced because Spark assigns even tiny files an open cost of several megabytes
    and would otherwise launch a task for every few files.
    """
    non_empty_df = (
        spark.read.format("binaryFile")
        .options(**folder_options(extension))
        .load(folder)
    )
    coalesced_df = with_file_ids(non_empty_df).coalesce(get_shuffle_partitions(spark))
    return coalesced_df.unionByName(find_empty_files(spark, folder, extension))


def find_empty_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Find zero-byte files. Spark's readers skip them, which would hide failed uploads.

    Listing runs lazily on executors: one task lists the top-level folder, then its subfolders are
    distributed across tasks. Large numbers of files should therefore be split into subfolders.
    """
    top = files.qualify_path(spark, folder)
    root_df = literal_table(spark, [("", True)], "path string, is_folder boolean")
    children_df = root_df.mapInArrow(partial(_list_folders, top, False), root_df.schema)
    listing_df = repartition_for_compute(children_df, "path").mapInArrow(
        partial(_list_folders, top, True), root_df.schema
    )
    path = F.concat(F.lit(top), "path")
    is_visible_file = ~F.col("is_folder") & ~F.col("path").rlike("/[._]")
    matching_df = listing_df.filter(
        is_visible_file & F.lower(path).endswith(f".{extension}")
    )
    return to_empty_file_rows(matching_df.select(path.alias("file_path")))


def read_lines(
    spark: SparkSession,
    folder: str,
    extension: str,
    layout: Column,
    parse: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Apply ``parse`` to all non-header lines; return the materialized result and file metadata.

    Lines have ``file_id``, ``line_no`` (the header is 1), ``text`` and ``layout``; files have
    ``file_id``, ``file_path`` and ``layout``. The ``layout`` expression is evaluated on the
    file's ``header`` line. Hadoop skips a byte order mark.

    Large files are split into blocks across tasks. The first scan counts each block's lines, and
    the second numbers and parses them map-side, so raw lines are never shuffled or materialized.
    """
    text_df = spark.read.options(**folder_options(extension)).text(folder, lineSep="\n")
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_position"),
        F.regexp_replace("value", r"\r\z", "").alias("text"),
    )
    position = F.col("_position")
    first_position = F.col("_first")
    in_block_range = position.between(
        first_position, first_position + F.col("_lines") - 1
    )
    line_no = F.when(
        in_block_range, position - first_position + F.col("_before") + 1
    ).otherwise(F.raise_error(F.concat("_uri", F.lit(" changed while it was read"))))
    # Positions depend on scan partitioning, so pin it in case executors are added or removed.
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with configured(spark, {_MIN_PARTITIONS_SETTING: min_partitions}):
        blocks_df = materialize(
            _summarize_blocks(lines_df).withColumn("layout", layout).drop("header")
        )
        numbered_df = join_lookup_table(
            lines_df, blocks_df.drop("file_path"), ["_uri", "_block"]
        ).select("file_id", line_no.alias("line_no"), "text", "layout")
        parsed_df = materialize(parse(numbered_df.filter(F.col("line_no") > 1)))
    non_empty_df = blocks_df.filter(F.col("_block") == 0).select(
        "file_id", "file_path", "layout"
    )
    empty_files_df = find_empty_files(spark, folder, extension).withColumn(
        "header", F.lit("")
    )
    return parsed_df, non_empty_df.unionByName(
        empty_files_df.select("file_id", "file_path", layout.alias("layout"))
    )


def extract_archive(archive_df: DataFrame, id_column: str, extension: str) -> str:
    """Write each row's ``content`` to a file in a new scratch folder and return the folder path.

    Files are hash-partitioned by ID into one subfolder per task, so no single task lists them all.
    """
    spark = archive_df.sparkSession
    folder = files.qualify_path(spark, new_folder(spark, "files"))
    subfolder = F.pmod(F.xxhash64(id_column), F.lit(get_shuffle_partitions(spark)))
    files_df = repartition_for_compute(archive_df, id_column).select(
        subfolder.alias("subfolder"),
        F.format_string(f"id-%d.{extension}", id_column).alias("name"),
        F.col("content").cast("binary"),
    )
    written_df = files_df.mapInArrow(
        partial(_write_files, folder), files_df.select("name").schema
    )
    written_df.write.format("noop").mode("append").save()
    return folder


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each block's file metadata, file header, line count and line offset."""
    file_window = Window.partitionBy("_uri").orderBy("_block")
    block_stats_df = lines_df.groupBy("_uri", "_block").agg(
        F.count("*").alias("_lines"),
        F.min("_position").alias("_first"),
        F.min_by("text", "_position").alias("header"),
    )
    return block_stats_df.withColumns(
        {
            "file_id": file_id(normalize_file_uri("_uri")),
            "file_path": normalize_file_uri("_uri"),
            "header": F.first("header").over(file_window),
            "_before": F.sum("_lines").over(file_window) - F.col("_lines"),
        }
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _list_folders(
    top: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the empty files and subfolders of each input folder. Paths are relative to ``top``."""
    fs, root = _resolve_filesystem(top)

    def list_entries(path: str) -> list[FileInfo]:
        file_info = fs.get_file_info(root + path)
        if file_info.type != FileType.Directory:
            return [file_info]
        return fs.get_file_info(FileSelector(file_info.path, recursive=recursive))

    for batch in batches:
        for path in batch["path"].to_pylist():
            entries = [
                {"path": entry.path.removeprefix(root), "is_folder": not entry.is_file}
                for entry in list_entries(path)
                if entry.type == FileType.Directory or entry.size == 0
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to hidden temp files and rename them, so a failed task never exposes a partial file."""
    fs, root = _resolve_filesystem(folder)
    for batch in batches:
        parents = [
            f"{root}/{subfolder}" for subfolder in batch["subfolder"].to_pylist()
        ]
        for parent in set(parents):
            fs.create_dir(parent)
        for parent, name, content in zip(parents, batch["name"], batch["content"]):
            temp_path = f"{parent}/.{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_py())
            fs.move(temp_path, f"{parent}/{name}")
        yield batch.select(["name"])
