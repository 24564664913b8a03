"""Exactly-once ingestion of workbooks from an upload folder into a sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilocast.operators.skew import get_shuffle_partitions
from kilocast.schema import DATE, WEIGHT, sales_schema
from kilocast.sources.folders import folder_options, with_file_ids, to_empty_file_rows
from kilocast.sources.outputs import Outputs
from kilocast.sources.workbooks import REPEATED_ID, Workbooks
from kilocast.streaming.runner import (
    FILES_PER_BATCH,
    foreach_batch,
    read_file_stream,
    list_batch_files,
    read_batches,
    materialize_batch,
    start,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Parquet would buffer 100 workbooks, however large, before checking the page size.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


class WorkbookIngestion:
    """Streaming job that loads uploads into ``sales`` and tracks their status in ``workbooks``."""

    _NAME = "inbox"

    def __init__(self, outputs: Outputs) -> None:
        self._outputs = outputs
        self.workbooks = outputs.table(
            "inbox_workbooks",
            "workbook_id bigint, file_path string, status string, batch_id bigint",
            {},
        )

    def follow(
        self,
        folder: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Ingest the xlsx files in ``folder``. Each must be written atomically to a unique path.

        A file with a previously seen ID is recorded as ``repeated_id`` and its rows are skipped.
        """
        spark = self._outputs.spark
        file_stream = read_file_stream(
            spark,
            _BINARY_FILE_SCHEMA,
            files_per_batch,
            lambda reader: with_file_ids(
                reader.load(folder, "binaryFile", **folder_options("xlsx"))
            ),
        )

        def ingest_batch(batch: DataFrame, batch_id: int) -> None:
            # Coalesce to avoid the driver overhead of many small tasks, here and in later reads.
            nonempty_files = materialize_batch(
                batch.coalesce(get_shuffle_partitions(spark)),
                spark,
                **_LARGE_ROW_WRITE_OPTIONS,
            )
            batch_files = list_batch_files(self._outputs, self._NAME, batch_id)
            empty_files = to_empty_file_rows(
                batch_files.join(nonempty_files, "file_path", "left_anti")
            )
            uploads = nonempty_files.unionByName(empty_files).withColumnRenamed(
                "file_id", "workbook_id"
            )
            # A broadcast join would collect all earlier workbooks on the driver in every batch.
            existing = (
                self.workbooks.read().filter(F.col("batch_id") < batch_id).hint("merge")
            )
            decoded = Workbooks.decode(
                uploads.join(existing, "workbook_id", "left_anti")
            )
            self._outputs.write_table(f"inbox_sales/batch={batch_id}", decoded.sales)
            duplicates = uploads.join(existing, "workbook_id", "left_semi").select(
                "workbook_id", "file_path", F.lit(REPEATED_ID).alias("status")
            )
            report = duplicates.unionByName(decoded.report.select(*duplicates.columns))
            self.workbooks.insert_missing(
                report.withColumn("batch_id", F.lit(batch_id)), ["file_path"]
            )

        return start(
            foreach_batch(file_stream, ingest_batch),
            self._outputs,
            self._NAME,
            trigger_interval,
        )

    def sales(self) -> DataFrame:
        """Read the typed sales rows from accepted workbooks."""
        schema = f"workbook_id bigint, sheet_row bigint, {sales_schema()}"
        return read_batches(self._outputs, "inbox_sales", schema)

    def summary(self) -> DataFrame:
        """Return each workbook's status, ingested row count, date range and total weight sold."""
        by_workbook = self.sales().groupBy("workbook_id")
        sales_stats = by_workbook.agg(
            F.count("*").alias("row_count"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.sum(F.when(F.col(WEIGHT) > 0, F.col(WEIGHT))).alias("sold_kg"),
        )
        unique_workbooks = self.workbooks.read().filter(F.col("status") != REPEATED_ID)
        statuses = unique_workbooks.select("workbook_id", "status")
        return statuses.join(sales_stats, "workbook_id", "left").fillna(
            0, ["row_count", "sold_kg"]
        )
