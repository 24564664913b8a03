"""Jobs that ingest folders of files into typed tables and quarantine invalid input."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from kilocast.sources.csv_files import CsvFolder, read_sales_csv, read_saved_forecasts
from kilocast.sources.outputs import Outputs
from kilocast.sources.workbooks import Workbooks

log = logging.getLogger(__name__)


def ingest_workbooks(folder: str, outputs: Outputs) -> DataFrame:
    """Write and return ``sales``; also write ``rejected_workbooks`` and ``dateless_rows``."""
    workbooks = Workbooks.from_folder(outputs.spark, folder)
    tables = outputs.write_tables(
        sales=workbooks.sales,
        rejected_workbooks=workbooks.rejected,
        dateless_rows=workbooks.dateless,
    )
    for reason, count in sorted(workbooks.rejected.groupBy("reason").count().collect()):
        log.warning("Rejected %d workbook(s) as %s", count, reason)
    return tables["sales"]


def ingest_sales_csv(folder: str, outputs: Outputs) -> CsvFolder:
    """Parse sales CSV exports and write ``sales``, ``rejected_lines`` and ``unusable_files``."""
    parsed = read_sales_csv(outputs.spark, folder)
    outputs.write_tables(
        sales=parsed.accepted,
        rejected_lines=parsed.rejected,
        unusable_files=parsed.unusable_files,
    )
    return parsed


def ingest_saved_forecasts(folder: str, outputs: Outputs) -> DataFrame:
    """Return the rows of saved forecasts, and write ``rejected_lines`` and ``unusable_files``."""
    parsed = read_saved_forecasts(outputs.spark, folder)
    outputs.write_tables(
        rejected_lines=parsed.rejected, unusable_files=parsed.unusable_files
    )
    return parsed.accepted
