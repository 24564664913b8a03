"""Readers for folders of CSV files whose columns differ from file to file.

Spark's CSV reader maps fields by position and does not track line numbers, so these readers load
the files as text and resolve columns from each file's own header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions import parsing
from kilocast.functions.logic import all_of, any_of
from kilocast.schema import (
    CODES,
    DATE,
    FILE_HEADERS,
    PREDICTION,
    ROW_KEY,
    SALES_COLUMNS,
    WEIGHT,
)
from kilocast.sources.folders import read_lines

_FORECAST_COLUMNS = (*ROW_KEY, PREDICTION, WEIGHT)


@dataclass(frozen=True)
class CsvFolder:
    """Parsed ``lines`` with their validation ``status``, and files missing a required column.

    The status is the first match among ``bad_header``, ``field_count``, ``bad_date``,
    ``bad_value`` and ``ok``. Only valid lines have parsed values, and only rejected lines keep
    their raw ``text``. Empty lines are dropped but still count toward line numbers.
    """

    lines: DataFrame
    unusable_files: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid rows, with typed columns."""
        return self.lines.filter(F.col("status") == "ok").drop("status", "text")

    @property
    def rejected(self) -> DataFrame:
        """The lines that failed validation, with their raw text and status."""
        rejected_df = self.lines.filter(F.col("status") != "ok")
        return rejected_df.select("file_id", "line_no", "status", "text")


def read_sales_csv(spark: SparkSession, folder: str) -> CsvFolder:
    """Read sales CSV files. All seven columns are required, and empty fields become null."""
    layout = _parse_header_layout(
        parsing.normalize_headers(F.col("header")), SALES_COLUMNS, SALES_COLUMNS
    )
    return _read_csv_folder(spark, folder, layout, _parse_sales_lines)


def read_saved_forecasts(spark: SparkSession, folder: str) -> CsvFolder:
    """Read forecast CSV files. Date and prediction are required; other values are optional."""
    layout = _parse_header_layout(
        parsing.split_unquoted_fields(F.col("header")),
        _FORECAST_COLUMNS,
        (DATE, PREDICTION),
    )
    return _read_csv_folder(spark, folder, layout, _parse_forecast_lines)


def _read_csv_folder(
    spark: SparkSession,
    folder: str,
    layout: Column,
    parse: Callable[[DataFrame], DataFrame],
) -> CsvFolder:
    lines, files_df = read_lines(spark, folder, "csv", layout, parse)
    return CsvFolder(
        lines,
        files_df.filter(~F.col("layout.is_usable")).select("file_id", "file_path"),
    )


def _parse_sales_lines(lines: DataFrame) -> DataFrame:
    column_exprs = {
        DATE: parsing.iso_date(_get_field(DATE)),
        **{code: F.col("_codes")[index] for index, code in enumerate(CODES)},
        WEIGHT: parsing.decimal_number(_get_field(WEIGHT)),
    }
    parsed_df = (
        lines.withColumn("_fields", parsing.split_quoted_fields(F.col("text")))
        .withColumn(
            "_codes", F.transform(F.array(*map(_get_field, CODES)), parsing.code_number)
        )
        .withColumns(column_exprs)
    )
    has_bad_value = any_of(
        (_get_field(name) != "") & F.col(name).isNull() for name in (*CODES, WEIGHT)
    )
    return _with_status(parsed_df, SALES_COLUMNS, has_bad_value)


def _parse_forecast_lines(lines: DataFrame) -> DataFrame:
    column_exprs = {
        name: (parsing.iso_date if name == DATE else parsing.decimal_number)(
            _get_field(name)
        )
        for name in _FORECAST_COLUMNS
    }
    parsed_df = lines.withColumn(
        "_fields", parsing.split_unquoted_fields(F.col("text"))
    ).withColumns(column_exprs)
    return _with_status(parsed_df, _FORECAST_COLUMNS, F.col(PREDICTION).isNull())


def _parse_header_layout(
    headers: Column, columns: Sequence[str], required: Sequence[str]
) -> Column:
    """Return a struct of the header's field count, validity and column indices (-1 if missing)."""
    column_indices = {
        name: F.array_position(headers, FILE_HEADERS.get(name, name)).cast("int") - 1
        for name in columns
    }
    return F.struct(
        F.size(headers).alias("width"),
        all_of(column_indices[name] >= 0 for name in required).alias("is_usable"),
        *(index.alias(name) for name, index in column_indices.items()),
    )


def _get_field(name: str) -> Column:
    return F.get("_fields", F.col("layout")[name])


def _with_status(
    lines: DataFrame, columns: Sequence[str], has_bad_value: Column
) -> DataFrame:
    status = (
        F.when(~F.col("layout.is_usable"), "bad_header")
        .when(F.size("_fields") != F.col("layout.width"), "field_count")
        .when(F.col(DATE).isNull(), "bad_date")
        .when(has_bad_value, "bad_value")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        lines.filter(F.col("text") != "")
        .withColumn("status", status)
        .select(
            "file_id",
            "line_no",
            "status",
            *(F.when(is_ok, F.col(name)).alias(name) for name in columns),
            F.when(~is_ok, F.col("text")).alias("text"),
        )
    )
