"""Column names, keys and the required schema for sales tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, NumericType

DATE = "sale_date"
WEIGHT = "sales_kg"
PREDICTION = "prediction"

CODES = ("category", "product", "city", "customer_group", "store_format")
"""Together, these five codes identify a *combination*: the grain at which sales are forecast."""

SERIES = ("product", "city")
"""A product and city identify a *series*: the window partition for lag features."""

ROW_KEY = (DATE, *CODES)
SALES_COLUMNS = (*ROW_KEY, WEIGHT)

INPUT_ORDER = ("row_id",)
"""Identifies a history row and breaks ties between sales on the same date."""

RUN_KEY = ("issued_on", "horizon_days")
"""Identifies an issued forecast run."""

# Header names of the seven sales columns in spreadsheets, CSV files and JSON payloads.
FILE_HEADERS = {
    "sale_date": "Дата",
    "category": "Категория_товара",
    "product": "Товар",
    "city": "Город",
    "customer_group": "Группа_клиентов",
    "store_format": "Формат_точки",
    "sales_kg": "Продажи_кг",
}


class SalesDataError(ValueError):
    """Raised when input data is invalid. The message describes the problem."""


def columns_ddl(data_type: str, names: Iterable[str]) -> str:
    """Return a DDL schema fragment for columns that share one data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def sales_schema(code_type: str = "bigint") -> str:
    """Return the sales DDL schema. Codes are bigints in raw data and doubles after imputation."""
    return f"{DATE} date, {columns_ddl(code_type, CODES)}, {WEIGHT} double"


def normalize_header(header: str) -> str:
    """Replace spaces with underscores and remove commas to match ``FILE_HEADERS``."""
    return header.translate({ord(" "): "_", ord(","): None})


def from_file_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names and rename the sales columns to their English names."""
    header_to_column = {header: name for name, header in FILE_HEADERS.items()}
    headers = map(normalize_header, df.columns)
    return df.toDF(*(header_to_column.get(header, header) for header in headers))


def to_file_headers(df: DataFrame) -> DataFrame:
    """Rename the sales columns to their file headers, leaving other columns unchanged."""
    return df.withColumnsRenamed(FILE_HEADERS)


def check_sales_columns(sales_df: DataFrame) -> None:
    """Raise ``SalesDataError`` listing any sales columns that are missing or of the wrong type."""
    column_types = {field.name: field.dataType for field in sales_df.schema}
    errors = []
    for name in SALES_COLUMNS:
        expected_type, type_label = (
            (DateType, "a date") if name == DATE else (NumericType, "numeric")
        )
        if name not in column_types:
            errors.append(f"{name} is missing")
        elif not isinstance(column_types[name], expected_type):
            errors.append(
                f"{name} must be {type_label}, not {column_types[name].simpleString()}"
            )
    if errors:
        raise SalesDataError("Not a sales table: " + "; ".join(errors))
