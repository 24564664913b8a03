"""Readers for the Parquet tables in a data folder, and schemas for streaming input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.sales import finite_or_null
from kilocast.operators.ordered import add_running_total
from kilocast.schema import (
    CODES,
    DATE,
    WEIGHT,
    check_sales_columns,
    from_file_headers,
    sales_schema,
)
from kilocast.storage.scratch import materialize

FEED_SCHEMA = f"feed_id bigint, {sales_schema()}, received_at timestamp_ntz"
REQUEST_SCHEMA = "request_id string, payload string"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate sales history from Parquet files with English or Russian column names.

    Timestamps are truncated to dates and non-finite codes become null. If there is no ``row_id``
    column, rows are numbered in file order.
    """
    sales = from_file_headers(spark.read.parquet(path))
    dtypes = dict(sales.dtypes)
    if dtypes.get(DATE) in ("timestamp", "timestamp_ntz"):
        sales = sales.withColumn(DATE, F.to_date(DATE))
    check_sales_columns(sales)
    float_codes = [code for code in CODES if dtypes[code] in ("float", "double")]
    sales = sales.withColumns(
        {code: finite_or_null(F.col(code)) for code in float_codes}
    )
    sales = sales.withColumn(WEIGHT, F.col(WEIGHT).cast("double"))
    return sales if "row_id" in dtypes else _numbered(sales)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``feed_id``. Redelivered records are exact duplicates."""
    return feed.dropDuplicates(["feed_id"])


def _numbered(df: DataFrame) -> DataFrame:
    order_columns = {
        "_file": F.col("_metadata.file_path"),
        "_index": F.col("_metadata.row_index"),
    }
    with_position = df.withColumns({"_all": F.lit(0), **order_columns})
    numbered = add_running_total(
        with_position,
        ["_all"],
        [*order_columns],
        F.lit(1),
        so_far="row_id",
        total="_rows",
    )
    return materialize(numbered.drop("_all", "_rows", *order_columns))
