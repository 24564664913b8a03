"""Publish partitioned forecasts so consumers read only the partitions they need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.functions.lags import LAG_FEATURES
from kilocast.schema import CODES, DATE, PREDICTION, ROW_KEY, columns_ddl
from kilocast.sources.outputs import Outputs
from kilocast.storage.scratch import literal_table
from kilocast.storage.tables import DEFAULT_BUCKETS, partition_by_bucket

_CITY_FORECASTS_TABLE = "forecast_by_city"
_WORKBOOK_FORECASTS_TABLE = "upload_forecasts"


def publish_by_city(forecast: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the forecast as CSV partitioned by city, then save and return row counts per city.

    Partitions are named ``for_city=<code>``, so the files retain the city column.
    """
    export_df = forecast.select(*ROW_KEY, PREDICTION, F.col("city").alias("for_city"))
    outputs.write_csv(
        _CITY_FORECASTS_TABLE, export_df.hint("rebalance", "for_city"), "for_city"
    )
    city_counts_df = export_df.groupBy("city").agg(F.count("*").alias("row_count"))
    return outputs.write_table("published_cities", city_counts_df)


def read_city_forecast(
    outputs: Outputs, city: float | None, code_type: str = "bigint"
) -> DataFrame:
    """Read one city's published forecast. Partition pruning limits the scan to that city."""
    schema = StructType.fromDDL(
        f"{DATE} date, {columns_ddl(code_type, CODES)}, {PREDICTION} double, for_city {code_type}"
    )
    published_df = outputs.read_export(_CITY_FORECASTS_TABLE, "csv", schema)
    return published_df.filter(F.col("for_city") == city).drop("for_city")


def publish_by_workbook(
    forecasts: DataFrame, outputs: Outputs, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Write upload forecasts as CSV, partitioned by horizon and workbook hash bucket.

    Partitioning by workbook would create millions of small files. With bucketing, a lookup scans
    a small fraction of the output, and ``buckets`` can scale with the number of uploads.
    """
    bucket_spec = partition_by_bucket(["workbook_id"], buckets)
    partition_cols = ["horizon_days", *bucket_spec]
    rebalanced_df = forecasts.withColumns(bucket_spec).hint(
        "rebalance", *partition_cols
    )
    sorted_df = rebalanced_df.sortWithinPartitions(
        *partition_cols, "workbook_id", *CODES, DATE
    )
    outputs.write_csv(_WORKBOOK_FORECASTS_TABLE, sorted_df, *partition_cols)


def read_workbook_forecast(
    outputs: Outputs,
    workbook_id: int,
    horizon_days: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Read the published forecast for the given workbook and horizon."""
    ((bucket_col, bucket_expr),) = partition_by_bucket(["workbook_id"], buckets).items()
    schema = StructType.fromDDL(
        f"workbook_id bigint, horizon_days int, {DATE} date, "
        f"{columns_ddl('double', [*CODES, *LAG_FEATURES, PREDICTION])}, {bucket_col} bigint"
    )
    target_bucket_df = literal_table(
        outputs.spark, [(workbook_id,)], "workbook_id bigint"
    ).select(bucket_expr)
    return (
        outputs.read_export(_WORKBOOK_FORECASTS_TABLE, "csv", schema)
        .filter(F.col(bucket_col) == target_bucket_df.first()[0])
        .filter(
            (F.col("workbook_id") == workbook_id)
            & (F.col("horizon_days") == horizon_days)
        )
        .drop(bucket_col)
    )
