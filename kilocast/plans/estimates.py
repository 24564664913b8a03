"""Single-pass approximate statistics, for histories where exact ones are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions import metrics
from kilocast.operators import estimates
from kilocast.operators.cleaning import filter_valid_sales
from kilocast.plans.inputs import read_raw_history, read_forecasts_with_actuals
from kilocast.schema import WEIGHT
from kilocast.sources.outputs import Outputs


def approx_trim_outliers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag valid rows within the approximate trim bounds as ``kept`` and write those rows."""
    valid_sales = filter_valid_sales(read_raw_history(spark, data_dir))
    flagged = estimates.mark_outliers(valid_sales)
    Outputs.at(spark, output).write_table(
        "kept", flagged.filter("kept").select(*valid_sales.columns)
    )
    return flagged.select("row_id", WEIGHT, "low_kg", "high_kg", "kept")


def approx_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's 1st, 50th and 99th percentiles to compare with the global trim bounds."""
    fractions = {"low_kg": 0.01, "median_kg": 0.5, "high_kg": 0.99}
    valid_sales = filter_valid_sales(read_raw_history(spark, data_dir))
    return estimates.estimate_percentiles(
        valid_sales, ["product"], F.col(WEIGHT), fractions
    )


def approx_feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level, series and combination counts that determine model and forecast size."""
    return estimates.estimate_distinct_counts(
        filter_valid_sales(read_raw_history(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute forecast error for each lead day."""
    fractions = {"p50_kg": 0.5, "p90_kg": 0.9, "p99_kg": 0.99}
    abs_error = F.abs(metrics.error())
    return estimates.estimate_percentiles(
        read_forecasts_with_actuals(spark, data_dir), ["lead_day"], abs_error, fractions
    )
