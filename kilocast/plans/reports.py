"""Summary reports for purchasing, logistics and production planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilocast.operators import reports
from kilocast.operators.holidays import (
    PUBLIC_HOLIDAYS,
    Holidays,
    adjust_for_holidays,
    compute_holiday_factors,
)
from kilocast.plans.inputs import read_cleaned_history, issued_forecasts
from kilocast.schema import PREDICTION, ROW_KEY
from kilocast.storage.scratch import materialize


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest forecast by category, product and city, including a grand total."""
    latest_run_df, _ = reports.get_latest_run(issued_forecasts(spark, data_dir))
    return reports.compute_planning_totals(latest_run_df)


def city_daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series per city of actual sales followed by the latest forecast."""
    latest_run_df, issue_date = reports.get_latest_run(
        issued_forecasts(spark, data_dir)
    )
    return reports.build_city_outlook(
        read_cleaned_history(spark, data_dir).rows, latest_run_df, issue_date
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sales seasonality by day of week and by month."""
    return reports.compute_seasonality(read_cleaned_history(spark, data_dir).rows)


def sales_drop_alerts(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find series whose sales dropped in the last week.

    A drop is a daily sales rate below ``threshold`` times that of the previous two weeks.
    """
    history = read_cleaned_history(spark, data_dir)
    return reports.find_declining_series(history.rows, history.last_date, threshold)


def holiday_adjusted_forecast(
    spark: SparkSession, data_dir: str, *, holidays: Holidays = PUBLIC_HOLIDAYS
) -> DataFrame:
    """Scale the latest forecast on holidays by each product's historical holiday factor."""
    latest_run_df, _ = reports.get_latest_run(issued_forecasts(spark, data_dir))
    factors_df = materialize(
        compute_holiday_factors(read_cleaned_history(spark, data_dir).rows, holidays)
    )
    return adjust_for_holidays(
        latest_run_df.select(*ROW_KEY, PREDICTION), factors_df, holidays
    )
