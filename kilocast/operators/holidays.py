"""Estimate per-product holiday effects and adjust forecasts for upcoming holidays."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.operators.skew import join_lookup_table
from kilocast.schema import CODES, DATE, PREDICTION, ROW_KEY, WEIGHT

Holidays = Collection[tuple[int, int]]
"""Annually recurring holidays as (month, day) pairs."""

# Russia's public holidays.
PUBLIC_HOLIDAYS: Holidays = (
    *((1, day) for day in range(1, 9)),
    (2, 23),
    (3, 8),
    (5, 1),
    (5, 9),
    (6, 12),
    (11, 4),
)

_BASELINE_DAYS = 28


def is_holiday(holidays: Holidays) -> Column:
    """Return whether the row's date is one of ``holidays``."""
    return (100 * F.month(DATE) + F.day(DATE)).isin(
        [100 * month + day for month, day in holidays]
    )


def compute_holiday_factors(sales: DataFrame, holidays: Holidays) -> DataFrame:
    """Compute ``holiday_rows`` and ``holiday_factor`` (actual / expected weight) per product.

    A holiday sale's expected weight is the mean non-holiday sale for the same code combination and
    weekday, up to four weeks before or after. Sales with no baseline are excluded. Sales are
    aggregated by day first, so a window holds one row per week regardless of sales volume.
    """
    baseline_window = (
        Window.partitionBy(*CODES, F.weekday(DATE))
        .orderBy(F.unix_date(DATE))
        .rangeBetween(-_BASELINE_DAYS, _BASELINE_DAYS)
    )
    baseline_kg, baseline_rows = (
        F.sum(F.when(~is_holiday(holidays), F.col(name))).over(baseline_window)
        for name in ("kg", "rows")
    )
    return (
        sales.groupBy(*ROW_KEY)
        .agg(F.count("*").alias("rows"), F.sum(WEIGHT).alias("kg"))
        .withColumn("expected_kg", F.col("rows") * baseline_kg / baseline_rows)
        .filter(is_holiday(holidays) & F.col("expected_kg").isNotNull())
        .groupBy("product")
        .agg(
            F.sum("rows").alias("holiday_rows"),
            F.try_divide(F.sum("kg"), F.sum("expected_kg")).alias("holiday_factor"),
        )
    )


def adjust_for_holidays(
    forecast: DataFrame, factors: DataFrame, holidays: Holidays
) -> DataFrame:
    """Join per-product factors and add ``adjusted_prediction``. Missing factors default to 1."""
    factor = F.when(is_holiday(holidays), F.col("holiday_factor")).otherwise(1.0)
    return (
        join_lookup_table(
            forecast.withColumn("is_holiday", is_holiday(holidays)),
            factors,
            ["product"],
        )
        .fillna({"holiday_rows": 0, "holiday_factor": 1.0})
        .withColumn("adjusted_prediction", F.col(PREDICTION) * factor)
    )
