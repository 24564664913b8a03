"""Build the rows and features for a forecast horizon."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.lags import MAX_LOOKBACK, lag_features_from_array
from kilocast.operators.features import (
    FEATURES,
    collect_recent_sales,
    with_row_features,
)
from kilocast.operators.ordered import top_n_per_group
from kilocast.operators.skew import repartition_for_compute
from kilocast.schema import (
    CODES,
    DATE,
    INPUT_ORDER,
    PREDICTION,
    ROW_KEY,
    SERIES,
    WEIGHT,
)

# The two horizons that planners receive, in days.
SHORT_HORIZON = 7
LONG_HORIZON = 30


def validate_horizon(days: int) -> None:
    """Raise ``ValueError`` if the horizon is shorter than one day."""
    if days < 1:
        raise ValueError(f"The horizon must be at least 1 day, not {days}")


def horizon_bounds(last_date: Column, days: int) -> tuple[Column, Column]:
    """Return the start and end dates of the horizon following ``last_date``."""
    return F.date_add(last_date, 1), F.date_add(last_date, days)


def explode_future_dates(df: DataFrame, last_date: Column, days: int) -> DataFrame:
    """Repeat each row for ``lead_day`` 1 to ``days``, dated ``last_date + lead_day``."""
    validate_horizon(days)
    exploded = df.withColumn("lead_day", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return exploded.withColumn(DATE, F.date_add(last_date, "lead_day"))


def build_future_rows(sales: DataFrame, last_date: Column, days: int) -> DataFrame:
    """Build one row per observed code combination and future day, regardless of last sale date."""
    combinations = sales.select(*CODES).distinct()
    return explode_future_dates(combinations, last_date, days).select(
        *ROW_KEY, "lead_day"
    )


def build_future_features(
    sales: DataFrame,
    last_date: Column,
    days: int,
    order_cols: Sequence[str] = INPUT_ORDER,
    series_cols: Sequence[str] = SERIES,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``build_future_rows`` with features, treating each as a 0 kg sale.

    Future rows extend their series day by day, with combinations ordered by first appearance.
    Predictions are not fed back, so only a series' first 14 future rows can depend on an actual
    weight. Their features are derived from the series' latest rows and the number of preceding
    placeholders, which avoids sorting either the history or the future rows by series.
    Rows that differ in ``scope_cols`` belong to separate histories.
    """
    series_cols = [*scope_cols, *series_cols]
    combination_cols = [*scope_cols, *CODES]
    # A struct cannot be hash-aggregated, so only build one for a multi-column sort key.
    first_seen = F.min(order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols))
    combinations = sales.groupBy(*combination_cols).agg(first_seen.alias("_first_seen"))
    first_combinations = (
        top_n_per_group(
            combinations, series_cols, ["_first_seen"], MAX_LOOKBACK, rank="_turn"
        )
        .withColumn("_per_day", F.count("*").over(Window.partitionBy(*series_cols)))
        .join(collect_recent_sales(sales, series_cols, order_cols), series_cols)
    )
    with_history = combinations.join(
        first_combinations, [*combination_cols, "_first_seen"], "left"
    )
    num_preceding = (F.col("lead_day") - 1) * F.col("_per_day") + F.col("_turn") - 1
    placeholders = F.array_repeat(
        F.lit(0.0), F.least(num_preceding, F.lit(MAX_LOOKBACK)).cast("int")
    )
    return (
        explode_future_dates(
            repartition_for_compute(with_history, *combination_cols), last_date, days
        )
        .withColumn("_earlier", F.concat(placeholders, F.col("recent")[WEIGHT]))
        .withColumns(lag_features_from_array("_earlier"))
        .transform(with_row_features)
        .select(*scope_cols, *ROW_KEY, "lead_day", *FEATURES)
    )


def forecast_rolling_mean(
    sales: DataFrame, last_date: Column, days: int, window_size: int = 7
) -> DataFrame:
    """Forecast each series' daily total with a recursive rolling mean over ``window_size`` days.

    Days without sales count as 0, and future days use their predicted values. Each prediction is
    therefore a weighted mean of the latest observed days, with the same weights for all series.
    """
    coefficients = np.eye(window_size)
    for _ in range(days):
        coefficients = np.vstack(
            [coefficients, coefficients[-window_size:].mean(axis=0)]
        )
    days_ago = F.datediff(last_date, DATE)
    daily_totals = [
        F.sum(
            F.when(days_ago == window_size - 1 - i, F.col(WEIGHT)).otherwise(0.0)
        ).alias(f"_day_{i}")
        for i in range(window_size)
    ]
    prediction = sum(
        F.col(f"_day_{i}")
        * F.element_at(F.lit(day_coefficients.tolist()), F.col("lead_day"))
        for i, day_coefficients in enumerate(coefficients[window_size:].T)
    )
    future_rows = explode_future_dates(
        sales.groupBy(*SERIES).agg(*daily_totals), last_date, days
    )
    return future_rows.select(*SERIES, DATE, "lead_day", prediction.alias(PREDICTION))
