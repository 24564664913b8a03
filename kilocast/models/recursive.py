"""Recursive multi-step forecasting, where each day's prediction feeds the next day's lags."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.functions.lags import (
    MAX_LOOKBACK,
    LAG_FEATURES,
    lag_features_from_array,
    lag_features_from_batch,
)
from kilocast.functions.sales import calendar_features
from kilocast.history import SalesHistory
from kilocast.models.boosting import SalesModel
from kilocast.models.encoding import INDICATOR_COLUMNS
from kilocast.models.forest import to_feature_arrays
from kilocast.operators.features import collect_recent_sales
from kilocast.operators.horizon import validate_horizon, explode_future_dates
from kilocast.operators.skew import repartition_for_compute
from kilocast.schema import CODES, DATE, PREDICTION, ROW_KEY, WEIGHT


def forecast_recursively(
    model: SalesModel, history: SalesHistory, days: int
) -> DataFrame:
    """Forecast every series (combination of codes) with a model fitted on per-series lags.

    Each series is one row holding its latest values, newest first, and each day's prediction is
    prepended to them. A task forecasts the full horizon for its rows, so no step needs a shuffle.
    """
    validate_horizon(days)
    dates_df = explode_future_dates(
        history.spark.range(1), history.last_date, days
    ).orderBy(DATE)
    calendar_rows = [
        *map(tuple, dates_df.select(*calendar_features().values()).collect())
    ]
    forest = model.forest
    num_extra_inputs = len(model.encoder.extra_inputs)

    def forecast_batch(*columns: pa.Array) -> pa.Array:
        lags = [
            column.to_numpy(zero_copy_only=False) for column in columns[:MAX_LOOKBACK]
        ]
        num_rows = len(lags[0])
        static_features = [
            *to_feature_arrays(columns[MAX_LOOKBACK:]),
            *np.zeros((num_extra_inputs, num_rows)),
        ]
        for calendar_row in calendar_rows:
            date_features = [np.full(num_rows, value) for value in calendar_row]
            lags.insert(
                0,
                forest.predict(
                    [*lag_features_from_batch(lags), *date_features, *static_features]
                ),
            )
        predictions = np.column_stack(lags[:days]).ravel()
        return pa.ListArray.from_arrays(np.arange(num_rows + 1) * days, predictions)

    recent_sales_df = collect_recent_sales(history.rows, CODES, history.order).select(
        *CODES, F.col("recent")[WEIGHT].cast("array<double>").alias("_kg")
    )
    lag_columns = (F.get("_kg", offset) for offset in range(MAX_LOOKBACK))
    forecast = F.arrow_udf(forecast_batch, "array<double>")(
        *lag_columns, *INDICATOR_COLUMNS
    )
    series_df = repartition_for_compute(
        model.encoder.with_indicators(recent_sales_df), *CODES
    ).select(*CODES, F.concat(forecast, "_kg").alias("_kg"))

    prediction_index = days - F.col("lead_day") + 1
    return (
        explode_future_dates(series_df, history.last_date, days)
        .withColumn("_earlier", F.slice("_kg", prediction_index + 1, MAX_LOOKBACK))
        .withColumns(
            {
                **lag_features_from_array("_earlier"),
                PREDICTION: F.element_at("_kg", prediction_index),
            }
        )
        .select(*ROW_KEY, "lead_day", *LAG_FEATURES, PREDICTION)
    )
