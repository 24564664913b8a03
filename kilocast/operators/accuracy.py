"""Join forecasts to actual sales and compute accuracy metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions import metrics
from kilocast.functions.lags import LAG_FEATURES
from kilocast.functions.sales import date_literal
from kilocast.operators.ordered import top_n_per_group
from kilocast.operators.percentiles import exact_percentiles
from kilocast.operators.skew import join_lookup_table, salted_join
from kilocast.schema import CODES, DATE, PREDICTION, ROW_KEY, RUN_KEY, SERIES, WEIGHT
from kilocast.storage.scratch import literal_table, materialize


def filter_to_date_range(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter ``df`` to the date range of ``reference``, using literals for predicate pushdown."""
    min_date, max_date = reference.agg(F.min(DATE), F.max(DATE)).first()
    return df.filter(
        F.col(DATE).between(date_literal(min_date), date_literal(max_date))
    )


def join_actuals(
    forecasts: DataFrame,
    actuals: DataFrame,
    scope_cols: Sequence[str] = (),
    date_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Left-join forecasts to actual sales on date, code combination and ``scope_cols``.

    Sales are not aggregated, so a forecast repeats for each matching sale. Unmatched forecasts
    appear once with nulls, and unmatched sales are dropped. ``forecasts`` is scanned twice
    unless its ``date_range`` is provided.
    """
    join_keys = [*scope_cols, *ROW_KEY]
    value_cols = [name for name in actuals.columns if name not in join_keys]
    if date_range is None:
        actuals_in_range = filter_to_date_range(actuals, forecasts)
    else:
        actuals_in_range = actuals.filter(F.col(DATE).between(*date_range))
    joined = salted_join(actuals_in_range, forecasts, join_keys, "right")
    return joined.select(*forecasts.columns, *value_cols)


def join_elapsed_actuals(
    forecasts: DataFrame, sales: DataFrame, last_date: Column
) -> DataFrame:
    """Apply ``join_actuals`` to forecasts up to ``last_date``, treating missing sales as 0 kg."""
    elapsed_forecasts = forecasts.filter(F.col(DATE) <= last_date)
    joined = join_actuals(elapsed_forecasts, sales).fillna(0.0, [WEIGHT])
    return joined.withColumn("lead_day", F.datediff(DATE, "issued_on"))


def compute_forecast_errors(forecast_actuals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE for groups with any actuals, treating missing actuals as 0."""
    return (
        forecast_actuals.withColumn("_is_actual", F.col(WEIGHT).isNotNull())
        .fillna(0.0, [WEIGHT])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("_is_actual").alias("actual_rows"),
            *metrics.error_metrics(),
        )
        .filter(F.col("actual_rows") > 0)
        .withColumn("report", metrics.format_metrics())
    )


def compute_errors_by_group(forecast_actuals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute row count, MAE, RMSE, MAPE and bias per group for forecasts joined to actuals."""
    return forecast_actuals.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        *metrics.error_metrics(),
        metrics.bias().alias("bias"),
    )


def compute_errors_by_code(forecast_actuals: DataFrame) -> DataFrame:
    """Apply ``compute_errors_by_group`` to every value of each of the five codes in one pass."""
    by_code = forecast_actuals.unpivot(
        [WEIGHT, PREDICTION], list(CODES), "dimension", "code"
    )
    return compute_errors_by_group(by_code, "dimension", "code")


def rank_products_by_error(forecast_actuals: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products in each city by total absolute error in kilograms."""
    # Round to six decimals so that floating-point summation order does not affect the ranks.
    totals = forecast_actuals.groupBy(*SERIES).agg(
        F.count("*").alias("row_count"),
        F.sum(WEIGHT).alias("actual_kg"),
        F.round(F.sum(F.abs(metrics.error())), 6).alias("error_kg"),
    )
    ranked = top_n_per_group(
        totals, ["city"], [F.desc("error_kg"), "product"], top_n, "error_rank"
    )
    return ranked.select(
        "city", "error_rank", "product", "row_count", "actual_kg", "error_kg"
    )


def add_error_band(
    forecast: DataFrame,
    forecast_actuals: DataFrame,
    low: float = 0.1,
    high: float = 0.9,
) -> DataFrame:
    """Add the exact ``low`` and ``high`` percentiles of each series' historical errors."""
    errors = materialize(
        forecast_actuals.select(*SERIES, metrics.error().alias("error"))
    )
    quantiles = {"low_error": low, "high_error": high}
    bands = materialize(exact_percentiles(errors, SERIES, F.col("error"), quantiles))
    with_bands = join_lookup_table(
        forecast, bands.withColumnRenamed("value_count", "error_count"), SERIES
    )
    return with_bands.fillna(0, ["error_count"])


def compute_run_coverage(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Count each run's forecast rows that match a sale, and the unmatched sales on its dates.

    Sales are counted per key before the join, so duplicate keys cannot cause skew.
    """
    actuals = filter_to_date_range(sales, forecasts)
    counts_by_key = actuals.groupBy(*ROW_KEY).agg(F.count("*").alias("_sales"))
    counts_by_day = actuals.groupBy(DATE).agg(
        F.count("*").alias("actual_rows"),
        F.count_if(F.col(WEIGHT) > 0).alias("nonzero_actuals"),
    )
    daily_coverage = (
        forecasts.join(counts_by_key, list(ROW_KEY), "left")
        .groupBy(*RUN_KEY, DATE)
        .agg(
            F.count("*").alias("forecast_rows"),
            F.count("_sales").alias("covered_rows"),
            F.sum("_sales").alias("_matched"),
        )
        .join(counts_by_day, DATE, "left")
        .fillna(0, ["actual_rows", "nonzero_actuals", "_matched"])
        .withColumn("missed_actuals", F.col("actual_rows") - F.col("_matched"))
    )
    count_cols = [
        "forecast_rows",
        "actual_rows",
        "nonzero_actuals",
        "covered_rows",
        "missed_actuals",
    ]
    runs = daily_coverage.groupBy(*RUN_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return runs.withColumn("has_actuals", F.col("covered_rows") > 0)


def compute_baseline_errors(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute holdout errors for each lag feature and the global and per-series training means."""
    totals = materialize(
        train.groupBy(*SERIES).agg(
            F.sum(WEIGHT).alias("_kg"), F.count("*").alias("_rows")
        )
    )
    train_mean = F.lit(totals.agg(F.sum("_kg") / F.sum("_rows")).first()[0] or 0.0)
    series_mean = F.coalesce(F.col("_kg") / F.col("_rows"), train_mean)
    predictors = [*LAG_FEATURES, "train_mean", "series_mean"]
    errors = (
        join_lookup_table(holdout, totals, SERIES)
        .withColumns({"train_mean": train_mean, "series_mean": series_mean})
        .unpivot([WEIGHT], predictors, "predictor", PREDICTION)
        .groupBy("predictor")
        .agg(F.count("*").alias("row_count"), *metrics.error_metrics())
    )
    predictor_names = literal_table(
        train.sparkSession, zip(predictors), "predictor string"
    )
    return predictor_names.join(errors, "predictor", "left").fillna(0, ["row_count"])


def get_forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Compare each forecast with the previous one issued for its date and code combination.

    Forecasts issued on the same day are deduplicated, keeping the run with the shorter horizon.
    A key has at most one row per run, so the window partitions stay small.
    """
    issue_window = Window.partitionBy(*ROW_KEY).orderBy(*RUN_KEY)
    is_same_day = F.lag("issued_on").over(issue_window).eqNullSafe(F.col("issued_on"))
    return (
        forecasts.withColumn("_same_day", is_same_day)
        .filter(~F.col("_same_day"))
        .select(
            *ROW_KEY,
            "issued_on",
            PREDICTION,
            F.lag("issued_on").over(issue_window).alias("previous_issued_on"),
            F.lag(PREDICTION).over(issue_window).alias("previous_prediction"),
        )
        .filter(F.col("previous_issued_on").isNotNull())
        .withColumn("change_kg", F.col(PREDICTION) - F.col("previous_prediction"))
    )
