"""Build model features: lags, rolling means, calendar fields and the product-city key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kilocast.functions.lags import MAX_LOOKBACK, LAG_FEATURES, lag_features_from_window
from kilocast.functions.sales import CALENDAR_FEATURES, calendar_features, prod_city
from kilocast.operators.ordered import add_lookback_columns, top_n_per_group
from kilocast.schema import DATE, INPUT_ORDER, SERIES, WEIGHT

NUMERIC_FEATURES = (*LAG_FEATURES, *CALENDAR_FEATURES)
FEATURES = (*NUMERIC_FEATURES, "prod_city")


def add_features(
    sales: DataFrame,
    series_cols: Sequence[str] = SERIES,
    order_cols: Sequence[str] = INPUT_ORDER,
    *,
    drop_warm_up: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``FEATURES`` to cleaned sales.

    Each series is ordered by date, then by ``order_cols``. Lags count rows, not days, and a row's
    own weight never leaks into its features. Missing history at the start of a series gives zeros;
    ``drop_warm_up`` drops those rows instead, though they still serve as history for later rows.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **lag_features_from_window(window),
            "_complete": F.lag(WEIGHT, MAX_LOOKBACK).over(window).isNotNull(),
        }

    lagged = add_lookback_columns(
        sales,
        series_cols,
        [DATE, *order_cols],
        MAX_LOOKBACK,
        build_lag_columns,
        row_count,
    )
    if drop_warm_up:
        lagged = lagged.filter("_complete")
    return with_row_features(lagged.drop("_complete"))


def with_row_features(rows: DataFrame) -> DataFrame:
    """Add the features that depend only on the row's date and codes."""
    return rows.withColumns({**calendar_features(), "prod_city": prod_city()})


def collect_recent_sales(
    sales: DataFrame, series_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Collect each series' latest rows into a ``recent`` array, newest first.

    Elements hold the date, ``order_cols`` and weight, which is all the history that later rows'
    features need. A window is used because ``groupBy`` on double keys would add a second shuffle.
    """
    newest_first = [F.desc(name) for name in (DATE, *order_cols)]
    series_window = Window.partitionBy(*series_cols).orderBy(*newest_first)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        top_n_per_group(sales, series_cols, newest_first, MAX_LOOKBACK, rank="_back")
        .withColumn(
            "recent",
            F.collect_list(F.struct(DATE, *order_cols, WEIGHT)).over(full_window),
        )
        .filter(F.col("_back") == 1)
        .select(*series_cols, "recent")
    )


def build_daily_panel(sales: DataFrame, last_date: Column) -> DataFrame:
    """Build gap-filled daily totals per series up to ``last_date``, with lags in calendar days.

    Rows are aggregated before the window, so even the largest series has only one row per day.
    """
    series_window = Window.partitionBy(*SERIES).orderBy(DATE)
    gap_end = F.coalesce(F.date_sub(F.lead(DATE).over(series_window), 1), last_date)
    has_sales = F.col("_day") == F.col(DATE)
    return (
        sales.groupBy(*SERIES, DATE)
        .agg(F.count("*").alias("row_count"), F.sum(WEIGHT).alias(WEIGHT))
        .withColumn("_gap_end", gap_end)
        .withColumn("_day", F.explode(F.sequence(DATE, "_gap_end")))
        .select(
            *SERIES,
            F.col("_day").alias(DATE),
            F.when(has_sales, F.col("row_count")).otherwise(0).alias("row_count"),
            F.when(has_sales, F.col(WEIGHT)).otherwise(0.0).alias(WEIGHT),
        )
        .withColumns(lag_features_from_window(series_window))
    )
