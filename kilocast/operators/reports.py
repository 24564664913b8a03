"""Planning reports on sales, forecasts and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.sales import calendar_features, date_literal
from kilocast.operators.ordered import add_running_total
from kilocast.schema import CODES, DATE, PREDICTION, ROW_KEY, RUN_KEY, SERIES, WEIGHT


def get_latest_run(forecasts: DataFrame) -> tuple[DataFrame, Column]:
    """Return the latest run's rows and issue date, breaking ties by longest horizon."""
    latest_run_key = (
        forecasts.select(*RUN_KEY).distinct().orderBy(*map(F.desc, RUN_KEY)).first()
    )
    issued_on, horizon_days = latest_run_key or (None, None)
    issue_date = date_literal(issued_on)
    is_latest = (F.col("issued_on") == issue_date) & (
        F.col("horizon_days") == horizon_days
    )
    return forecasts.filter(is_latest), issue_date


def compute_planning_totals(forecast_run: DataFrame) -> DataFrame:
    """Roll up one run's forecast kilograms by category, product and city, with a grand total."""
    in_first_week = F.datediff(DATE, "issued_on") <= 7
    combinations = forecast_run.groupBy(*CODES).agg(
        F.sum(F.when(in_first_week, F.col(PREDICTION)).otherwise(0.0)).alias(
            "first_week_kg"
        ),
        F.sum(PREDICTION).alias("horizon_kg"),
    )
    hierarchy = ["category", "product", "city"]
    levels = F.lit(["total", *hierarchy])
    totals = combinations.rollup(*hierarchy).agg(
        levels[len(hierarchy) - F.bit_count(F.grouping_id())].alias("level"),
        F.count("*").alias("combinations"),
        F.sum("first_week_kg").alias("first_week_kg"),
        F.sum("horizon_kg").alias("horizon_kg"),
    )
    return totals.select(
        "level", *hierarchy, "combinations", "first_week_kg", "horizon_kg"
    )


def build_city_outlook(
    sales: DataFrame, forecast_run: DataFrame, issue_date: Column
) -> DataFrame:
    """Return daily kilograms per city: actuals through the issue date and forecasts after it."""
    actuals = sales.filter(F.col(DATE) <= issue_date).select(
        "city", DATE, F.lit("actual").alias("kind"), WEIGHT
    )
    forecasts = forecast_run.filter(F.col(DATE) > issue_date).select(
        "city", DATE, F.lit("forecast").alias("kind"), F.col(PREDICTION).alias(WEIGHT)
    )
    grouped = actuals.unionByName(forecasts).groupBy("city", DATE, "kind")
    return grouped.agg(F.count("*").alias("row_count"), F.sum(WEIGHT).alias("total_kg"))


def compute_seasonality(sales: DataFrame) -> DataFrame:
    """Compute each product's mean sale per weekday and per month, relative to its overall mean."""
    period_cols = ["dayofweek", "month"]
    product_window = Window.partitionBy("product", "period_kind")
    overall_mean = F.sum("total_kg").over(product_window) / F.sum("row_count").over(
        product_window
    )
    return (
        sales.withColumns(calendar_features())
        .unpivot(["product", WEIGHT], period_cols, "period_kind", "period")
        .groupBy("product", "period_kind", "period")
        .agg(F.count("*").alias("row_count"), F.sum(WEIGHT).alias("total_kg"))
        .withColumn("mean_kg", F.col("total_kg") / F.col("row_count"))
        .withColumn("seasonal_index", F.try_divide("mean_kg", overall_mean))
    )


def find_declining_series(
    sales: DataFrame,
    last_date: Column,
    threshold: float,
    recent_days: int = 7,
    earlier_days: int = 14,
) -> DataFrame:
    """Return series whose recent daily rate is below ``threshold`` times the prior period's."""
    is_recent = F.col(DATE) > F.date_sub(last_date, recent_days)

    def sum_kg_rounded(in_period: Column) -> Column:
        return F.round(F.sum(F.when(in_period, F.col(WEIGHT)).otherwise(0.0)), 3)

    recent_kg = F.col("recent_kg")
    earlier_kg = F.col("earlier_kg")
    return (
        sales.filter(F.col(DATE) > F.date_sub(last_date, recent_days + earlier_days))
        .groupBy(*SERIES)
        .agg(
            sum_kg_rounded(is_recent).alias("recent_kg"),
            sum_kg_rounded(~is_recent).alias("earlier_kg"),
        )
        .filter(recent_kg * (earlier_days / recent_days) < earlier_kg * threshold)
        .withColumn(
            "rate_ratio",
            F.try_divide(recent_kg / recent_days, earlier_kg / earlier_days),
        )
    )


def summarise_combinations(sales: DataFrame, last_date: Column) -> DataFrame:
    """Summarise each observed combination's sales history and days since its last sale."""
    combinations = sales.groupBy(*CODES).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count("*").alias("row_count"),
        F.count_distinct(DATE).alias("selling_days"),
        F.sum(WEIGHT).alias("total_kg"),
    )
    return combinations.withColumn("idle_days", F.datediff(last_date, "last_date"))


def find_duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return duplicate (date, combination) keys, with a count of rows that repeat a weight."""
    key_stats = sales.groupBy(*ROW_KEY).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct(WEIGHT)).alias("copy_count"),
        F.sum(WEIGHT).alias("total_kg"),
        F.min("row_id").alias("first_row_id"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def chart_lines(forecasts: DataFrame, row_count: int | None = None) -> DataFrame:
    """Number chart points by date within each file and city, without aggregating them."""
    return add_running_total(
        forecasts.select("file_id", "line_no", "city", DATE, PREDICTION),
        ["file_id", "city"],
        [DATE, "line_no"],
        F.lit(1),
        so_far="point_no",
        total="point_count",
        row_count=row_count,
    )
