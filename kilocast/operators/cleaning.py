"""Clean sales data: drop invalid rows, trim weight outliers and impute missing codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.sales import finite_or_null, is_valid_sale
from kilocast.operators.percentiles import exact_percentiles
from kilocast.operators.skew import join_lookup_table
from kilocast.schema import (
    CODES,
    DATE,
    SERIES,
    WEIGHT,
    SalesDataError,
    check_sales_columns,
)
from kilocast.storage.scratch import materialize

# Weights outside the 1st to 99th percentile count as outliers.
TRIM_FRACTIONS = {"low_kg": 0.01, "high_kg": 0.99}

_UNIX_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class TrimBounds:
    """Weight bounds for outlier trimming. Both are ``None`` if there are no valid rows."""

    input_rows: int
    usable_rows: int
    low_kg: float | None
    high_kg: float | None


@dataclass(frozen=True)
class CleaningStats(TrimBounds):
    """Cleaning statistics fitted on sales history. A statistic with no input rows is ``None``."""

    kept_rows: int
    medians: Mapping[str, float | None]
    last_date: date | None


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with a date and a finite, non-negative weight. This excludes product returns."""
    return sales.filter(is_valid_sale())


def fit_trim_bounds(sales: DataFrame) -> TrimBounds:
    """Compute the exact 1st and 99th weight percentiles of valid sales."""
    check_sales_columns(sales)
    input_rows = sales.count()
    bounds = exact_percentiles(
        filter_valid_sales(sales), [], F.col(WEIGHT), TRIM_FRACTIONS, input_rows
    )
    return TrimBounds(input_rows, *next(iter(bounds.collect()), (0, None, None)))


def fit_cleaning_stats(
    sales: DataFrame, median_columns: Sequence[str] = CODES
) -> CleaningStats:
    """Compute the trim bounds, and the exact medians and latest date of the rows within them."""
    bounds = fit_trim_bounds(sales)
    # Pre-aggregate by code combination to reduce the rows to unpivot. Each combination's max date
    # is unpivoted with the codes, so the same pass gives the overall max date and the row count.
    column_names = [DATE, *median_columns]
    unpivoted = (
        trim_outliers(sales, bounds)
        .groupBy(*median_columns)
        .agg(
            F.count("*").alias("rows"),
            F.max(F.unix_date(DATE)).cast("double").alias(DATE),
        )
        .select("rows", F.posexplode(F.array(*column_names)))
    )
    quantiles = {"median": 0.5, "greatest": 1.0}
    percentiles = exact_percentiles(
        unpivoted, ["pos"], F.col("col"), quantiles, bounds.usable_rows, times="rows"
    )
    stats = {column_names[row.pos]: row for row in percentiles.collect()}
    date_stats = stats.get(DATE)
    return CleaningStats(
        **asdict(bounds),
        kept_rows=date_stats.value_count if date_stats else 0,
        medians={
            name: stats[name].median if name in stats else None
            for name in median_columns
        },
        last_date=_UNIX_EPOCH + timedelta(date_stats.greatest) if date_stats else None,
    )


def trim_outliers(sales: DataFrame, bounds: TrimBounds) -> DataFrame:
    """Keep valid rows within the inclusive bounds. Outliers are dropped, not clipped."""
    in_bounds = F.col(WEIGHT).between(
        _double_literal(bounds.low_kg), _double_literal(bounds.high_kg)
    )
    return filter_valid_sales(sales).filter(in_bounds)


def impute_codes(sales: DataFrame, stats: CleaningStats) -> DataFrame:
    """Impute missing codes with their medians. Codes become doubles, as a median may end in .5."""
    all_null_codes = [code for code in CODES if stats.medians[code] is None]
    if all_null_codes and stats.kept_rows:
        raise SalesDataError(
            f"Cannot fill {', '.join(all_null_codes)}: empty in every row that is kept"
        )
    return sales.withColumns(
        {
            code: F.coalesce(F.col(code), _double_literal(stats.medians[code]))
            for code in CODES
        }
    )


def apply_cleaning(sales: DataFrame, stats: CleaningStats) -> DataFrame:
    """Trim outliers and impute codes using statistics fitted on this or another dataset."""
    return impute_codes(trim_outliers(sales, stats), stats)


def clean_without_trimming(sales: DataFrame, stats: CleaningStats) -> DataFrame:
    """Return all valid rows with imputed codes, keeping outliers to reflect actual sales."""
    return impute_codes(filter_valid_sales(sales), stats)


def get_rejected_rows(sales: DataFrame, bounds: TrimBounds) -> DataFrame:
    """Return the rows that ``apply_cleaning`` drops, each with the first matching ``reason``."""
    weight = F.col(WEIGHT)
    reason = (
        F.when(F.col(DATE).isNull(), "no_date")
        .when(weight.isNull(), "no_weight")
        .when(weight < 0, "negative")
        .when(weight < _double_literal(bounds.low_kg), "below_low")
        .when(weight > _double_literal(bounds.high_kg), "above_high")
    )
    return (
        sales.withColumn(WEIGHT, finite_or_null(weight))
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def trim_outliers_by_group(
    sales: DataFrame, group_cols: Sequence[str] = SERIES
) -> DataFrame:
    """Keep valid rows within their group's bounds, added as ``low_kg`` and ``high_kg``."""
    valid_sales = filter_valid_sales(sales)
    bounds = exact_percentiles(
        valid_sales, group_cols, F.col(WEIGHT), TRIM_FRACTIONS, sales.count()
    )
    with_bounds = join_lookup_table(
        valid_sales, materialize(bounds.drop("value_count")), group_cols, "inner"
    )
    return with_bounds.filter(F.col(WEIGHT).between(F.col("low_kg"), F.col("high_kg")))


def clean_by_workbook(sheet_rows: DataFrame) -> DataFrame:
    """Clean each workbook using its own bounds and medians, in one shuffle.

    A sheet cannot exceed 1,048,576 rows, which limits the window partition size. If a code is null
    in all of a workbook's retained rows, there is no median to impute and the workbook is dropped.
    """
    workbook_window = Window.partitionBy("workbook_id")
    bounds = F.percentile(WEIGHT, list(TRIM_FRACTIONS.values())).over(workbook_window)
    return (
        filter_valid_sales(sheet_rows)
        .withColumn("_bounds", bounds)
        .filter(F.col(WEIGHT).between(F.col("_bounds")[0], F.col("_bounds")[1]))
        .withColumns(
            {
                code: F.coalesce(code, F.median(code).over(workbook_window))
                for code in CODES
            }
        )
        .dropna(subset=CODES)
        .drop("_bounds")
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
