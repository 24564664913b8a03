"""Validation, calendar feature and categorical level expressions for the seven sales columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilocast.schema import CODES, DATE, WEIGHT

CALENDAR_FEATURES = ("dayofweek", "month", "year")

CATEGORICAL_COLUMNS = (*CODES, "prod_city")
"""Columns to one-hot encode, in feature vector order."""

_INFINITY = float("inf")


def is_finite(number: Column) -> Column:
    """Return false for NaN or infinity. Spark sorts NaN above infinity, so one check suffices."""
    return F.abs(number) < _INFINITY


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def is_valid_sale() -> Column:
    """Check for a date and a finite, non-negative weight. Fully pushes down to Parquet scans."""
    weight = F.col(WEIGHT)
    return (
        F.col(DATE).isNotNull()
        & weight.isNotNull()
        & (weight >= 0)
        & (weight < _INFINITY)
    )


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null for ``None``."""
    return F.lit(day and day.isoformat()).cast("date")


def calendar_features() -> dict[str, Column]:
    """Extract the weekday (Monday is 0), month and year from the sale date."""
    return {"dayofweek": F.weekday(DATE), "month": F.month(DATE), "year": F.year(DATE)}


def format_level(code_col: str) -> Column:
    """Format a code in plain notation with one decimal place (``12.0``), preserving nulls."""
    double_expr = f"CAST({code_col} AS DOUBLE)"
    bigint_expr = f"TRY_CAST({double_expr} AS BIGINT)"
    # Nearly all codes are integers, which are far cheaper to format than doubles.
    return F.expr(
        f"CASE WHEN {double_expr} = {bigint_expr} THEN concat(CAST({bigint_expr} AS STRING), '.0') "
        f"WHEN {code_col} IS NOT NULL THEN format_string('%.1f', {double_expr}) END"
    )


def prod_city() -> Column:
    """Build the product-city feature cross, such as ``12.0_3.5``; null if either is null."""
    return F.concat(format_level("product"), F.lit("_"), format_level("city"))


def level_columns() -> dict[str, Column]:
    """Return the level expression for each of ``CATEGORICAL_COLUMNS``."""
    return {
        **{code_col: format_level(code_col) for code_col in CODES},
        "prod_city": prod_city(),
    }
