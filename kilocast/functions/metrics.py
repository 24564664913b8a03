"""Aggregate error metrics that compare ``prediction`` with ``sales_kg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilocast.schema import PREDICTION, WEIGHT


def error() -> Column:
    """Return the residual (actual minus predicted) in kilograms."""
    return F.col(WEIGHT) - F.col(PREDICTION)


def mae() -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error()))


def rmse(predicted: Column | None = None) -> Column:
    """Return the root mean squared error of ``predicted`` (default: the prediction column)."""
    residual = error() if predicted is None else F.col(WEIGHT) - predicted
    return F.sqrt(F.avg(residual * residual))


def mape() -> Column:
    """Return the mean absolute percentage error, excluding rows with zero sales."""
    return 100 * F.avg(F.abs(F.try_divide(error(), WEIGHT)))


def bias() -> Column:
    """Return the mean of predicted minus actual. Negative values indicate under-forecasting."""
    return F.avg(F.col(PREDICTION) - F.col(WEIGHT))


def error_metrics() -> list[Column]:
    """Return aliased ``mae``, ``rmse`` and ``mape`` columns for a single aggregation pass."""
    return [mae().alias("mae"), rmse().alias("rmse"), mape().alias("mape")]


def format_metrics() -> Column:
    """Format the three metric columns as a readable string, with a dash for an undefined MAPE."""
    mape_text = F.when(F.col("mape").isNull(), "—").otherwise(
        F.format_string("%.2f%%", "mape")
    )
    summary = F.format_string(
        "MAE: %.2f, RMSE: %.2f, MAPE: %s", "mae", "rmse", mape_text
    )
    return F.when(F.col("mae").isNotNull(), summary)
