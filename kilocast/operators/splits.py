"""Date-based train/test splits of sales data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.functions.sales import date_literal
from kilocast.operators.cleaning import (
    apply_cleaning,
    fit_cleaning_stats,
    clean_without_trimming,
    filter_valid_sales,
)
from kilocast.schema import DATE

HOLDOUT_DAYS = 30


def get_latest_date(df: DataFrame) -> date | None:
    """Return the latest sale date, or ``None`` if no row has a date."""
    return df.agg(F.max(DATE)).first()[0]


def get_period_start(last_date: date | None, days: int) -> date | None:
    """Return the start of the period of ``days`` calendar days ending on ``last_date``, inclusive."""
    if days < 1:
        raise ValueError(f"A period must last at least 1 day, not {days}")
    return last_date and last_date - timedelta(days - 1)


def split_at(df: DataFrame, test_start: date | None) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``test_start`` and rows on or after it. All series share the cutoff."""
    cutoff = date_literal(test_start)
    return df.filter(F.col(DATE) < cutoff), df.filter(F.col(DATE) >= cutoff)


def with_split_label(df: DataFrame, test_start: date | None) -> DataFrame:
    """Add ``test_start`` and a ``side`` column that labels each row ``train`` or ``test``."""
    cutoff = date_literal(test_start)
    split_label = F.when(F.col(DATE) >= cutoff, "test").otherwise("train")
    return df.withColumns({"test_start": cutoff, "side": split_label})


def split_then_clean(sales: DataFrame, test_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Split before cleaning, so test rows keep their outliers and do not leak into the statistics."""
    test_start = get_period_start(get_latest_date(filter_valid_sales(sales)), test_days)
    train, test = split_at(sales, test_start)
    stats = fit_cleaning_stats(train)
    cleaned = apply_cleaning(train, stats).unionByName(
        clean_without_trimming(test, stats)
    )
    return with_split_label(cleaned, test_start)
