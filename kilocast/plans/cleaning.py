"""Cleaning, train/test splits and data quality reports for the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilocast.operators import cleaning, reports, splits
from kilocast.plans.inputs import read_cleaned_history, read_raw_history
from kilocast.schema import CODES, DATE, WEIGHT, columns_ddl
from kilocast.sources.outputs import Outputs
from kilocast.storage.scratch import literal_table


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid weights and outliers from the history and impute missing codes with medians."""
    return read_cleaned_history(spark, data_dir).rows


def cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of cleaning statistics: row counts, trim bounds, medians and last date."""
    stats = cleaning.fit_cleaning_stats(
        read_raw_history(spark, data_dir), [*CODES, WEIGHT]
    )
    counts = stats.input_rows, stats.usable_rows, stats.kept_rows
    stat_cols = ["low_kg", "high_kg", *(f"median_{name}" for name in stats.medians)]
    return literal_table(
        spark,
        [
            (
                *counts,
                stats.low_kg,
                stats.high_kg,
                *stats.medians.values(),
                stats.last_date,
            )
        ],
        "input_rows bigint, usable_rows bigint, kept_rows bigint, "
        f"{columns_ddl('double', stat_cols)}, last_date date",
    )


def rejected_sales(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write rejected rows and their rejection reasons to a quarantine table and return them."""
    sales = read_raw_history(spark, data_dir)
    rejected = cleaning.get_rejected_rows(sales, cleaning.fit_trim_bounds(sales))
    return Outputs.at(spark, output).write_table("rejected_sales", rejected)


def trim_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers per product and city, so high-volume series keep their typical sales."""
    return cleaning.trim_outliers_by_group(read_raw_history(spark, data_dir))


def split_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    test_days: int = splits.HOLDOUT_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Label the cleaned history ``train`` or ``test`` and write each split, sorted by date."""
    history = read_cleaned_history(spark, data_dir)
    test_start = history.holdout_start(test_days)
    # Include the id in the sort key so that a skewed date can span several partitions.
    train, test = splits.split_at(
        history.rows.orderBy(DATE, *history.order), test_start
    )
    Outputs.at(spark, output).write_tables(train=train, test=test)
    return splits.with_split_label(history.rows, test_start)


def leak_free_split(
    spark: SparkSession, data_dir: str, *, test_days: int = splits.HOLDOUT_DAYS
) -> DataFrame:
    """Split before cleaning, so trim bounds are fitted on and applied to training rows only."""
    return splits.split_then_clean(read_raw_history(spark, data_dir), test_days)


def repeated_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (date, combination) keys, which shift lags and duplicate forecast rows."""
    return reports.find_duplicate_keys(
        cleaning.filter_valid_sales(read_raw_history(spark, data_dir))
    )


def combination_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every combination to forecast, with its history size and days since its last sale."""
    history = read_cleaned_history(spark, data_dir)
    return reports.summarise_combinations(history.rows, history.last_date)
