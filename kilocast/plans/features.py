"""Feature tables and one-hot encoding for the history, forecast horizon and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilocast.functions.sales import CATEGORICAL_COLUMNS
from kilocast.history import SalesHistory
from kilocast.jobs.training import export_training_rows
from kilocast.operators.cleaning import fit_cleaning_stats, filter_valid_sales
from kilocast.operators.features import build_daily_panel, add_features
from kilocast.operators.horizon import LONG_HORIZON, build_future_rows
from kilocast.operators.requests import record_features
from kilocast.operators.splits import split_at
from kilocast.operators.vocabulary import Vocabulary
from kilocast.plans.inputs import (
    read_cleaned_history,
    read_deduplicated_feed,
    read_raw_history,
)
from kilocast.schema import CODES
from kilocast.sources.outputs import Outputs
from kilocast.sources.payloads import ParsedRequests
from kilocast.sources.tables import read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags, rolling means, calendar fields and the product-city key to the cleaned history."""
    return read_cleaned_history(spark, data_dir).features()


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features without each series' 14 warm-up rows, whose features are partly zero-filled."""
    history = read_cleaned_history(spark, data_dir)
    return add_features(
        history.rows, drop_warm_up=True, row_count=history.stats.kept_rows
    )


def combination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features keyed by all five codes, so lags never mix customer groups or store formats."""
    return SalesHistory.clean(
        read_raw_history(spark, data_dir), series=CODES
    ).features()


def daily_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series to a gap-free daily panel, with lags and means in calendar days."""
    history = read_cleaned_history(spark, data_dir)
    return build_daily_panel(history.rows, history.last_date)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each scoring request from its own records and the history's medians."""
    requests = ParsedRequests.parse(read_table(spark, data_dir, "scoring_requests"))
    return record_features(
        requests.records, fit_cleaning_stats(read_raw_history(spark, data_dir))
    )


def future_grid(
    spark: SparkSession, data_dir: str, *, days: int = LONG_HORIZON
) -> DataFrame:
    """Build the rows to forecast: every observed combination on each of the next ``days`` days."""
    history = read_cleaned_history(spark, data_dir)
    return build_future_rows(history.rows, history.last_date, days)


def horizon_features(
    spark: SparkSession, data_dir: str, *, days: int = LONG_HORIZON
) -> DataFrame:
    """Build features for the future grid, padding each series with sales of 0 kg."""
    return read_cleaned_history(spark, data_dir).future(days).drop("lead_day")


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each training level's slot, so later encodings can use the same mapping."""
    vocabulary = _fit_training_vocabulary(read_cleaned_history(spark, data_dir))
    return Outputs.at(spark, output).write_table("vocabulary", vocabulary.slots())


def one_hot_encode(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the rows as labelled sparse vectors and return each row's one-hot slots."""
    history = read_cleaned_history(spark, data_dir)
    encoded = export_training_rows(
        history, _fit_training_vocabulary(history), Outputs.at(spark, output)
    )
    return encoded.select(
        "row_id", *(f"{source}_slot" for source in CATEGORICAL_COLUMNS), "width"
    )


def capped_vocabulary(
    spark: SparkSession, data_dir: str, *, cap: int = 100
) -> DataFrame:
    """Return each column's ``cap`` most frequent training levels, grouping the rest as ``other``."""
    return _fit_training_vocabulary(
        read_cleaned_history(spark, data_dir)
    ).most_frequent(cap)


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products, cities and other levels in the sales feed that were absent from training."""
    vocabulary = _fit_training_vocabulary(read_cleaned_history(spark, data_dir))
    return vocabulary.unseen_in(
        filter_valid_sales(read_deduplicated_feed(spark, data_dir))
    )


def _fit_training_vocabulary(history: SalesHistory) -> Vocabulary:
    return Vocabulary.fit(split_at(history.rows, history.holdout_start())[0])
