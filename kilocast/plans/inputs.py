"""Input loaders shared by multiple plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilocast.history import SalesHistory
from kilocast.jobs.training import fit_before_holdout
from kilocast.models.boosting import SalesModel
from kilocast.models.settings import BoostingSettings
from kilocast.models.store import load_model, save_model
from kilocast.operators.accuracy import join_elapsed_actuals
from kilocast.operators.cleaning import CleaningStats, apply_cleaning
from kilocast.operators.refresh import from_source
from kilocast.sources.folders import extract_archive
from kilocast.sources.outputs import Outputs
from kilocast.sources.tables import (
    deduplicate_feed,
    read_history,
    read_table,
    table_path,
)


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales history."""
    return read_history(spark, table_path(data_dir, "sales_history"))


def read_cleaned_history(spark: SparkSession, data_dir: str) -> SalesHistory:
    """Read and clean the sales history."""
    return SalesHistory.clean(read_raw_history(spark, data_dir))


def read_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the sales received after the history cutoff."""
    return deduplicate_feed(
        read_table(spark, data_dir, "sales_feed").drop("received_at")
    )


def read_cleaned_feed(
    spark: SparkSession, data_dir: str, stats: CleaningStats
) -> DataFrame:
    """Read the deduplicated feed, clean it using the history's statistics and tag its source."""
    return from_source(
        apply_cleaning(read_deduplicated_feed(spark, data_dir), stats), "feed"
    )


def issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts that were sent to planners."""
    return read_table(spark, data_dir, "issued_forecasts")


def read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join issued forecasts to cleaned actuals for the dates the history covers."""
    history = read_cleaned_history(spark, data_dir)
    return join_elapsed_actuals(
        issued_forecasts(spark, data_dir), history.rows, history.last_date
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table of uploaded workbooks."""
    return read_table(spark, data_dir, "sales_workbooks")


def extract_uploads(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived workbooks to a scratch folder and return its path."""
    return extract_archive(
        read_table(spark, data_dir, "sales_workbooks"), "workbook_id", "xlsx"
    )


def fit_and_reload_model(
    history: SalesHistory, outputs: Outputs, settings: BoostingSettings
) -> SalesModel:
    """Fit a model on the data before the holdout, save it to ``outputs`` and reload it."""
    save_model(fit_before_holdout(history, settings), outputs.path("model"))
    return load_model(history.spark, outputs.path("model"))
