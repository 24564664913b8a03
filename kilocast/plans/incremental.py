"""Incremental loads that build tables by replaying logged batches in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.jobs.incremental import (
    CurrentForecast,
    CurrentWorkbooks,
    FeatureTable,
    SalesLedger,
)
from kilocast.plans.inputs import (
    read_cleaned_history,
    issued_forecasts,
    read_raw_history,
    read_uploads,
)
from kilocast.sources.outputs import Outputs
from kilocast.sources.tables import read_table


def merge_sales_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the feed batches into the stored history and return the deduplicated table."""
    ledger = SalesLedger(Outputs.at(spark, output))
    ledger.load_history(read_raw_history(spark, data_dir))
    for batch_df in _split_at_time_midpoint(
        read_table(spark, data_dir, "sales_feed"), "received_at"
    ):
        ledger.merge(batch_df)
    return ledger.sales.read()


def replace_reuploaded_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a sales table in which each re-uploaded workbook replaces its previous version."""
    current_workbooks = CurrentWorkbooks(Outputs.at(spark, output))
    for batch_df in _split_at_time_midpoint(
        read_uploads(spark, data_dir), "uploaded_at"
    ):
        current_workbooks.apply(batch_df)
    return current_workbooks.read()


def upsert_current_forecast(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert forecast runs into a table of the latest forecast per date and combination."""
    current_forecast = CurrentForecast(Outputs.at(spark, output))
    for batch_df in _split_at_time_midpoint(
        issued_forecasts(spark, data_dir), "issued_on"
    ):
        current_forecast.apply(batch_df)
    return current_forecast.table.read()


def refresh_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the stored feature table from the feed and return the affected rows."""
    history = read_cleaned_history(spark, data_dir)
    feature_table = FeatureTable(Outputs.at(spark, output))
    feature_table.load_history(history)
    return feature_table.refresh(
        read_table(spark, data_dir, "sales_feed"), history.stats
    )


def _split_at_time_midpoint(
    df: DataFrame, time_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows on or before the midpoint of its date range and rows after it."""
    epoch_day = F.unix_date(F.col(time_column).cast("date"))
    midpoint = df.agg((F.min(epoch_day) + F.max(epoch_day)) / 2).first()[0]
    return df.filter(epoch_day <= midpoint), df.filter(epoch_day > midpoint)
