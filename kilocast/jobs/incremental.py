"""Incremental table updates. Each job is restartable, idempotent and accepts out-of-order input."""

from __future__ import annotations

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.functions.lags import MAX_LOOKBACK, LAG_FEATURES
from kilocast.functions.sales import CALENDAR_FEATURES, date_literal, finite_or_null
from kilocast.history import SalesHistory
from kilocast.operators.cleaning import CleaningStats, apply_cleaning
from kilocast.operators.ordered import last_n_per_group, top_n_per_group
from kilocast.operators.refresh import SOURCE_KEY, affected_features, from_source
from kilocast.operators.skew import join_lookup_table
from kilocast.schema import (
    CODES,
    DATE,
    PREDICTION,
    ROW_KEY,
    SALES_COLUMNS,
    SERIES,
    WEIGHT,
    columns_ddl,
    sales_schema,
)
from kilocast.sources.outputs import Outputs
from kilocast.sources.tables import deduplicate_feed
from kilocast.sources.workbooks import SHEET_ORDER, Workbooks
from kilocast.storage.scratch import materialize
from kilocast.storage.tables import (
    DEFAULT_BUCKETS,
    partition_by_bucket,
    partition_by_period,
)

_SOURCE_SCHEMA = "source string, source_id bigint"


class SalesLedger:
    """Deduplicated history and feed sales. Rows with a null date go to a separate table."""

    def __init__(self, outputs: Outputs) -> None:
        schema = f"{_SOURCE_SCHEMA}, {sales_schema()}"
        source_partition = {"source": F.col("source")}
        self.sales = outputs.table(
            "ledger", schema, {**source_partition, **partition_by_period("month")}
        )
        self.dateless = outputs.table("dateless_sales", schema, source_partition)

    def load_history(self, history: DataFrame) -> None:
        """Load historical sales into the ledger."""
        self._insert(from_source(history, "history"))

    def merge(self, feed: DataFrame) -> None:
        """Insert feed records that are not already stored, however late they arrive.

        Duplicates share a date, so only the ids in the affected month partitions are read.
        """
        self._insert(materialize(from_source(deduplicate_feed(feed), "feed")))

    def _insert(self, df: DataFrame) -> None:
        df = df.withColumn(WEIGHT, finite_or_null(F.col(WEIGHT)))
        self.dateless.insert_missing(df.filter(F.col(DATE).isNull()), SOURCE_KEY)
        self.sales.insert_missing(df.filter(F.col(DATE).isNotNull()), SOURCE_KEY)


class CurrentWorkbooks:
    """Sales from the latest accepted upload for each file path.

    Updates are append-only: new rows are written first, then the version records that commit
    them. Reads resolve the latest version of each path. Superseded rows, and rows orphaned by an
    interrupted update, take up space until ``compact`` is run.
    """

    _PRECEDENCE = ("uploaded_at", "workbook_id")

    def __init__(self, outputs: Outputs, buckets: int = DEFAULT_BUCKETS) -> None:
        self._rows = outputs.table(
            "workbook_rows",
            "file_path string, update_id string, workbook_id bigint, sheet_row bigint, "
            + sales_schema(),
            partition_by_bucket(["file_path"], buckets),
        )
        self._versions = outputs.table(
            "workbook_versions",
            "file_path string, uploaded_at timestamp_ntz, workbook_id bigint, update_id string",
            partition_by_bucket(["file_path"], buckets),
        )
        self.rejected = outputs.table(
            "rejected_uploads",
            "workbook_id bigint, file_path string, reason string",
            {},
        )

    def read(self) -> DataFrame:
        """Return the current sales with their ``file_path``."""
        return self._current(self._rows.read()).select(
            "file_path", *SHEET_ORDER, *SALES_COLUMNS
        )

    def apply(self, uploads: DataFrame) -> None:
        """Ingest uploads. Rejected or older uploads never replace the stored version."""
        workbooks = Workbooks.decode(uploads)
        update_id = F.lit(uuid4().hex)
        self.rejected.insert_missing(workbooks.rejected, ["workbook_id"])
        incoming_df = uploads.join(
            workbooks.rejected, "workbook_id", "left_anti"
        ).select("file_path", *self._PRECEDENCE, update_id.alias("update_id"))
        existing_df = self._versions.read_for_update(touched_by=incoming_df)
        candidates_df = existing_df.unionByName(
            incoming_df.join(existing_df, "workbook_id", "left_anti")
        )
        new_versions_df = materialize(
            self._latest(candidates_df).filter(F.col("update_id") == update_id)
        )
        self._rows.append(
            join_lookup_table(
                workbooks.sales, new_versions_df, ["workbook_id"], "inner"
            )
        )
        self._versions.append(new_versions_df)

    def compact(self) -> None:
        """Rewrite both tables, keeping only current versions. Run periodically, between updates."""
        self._versions.rewrite(None, self._latest)
        self._rows.rewrite(None, self._current)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return last_n_per_group(versions_df, ["file_path"], self._PRECEDENCE, 1)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_df = materialize(self._latest(self._versions.read()))
        return join_lookup_table(
            df, latest_df.drop("file_path"), ["workbook_id", "update_id"], "inner"
        )


class CurrentForecast:
    """The latest forecast per date and code combination, with ties broken by shortest horizon."""

    def __init__(self, outputs: Outputs) -> None:
        self.table = outputs.table(
            "current_forecast",
            f"{DATE} date, {columns_ddl('bigint', CODES)}, "
            f"issued_on date, horizon_days int, {PREDICTION} double",
            partition_by_period("week"),
        )

    def apply(self, forecasts: DataFrame) -> None:
        """Upsert rows from one or more forecast runs."""
        newest_first = [F.desc("issued_on"), "horizon_days"]
        self.table.rewrite(
            forecasts,
            lambda existing_df: top_n_per_group(
                existing_df.unionByName(forecasts), ROW_KEY, newest_first, 1
            ),
        )


class FeatureTable:
    """Incrementally maintained features for history and feed, always equal to a full rebuild.

    A refresh reads month partitions starting just before its earliest sale. It extends the
    lookback only for series that have older sales and still have fewer than 14 preceding rows.
    """

    def __init__(self, outputs: Outputs) -> None:
        self.table = outputs.table(
            "features",
            f"{_SOURCE_SCHEMA}, {sales_schema('double')}, {columns_ddl('double', LAG_FEATURES)}, "
            f"{columns_ddl('int', CALENDAR_FEATURES)}, prod_city string",
            partition_by_period("month"),
        )
        self._first_dates = outputs.table(
            "series_first_dates", f"{columns_ddl('double', SERIES)}, {DATE} date", {}
        )

    def load_history(self, history: SalesHistory) -> None:
        """Load the history's features, unless they are already stored."""
        self._first_dates.load_once(lambda: _min_date_per_series(history.rows, DATE))
        self.table.load_once(lambda: from_source(history.features(), "history"))

    def refresh(self, feed: DataFrame, stats: CleaningStats) -> DataFrame:
        """Add new feed records and return the feature rows that were inserted or updated."""
        cleaned_df = materialize(
            from_source(deduplicate_feed(apply_cleaning(feed, stats)), "feed")
        )
        existing_df = self.table.read_for_update(touched_by=cleaned_df)
        new_df = materialize(
            cleaned_df.join(existing_df, list(SOURCE_KEY), "left_anti")
        )
        first_dates_df = _min_date_per_series(self._first_dates.read(), "_oldest")
        series_df = materialize(
            _min_date_per_series(new_df, "_start").join(
                first_dates_df, list(SERIES), "left"
            )
        )
        changes_df = materialize(
            affected_features(self._leading_up_to(series_df), new_df)
        )
        new_first_dates_df = series_df.filter("_oldest IS NULL OR _start < _oldest")
        self._first_dates.append(new_first_dates_df.withColumnRenamed("_start", DATE))
        self.table.upsert(changes_df, SOURCE_KEY)
        return changes_df

    def _leading_up_to(self, series_df: DataFrame) -> DataFrame:
        """Read each series' rows from ``_start`` on, plus at least 14 prior rows if available."""
        min_new_date = series_df.agg(F.min("_start")).first()[0] or date.max
        series_df = series_df.withColumn("_lacking", F.lit(MAX_LOOKBACK))
        month = F.col("sale_month")
        is_unread = F.lit(True)
        lookback_days = 2 * MAX_LOOKBACK
        dfs = []
        while not dfs or not series_df.isEmpty():
            start_month = F.trunc(
                F.date_sub(date_literal(min_new_date), lookback_days), "month"
            )
            partitions_df = self.table.read_for_update(
                partitions=is_unread & (month >= start_month)
            )
            dfs.append(join_lookup_table(partitions_df, series_df, SERIES, "inner"))
            prior_counts_df = (
                dfs[-1].filter(F.col(DATE) < F.col("_start")).groupBy(*SERIES).count()
            )
            series_df = materialize(
                series_df.join(prior_counts_df, list(SERIES), "left")
                .withColumn("_lacking", F.col("_lacking") - F.zeroifnull("count"))
                .filter((F.col("_lacking") > 0) & (F.col("_oldest") < start_month))
                .drop("count")
            )
            is_unread = month < start_month
            lookback_days = 4 * lookback_days
        return reduce(DataFrame.unionByName, dfs)


def _min_date_per_series(sales: DataFrame, output_col: str) -> DataFrame:
    return sales.groupBy(*SERIES).agg(F.min(DATE).alias(output_col))
