"""Streaming jobs over the sales feed.

Duplicate and late records can arrive months after the sale date and must still be counted exactly
once. No watermark is used, so the state store retains every ``feed_id``, partitioned by that ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilocast.functions import metrics
from kilocast.functions.lags import MAX_LOOKBACK, lag_features_from_array
from kilocast.history import SalesHistory
from kilocast.operators.accuracy import filter_to_date_range
from kilocast.operators.cleaning import (
    CleaningStats,
    apply_cleaning,
    filter_valid_sales,
)
from kilocast.operators.features import collect_recent_sales
from kilocast.operators.refresh import SOURCE_ORDER, from_source, with_source_order
from kilocast.operators.skew import salted_join
from kilocast.schema import (
    DATE,
    ROW_KEY,
    RUN_KEY,
    SALES_COLUMNS,
    SERIES,
    WEIGHT,
    columns_ddl,
    sales_schema,
)
from kilocast.sources.outputs import Outputs
from kilocast.storage.scratch import materialize
from kilocast.storage.tables import (
    DEFAULT_BUCKETS,
    partition_by_bucket,
    partition_by_period,
)
from kilocast.streaming.runner import (
    upsert_aggregates,
    foreach_batch,
    deduplicate_stream,
    merge_batch_aggregates,
    filter_unapplied_rows,
    read_batches,
    materialize_batch,
    start,
)

_RECORD_COLUMNS = ("feed_id", *SALES_COLUMNS)


class CleanFeed:
    """Incoming sales, cleaned using bounds and medians computed from the sales history."""

    _NAME = "clean_feed"

    def __init__(self, outputs: Outputs) -> None:
        self._outputs = outputs

    def follow(
        self, feed: DataFrame, stats: CleaningStats, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that cleans, deduplicates and appends feed records."""
        cleaned = deduplicate_stream(
            apply_cleaning(feed.select(*_RECORD_COLUMNS), stats), "feed_id"
        )
        writer = cleaned.writeStream.format("parquet").option(
            "path", self._outputs.path(self._NAME)
        )
        return start(writer, self._outputs, self._NAME, trigger_interval)

    def read(self) -> DataFrame:
        """Read the records appended so far."""
        return read_batches(
            self._outputs, self._NAME, f"feed_id bigint, {sales_schema('double')}"
        )


class DailySales:
    """Sales totals per day, product and city. Late records count toward their sale date."""

    _NAME = "daily_sales"
    _KEY = (DATE, *SERIES)

    def __init__(self, outputs: Outputs) -> None:
        self._outputs = outputs
        self._table = outputs.table(
            self._NAME,
            f"{DATE} date, {columns_ddl('bigint', SERIES)}, "
            "row_count bigint, total_kg double, late_rows bigint",
            partition_by_period("month"),
        )

    def follow(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the daily totals updated by each micro-batch."""
        is_late = F.datediff(F.col("received_at").cast("date"), DATE) > 1
        totals = (
            deduplicate_stream(filter_valid_sales(feed), "feed_id")
            .groupBy(*self._KEY)
            .agg(
                F.count("*").alias("row_count"),
                F.sum(WEIGHT).alias("total_kg"),
                F.count_if(is_late).alias("late_rows"),
            )
        )

        def upsert_batch(batch: DataFrame, _: int) -> None:
            self._table.upsert(materialize_batch(batch, self._outputs.spark), self._KEY)

        writer = foreach_batch(totals, upsert_batch).outputMode("update")
        return start(writer, self._outputs, self._NAME, trigger_interval)

    def read(self) -> DataFrame:
        """Read the current totals, including counts of sales received more than a day late."""
        return self._table.read()


class ForecastAccuracy:
    """Error metrics for issued forecasts per run and day, updated as actuals arrive.

    Each micro-batch is joined to the forecasts in its date range, with hot keys salted, and its
    metrics are merged into the existing aggregates.
    """

    _NAME = "forecast_accuracy"
    _KEY = (*RUN_KEY, DATE)

    def __init__(self, outputs: Outputs) -> None:
        self._outputs = outputs
        self._table = outputs.table(
            self._NAME,
            f"issued_on date, horizon_days int, {DATE} date, pair_count bigint, "
            "mae double, rmse double, mape double, sold_count bigint, batch_id bigint",
            partition_by_period("month"),
        )

    def follow(
        self, feed: DataFrame, forecasts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that compares each sale with all forecasts for its date and combination."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            actuals = materialize_batch(batch, self._outputs.spark)
            pairs = salted_join(
                actuals, filter_to_date_range(forecasts, actuals), ROW_KEY, "inner"
            )
            batch_metrics = materialize(
                pairs.groupBy(*self._KEY).agg(
                    F.count("*").alias("pair_count"),
                    *metrics.error_metrics(),
                    F.count_if(F.col(WEIGHT) != 0).alias("sold_count"),
                )
            )
            upsert_aggregates(
                self._table, batch_metrics, batch_id, self._KEY, self._pooled_errors()
            )

        sales = deduplicate_stream(
            filter_valid_sales(feed.select(*_RECORD_COLUMNS)).dropna(), "feed_id"
        )
        return start(
            foreach_batch(sales, upsert_batch),
            self._outputs,
            self._NAME,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read ``pair_count``, MAE, RMSE and MAPE for each run and day with matching actuals."""
        return self._table.read().drop("sold_count", "batch_id")

    @staticmethod
    def _pooled_errors() -> dict[str, Column]:
        def weighted_mean(value: Column, count_column: str) -> Column:
            return F.try_divide(F.sum(value * F.col(count_column)), F.sum(count_column))

        return {
            "pair_count": F.sum("pair_count"),
            "mae": weighted_mean(F.col("mae"), "pair_count"),
            "rmse": F.sqrt(weighted_mean(F.col("rmse") ** 2, "pair_count")),
            "mape": weighted_mean(F.col("mape"), "sold_count"),
            "sold_count": F.sum("sold_count"),
        }


class SeriesState:
    """The row count and latest 14 sales per series, used to compute features for its next row.

    The latest 14 sales overall are always among the latest 14 of their batches, so hot series can
    be truncated before the shuffle while late records are still ordered by date. Each micro-batch
    appends one row per updated series. Those rows are merged on read, and the table is compacted
    the same way every ``batches_per_compaction`` batches.
    """

    _NAME = "series_state"

    def __init__(
        self,
        outputs: Outputs,
        buckets: int = DEFAULT_BUCKETS,
        batches_per_compaction: int = 100,
    ) -> None:
        self._outputs = outputs
        self._batches_per_compaction = batches_per_compaction
        self._table = outputs.table(
            self._NAME,
            f"{columns_ddl('double', SERIES)}, row_count bigint, recent array<struct<"
            f"{DATE}: date, is_feed: boolean, source_id: bigint, {WEIGHT}: double>>, "
            "batch_id bigint",
            partition_by_bucket(SERIES, buckets),
        )

    def follow(
        self,
        feed: DataFrame,
        history: SalesHistory,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Bootstrap state from history on the first run, then update it from the cleaned feed."""
        self._table.load_once(
            lambda: self._summarize(history.rows, "history").withColumn(
                "batch_id", F.lit(-1)
            )
        )

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            updates = materialize(
                self._summarize(materialize_batch(batch, self._outputs.spark), "feed")
            )
            self._table.append(
                filter_unapplied_rows(
                    self._table.read_for_update(), updates, batch_id, SERIES
                )
            )
            if (batch_id + 1) % self._batches_per_compaction == 0:
                self._table.rewrite(None, self._one_per_series)

        cleaned = deduplicate_stream(
            apply_cleaning(feed.select(*_RECORD_COLUMNS), history.stats), "feed_id"
        )
        return start(
            foreach_batch(cleaned, append_batch),
            self._outputs,
            self._NAME,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read each series' ``row_count``, ``last_date`` and lag features for its next row."""
        recent = F.col("recent")
        derived_columns = {
            "last_date": recent[0][DATE],
            **lag_features_from_array(recent[WEIGHT]),
        }
        states = self._one_per_series(self._table.read())
        return states.withColumns(derived_columns).drop("recent", "batch_id")

    @staticmethod
    def _one_per_series(states: DataFrame) -> DataFrame:
        newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
        merge_exprs = {
            "row_count": F.sum("row_count"),
            "recent": F.slice(newest_first, 1, MAX_LOOKBACK),
        }
        return merge_batch_aggregates(states, SERIES, merge_exprs)

    @staticmethod
    def _summarize(cleaned: DataFrame, source: str) -> DataFrame:
        sales = with_source_order(from_source(cleaned, source))
        row_counts = sales.groupBy(*SERIES).agg(F.count("*").alias("row_count"))
        return row_counts.join(
            collect_recent_sales(sales, SERIES, SOURCE_ORDER), list(SERIES)
        )
