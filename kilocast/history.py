"""Cleaned sales history, used as the input to training, forecasting and most reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from kilocast.functions.sales import date_literal
from kilocast.operators.cleaning import (
    CleaningStats,
    apply_cleaning,
    fit_cleaning_stats,
)
from kilocast.operators.extra_inputs import cast_extra_inputs
from kilocast.operators.features import add_features
from kilocast.operators.horizon import build_future_features
from kilocast.operators.splits import HOLDOUT_DAYS, get_period_start, split_at
from kilocast.schema import INPUT_ORDER, SALES_COLUMNS, SERIES, SalesDataError
from kilocast.storage.scratch import materialize


@dataclass(frozen=True)
class SalesHistory:
    """Cleaned ``rows`` and the ``stats`` used to clean them.

    ``order`` lists the columns that define input order, and ``series`` the partition keys for lag
    features. ``extra_inputs`` lists additional feature columns for the model.
    """

    rows: DataFrame
    stats: CleaningStats
    order: Sequence[str] = INPUT_ORDER
    series: Sequence[str] = SERIES
    extra_inputs: Sequence[str] = ()
    stored_features: DataFrame | None = None
    stored_futures: Mapping[int, DataFrame] = field(default_factory=dict)

    @classmethod
    def clean(
        cls,
        sales: DataFrame,
        order_cols: Sequence[str] = INPUT_ORDER,
        series: Sequence[str] = SERIES,
        extra_inputs: Sequence[str] = (),
    ) -> SalesHistory:
        """Validate and clean raw sales."""
        missing_cols = [name for name in order_cols if name not in sales.columns]
        if missing_cols:
            raise SalesDataError(
                f"The input order is unknown: {', '.join(missing_cols)} is missing"
            )
        extra_cols = cast_extra_inputs(sales, extra_inputs)
        stats = fit_cleaning_stats(sales)
        cleaned_df = apply_cleaning(
            sales.select(*order_cols, *SALES_COLUMNS, *extra_cols), stats
        )
        return cls(cleaned_df, stats, order_cols, series, extra_inputs)

    @property
    def spark(self) -> SparkSession:
        """The Spark session associated with ``rows``."""
        return self.rows.sparkSession

    @property
    def last_date(self) -> Column:
        """The latest date in the cleaned data, as a literal column."""
        return date_literal(self.stats.last_date)

    def holdout_start(self, days: int = HOLDOUT_DAYS) -> date | None:
        """Return the start date of a holdout covering the last ``days`` calendar days."""
        return get_period_start(self.stats.last_date, days)

    def features(self) -> DataFrame:
        """Return the rows with feature columns added."""
        if self.stored_features is not None:
            return self.stored_features
        return add_features(
            self.rows, self.series, self.order, row_count=self.stats.kept_rows
        )

    def train_and_holdout(self) -> tuple[DataFrame, DataFrame]:
        """Split ``features`` into a training set and a holdout of the last 30 days."""
        return split_at(self.features(), self.holdout_start())

    def with_stored_features(self) -> SalesHistory:
        """Return the history with ``features`` materialized, for jobs that reuse them."""
        if self.stored_features is not None:
            return self
        return replace(self, stored_features=materialize(self.features()))

    def future(self, days: int) -> DataFrame:
        """Return features for every observed code combination on each of the next ``days`` days."""
        if days in self.stored_futures:
            return self.stored_futures[days]
        return build_future_features(
            self.rows, self.last_date, days, self.order, self.series
        )

    def with_stored_future(self, days: int) -> SalesHistory:
        """Return a copy with ``future(days)`` materialized, e.g. on cores idle during training."""
        future_df = materialize(self.future(days))
        return replace(self, stored_futures={**self.stored_futures, days: future_df})
