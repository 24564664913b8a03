"""One-hot encoding vocabulary that maps each categorical level to a feature index (``slot``).

The vocabulary grows with the assortment, so it is joined as a DataFrame, not held on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.logic import any_of
from kilocast.functions.sales import CATEGORICAL_COLUMNS, level_columns
from kilocast.operators.features import NUMERIC_FEATURES
from kilocast.operators.ordered import add_running_total, top_n_per_group
from kilocast.operators.skew import join_lookup_table
from kilocast.schema import CODES, DATE, FILE_HEADERS, SERIES, WEIGHT, SalesDataError
from kilocast.storage.scratch import materialize

LEVEL_KEY = ["source_column", "level"]
SLOT_COLUMNS = {source: f"{source}_slot" for source in CATEGORICAL_COLUMNS}

SOURCE_CODES = {
    source: (source,) if source in CODES else SERIES for source in CATEGORICAL_COLUMNS
}
"""The code columns that make up a level of each source column."""

# Spreadsheet column limit.
MAX_SHEET_COLUMNS = 16_384


def count_levels(sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the row count, total kilograms and first date per level, excluding null codes."""
    # Pre-aggregate so level strings are built once per combination instead of once per sale.
    combinations = sales.groupBy(*group_cols, *CODES).agg(
        F.count("*").alias("row_count"),
        F.sum(WEIGHT).alias("total_kg"),
        F.min(DATE).alias("first_date"),
    )
    return (
        combinations.withColumns(level_columns())
        .unpivot(
            [*group_cols, "row_count", "total_kg", "first_date"],
            list(CATEGORICAL_COLUMNS),
            *LEVEL_KEY,
        )
        .filter(F.col("level").isNotNull())
        .groupBy(*group_cols, *LEVEL_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_kg").alias("total_kg"),
            F.min("first_date").alias("first_date"),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A training set's levels with their counts and slots, and each column's cardinality."""

    levels: DataFrame
    sizes: Mapping[str, int]
    train_rows: int
    mean_kg: float | None

    @classmethod
    def fit(cls, train: DataFrame) -> Vocabulary:
        """Fit a vocabulary on cleaned training rows."""
        return cls.of_levels(count_levels(train))

    @classmethod
    def of_levels(cls, level_counts: DataFrame) -> Vocabulary:
        """Build a vocabulary by indexing the output of ``count_levels``."""
        levels = materialize(level_counts)
        totals = levels.groupBy("source_column").agg(
            F.count("*").alias("size"), F.sum("row_count"), F.sum("total_kg")
        )
        stats_by_source = {source: stats for source, *stats in totals.collect()}
        _, train_rows, total_kg = stats_by_source.get(
            CATEGORICAL_COLUMNS[0], (0, 0, 0.0)
        )
        sizes = {
            source: stats_by_source[source][0] if stats_by_source else 0
            for source in CATEGORICAL_COLUMNS
        }
        unindexed = cls(
            levels, sizes, train_rows, total_kg / train_rows if train_rows else None
        )
        return replace(unindexed, levels=materialize(unindexed._numbered()))

    @property
    def width(self) -> int:
        """The feature vector size: the numeric features plus one indicator per level."""
        return len(NUMERIC_FEATURES) + sum(self.sizes.values())

    @property
    def first_slots(self) -> dict[str, int]:
        """The index of each source column's first indicator."""
        sizes = (self.sizes[source] for source in CATEGORICAL_COLUMNS)
        return dict(
            zip(CATEGORICAL_COLUMNS, accumulate(sizes, initial=len(NUMERIC_FEATURES)))
        )

    def slots(self) -> DataFrame:
        """Return every level with its ``slot`` and ``row_count``."""
        return self.levels.select(*LEVEL_KEY, "slot", "row_count")

    def codes_of(self, slots: Sequence[int]) -> DataFrame:
        """Look up the ``source_column`` and ``codes`` for a short list of slots."""
        # Use a SQL string, because passing thousands of literals to Spark one by one is slow.
        is_requested = F.expr(f"slot IN ({', '.join(map(str, slots)) or 'NULL'})")
        codes = _parse_level_codes().alias("codes")
        return self.levels.filter(is_requested).select("source_column", "slot", codes)

    def with_slots(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Add ``SLOT_COLUMNS``: each source column's one-hot index, or null for an unseen level.

        Hot keys are derived from the training counts, which avoids scanning ``df``.
        Pass ``group_cols`` when the levels come from ``index_levels_by_group``.
        """
        codes = _parse_level_codes()
        for source, slot_col in SLOT_COLUMNS.items():
            keys = SOURCE_CODES[source]
            source_levels = self.levels.filter(
                F.col("source_column") == source
            ).withColumns({key: codes[i] for i, key in enumerate(keys)})
            keys = [*group_cols, *keys]
            lookup = source_levels.select(*keys, F.col("slot").alias(slot_col))
            df = join_lookup_table(
                df,
                lookup,
                keys,
                table_rows=self.sizes[source],
                key_counts=source_levels,
            )
        return df

    def with_indicator_columns(
        self, df: DataFrame, max_width: int = MAX_SHEET_COLUMNS
    ) -> DataFrame:
        """Replace the source columns with a 0/1 column ``<header>_<level>`` for every level.

        Every column must be named in the query plan, so ``max_width`` limits their number.
        """
        if self.width > max_width:
            raise SalesDataError(
                f"{self.width} columns are too many; the limit is {max_width}"
            )
        level_exprs = level_columns()
        indicators = {
            f"{FILE_HEADERS.get(source, source)}_{level}": (
                level_exprs[source] == level
            ).cast("int")
            for source, level in self.slots()
            .orderBy("slot")
            .select(*LEVEL_KEY)
            .collect()
        }
        return df.withColumns(indicators).drop(*CATEGORICAL_COLUMNS)

    def with_unseen_flag(self, df: DataFrame) -> DataFrame:
        """Add ``has_unseen_level``: whether any of the row's levels was absent from training."""
        has_unseen = any_of(map(F.isnull, SLOT_COLUMNS.values()))
        return (
            self.with_slots(df)
            .withColumn("has_unseen_level", has_unseen)
            .drop(*SLOT_COLUMNS.values())
        )

    def unseen_in(self, sales: DataFrame) -> DataFrame:
        """Return ``count_levels`` for the levels in ``sales`` that were absent from training."""
        return count_levels(sales).join(self.levels, LEVEL_KEY, "left_anti")

    def most_frequent(self, cap: int) -> DataFrame:
        """Return each column's ``cap`` most frequent levels, grouping the rest as ``other``."""
        order_by = [F.desc("row_count"), "slot"]
        ranked = top_n_per_group(
            self.slots(), ["source_column"], order_by, cap, rank="level_rank"
        )
        top_levels = ranked.select(
            *LEVEL_KEY,
            "level_rank",
            F.lit(1).cast("bigint").alias("level_count"),
            "row_count",
        )
        other_levels = top_levels.groupBy("source_column").agg(
            F.lit("other").alias("level"),
            F.lit(cap + 1).alias("level_rank"),
            (_lookup_by_source(self.sizes) - F.count("*")).alias("level_count"),
            (self.train_rows - F.sum("row_count")).alias("row_count"),
        )
        capped_levels = top_levels.unionByName(
            other_levels.filter(F.col("level_count") > 0)
        )
        return capped_levels.withColumn("share", F.col("row_count") / self.train_rows)

    def _numbered(self) -> DataFrame:
        """Assign slots after the numeric features, sorting codes by value and ``prod_city`` as text."""
        ranked = add_running_total(
            self.levels.withColumn("_number", _code_value()),
            ["source_column"],
            ["_number", "level"],
            F.lit(1),
            so_far="_place",
            total="_size",
            row_count=self.width,
        )
        slot = _lookup_by_source(self.first_slots) + F.col("_place") - 1
        return ranked.select(*self.levels.columns, slot.alias("slot"))


def index_levels_by_group(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Assign slots to the levels of many small groups, as if each had its own ``Vocabulary``."""
    source_index = _lookup_by_source(
        {source: i for i, source in enumerate(CATEGORICAL_COLUMNS)}
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(source_index, _code_value(), "level")
    )
    return count_levels(sales, group_cols).withColumn(
        "slot", row_number + len(NUMERIC_FEATURES) - 1
    )


def sparse_features(width: int, extra_features: Sequence[Column] = ()) -> Column:
    """Assemble a ``with_slots`` row's numeric features and indicators into an ML sparse vector struct.

    Any ``extra_features`` are appended after the first ``width`` features.
    """
    slots = F.array_compact(F.array(*SLOT_COLUMNS.values()))
    numeric_values = F.array(*NUMERIC_FEATURES).cast("array<double>")
    numeric_slots = F.sequence(F.lit(0), F.lit(len(NUMERIC_FEATURES) - 1))
    extra_slots = F.lit([*range(width, width + len(extra_features))]).cast("array<int>")
    ones = F.array_repeat(F.lit(1.0), F.size(slots))
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width + len(extra_features)).alias("size"),
        F.concat(numeric_slots, slots.cast("array<int>"), extra_slots).alias("indices"),
        F.concat(
            numeric_values, ones, F.array(*extra_features).cast("array<double>")
        ).alias("values"),
    )


def _parse_level_codes() -> Column:
    return F.split("level", "_").cast("array<double>")


def _code_value() -> Column:
    is_code = F.col("source_column").isin(*CODES)
    return F.when(is_code, F.col("level").cast("double")).otherwise(0.0)


def _lookup_by_source(values: Mapping[str, int]) -> Column:
    map_args = (F.lit(item) for pair in values.items() for item in pair)
    return F.create_map(*map_args)[F.col("source_column")]
