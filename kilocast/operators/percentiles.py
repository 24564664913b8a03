"""Exact, linearly interpolated percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.logic import any_of
from kilocast.limits import MEMORY_ROWS
from kilocast.operators.ordered import add_running_total
from kilocast.storage.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    row_count: int | None = None,
    times: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and the named percentiles for each group with non-null values.

    The percentile for fraction p lies at zero-based position ``p * (n - 1)`` of the sorted
    non-null values. Value frequencies are aggregated first, in a single pass. Spark's built-in
    ``percentile`` keeps a group's distinct values in memory, so it is used only after checking
    that they fit; otherwise the values are ranked in parallel. ``row_count``, if known, is an
    upper bound on the size of a group. ``times`` names an optional frequency column.
    """
    max_in_memory_rows = MEMORY_ROWS.of(df.sparkSession)
    keys = list(group_cols) or ["_everything"]
    counts = (
        df.withColumns({"_value": value.cast("double"), "_everything": F.lit(True)})
        .filter(F.col("_value").isNotNull())
        .groupBy(*keys, "_value")
        .agg((F.sum(times) if times else F.count("*")).alias("_times"))
    )
    max_group_size = df.count() if row_count is None else row_count
    if max_group_size > max_in_memory_rows:
        counts = materialize(counts)
        max_group_size = (
            counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        )
    percentile_fn = (
        _percentiles_in_memory
        if max_group_size <= max_in_memory_rows
        else _percentiles_by_rank
    )
    return percentile_fn(counts, keys, fractions).select(
        *group_cols, "value_count", *fractions
    )


def _percentiles_in_memory(
    counts: DataFrame, keys: list[str], fractions: Mapping[str, float]
) -> DataFrame:
    aggregated = counts.groupBy(*keys).agg(
        F.sum("_times").alias("value_count"),
        F.percentile("_value", list(fractions.values()), F.col("_times")).alias(
            "_found"
        ),
    )
    return aggregated.withColumns(
        {name: F.col("_found")[i] for i, name in enumerate(fractions)}
    )


def _percentiles_by_rank(
    counts: DataFrame, keys: list[str], fractions: Mapping[str, float]
) -> DataFrame:
    ranked = add_running_total(
        counts, keys, ["_value"], F.col("_times"), so_far="_end", total="value_count"
    )
    neighbour_conditions, percentiles = [], []
    for name, fraction in fractions.items():
        position = (F.col("value_count") - 1) * fraction
        is_neighbour = (F.col("_end") > F.floor(position)) & (
            F.col("_end") - F.col("_times") <= F.ceil(position)
        )
        neighbour = F.when(is_neighbour, F.col("_value"))
        lower, upper = F.min(neighbour), F.max(neighbour)
        neighbour_conditions.append(is_neighbour)
        percentiles.append((lower + (upper - lower) * (position % 1)).alias(name))
    return (
        ranked.filter(any_of(neighbour_conditions))
        .groupBy(*keys, "value_count")
        .agg(*percentiles)
    )
