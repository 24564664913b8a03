"""Ordered window operations that stay parallel on skewed data.

A standard window sends a whole group to one task. Here, a hot group is first range-partitioned by
its sort key into *slices* of roughly equal size. Each slice is a separate window partition and
receives only what it needs from earlier slices (their trailing rows or totals). Other groups
remain a single slice, and the table is still shuffled only once. Results are identical to those
of a standard window. ``order_cols`` must uniquely identify each row within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kilocast.operators.skew import (
    SAMPLES_PER_SLICE,
    null_safe_join,
    broadcast_hot_keys,
    sampling_stride,
)

# A higher sampling rate reduces the number of unneeded overlap rows copied to the next slice.
_OVERSAMPLING_FACTOR = 8


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark also applies this limit before the shuffle, so hot groups are reduced map-side.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def last_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group."""
    return top_n_per_group(
        df, group_cols, [F.desc(name) for name in order_cols], n
    ).drop("_rank")


def add_lookback_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    row_count: int | None = None,
) -> DataFrame:
    """Add window columns that read the current row and at most ``lookback`` preceding rows."""
    sliced = _slice(df, group_cols, order_cols, row_count, min_rows=max(lookback, 1))
    if sliced is None:
        return df.withColumns(
            dict(build_columns(Window.partitionBy(*group_cols).orderBy(*order_cols)))
        )
    partition_cols = [*group_cols, "_slice"]
    is_original_flags = F.when(F.col("_leads_in"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    return (
        sliced.withColumn("_own", F.explode(is_original_flags))
        .withColumn("_slice", F.col("_slice") + (~F.col("_own")).cast("int"))
        .withColumns(
            dict(
                build_columns(Window.partitionBy(*partition_cols).orderBy(*order_cols))
            )
        )
        .filter("_own")
        .drop("_slice", "_hot", "_leads_in", "_own")
    )


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
    *,
    so_far: str,
    total: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum of ``amount`` as ``so_far`` and its group sum as ``total``."""
    sliced = _slice(df, group_cols, order_cols, row_count)
    partition_cols = list(group_cols) if sliced is None else [*group_cols, "_slice"]
    running_window, full_window = _build_window_frames(partition_cols, order_cols)
    running_sum = F.sum(amount).over(running_window)
    partition_sum = F.sum(amount).over(full_window)
    if sliced is None:
        return df.withColumns({so_far: running_sum, total: partition_sum})

    running_slices_window, all_slices_window = _build_window_frames(
        group_cols, ["_slice"]
    )
    # Small enough to broadcast: one row per slice of a hot group, or a few rows per task.
    offsets = (
        sliced.filter("_hot")
        .groupBy(*partition_cols)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *partition_cols,
            (F.sum("_amount").over(running_slices_window) - F.col("_amount")).alias(
                "_before"
            ),
            F.sum("_amount").over(all_slices_window).alias("_overall"),
        )
    )
    partial_sums = sliced.withColumns({so_far: running_sum, total: partition_sum})
    return null_safe_join(
        partial_sums, F.broadcast(offsets), partition_cols, "left"
    ).select(
        *df.columns,
        (F.col(so_far) + F.coalesce("_before", F.lit(0))).alias(so_far),
        F.coalesce("_overall", total).alias(total),
    )


def _build_window_frames(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    row_count: int | None,
    min_rows: int = 1,
) -> DataFrame | None:
    """Add ``_hot`` and the ascending ``_slice`` index, or return ``None`` if no group is hot.

    Slice boundaries are evenly spaced rows of a sample. Since the sample is a subset of the input,
    every slice except a group's last has at least ``min_rows`` rows. So does its overlap with the
    next slice, which spans its last ``min_rows`` sampled rows and is flagged as ``_leads_in``.
    """
    total = df.count() if row_count is None else row_count
    stride = sampling_stride(df, total)
    if stride is None:
        return None
    oversampling = min(stride, min_rows, _OVERSAMPLING_FACTOR)
    spacing = max(SAMPLES_PER_SLICE * oversampling, min_rows)
    sort_key = F.struct(*order_cols)
    is_boundary, is_overlap_start = (
        (F.col("_place") + offset) % spacing == 0 for offset in (0, min_rows - 1)
    )
    boundaries = broadcast_hot_keys(
        df.select(*group_cols, *order_cols)
        .sample(oversampling / stride, seed=0)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
        .filter(is_boundary | is_overlap_start)
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.when(is_boundary, sort_key))).alias("_cuts"),
            F.sort_array(F.collect_list(F.when(is_overlap_start, sort_key))).alias(
                "_leads"
            ),
        )
        .filter(F.size("_cuts") > 0)
    )
    if boundaries is None:
        return None

    # Binary search for the number of boundaries before the row, one bit of the result per step.
    sliced = null_safe_join(df, boundaries, group_cols, "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(
        range((2 * total * oversampling // (stride * spacing) + 1).bit_length())
    ):
        candidate = F.col("_slice") + (1 << bit)
        is_past_boundary = F.get("_cuts", candidate - 1) < sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(is_past_boundary, candidate).otherwise(F.col("_slice"))
        )
    flags = {
        "_hot": F.col("_cuts").isNotNull(),
        "_leads_in": F.get("_leads", "_slice") <= sort_key,
    }
    return sliced.withColumns(flags).drop("_cuts", "_leads")
