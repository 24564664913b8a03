"""Sketch-based approximate statistics that trade precision for a single cheap pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.logic import all_of
from kilocast.operators.cleaning import TRIM_FRACTIONS
from kilocast.schema import CODES, ROW_KEY, SERIES, WEIGHT

QUANTILE_ACCURACY = 10_000
"""Approximate percentiles have a relative rank error of about ``1 / QUANTILE_ACCURACY``."""

_SKETCH_BITS = 15
_MERGE_BUCKETS = 1_000

_DISTINCT_COUNT_KEYS = {
    **{code: (code,) for code in CODES},
    "prod_city": SERIES,
    "combination": CODES,
    "row_key": ROW_KEY,
}


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the exact ``row_count`` and an estimate of each named quantile per group."""
    aggregated = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "_found"
        ),
    )
    quantile_cols = {name: F.col("_found")[i] for i, name in enumerate(quantiles)}
    return aggregated.withColumns(quantile_cols).drop("_found")


def mark_outliers(valid_sales: DataFrame) -> DataFrame:
    """Add approximate trim bounds and a ``kept`` flag for the rows within them.

    Per-task sketches are merged by tree aggregation. The result depends on the merge order, so
    the bounds are computed once and added as literals.
    """
    bounds = valid_sales.approxQuantile(
        WEIGHT, list(TRIM_FRACTIONS.values()), 1 / QUANTILE_ACCURACY
    )
    low_kg, high_kg = (F.lit(bound).cast("double") for bound in bounds or (None, None))
    in_bounds = F.col(WEIGHT).between(low_kg, high_kg)
    return valid_sales.withColumns(
        {"low_kg": low_kg, "high_kg": high_kg, "kept": in_bounds}
    )


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct counts of codes, series, combinations and row keys, typically within 1%.

    HyperLogLog sketches are merged in two stages so that no single task receives all of them.
    """
    sketches, estimates = [], []
    for key_name, columns in _DISTINCT_COUNT_KEYS.items():
        all_non_null = all_of(F.col(name).isNotNull() for name in columns)
        sketches += [
            F.count_if(all_non_null).alias(f"{key_name}_rows"),
            F.hll_sketch_agg(
                F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS
            ).alias(key_name),
        ]
        estimates.append(
            F.struct(
                F.lit(key_name).alias("item"),
                F.coalesce(F.sum(f"{key_name}_rows"), F.lit(0)).alias("row_count"),
                F.hll_sketch_estimate(F.hll_union_agg(key_name, True)).alias(
                    "distinct_estimate"
                ),
            )
        )
    by_bucket = sales.withColumn(
        "_merger", F.spark_partition_id() % _MERGE_BUCKETS
    ).groupBy("_merger")
    merged = by_bucket.agg(*sketches).agg(F.array(*estimates).alias("estimates"))
    return merged.select(F.inline("estimates"))
