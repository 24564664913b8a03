"""Hot key detection and skew-aware joins.

A key is *hot* when it has more than a quarter of an average task's rows. There can only be
about four hot keys per task, regardless of data size, so the list is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.limits import BROADCAST_ROWS, SLICE_ROWS

SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to full parallelism before a step that is compute-heavy for its input size.

    Adaptive query execution (AQE) sizes partitions by bytes and would run such a step on few tasks.
    The keys are hashed, or Spark would skip the shuffle after a step that grouped by them.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*keys))


def sampling_stride(df: DataFrame, row_count: int | None = None) -> int | None:
    """Return n such that sampling one row in n yields about ``SAMPLES_PER_SLICE`` rows per slice.

    Returns ``None`` if the table is too small to contain a hot key. Passing a known or estimated
    ``row_count`` avoids a count; it affects only partition balance, never results.
    """
    spark = df.sparkSession
    total_rows = df.count() if row_count is None else row_count
    slice_rows = max(
        SLICE_ROWS.of(spark),
        total_rows // (get_shuffle_partitions(spark) * _SLICES_PER_TASK),
    )
    return max(1, slice_rows // SAMPLES_PER_SLICE) if total_rows > slice_rows else None


def broadcast_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Collect and broadcast the hot keys, if any, so every consumer and retry sees the same list."""
    arrow_table = hot_keys.toArrow()
    if not arrow_table.num_rows:
        return None
    return F.broadcast(
        hot_keys.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    if how == "right":
        left = left.withColumnsRenamed(aliases)
    else:
        right = right.withColumnsRenamed(aliases)
    return left.join(right, join_conditions, how).drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``right`` join, salting the left side's hot keys.

    The salt is a hash of the row's content, so it is deterministic across retries. Only the
    rows of ``right`` that match a hot key are replicated. Null keys match each other.

    Detecting hot keys takes two passes over ``left``. If those are expensive, ``key_counts``
    can supply the expected ``row_count`` per key, leaving any remaining skew to AQE.
    """
    # A right join requires every hot key to exist on the left, which only sampling guarantees.
    if key_counts is None or how == "right":
        hot_keys = _find_hot_keys_by_sampling(left, keys)
    else:
        hot_keys = _find_hot_keys_by_count(key_counts, keys)
    if hot_keys is None:
        return null_safe_join(left, right, keys, how)
    shard_count = F.coalesce("_shards", F.lit(1))
    salted_left = (
        null_safe_join(left, hot_keys, keys, "left")
        .withColumns(
            {
                "_salt": F.pmod(F.xxhash64(*left.columns), shard_count),
                "_found": F.lit(True),
            }
        )
        .drop("_shards")
    )
    replicated_right = null_safe_join(right, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    joined = null_safe_join(salted_left, replicated_right, [*keys, "_salt"], how)
    # Drop replicas with no match in their shard: the original row matches in another shard.
    is_matched_or_unsalted = F.col("_found").isNotNull() | F.col("_shards").isNull()
    return joined.filter(is_matched_or_unsalted).drop("_salt", "_found", "_shards")


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow lookup table to ``df``, using a broadcast join if small, else a salted join.

    ``lookup`` is counted unless ``table_rows`` bounds its size, so it should be cheap to read.
    """
    lookup_size = lookup.count() if table_rows is None else table_rows
    if lookup_size <= BROADCAST_ROWS.of(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how, key_counts)


def _find_hot_keys_by_sampling(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    stride = sampling_stride(df)
    if stride is None:
        return None
    sampled_counts = df.select(*keys).sample(1 / stride, seed=0).groupBy(*keys).count()
    return _assign_shard_counts(sampled_counts, keys, F.col("count"))


def _find_hot_keys_by_count(
    key_counts: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    stride = sampling_stride(
        key_counts, key_counts.agg(F.sum("row_count")).first()[0] or 0
    )
    return (
        None
        if stride is None
        else _assign_shard_counts(key_counts, keys, F.col("row_count") / stride)
    )


def _assign_shard_counts(
    key_counts: DataFrame, keys: Sequence[str], sample_count: Column
) -> DataFrame | None:
    shard_count = F.ceil(sample_count / SAMPLES_PER_SLICE)
    return broadcast_hot_keys(
        key_counts.filter(shard_count > 1).select(*keys, shard_count.alias("_shards"))
    )
