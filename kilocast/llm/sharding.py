"""Split rows into shards of nearly equal byte size by histogram sort, using only DataFrame functions.

Keys and sizes are materialised once. Each round counts the exact bytes and rows between candidate
boundaries, and the next round refines only the ranges where a target boundary is still too far
from any candidate. The full rows are then shuffled once.

Each shard is divided into splits, one per task. The histogram gives each split's row offset, so
slots can be numbered without any task processing a whole shard.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.llm.frames import null_to_empty, unique_column_name, materialise
from kilocast.operators.skew import get_shuffle_partitions

_MIN_KEY = -(2**63)
_ID_BITS = 24
_PROBES_PER_ROUND = 4096


class _KeyRange(NamedTuple):
    """Key bounds, total size and row count between two candidate boundaries."""

    first_key: int
    last_key: int
    size: int
    rows: int


class _ShardSplit(NamedTuple):
    first_key: int
    shard: int
    first_slot: int


def shard_documents(
    docs: DataFrame,
    shards: int,
    *,
    row_overhead: int = 8,
    tolerance: float = 0.005,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``row_overhead``), ``shard`` and ``slot`` to every document.

    Rows are ordered by a hash of the text, so sources are mixed and identical texts are adjacent.
    Identical texts share a shard unless keeping them together would exceed the tolerance.

    A null text counts as zero bytes, and a null id is treated like any other. Duplicate rows get
    distinct slots in the same shard. A text is never split, so one larger than a shard leaves
    other shards empty. Empty input returns an empty result.
    """
    text = null_to_empty(text_column)
    text_hash = F.shiftleft(F.xxhash64(text), _ID_BITS)
    key = text_hash.bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(id_column), 64 - _ID_BITS)
    )
    sized_df = docs.withColumn("size", F.octet_length(text).cast("long") + row_overhead)
    return shard_by_bytes(
        sized_df, shards, key, F.col("size"), tolerance, ties=[id_column]
    )


def shard_by_bytes(
    df: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.005,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Sort by an integer ``key`` and add each row's ``shard`` and consecutive ``slot`` within it.

    Each boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or
    as close as rows with equal keys allow. Null keys sort first, and a null size counts as 0.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast("long"), F.lit(_MIN_KEY))
    sizes_df = materialise(
        df.select(key.alias("key"), F.zeroifnull(size).cast("long").alias("size"))
    )
    first_keys, shard_ids, first_slots = zip(
        *_plan_shard_splits(sizes_df, shards, tolerance)
    )

    order_column = unique_column_name(df, "order")
    split_column = unique_column_name(df, "piece")
    assigned_df = df.withColumn(order_column, key).withColumn(
        split_column, _place(F.col(order_column), first_keys)
    )
    split_offset = (
        F.row_number().over(
            Window.partitionBy(split_column).orderBy(order_column, *ties)
        )
        - 1
    )
    shard_columns = {
        "shard": _long_array_literal(shard_ids)[F.col(split_column)].cast("int"),
        "slot": _long_array_literal(first_slots)[F.col(split_column)] + split_offset,
    }
    return (
        assigned_df.repartitionById(len(first_keys), split_column)
        .withColumns(shard_columns)
        .drop(order_column, split_column)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with file names that sort in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _plan_shard_splits(
    sizes_df: DataFrame, shards: int, tolerance: float
) -> list[_ShardSplit]:
    ranges = _compute_histogram(sizes_df, F.lit(True))
    if not ranges:
        return [_ShardSplit(_MIN_KEY, 0, 0)]
    splits_per_shard = -(-get_shuffle_partitions(sizes_df.sparkSession) // shards)
    split_size = ranges[0].size / (shards * splits_per_shard)
    targets = [split * split_size for split in range(shards * splits_per_shard)]
    # Boundaries within a shard only balance task load, so they can be approximate.
    max_errors = [
        tolerance * split_size * splits_per_shard,
        *[split_size / 4] * (splits_per_shard - 1),
    ] * shards
    while True:
        byte_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        boundaries, ranges_to_refine = [], set()
        for target, max_error in zip(targets, max_errors):
            range_index = max(bisect_left(byte_offsets, target) - 1, 0)
            boundaries.append(
                min(
                    range_index,
                    range_index + 1,
                    key=lambda i: abs(byte_offsets[i] - target),
                )
            )
            key_range = ranges[range_index]
            if (
                abs(byte_offsets[boundaries[-1]] - target) > max_error
                and key_range.first_key < key_range.last_key
            ):
                ranges_to_refine.add(key_range)
        if not ranges_to_refine:
            break
        ranges = sorted(
            {*ranges} - ranges_to_refine
            | {*_subdivide_ranges(sizes_df, sorted(ranges_to_refine))}
        )

    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    return [
        _ShardSplit(
            ranges[start].first_key,
            i // splits_per_shard,
            row_offsets[start] - row_offsets[boundaries[i - i % splits_per_shard]],
        )
        for i, (start, end) in enumerate(
            zip(boundaries, [*boundaries[1:], len(ranges)])
        )
        if start < end
    ]


def _subdivide_ranges(
    sizes_df: DataFrame, ranges: Sequence[_KeyRange]
) -> list[_KeyRange]:
    """Split each range at evenly spaced keys and compute the histogram of the subranges."""
    bits = max((_PROBES_PER_ROUND // len(ranges)).bit_length() - 1, 2)
    first_keys, last_keys, _, _ = zip(*ranges)
    shifts = (
        max((last - first).bit_length() - bits, 0)
        for first, last in zip(first_keys, last_keys)
    )
    key, range_index = F.col("key"), F.col("which")
    assigned_df = sizes_df.withColumn("which", _place(key, first_keys))
    in_range_df = assigned_df.filter(
        key.between(F.lit(first_keys[0]), _long_array_literal(last_keys)[range_index])
    )
    bucket = F.call_function(
        "shiftright", key, _long_array_literal(shifts)[range_index].cast("int")
    )
    return _compute_histogram(in_range_df, range_index, bucket)


def _compute_histogram(sizes_df: DataFrame, *group_keys: Column) -> list[_KeyRange]:
    stats = F.struct(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).alias(
        "counts"
    )
    return [
        _KeyRange(*row.counts)
        for row in sizes_df.groupBy(*group_keys).agg(stats).collect()
    ]


def _place(key: Column, first_keys: Sequence[int]) -> Column:
    """Binary search the sorted ``first_keys`` for the index of the last value <= ``key``."""
    keys = _long_array_literal(first_keys)
    steps = F.lit([1 << bit for bit in reversed(range(len(first_keys).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(keys, index + step) <= key, index + step
        ).otherwise(index),
    )


def _long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array as a single expression, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
