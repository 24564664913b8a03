"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Codes are split into ``m`` segments, each with its own hash table. Step ``t`` probes table ``t % m``
for every value that differs from the query's segment in ``t // m`` bits. Any code not yet seen
differs in more than ``t`` bits overall, so a query is done once its k-th distance is at most ``t``.

Each task indexes one shard of the codes and searches it for one block of the queries. A shard's
local k-th neighbour is much further away than the global one, so tasks also stop at a shared search
radius. The few queries with fewer than ``k`` codes within it are retried with a larger radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil, comb, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kilocast.llm.frames import materialise, union_all
from kilocast.operators.skew import get_shuffle_partitions

_SEGMENT_BITS = range(4, 21)
_LOOKUP_BATCH_SIZE = 1 << 18
_FEWEST_CODES, _FEWEST_QUERIES = 4096, 256


def binarise_vector(vector: Column | str) -> Column:
    """Pack a vector into bytes with one bit per component, set where the component is positive.

    Null and NaN components map to 0, and a null vector returns null.
    """

    @F.arrow_udf("binary")
    def sign_bits(vectors: pa.Array) -> pa.Array:
        is_positive = (
            pc.greater(vectors.values, 0)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        offsets = vectors.offsets.to_pylist()
        codes = [
            np.packbits(is_positive[a:b]).tobytes()
            for a, b in zip(offsets, offsets[1:])
        ]
        return pc.if_else(vectors.is_valid(), pa.array(codes, pa.binary()), None)

    return sign_bits(vector)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    code_column: str = "code",
    task_rows: int = 250_000,
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``query_id``, 1-based ``rank``, id and ``distance``.

    Both inputs need an id and a binary code; other columns are ignored. Distance ties are broken
    by id, nulls last. A query that is also a candidate matches itself. Each task holds at most
    about ``task_rows`` codes and the same number of queries.

    Null codes are dropped from both inputs, and shorter codes are right-padded with zero bits.
    Queries are deduplicated, but each duplicate candidate counts as a neighbour. With fewer than
    ``k`` candidates, all are returned. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_codes(df: DataFrame) -> DataFrame:
        projected = df.select(
            F.col(id_column).alias("id"), F.col(code_column).alias("code")
        )
        return projected.filter(F.col("code").isNotNull())

    # Only the first k rows per code can be neighbours; tasks drop the rest before the shuffle.
    rank_in_code = F.row_number().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("id"))
    )
    codes = materialise(
        select_codes(candidates)
        .withColumn("n", rank_in_code)
        .filter(F.col("n") <= k)
        .drop("n")
    )
    pending = materialise(
        select_codes(queries)
        .distinct()
        .withColumn("query", F.monotonically_increasing_id())
    )
    (code_count, code_bits), (query_count, query_bits) = _get_count_and_bit_length(
        codes
    ), _get_count_and_bit_length(pending)
    bits = max(code_bits, query_bits, 8)

    query_window = Window.partitionBy("query")
    rank = F.row_number().over(query_window.orderBy("distance", F.asc_nulls_last("id")))
    radius = _estimate_radius(code_count, bits, k)
    radius_step = 2
    results = []
    while True:
        num_shards = _parts(codes, code_count, _FEWEST_CODES, task_rows)
        num_blocks = _parts(pending, query_count, _FEWEST_QUERIES, task_rows)
        matches = _search_shards(
            pending, num_blocks, codes, num_shards, bits, k, radius
        )
        top_k = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
        with_counts = top_k.withColumn("found", F.count("*").over(query_window))
        results.append(
            materialise(
                with_counts.filter((F.col("found") == k) | F.lit(radius == bits))
            )
        )
        pending = materialise(pending.join(results[-1], "query", "left_anti"))
        if radius == bits or not (query_count := pending.count()):
            neighbours = union_all(results).select("query_id", "rank", "id", "distance")
            return neighbours.withColumnRenamed("id", id_column)
        radius = min(radius + radius_step, bits)
        radius_step = 2 * radius_step


def search(
    codes: np.ndarray, queries: np.ndarray, k: int, radius: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, code indices and distances for the ``k`` nearest within ``radius``.

    Both arrays hold one row of bytes per code. Distance ties are broken by code index.
    """
    num_codes = max(len(codes), 1)
    bits = 8 * codes.shape[1]
    segment_width = min(
        max(num_codes.bit_length(), _SEGMENT_BITS[0]), _SEGMENT_BITS[-1]
    )
    tables = [
        _SegmentIndex(codes, part)
        for part in np.array_split(np.arange(bits), ceil(bits / segment_width))
    ]
    query_segments = [table.values(queries) for table in tables]
    codes, queries = _to_uint64_words(codes), _to_uint64_words(queries)
    # Encode each neighbour as distance * num_codes + index. Sentinels lie just outside the radius.
    sentinel = (radius + 1) * num_codes
    top_k = np.tile(sentinel + np.arange(k), (len(queries), 1))
    pending = np.arange(len(queries))
    for step in range(radius + 1):
        num_flips, segment = divmod(step, len(tables))
        for pending_idx, code_idx in tables[segment].near(
            query_segments[segment][pending], num_flips
        ):
            query_idx = pending[pending_idx]
            distance = np.bitwise_count(queries[query_idx] ^ codes[code_idx]).sum(
                axis=1, dtype=np.int64
            )
            _update_top_k(
                top_k, query_idx, distance * num_codes + code_idx, sentinel + k
            )
        pending = pending[top_k[pending, -1] // num_codes > step]
        if not len(pending):
            break
    query_idx, rank = np.nonzero(top_k < sentinel)
    distance, code_idx = np.divmod(top_k[query_idx, rank], num_codes)
    return query_idx, code_idx, distance


class _SegmentIndex:
    """Hash table mapping each value of one segment to the indices of the codes that have it."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray):
        self._bits = bits
        values = self.values(codes)
        self._positions = np.argsort(values).astype(np.int32)
        self._counts = np.bincount(values, minlength=1 << len(bits)).astype(np.int32)
        self._ends = np.cumsum(self._counts, dtype=np.int32)

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Extract this segment from each code as an integer."""
        values = np.zeros(len(codes), np.int32)
        for bit in self._bits.tolist():
            values = values << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return values

    def near(
        self, values: np.ndarray, num_flips: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (value, code) indices at segment distance ``num_flips``."""
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(self._counts))) == num_flips
        )
        stride = max(_LOOKUP_BATCH_SIZE // max(len(masks), 1), 1)
        for offset in range(0, len(values), stride):
            buckets = (values[offset : offset + stride, None] ^ masks).ravel()
            ends = np.cumsum(self._counts[buckets], dtype=np.int64)
            total = ends[-1] if len(ends) else 0
            for start in range(0, total, _LOOKUP_BATCH_SIZE):
                hits = np.arange(start, min(start + _LOOKUP_BATCH_SIZE, total))
                probe = np.searchsorted(ends, hits, side="right")
                slots = self._ends[buckets[probe]] - (ends[probe] - hits)
                yield offset + probe // len(masks), self._positions[slots]


def _update_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, neighbours: np.ndarray, bound: int
) -> None:
    """Merge encoded neighbours, all below ``bound``, into each query's sorted, deduplicated row."""
    is_closer = neighbours < top_k[query_idx, -1]
    query_idx = query_idx[is_closer]
    neighbours = neighbours[is_closer]
    changed = np.unique(query_idx)
    merged = np.union1d(
        query_idx * bound + neighbours, changed[:, None] * bound + top_k[changed]
    )
    row_starts = np.searchsorted(merged, changed * bound)
    top_k[changed] = merged[row_starts[:, None] + np.arange(top_k.shape[1])] % bound


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _get_count_and_bit_length(codes: DataFrame) -> tuple[int, int]:
    return codes.agg(F.count("*"), F.zeroifnull(F.max(F.bit_length("code")))).first()


def _estimate_radius(code_count: int, bits: int, k: int) -> int:
    """Estimate the radius that contains ``3 * k`` codes, assuming a uniform distribution."""
    volumes = accumulate(comb(bits, distance) for distance in range(bits + 1))
    meets_target = (code_count * volume >= 3 * k * 2**bits for volume in volumes)
    return next((radius for radius, is_met in enumerate(meets_target) if is_met), bits)


def _parts(df: DataFrame, row_count: int, min_rows: int, max_rows: int) -> int:
    """Choose a split count so that splits fit in memory and shard-block pairs fill all tasks."""
    parallelism = min(
        row_count // min_rows, isqrt(get_shuffle_partitions(df.sparkSession))
    )
    return max(ceil(row_count / max_rows), parallelism, 1)


def _search_shards(
    queries: DataFrame,
    num_blocks: int,
    codes: DataFrame,
    num_shards: int,
    bits: int,
    k: int,
    radius: int,
) -> DataFrame:
    schema = queries.select(
        "query", F.col("id").alias("query_id"), F.lit(0).alias("distance")
    ).schema.add("id", codes.schema["id"].dataType)

    def to_code_matrix(table: pa.Table) -> np.ndarray:
        padded = np.array(table["code"].to_pylist(), f"S{bits // 8}")
        return padded.view(np.uint8).reshape(-1, bits // 8)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        query_idx, code_idx, distance = search(
            to_code_matrix(shard), to_code_matrix(block), k, radius
        )
        query_columns = block.select(["query", "id"]).take(query_idx).columns
        return pa.table(
            [*query_columns, distance.astype(np.int32), shard["id"].take(code_idx)],
            schema.names,
        )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        return (
            df.withColumn(
                bucket_column,
                F.pmod(F.xxhash64("id", "code"), F.lit(num_buckets)).cast("int"),
            )
            .withColumn(
                replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .repartition(
                min(num_shards * num_blocks, get_shuffle_partitions(df.sparkSession)),
                "shard",
                "block",
            )
            .groupBy("shard", "block")
        )

    query_groups = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    code_groups = bucket_and_replicate(codes, "shard", num_shards, "block", num_blocks)
    return query_groups.cogroup(code_groups).applyInArrow(search_shard, schema)
