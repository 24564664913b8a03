"""Near-duplicate embedding detection using tiled int8 matrix products with exact error bounds.

Each unit vector is quantised to ``scale * codes``, with integer codes in [-127, 127] and a known
L2 error ``e``. The dot product of two quantised vectors differs from the true cosine similarity by
at most ``(1 + e1) * (1 + e2) - 1``. This resolves almost every pair; only pairs whose bounds
straddle the threshold are recomputed in double precision.

Identical vectors are deduplicated first. Each label's vectors are hash-partitioned into blocks,
and each pair of blocks is compared in one task, which returns link counts and a spanning forest
instead of all matching pairs. Compute is quadratic in the number of distinct vectors per label,
but per-task memory and output are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.components import union_components, add_component_ids
from kilocast.llm.frames import alias_columns, materialise, join_lookup
from kilocast.operators.skew import join_lookup_table, get_shuffle_partitions

_TILE_ROWS = 1024
_INT8_MAX = 127
# Allows for single-precision rounding in the error bounds themselves.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised to int8 ``codes``, with a per-vector ``scale`` and L2 ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_values: int = 2_000_000,
) -> DataFrame:
    """Flag near-duplicate embeddings by adding ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same label and dimension and a cosine similarity of at
    least ``threshold``. ``n_links`` counts the other rows directly linked to a row,
    ``component_id`` is the minimum id in its connected component, and ``kept`` is true if that is
    the row's own id. A task holds at most two blocks of about ``block_values`` vector elements.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or has a
    null or non-finite element. Duplicate rows are linked to each other and get the same result.
    Rows with a null id can be linked, but never supply a ``component_id`` and are never kept.
    Empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    row_id = F.col(id_column)
    label = F.col(label_column)
    vector = F.col(vector_column)
    if dict(df.dtypes)[vector_column] != "array<float>":
        vector = vector.cast("array<double>")
    keys = {"label": label, "vector": vector}
    distinct_df = materialise(
        df.filter(label.isNotNull() & _is_finite_nonzero(vector))
        .groupBy(*alias_columns(keys))
        .agg(F.min(row_id).alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "dimension": F.size("vector")}
        )
    )
    matches_df = materialise(_compare_blocks(distinct_df, threshold, block_values))
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = add_component_ids(distinct_df, matches_df.select("node", "root"))

    def build_columns(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["component_id"], row_id)
        return {
            "n_links": F.zeroifnull(match["copies"] - 1) + F.zeroifnull(match["links"]),
            "component_id": component_id,
            "kept": F.coalesce(component_id == row_id, F.lit(False)),
        }

    return join_lookup(
        df,
        components_df.join(degrees_df, "node", "left"),
        keys,
        build_columns,
        salt_by=row_id,
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise each row and quantise it to int8."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
    return QuantisedVectors(codes, scale.astype(np.float32), error.astype(np.float32))


def estimate_cosines(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise cosine similarity estimates and error bounds from quantised vectors."""
    # NumPy matrix multiplication is only fast for floats, so use a float type that represents
    # these integer sums exactly.
    dtype = np.float32 if left.codes.shape[1] * _INT8_MAX**2 <= 2**24 else np.float64
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    margin = np.outer(1 + left.error, 1 + right.error) - (1 - _ROUNDING_TOLERANCE)
    return products * left.scale[:, None] * right.scale, margin


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _compare_blocks(
    distinct_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and local ``root``, per block pair."""
    num_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    group_keys = ["label", "dimension"]
    blocks_for_memory = F.ceil(F.col("row_count") * F.col("dimension") / block_values)
    blocks_for_parallelism = F.least(
        F.ceil(F.col("row_count") / _TILE_ROWS), F.lit(isqrt(2 * num_partitions))
    )
    sizes_df = materialise(
        distinct_df.groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"))
        .withColumn("blocks", F.greatest(blocks_for_memory, blocks_for_parallelism))
    )
    block_pairs_df = (
        join_lookup_table(
            distinct_df, sizes_df, group_keys, "inner", key_counts=sizes_df
        )
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    pair_keys = [*group_keys, "low", "high"]
    return (
        block_pairs_df.select(*pair_keys, "block", "node", "copies", "vector")
        .repartition(num_partitions, *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(
            lambda blocks: _compare_block_pair(blocks, threshold),
            "node long, root long, links long",
        )
    )


def _compare_block_pair(blocks: pa.Table, threshold: float) -> pa.Table:
    nodes = blocks["node"].to_numpy()
    row_counts = blocks["copies"].to_numpy()
    vectors = (
        pc.list_flatten(blocks["vector"])
        .to_numpy()
        .astype(float)
        .reshape(len(nodes), -1)
    )
    # Rescale by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _find_similar_pairs(vectors, _iter_tiles(blocks), threshold):
        np.add.at(link_counts, left, row_counts[right])
        np.add.at(link_counts, right, row_counts[left])
        union_components(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_tiles(blocks: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return tiles, as pairs of row index arrays, that cover a block pair exactly once."""

    def split_block(side: str) -> list[np.ndarray]:
        indices = np.flatnonzero(pc.equal(blocks["block"], blocks[side]))
        return [
            indices[start : start + _TILE_ROWS]
            for start in range(0, len(indices), _TILE_ROWS)
        ]

    if blocks["low"][0] == blocks["high"][0]:
        return combinations_with_replacement(split_block("low"), 2)
    return product(split_block("low"), split_block("high"))


def _find_similar_pairs(
    vectors: np.ndarray,
    tiles: Iterator[tuple[np.ndarray, np.ndarray]],
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    quantised = quantise(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    for rows, columns in tiles:
        operands = (
            QuantisedVectors(*(field[idx] for field in quantised))
            for idx in (rows, columns)
        )
        estimate, margin = estimate_cosines(*operands)
        is_candidate = estimate + margin >= threshold
        candidates = np.nonzero(
            np.triu(is_candidate, 1) if rows is columns else is_candidate
        )
        left = rows[candidates[0]]
        right = columns[candidates[1]]
        is_similar = estimate[candidates] - margin[candidates] >= threshold
        ambiguous = np.flatnonzero(~is_similar)
        for batch in np.split(ambiguous, range(_TILE_ROWS, len(ambiguous), _TILE_ROWS)):
            left_idx, right_idx = left[batch], right[batch]
            dot_products = np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
            is_similar[batch] = (
                dot_products / (norms[left_idx] * norms[right_idx]) >= threshold
            )
        yield left[is_similar], right[is_similar]
