"""Distributed connected components for edge lists of any size.

Each iteration partitions the edges by node and runs union-find locally in each task. A join then
attaches every node to its smallest neighbour and halves the path lengths, until every component is
a star graph. Iterations are materialised to shared storage, so losing an executor does not force
earlier ones to be recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.frames import materialise
from kilocast.operators.skew import join_lookup_table

_BATCHES_IN_MEMORY = 100


def add_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``node`` values must be distinct longs, and ``edges_df`` must have two columns of node ids.
    ``component_id`` is null if every ``first_id`` in the component is null.
    """
    components_df = _find_connected_components(edges_df)
    empty_counts_df = components_df.limit(0)
    assigned_df = join_lookup_table(
        nodes_df, components_df.drop("row_count"), ["node"], key_counts=empty_counts_df
    )
    connected_df = assigned_df.filter(F.col("parent").isNotNull())
    min_ids_df = materialise(
        connected_df.groupBy("parent").agg(F.min("first_id").alias("component_id"))
    )
    sizes_df = components_df.filter(F.col("node") == F.col("parent"))
    rooted_df = assigned_df.withColumn("parent", F.coalesce("parent", "node"))
    labelled_df = join_lookup_table(
        rooted_df, min_ids_df, ["parent"], key_counts=sizes_df
    )
    return labelled_df.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("parent")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components connected by the ``(left, right)`` edges.

    ``roots`` maps each index to the smallest index in its component and is updated in place.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]


def _find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the smallest node in its component as ``parent``.

    ``row_count`` is the node's degree in the resulting star graph, used to detect hot keys.
    """
    edges_df = _contract_edges(input_edges_df, *input_edges_df.columns)
    while True:
        parents_df = materialise(
            _explode_endpoints(edges_df)
            .groupBy("node")
            .agg(
                F.min("low").alias("parent"),
                F.count("*").alias("row_count"),
                (F.min("low") == F.max("low")).alias("in_star"),
            )
        )
        node_count, star_node_count = parents_df.agg(
            F.count("*"), F.count_if("in_star")
        ).first()
        parents_df = parents_df.drop("in_star")
        if star_node_count == node_count:
            return parents_df
        for endpoint in ("high", "low"):
            lookup_df = parents_df.toDF(endpoint, f"above_{endpoint}", "row_count")
            edges_df = join_lookup_table(
                edges_df,
                lookup_df.drop("row_count"),
                [endpoint],
                "inner",
                node_count,
                key_counts=lookup_df,
            )
        is_parent_edge = F.col("low") == F.col("above_high")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
        edges_df = _contract_edges(edges_df, src, "above_low")


def _contract_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    # Rebalancing splits a high-degree node's edges across partitions. This may add an iteration,
    # but always preserves connectivity.
    rebalanced_df = (
        _explode_endpoints(edges_df.filter("high > low"))
        .hint("rebalance", "node")
        .drop("node")
    )
    return materialise(
        rebalanced_df.mapInArrow(_contract_partition, "high long, low long")
    )


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.withColumn("node", F.explode(F.array("high", "low")))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered_batches := list(islice(batches, _BATCHES_IN_MEMORY)):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, endpoint_indices = np.unique(
            np.concatenate(edges.columns), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_components(roots, *endpoint_indices.reshape(2, -1))
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})
