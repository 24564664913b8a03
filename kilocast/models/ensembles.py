"""Convert fitted trees to a node table, and to an MLlib model for persistence and inspection."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.models.binning import Bins
from kilocast.models.encoding import VECTOR_COLUMN
from kilocast.models.growing import Tree
from kilocast.models.settings import BoostingSettings
from kilocast.schema import PREDICTION, WEIGHT
from kilocast.session import run_concurrently
from kilocast.storage import scratch

NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["tree", "node", "left", "right", "input"], pa.int32()),
        **dict.fromkeys(["threshold", "gain", "value"], pa.float64()),
        "row_count": pa.int64(),
    }
)
"""Node table schema. A row goes ``left`` if ``input`` <= ``threshold``. A leaf's ``left`` is -1."""

# MLlib stores trees after the first at twice the residual, so the step size is half the
# learning rate.
_GRADIENT_SCALE = 2

_node_cache: WeakKeyDictionary[GBTRegressionModel, pa.Table] = WeakKeyDictionary()


def build_node_table(trees: Sequence[Tree], bins: Bins) -> pa.Table:
    """Flatten ``trees`` into an Arrow table with ``NODE_SCHEMA``."""
    rows = [row for tree in trees for row in _iter_node_rows(tree, bins)]
    return pa.table([list(column) for column in zip(*rows)], schema=NODE_SCHEMA)


def tree_weights(settings: BoostingSettings) -> list[float]:
    """Return the weight of each tree. A prediction is the weighted sum of leaf values."""
    return [1.0, *[settings.learning_rate / _GRADIENT_SCALE] * (settings.trees - 1)]


def build_ensemble(
    nodes_df: DataFrame, width: int, settings: BoostingSettings
) -> GBTRegressionModel:
    """Build an MLlib model with ``width`` features from nodes with ``NODE_SCHEMA``.

    MLlib can only import trees from files, so the model is written to scratch storage and loaded.
    """
    spark = nodes_df.sparkSession
    common_params = {
        "featuresCol": VECTOR_COLUMN,
        "labelCol": WEIGHT,
        "predictionCol": PREDICTION,
        "impurity": "variance",
        "maxDepth": settings.depth,
        "maxBins": settings.max_bins,
        "minInstancesPerNode": settings.min_leaf_rows,
        "seed": settings.seed,
    }
    boosting_params = {
        "lossType": "squared",
        "maxIter": settings.trees,
        "stepSize": settings.learning_rate / _GRADIENT_SCALE,
        "subsamplingRate": float(settings.row_fraction),
        "featureSubsetStrategy": str(float(settings.feature_fraction)),
    }

    def build_metadata(class_name: str, extra_params: dict) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": common_params | extra_params,
            "defaultParamMap": {},
            "numFeatures": width,
            "numTrees": settings.trees,
        }
        return json.dumps(metadata)

    count, value = F.col("row_count"), F.col("value")
    node_data = F.struct(
        F.col("node").alias("id"),
        value.alias("prediction"),
        # Node variance is not tracked, as it affects neither predictions nor feature importances.
        F.lit(0.0).alias("impurity"),
        F.array(count.cast("double"), count * value, count * value * value).alias(
            "impurityStats"
        ),
        count.alias("rawCount"),
        "gain",
        F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"),
        F.struct(
            F.col("input").alias("featureIndex"),
            F.array("threshold").alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    node_data_df = nodes_df.select(
        F.col("tree").alias("treeID"), node_data.alias("nodeData")
    )
    ensemble_metadata = build_metadata("GBTRegressionModel", boosting_params)
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    tree_metadata_df = scratch.literal_table(
        spark,
        [
            (tree_id, tree_metadata, weight)
            for tree_id, weight in enumerate(tree_weights(settings))
        ],
        "treeID int, metadata string, weights double",
    )
    ensemble_metadata_df = scratch.literal_table(
        spark, [[ensemble_metadata]], "text string"
    )
    with scratch.scope(spark):
        path = scratch.new_folder(spark, "trees")
        run_concurrently(
            spark,
            lambda: ensemble_metadata_df.coalesce(1).write.text(f"{path}/metadata"),
            lambda: tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata"),
            lambda: node_data_df.coalesce(1).write.parquet(f"{path}/data"),
        )
        return load_ensemble(spark, path)


def load_ensemble(spark: SparkSession, path: str) -> GBTRegressionModel:
    """Load a saved MLlib model and cache its nodes for ``get_ensemble_nodes``."""
    ensemble, nodes = run_concurrently(
        spark, lambda: GBTRegressionModel.load(path), lambda: _read_nodes(spark, path)
    )
    _node_cache[ensemble] = nodes
    return ensemble


def get_ensemble_nodes(spark: SparkSession, ensemble: GBTRegressionModel) -> pa.Table:
    """Return a model's nodes with the ``NODE_SCHEMA`` columns needed for scoring.

    MLlib only exposes nodes through files, so a cache miss saves the model and reads them back.
    """
    if ensemble in _node_cache:
        return _node_cache[ensemble]
    with scratch.scope(spark):
        path = f"{scratch.new_folder(spark, 'trees')}/model"
        ensemble.save(path)
        return _read_nodes(spark, path)


def _read_nodes(spark: SparkSession, path: str) -> pa.Table:
    nodes_df = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("input"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.col("nodeData.prediction").alias("value"),
    )
    return nodes_df.toArrow()


def _iter_node_rows(tree: Tree, bins: Bins) -> Iterator[tuple]:
    scale = _GRADIENT_SCALE if tree.number else 1
    ids = {node: node_id for node_id, node in enumerate(sorted(tree.totals))}
    for node, node_id in ids.items():
        row_count = int(tree.totals[node][0])
        split = (-1, -1, -1, 0.0, -1.0)
        if node in tree.splits:
            cell, gain = tree.splits[node]
            feature, split_bin = divmod(cell, bins.max_bins)
            left = ids[2 * node]
            right = ids[2 * node + 1]
            gain_per_row = scale**2 * gain / row_count
            if feature in bins.edges:
                split = (
                    left,
                    right,
                    feature,
                    bins.edges[feature][split_bin],
                    gain_per_row,
                )
            else:
                split = right, left, feature, 0.5, gain_per_row
        yield tree.number, node_id, *split, scale * tree.mean(node), row_count
