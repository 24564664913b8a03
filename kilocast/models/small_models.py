"""Train and score many small models with a single shuffle on ``model_no``.

All models share one table of category levels and one table of trees, so the number of Spark jobs
and files does not grow with the number of models, and no model is collected to the driver.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kilocast.functions.sales import CATEGORICAL_COLUMNS
from kilocast.limits import MEMORY_ROWS
from kilocast.models import store
from kilocast.models.binning import Bins, training_columns, is_sampled_for_edges
from kilocast.models.boosting import SalesModel
from kilocast.models.encoding import FeatureEncoder
from kilocast.models.ensembles import (
    NODE_SCHEMA,
    build_ensemble,
    build_node_table,
    tree_weights,
)
from kilocast.models.growing import fit_trees_in_task
from kilocast.models.settings import BoostingSettings
from kilocast.operators.cleaning import CleaningStats
from kilocast.operators.features import NUMERIC_FEATURES
from kilocast.operators.skew import join_lookup_table, get_shuffle_partitions
from kilocast.operators.vocabulary import (
    SLOT_COLUMNS,
    Vocabulary,
    index_levels_by_group,
)
from kilocast.schema import PREDICTION
from kilocast.storage import files
from kilocast.storage.scratch import materialize

_NUMERIC_FEATURE_INDICES = {name: i for i, name in enumerate(NUMERIC_FEATURES)}


@dataclass(frozen=True)
class SmallModels:
    """The models stored in ``folder``. Each model's training rows must fit in a task's memory."""

    spark: SparkSession
    folder: str

    def fit(
        self, train: DataFrame, cleaning: CleaningStats, settings: BoostingSettings
    ) -> None:
        """Fit and save one model per ``model_no`` in the training data."""

        def fit_group(key: tuple, examples: pa.Table) -> pa.Table:
            sample = examples.filter(examples["_is_drawn"])
            bins = Bins.fit(sample, None, _NUMERIC_FEATURE_INDICES, settings.max_bins)
            block = bins.block(examples)
            num_features = int(block["cells"][-1][-1]) // settings.max_bins + 1
            nodes = build_node_table(
                fit_trees_in_task(
                    [block], num_features, block["errors"].sum(), settings
                ),
                bins,
            )
            return nodes.append_column("model_no", pa.repeat(key[0], len(nodes)))

        index_levels_by_group(train, ["model_no"]).write.parquet(
            f"{self.folder}/levels"
        )
        row_count = F.count("*").over(Window.partitionBy("model_no"))
        trees = (
            self._with_slots(train)
            .select(
                "model_no", *training_columns(train.drop("model_no"), NUMERIC_FEATURES)
            )
            .repartition(get_shuffle_partitions(self.spark), "model_no")
            .withColumn("_is_drawn", is_sampled_for_edges(row_count, settings.max_bins))
            .groupBy("model_no")
            .applyInArrow(
                fit_group, from_arrow_schema(NODE_SCHEMA).add("model_no", "long")
            )
        )
        trees.write.parquet(f"{self.folder}/trees")
        manifest = {
            "settings": asdict(settings),
            "cleaning": store.cleaning_to_json(cleaning),
        }
        files.create_document(
            self.spark, f"{self.folder}/{store.MANIFEST_FILE}", manifest
        )

    def model(self, model_no: int) -> SalesModel:
        """Load one model as a standalone ``SalesModel``."""
        levels, nodes = (
            self._table(name).where(F.col("model_no") == model_no)
            for name in ("levels", "trees")
        )
        encoder = FeatureEncoder(Vocabulary.of_levels(levels.drop("model_no", "slot")))
        cleaning, settings = self._manifest()
        return SalesModel(
            build_ensemble(nodes, encoder.width, settings), encoder, cleaning, settings
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each row's ``prediction``, sharding models with many rows across tasks."""
        weights = tree_weights(self._manifest()[1])
        shard_keys = ["model_no", "_shard"]

        def score_shard(shard: pa.Table, nodes: pa.Table) -> pa.Table:
            return shard.append_column(
                PREDICTION, pa.array(_predict_rows(shard, nodes, weights))
            )

        num_shards = F.ceil(F.count("*") / MEMORY_ROWS.of(self.spark)).alias("_shard")
        shard_counts = materialize(df.groupBy("model_no").agg(num_shards))
        sharded_rows = join_lookup_table(
            self._with_slots(df), shard_counts, ["model_no"]
        ).withColumn("_shard", F.pmod(F.xxhash64(*df.columns), "_shard"))
        replicated_nodes = join_lookup_table(
            self._table("trees"), shard_counts, ["model_no"], "inner"
        ).withColumn("_shard", F.explode(F.sequence(F.lit(0), F.col("_shard") - 1)))
        grouped_rows, grouped_nodes = (
            side.repartition(get_shuffle_partitions(self.spark), *shard_keys).groupBy(
                *shard_keys
            )
            for side in (sharded_rows, replicated_nodes)
        )
        schema = sharded_rows.withColumn(PREDICTION, F.lit(None).cast("double")).schema
        scored = grouped_rows.cogroup(grouped_nodes).applyInArrow(score_shard, schema)
        return scored.drop("_shard", *SLOT_COLUMNS.values())

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _manifest(self) -> tuple[CleaningStats, BoostingSettings]:
        manifest = files.read_document(
            self.spark, f"{self.folder}/{store.MANIFEST_FILE}"
        )
        return store.cleaning_from_json(manifest["cleaning"]), BoostingSettings(
            **manifest["settings"]
        )

    def _with_slots(self, df: DataFrame) -> DataFrame:
        levels = self._table("levels")
        sizes = dict.fromkeys(CATEGORICAL_COLUMNS, 0)
        sizes.update(levels.groupBy("source_column").count().collect())
        return Vocabulary(levels, sizes, 0, None).with_slots(df, ["model_no"])


def _predict_rows(rows: pa.Table, nodes: pa.Table, weights: list[float]) -> np.ndarray:
    """Score rows by traversing each tree of one model. ``rows`` must include the slot columns."""
    numeric_features, slots = (
        np.array([rows[name].to_numpy() for name in names], float)
        for names in (NUMERIC_FEATURES, SLOT_COLUMNS.values())
    )
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    node_arrays = {name: nodes[name].to_numpy() for name in NODE_SCHEMA.names}
    row_idx = np.arange(len(rows))
    predictions = np.zeros(len(rows))
    for root, weight in zip(
        np.flatnonzero(node_arrays["node"] == 0), weights, strict=True
    ):
        node_idx = np.full(len(rows), root)
        while (is_internal := node_arrays["left"][node_idx] >= 0).any():
            feature_idx = node_arrays["input"][node_idx]
            value = numeric_features[feature_idx % len(numeric_features), row_idx]
            is_set = (slots == feature_idx).any(axis=0)
            goes_left = (
                np.where(feature_idx < len(numeric_features), value, is_set)
                <= node_arrays["threshold"][node_idx]
            )
            node_idx = np.where(
                is_internal,
                root
                + np.where(
                    goes_left,
                    node_arrays["left"][node_idx],
                    node_arrays["right"][node_idx],
                ),
                node_idx,
            )
        predictions += weight * node_arrays["value"][node_idx]
    return predictions
