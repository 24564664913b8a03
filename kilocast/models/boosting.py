"""Global gradient-boosted model of sales weight, trained on all series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.models.binning import bin_features
from kilocast.models.encoding import FeatureEncoder
from kilocast.models.ensembles import (
    build_ensemble,
    build_node_table,
    get_ensemble_nodes,
)
from kilocast.models.forest import SplitLevels, Forest, to_feature_arrays
from kilocast.models.growing import fit_trees
from kilocast.models.settings import DEFAULT_SETTINGS, BoostingSettings
from kilocast.operators.cleaning import CleaningStats
from kilocast.operators.features import NUMERIC_FEATURES
from kilocast.operators.vocabulary import Vocabulary
from kilocast.schema import CODES, PREDICTION
from kilocast.session import map_concurrently
from kilocast.storage import scratch


@dataclass(frozen=True)
class SalesModel:
    """A tree ensemble with the feature encoder and cleaning statistics needed for scoring."""

    ensemble: GBTRegressionModel
    encoder: FeatureEncoder
    cleaning: CleaningStats
    settings: BoostingSettings

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        cleaning: CleaningStats,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        encoder: FeatureEncoder | None = None,
        is_stored: bool = False,
    ) -> SalesModel:
        """Fit a model on feature rows, which are computed only once if ``encoder`` is provided.

        Set ``is_stored`` to skip writing a copy when ``train_df`` is already materialized and
        cheap to re-read.
        """
        encoder = encoder or FeatureEncoder.fit(train_df)
        return cls.fit_each(train_df, cleaning, [settings], encoder, is_stored)[0]

    @classmethod
    def fit_each(
        cls,
        train_df: DataFrame,
        cleaning: CleaningStats,
        candidates: Sequence[BoostingSettings],
        encoder: FeatureEncoder,
        is_stored: bool = False,
    ) -> list[SalesModel]:
        """Fit one model per candidate. Candidates with the same ``max_bins`` run concurrently."""
        ensembles = {}
        for max_bins in {settings.max_bins for settings in candidates}:
            group = [
                settings for settings in candidates if settings.max_bins == max_bins
            ]
            ensembles.update(
                zip(
                    group, _fit_ensembles(train_df, encoder, group, max_bins, is_stored)
                )
            )
        return [
            cls(ensembles[settings], encoder, cleaning, settings)
            for settings in candidates
        ]

    @property
    def vocabulary(self) -> Vocabulary:
        """The categorical levels, row count and mean weight of the training data."""
        return self.encoder.vocabulary

    @cached_property
    def forest(self) -> Forest:
        """The array representation of the ensemble, used for scoring on executors."""
        nodes = get_ensemble_nodes(self.vocabulary.levels.sparkSession, self.ensemble)
        return Forest.of(nodes, self.ensemble.treeWeights, self.encoder.input_counts)

    @cached_property
    def asked_levels(self) -> list[SplitLevels]:
        """The categorical levels used in splits. No other level can affect a prediction."""
        return SplitLevels.of(self.forest, self.vocabulary)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to feature rows. It is not clamped, so it can be negative."""
        forest = self.forest
        split_levels = self.asked_levels
        first_slot = len(NUMERIC_FEATURES)

        def predict_batch(*columns: pa.Array) -> pa.Array:
            codes = dict(zip(CODES, columns))
            numeric = to_feature_arrays(columns[len(CODES) :])
            slots = (levels.slots_of(codes) for levels in split_levels)
            return pa.array(
                forest.predict([*numeric[:first_slot], *slots, *numeric[first_slot:]])
            )

        prediction = F.arrow_udf(predict_batch, "double")(*self.encoder.features(df))
        return df.withColumn(PREDICTION, prediction)


def _fit_ensembles(
    train_df: DataFrame,
    encoder: FeatureEncoder,
    candidates: Sequence[BoostingSettings],
    max_bins: int,
    is_stored: bool,
) -> list[GBTRegressionModel]:
    """Bin the training data once, then fit an ensemble for each candidate."""
    spark = train_df.sparkSession
    total_kg = encoder.vocabulary.train_rows * encoder.vocabulary.mean_kg
    scratch.enable_checkpoints(spark)

    def fit_ensemble(settings: BoostingSettings) -> GBTRegressionModel:
        nodes = build_node_table(
            fit_trees(blocks, encoder.width, total_kg, settings), bins
        )
        return build_ensemble(spark.createDataFrame(nodes), encoder.width, settings)

    with scratch.scope(spark):
        bins, blocks = bin_features(train_df, encoder, max_bins, is_stored)
        if len(candidates) > 1:
            blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        try:
            return map_concurrently(spark, fit_ensemble, candidates)
        finally:
            blocks.unpersist()
