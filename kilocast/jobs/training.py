"""Jobs that train, evaluate and publish models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.history import SalesHistory
from kilocast.models.boosting import SalesModel
from kilocast.models.diagnostics import against_mean
from kilocast.models.encoding import FeatureEncoder
from kilocast.models.settings import DEFAULT_SETTINGS, BoostingSettings
from kilocast.models.store import load_model, save_model, save_settings
from kilocast.operators.splits import (
    HOLDOUT_DAYS,
    get_latest_date,
    get_period_start,
    split_at,
)
from kilocast.operators.vocabulary import SLOT_COLUMNS, Vocabulary, sparse_features
from kilocast.schema import DATE, WEIGHT
from kilocast.session import map_concurrently, run_concurrently
from kilocast.sources.outputs import Outputs
from kilocast.storage.scratch import literal_table

log = logging.getLogger(__name__)


def fit_before_holdout(
    history: SalesHistory, settings: BoostingSettings = DEFAULT_SETTINGS
) -> SalesModel:
    """Fit a model on the sales history, excluding the last 30 days."""
    return _fit_before_cutoff(history, history.holdout_start(), [settings])[0]


def fit_on_everything(
    history: SalesHistory, settings: BoostingSettings = DEFAULT_SETTINGS
) -> SalesModel:
    """Fit a model on the full sales history."""
    encoder, features_df = _build_encoder_and_features(history, history.rows)
    is_stored = history.stored_features is not None
    return SalesModel.fit(features_df, history.stats, settings, encoder, is_stored)


def export_training_rows(
    history: SalesHistory, vocabulary: Vocabulary, outputs: Outputs
) -> DataFrame:
    """Write a model-agnostic ``training_rows`` table with sparse ``features``, ``label`` and slots.

    Vectors are written directly in Spark ML's Parquet layout to avoid building them in Python.
    """
    vectors_df = vocabulary.with_slots(history.features()).select(
        *history.order,
        DATE,
        *SLOT_COLUMNS.values(),
        F.lit(vocabulary.width).cast("bigint").alias("width"),
        F.col(WEIGHT).alias("label"),
        sparse_features(vocabulary.width).alias("features"),
    )
    saved_df = outputs.write_table("training_rows", vectors_df)
    schema = saved_df.drop("features").schema.add("features", VectorUDT())
    return outputs.spark.read.schema(schema).parquet(outputs.path("training_rows"))


def train(
    history: SalesHistory, model_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and save a model with the last 30 days held out, and return its holdout metrics."""
    history = history.with_stored_features()
    model = fit_before_holdout(history, settings)
    save_model(model, model_dir)
    holdout_metrics = against_mean(model, history.train_and_holdout()[1])
    summary = (
        history.holdout_start(),
        model.vocabulary.train_rows,
        holdout_metrics.row_count,
        model.ensemble.numFeatures,
        model.ensemble.getNumTrees,
        holdout_metrics.baseline_rmse,
        holdout_metrics.rmse,
    )
    return literal_table(
        history.spark,
        [summary],
        "holdout_start date, train_rows bigint, holdout_rows bigint, feature_count bigint, "
        "trees int, baseline_rmse double, holdout_rmse double",
    )


def retrain(
    history: SalesHistory, model_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrain on the full history, overwrite the saved model, then reload and evaluate it."""
    history = history.with_stored_features()
    save_model(fit_on_everything(history, settings), model_dir)
    model = load_model(history.spark, model_dir)
    train_metrics = against_mean(model, history.features())
    summary = (
        train_metrics.row_count,
        history.rows.agg(F.min(DATE)).first()[0],
        history.stats.last_date,
        model.ensemble.numFeatures,
        model.ensemble.getNumTrees,
        train_metrics.baseline_rmse,
        train_metrics.rmse,
    )
    return literal_table(
        history.spark,
        [summary],
        "train_rows bigint, first_date date, last_date date, feature_count bigint, "
        "trees int, baseline_rmse double, train_rmse double",
    )


def tune(
    history: SalesHistory,
    settings_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    leaf_counts: Sequence[int] = (16, 64),
    learning_rates: Sequence[float] = (0.05, 0.1),
) -> DataFrame:
    """Grid-search leaf counts and learning rates, and save the best settings.

    Candidates are validated on the 30 days before the holdout, which is excluded from both
    training and scoring. Ties are broken by fewer leaves, then by lower learning rate.
    """
    candidates = [
        replace(settings, max_leaves=leaves, learning_rate=rate)
        for leaves, rate in product(sorted(leaf_counts), sorted(learning_rates))
    ]
    history = history.with_stored_features()
    validation_start = history.holdout_start(2 * HOLDOUT_DAYS)
    models = _fit_before_cutoff(history, validation_start, candidates)
    _, validation_df = split_at(history.train_and_holdout()[0], validation_start)
    scores = map_concurrently(
        history.spark, lambda model: against_mean(model, validation_df), models
    )
    rmse_values = [score.rmse or 0.0 for score in scores]
    best = candidates[rmse_values.index(min(rmse_values))]
    save_settings(history.spark, best, settings_dir)
    train_rows = models[0].vocabulary.train_rows
    return literal_table(
        history.spark,
        [
            (
                candidate.max_leaves,
                candidate.learning_rate,
                train_rows,
                *score,
                candidate is best,
            )
            for candidate, score in zip(candidates, scores)
        ],
        "max_leaves int, learning_rate double, train_rows bigint, validation_rows bigint, "
        "baseline_rmse double, validation_rmse double, chosen boolean",
    )


def promote_if_better(
    features_df: DataFrame, model_dir: str, test_days: int = 7, is_stored: bool = False
) -> DataFrame:
    """Train a candidate on history and feed features, and promote it if its RMSE is lower.

    The candidate uses the saved model's settings. Both models are scored on the feed rows from the
    last ``test_days`` days, which are excluded from the candidate's training data. Set
    ``is_stored`` if the features are already materialised, to avoid copying them for training.
    """
    current = load_model(features_df.sparkSession, model_dir)
    test_start = get_period_start(get_latest_date(features_df), test_days)
    train_df, recent_df = split_at(features_df, test_start)
    test_df = recent_df.filter(F.col("source") == "feed")
    candidate = SalesModel.fit(
        train_df, current.cleaning, current.settings, is_stored=is_stored
    )
    models = {"current": current, "candidate": candidate}
    scores = {name: against_mean(model, test_df) for name, model in models.items()}
    is_better = (
        scores["current"].row_count
        and scores["candidate"].rmse < scores["current"].rmse
    )
    active_name = "candidate" if is_better else "current"
    if is_better:
        save_model(models[active_name], model_dir)
    log.info("The %s model is in use at %s", active_name, model_dir)
    return literal_table(
        features_df.sparkSession,
        [
            (
                name,
                test_start,
                model.vocabulary.train_rows,
                *scores[name],
                name == active_name,
            )
            for name, model in models.items()
        ],
        "model string, test_start date, train_rows bigint, test_rows bigint, "
        "baseline_rmse double, rmse double, in_use boolean",
    )


def _fit_before_cutoff(
    history: SalesHistory, cutoff: date | None, candidates: Sequence[BoostingSettings]
) -> list[SalesModel]:
    encoder, features_df = _build_encoder_and_features(
        history, split_at(history.rows, cutoff)[0]
    )
    train_df, _ = split_at(features_df, cutoff)
    is_stored = history.stored_features is not None
    return SalesModel.fit_each(train_df, history.stats, candidates, encoder, is_stored)


def _build_encoder_and_features(
    history: SalesHistory, train_df: DataFrame
) -> tuple[FeatureEncoder, DataFrame]:
    """Fit the encoder and build the features concurrently.

    Collecting category levels and detecting skewed series are independent passes over the data.
    """
    encoder, features_df = run_concurrently(
        history.spark,
        lambda: FeatureEncoder.fit(train_df, history.extra_inputs),
        history.features,
    )
    return encoder, features_df
