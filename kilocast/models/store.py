"""Save and load models in self-contained, versioned folders.

Each save creates a new numbered version and writes its manifest last. Loading uses the latest
version with a manifest, so an interrupted save leaves the previous model in use, and jobs that
are still reading an earlier version are unaffected.
"""

from __future__ import annotations

import re
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from kilocast.models.boosting import SalesModel
from kilocast.models.encoding import FeatureEncoder
from kilocast.models.ensembles import load_ensemble
from kilocast.models.settings import BoostingSettings
from kilocast.operators.cleaning import CleaningStats
from kilocast.operators.vocabulary import Vocabulary
from kilocast.session import run_concurrently
from kilocast.storage import files

MANIFEST_FILE = "manifest.json"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return a new version path, numbered after all existing versions, even incomplete ones."""
    return _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )


def current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version."""
    for version in sorted(_list_version_numbers(spark, folder), reverse=True):
        path = _version_path(folder, version)
        if files.exists(spark, f"{path}/{MANIFEST_FILE}"):
            return path
    raise FileNotFoundError(f"Nothing has been saved in {folder}")


def save_model(model: SalesModel, folder: str) -> None:
    """Save ``model`` as the new current version in ``folder``."""
    vocabulary = model.vocabulary
    spark = vocabulary.levels.sparkSession
    path = next_version_path(spark, folder)
    run_concurrently(
        spark,
        lambda: model.ensemble.save(f"{path}/trees"),
        lambda: vocabulary.levels.write.parquet(f"{path}/levels"),
    )
    manifest = {
        "settings": asdict(model.settings),
        "cleaning": cleaning_to_json(model.cleaning),
        "vocabulary": {
            "sizes": vocabulary.sizes,
            "train_rows": vocabulary.train_rows,
            "mean_kg": vocabulary.mean_kg,
        },
        "extra_inputs": model.encoder.extra_inputs,
    }
    files.create_document(spark, f"{path}/{MANIFEST_FILE}", manifest)


def load_model(spark: SparkSession, folder: str) -> SalesModel:
    """Load the latest model in ``folder``, with its vocabulary and cleaning statistics."""
    path = current_version_path(spark, folder)
    manifest = files.read_document(spark, f"{path}/{MANIFEST_FILE}")
    vocabulary = Vocabulary(
        spark.read.parquet(f"{path}/levels"), **manifest["vocabulary"]
    )
    return SalesModel(
        load_ensemble(spark, f"{path}/trees"),
        FeatureEncoder(vocabulary, manifest["extra_inputs"]),
        cleaning_from_json(manifest["cleaning"]),
        BoostingSettings(**manifest["settings"]),
    )


def save_settings(spark: SparkSession, settings: BoostingSettings, folder: str) -> None:
    """Save boosting settings for later training runs."""
    manifest = {"settings": asdict(settings)}
    files.create_document(
        spark, f"{next_version_path(spark, folder)}/{MANIFEST_FILE}", manifest
    )


def load_settings(spark: SparkSession, folder: str) -> BoostingSettings:
    """Load the latest settings in ``folder``, whether saved alone or as part of a model."""
    manifest = files.read_document(
        spark, f"{current_version_path(spark, folder)}/{MANIFEST_FILE}"
    )
    return BoostingSettings(**manifest["settings"])


def cleaning_to_json(cleaning: CleaningStats) -> dict:
    """Serialize cleaning statistics to a JSON-compatible dict for the manifest."""
    return {
        **asdict(cleaning),
        "last_date": cleaning.last_date and cleaning.last_date.isoformat(),
    }


def cleaning_from_json(data: dict) -> CleaningStats:
    """Deserialize cleaning statistics produced by ``cleaning_to_json``."""
    last_date = data["last_date"] and date.fromisoformat(data["last_date"])
    return CleaningStats(**{**data, "last_date": last_date})


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = files.list_names(spark, folder)
    return [int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name)]
