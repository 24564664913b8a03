"""Shared lag and rolling mean features, computed over windows or arrays of recent weights."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from kilocast.schema import WEIGHT

Weights = TypeVar("Weights", Column, np.ndarray)

# Lag offsets and rolling window sizes, in rows.
LAGS = (1, 7, 14)
ROLLING_WINDOWS = (7, 14)

MAX_LOOKBACK = max(*LAGS, *ROLLING_WINDOWS)
"""Maximum number of preceding rows that any feature depends on."""

LAG_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(f"rolling_mean_{size}" for size in ROLLING_WINDOWS),
)


def lag_features_from_window(window: WindowSpec) -> dict[str, Column]:
    """Build ``LAG_FEATURES`` from the weights of the preceding rows in ``window``."""
    return _build_lag_columns(
        [F.lag(WEIGHT, offset).over(window) for offset in range(1, MAX_LOOKBACK + 1)]
    )


def lag_features_from_array(recent_weights: Column | str) -> dict[str, Column]:
    """Build ``LAG_FEATURES`` for the next row from an array of weights ordered newest first."""
    return _build_lag_columns(
        [F.get(recent_weights, index) for index in range(MAX_LOOKBACK)]
    )


def lag_features_from_batch(recent_weights: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute ``LAG_FEATURES`` for a batch from prior weights (newest first, NaN if missing)."""
    return [
        np.where(np.isnan(values), 0.0, values)
        for values in _compute_lags_and_means(recent_weights)
    ]


def _build_lag_columns(recent_weights: Sequence[Column]) -> dict[str, Column]:
    """Build lag columns, filling nulls with 0. Nulls propagate, so incomplete means are also 0."""
    values = _compute_lags_and_means(recent_weights)
    zero = F.lit(0.0)
    return {name: F.coalesce(value, zero) for name, value in zip(LAG_FEATURES, values)}


def _compute_lags_and_means(recent_weights: Sequence[Weights]) -> list[Weights]:
    lags = [recent_weights[lag - 1] for lag in LAGS]
    return lags + [
        reduce(add, reversed(recent_weights[:size])) / size for size in ROLLING_WINDOWS
    ]
