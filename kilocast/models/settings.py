"""Gradient boosting hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted regression trees with squared loss.

    The first tree is fitted directly to the target (sales weight). Each subsequent tree is fitted
    to the residuals and scaled by ``learning_rate``. Trees grow level by level, and every split
    considers a ``feature_fraction`` sample of the features.
    """

    trees: int = 500
    learning_rate: float = 0.05
    max_leaves: int = 64
    row_fraction: float = 1.0
    feature_fraction: float = 0.8
    seed: int = 42
    max_bins: int = 255
    min_leaf_rows: int = 20

    def __post_init__(self) -> None:
        if self.trees < 1 or self.max_leaves < 2:
            raise ValueError("A model needs at least one tree of two leaves")

    @property
    def depth(self) -> int:
        """The maximum depth at which a full tree has at most ``max_leaves`` leaves."""
        return self.max_leaves.bit_length() - 1


DEFAULT_SETTINGS = BoostingSettings()
