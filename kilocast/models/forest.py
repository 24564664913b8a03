"""Scoring whole batches of rows from their features, without building a vector for each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kilocast.functions.sales import CATEGORICAL_COLUMNS
from kilocast.operators.vocabulary import SOURCE_CODES, Vocabulary


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees in a row, each with its weighted ``value``.

    A row goes to the second of a node's two ``children`` if its ``feature`` is above ``low`` and at
    most ``high``. A source column counts as the slot that it sets. A leaf is its own child.
    ``slots`` lists the indicators that any node asks for.
    """

    roots: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    slots: Sequence[int]

    @classmethod
    def of(
        cls,
        nodes: pa.Table,
        weights: Sequence[float],
        input_counts: Sequence[tuple[str, int]],
    ) -> Forest:
        """From a table of ``NODES``, the trees' weights, and each feature's number of inputs."""
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        of = {name: nodes[name].to_numpy() for name in nodes.column_names}
        names, counts = zip(*input_counts)
        roots = np.flatnonzero(of["node"] == 0)
        feature = np.searchsorted(np.cumsum(counts), of["input"], "right")
        is_indicator = np.isin(names, CATEGORICAL_COLUMNS)[feature]
        is_inner = of["left"] >= 0
        sides = roots[of["tree"]] + [of["left"], of["right"]]
        children = np.where(is_inner, sides, np.arange(len(nodes))).T.copy()
        depth, level = 0, roots
        while len(level := children[level[is_inner[level]]].ravel()):
            depth += 1
        low = np.where(is_indicator, of["input"] - 1, of["threshold"])
        high = np.where(is_indicator, of["input"], np.inf)
        value = of["value"] * np.asarray(weights)[of["tree"]]
        slots = np.unique(of["input"][is_indicator & is_inner]).tolist()
        return cls(roots, feature, low, high, children, value, depth, slots)

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """The predictions for some rows, given as one array for each feature."""
        table = np.array(features, float)
        count = len(features[0])
        start = self.feature * count
        rows = np.arange(count)
        total = np.zeros(count)
        for at in self.roots:
            for _ in range(self.depth):
                asked = table.take(start.take(at) + rows)
                goes_left = (asked <= self.low.take(at)) | (asked > self.high.take(at))
                at = self.children.take(2 * at + 1 - goes_left)
            total += self.value.take(at)
        return total


@dataclass(frozen=True)
class SplitLevels:
    """The levels of one source column that a forest asks for: their ``codes`` and ``slots``.

    There are never more of them than splits, so they travel with the trees and need no join.
    """

    codes: Mapping[str, Sequence[float]]
    slots: Sequence[int]

    @classmethod
    def of(cls, forest: Forest, vocabulary: Vocabulary) -> list[SplitLevels]:
        """One for each of ``LEVEL_SOURCES``."""
        levels = vocabulary.codes_of(forest.slots).collect()
        asked = []
        for source, names in SOURCE_CODES.items():
            own = [level for level in levels if level.source_column == source]
            codes = {
                name: [level.codes[at] for level in own]
                for at, name in enumerate(names)
            }
            asked.append(cls(codes, [level.slot for level in own]))
        return asked

    def slots_of(self, rows: Mapping[str, pa.Array]) -> np.ndarray:
        """Each row's slot, from its codes as doubles; 0 if the forest never asks for its level."""
        count, of_rows, of_levels = len(self.slots), 0, 0
        for name, codes in self.codes.items():
            # Adding zero makes -0.0 equal to 0.0, as it is in a join.
            known = pc.add(pa.array(codes, pa.float64()), 0.0)
            given = pc.add(rows[name], 0.0)
            of_rows = of_rows * (count + 1) + _lookup_indices(given, known)
            of_levels = of_levels * (count + 1) + _lookup_indices(known, known)
        return np.array([*self.slots, 0]).take(
            _lookup_indices(pa.array(of_rows), pa.array(of_levels))
        )


def to_feature_arrays(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Columns for ``Forest.predict``. A missing value is 0, which is no level's slot."""
    return [column.fill_null(0).to_numpy() for column in columns]


def _lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Where each value first stands in ``known``; one past its end if it does not."""
    return pc.index_in(values, known).fill_null(len(known)).to_numpy().astype(np.int64)
