"""Histogram-based gradient boosting with one Spark aggregation per tree level.

Tasks sum residuals by node and histogram cell (``feature_index * max_bins + bin_index``). A shuffle
merges the histograms by feature range, and only each range's best splits are collected to the
driver. Totals for rows where an indicator is unset are derived by subtraction from the node totals,
so the cost scales with the row count. MLlib's trainer uses the same split criterion, but visits
every indicator of every row, set or not.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain
from math import ceil, frexp

import numpy as np
from pyspark import RDD, StorageLevel

from kilocast.models.binning import BinnedBlock
from kilocast.models.settings import BoostingSettings

_INPUTS_PER_RANGE = 2048
_NODE_RANGES_PER_TASK = 48
_TREES_PER_CHECKPOINT = 50
_LEAVES_PER_WORD = 64

Histogram = tuple[np.ndarray, np.ndarray]
"""Sorted cells, and their row counts and residual sums as an array of shape (2, nodes, cells)."""

HistogramShard = tuple[np.ndarray, dict[int, Histogram]]
"""The root row count and residual sum of a set of rows, and a ``Histogram`` per assigned range."""

SplitCandidate = tuple[float, int, int, np.ndarray]
"""A candidate split as (gain, cell, node, left child totals)."""


@dataclass(frozen=True)
class Tree:
    """A regression tree. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    ``totals`` maps each node to its row count and residual sum. ``splits`` maps each internal node
    to its split cell and gain (reduction in squared error). Rows in that cell, or a lower cell of
    the same feature, go left.
    """

    number: int
    settings: BoostingSettings
    totals: dict[int, np.ndarray] = field(default_factory=lambda: {1: np.zeros(2)})
    splits: dict[int, tuple[int, float]] = field(default_factory=dict)

    def mean(self, node: int) -> float:
        """Return the mean residual of the rows in ``node``."""
        row_count, residual_sum = self.totals[node]
        return float(residual_sum / max(row_count, 1))

    def split(self, candidates: Iterable[SplitCandidate]) -> None:
        """Split each node on its highest-gain candidate, breaking ties by lowest cell."""
        for gain, cell, node, left in sorted(
            candidates, key=lambda split: (-split[0], split[1])
        ):
            if node not in self.splits:
                self.splits[node] = cell, gain
                self.totals.update(
                    {2 * node: left, 2 * node + 1: self.totals[node] - left}
                )

    def random(self, *stream_ids: int) -> np.random.Generator:
        """Return a random generator that is deterministic across tasks and retries."""
        return np.random.default_rng(
            [self.settings.seed % 2**64, self.number, *stream_ids]
        )


def fit_trees(
    blocks: RDD[BinnedBlock], width: int, total_kg: float, settings: BoostingSettings
) -> list[Tree]:
    """Fit trees sequentially on ``blocks``, each to the residuals of the previous trees."""
    if blocks.getNumPartitions() == 1:
        trees_rdd = blocks.mapPartitions(
            lambda partition: fit_trees_in_task(partition, width, total_kg, settings)
        )
        tree_states = trees_rdd.map(lambda tree: (tree.totals, tree.splits)).collect()
        return [
            Tree(tree_id, settings, *state) for tree_id, state in enumerate(tree_states)
        ]
    if settings.row_fraction >= 1:
        blocks = blocks.map(lambda block: block | {"hashes": None})
    trees, cached_rdds = [], []
    try:
        for tree_id in range(settings.trees):
            blocks = blocks.map(
                partial(_update_residuals, trees[-1] if trees else None, total_kg)
            )
            # With serialized storage, Spark would decompress every block again for each tree level.
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_id and tree_id % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            trees.append(_grow_tree(blocks, Tree(tree_id, settings), width))
            if tree_id:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def fit_trees_in_task(
    blocks: Iterable[BinnedBlock],
    width: int,
    total_kg: float,
    settings: BoostingSettings,
) -> list[Tree]:
    """Fit the same trees as ``fit_trees`` without a shuffle, for data that fits in one task."""
    trees = []
    for tree_id in range(settings.trees):
        blocks = [
            _update_residuals(trees[-1] if trees else None, total_kg, block)
            for block in blocks
        ]
        trees.append(tree := Tree(tree_id, settings))
        for depth in range(settings.depth):
            ((_, shard),) = _build_histogram_shards(tree, depth, 1, blocks)
            tree.totals[1], candidates = _find_split_candidates(
                tree, depth, width, shard
            )
            tree.split(candidates)
    return trees


def _grow_tree(blocks: RDD[BinnedBlock], tree: Tree, width: int) -> Tree:
    num_ranges = ceil(width / _INPUTS_PER_RANGE)
    max_tasks = min(blocks.getNumPartitions(), num_ranges)
    for depth in range(tree.settings.depth):
        num_tasks = min(max_tasks, ceil(2**depth * num_ranges / _NODE_RANGES_PER_TASK))
        results = (
            blocks.mapPartitions(
                partial(_build_histogram_shards, tree, depth, num_tasks)
            )
            .reduceByKey(_merge_shards, num_tasks, partitionFunc=int)
            .values()
            .map(partial(_find_split_candidates, tree, depth, width))
            .collect()
        )
        root_totals, candidates = zip(*results)
        tree.totals[1] = root_totals[0]
        if not any(candidates):
            break
        tree.split(chain(*candidates))
    return tree


def _assign_leaves(tree: Tree, block: BinnedBlock) -> np.ndarray:
    """Return the leaf that each row reaches in the current tree.

    Each code masks out the leaves it cannot reach, and combining a row's masks leaves exactly one.
    This takes one lookup per feature bundle, regardless of tree depth.
    """
    leaves = [node for node in tree.totals if node not in tree.splits]
    leaf_ids = np.zeros(len(block["errors"]), np.int64)
    for start in range(0, len(leaves), _LEAVES_PER_WORD):
        leaf_batch = leaves[start : start + _LEAVES_PER_WORD]
        full_mask = 2 ** len(leaf_batch) - 1
        reachable = np.full(len(leaf_ids), full_mask, np.min_scalar_type(full_mask))
        for bundle, masks in _unreachable_leaf_masks(tree, block, leaf_batch).items():
            reachable &= (~masks).astype(reachable.dtype).take(block["codes"][bundle])
        # Rows whose leaf is outside this batch have an empty mask and index into the zero padding.
        leaf_ids += np.pad(leaf_batch, (0, _LEAVES_PER_WORD)).take(
            np.bitwise_count(reachable - 1)
        )
    return leaf_ids


def _unreachable_leaf_masks(
    tree: Tree, block: BinnedBlock, leaves: Iterable[int]
) -> dict[int, np.ndarray]:
    """Return a bitmask of the unreachable ``leaves`` for each feature bundle and code."""
    subtree_masks = Counter()
    for bit, leaf in enumerate(leaves):
        for shift in range(leaf.bit_length()):
            subtree_masks[leaf >> shift] |= 1 << bit
    first_cells = [cells[0] for cells in block["cells"]]
    masks_by_bundle = {}
    for node, (cell, _) in tree.splits.items():
        if node in subtree_masks:
            feature = bisect_right(first_cells, cell) - 1
            left_bounds = cell - cell % tree.settings.max_bins, cell + 1
            low, high = block["cells"][feature].searchsorted(left_bounds)
            bundle, cell_indices = block["places"][feature]
            left = np.uint64(subtree_masks[2 * node])
            right = np.uint64(subtree_masks[2 * node + 1])
            unreachable = np.where(
                (low <= cell_indices) & (cell_indices < high), right, left
            )
            masks_by_bundle[bundle] = masks_by_bundle.get(bundle, 0) | unreachable
    return masks_by_bundle


def _update_residuals(
    tree: Tree | None, total_kg: float, block: BinnedBlock
) -> BinnedBlock:
    """Return the block with quantized residuals after applying ``tree``, if given."""
    residuals = block["errors"]
    if tree is not None:
        means = np.zeros(max(tree.totals) + 1)
        means[list(tree.totals)] = [*map(tree.mean, tree.totals)]
        learning_rate = tree.settings.learning_rate if tree.number else 1.0
        residuals = residuals - learning_rate * means[_assign_leaves(tree, block)]
    # Integer multiples of this step sum exactly, so trees do not depend on row or task order.
    quantization_step = 2.0 ** (frexp(total_kg)[1] - 50)
    return block | {
        "errors": np.rint(residuals / quantization_step) * quantization_step
    }


def _is_drawn(tree: Tree, block: BinnedBlock) -> np.ndarray:
    """Return a boolean mask of the rows in the tree's ``row_fraction`` subsample."""
    factor, offset = tree.random().integers(2**64, size=2, dtype=np.uint64)
    return (block["hashes"] * factor + offset) >> 32 < ceil(
        tree.settings.row_fraction * 2**32
    )


def _root_totals(tree: Tree, block: BinnedBlock) -> np.ndarray:
    residuals = block["errors"]
    if tree.settings.row_fraction < 1:
        residuals = residuals[_is_drawn(tree, block)]
    return np.array([len(residuals), residuals.sum()])


def _build_histogram_shards(
    tree: Tree, depth: int, tasks: int, blocks: Iterable[BinnedBlock]
) -> Iterator[tuple[int, HistogramShard]]:
    """Build a partition's histograms and assign feature ranges round-robin to ``tasks`` reducers.

    Every shard includes the root totals, which avoids a separate pass to compute them.
    """
    if blocks := list(blocks):
        root_totals = sum(_root_totals(tree, block) for block in blocks)
        shards = [{} for _ in range(tasks)]
        for range_id, histogram in _build_range_histograms(tree, depth, blocks):
            shards[range_id % tasks][range_id] = histogram
        yield from (
            (task, (root_totals, histograms)) for task, histograms in enumerate(shards)
        )


def _build_range_histograms(
    tree: Tree, depth: int, blocks: Sequence[BinnedBlock]
) -> Iterator[tuple[int, Histogram]]:
    """Aggregate ``blocks`` into one histogram per feature range for the nodes at ``depth``."""
    cells = np.unique(
        np.concatenate(
            [feature_cells for block in blocks for feature_cells in block["cells"]]
        )
    )
    sums = np.zeros((2**depth, len(cells)), complex)
    for block in blocks:
        _accumulate_block(tree, block, cells, sums)
    cell_ranges = cells // (tree.settings.max_bins * _INPUTS_PER_RANGE)
    range_ids, starts = np.unique(cell_ranges, return_index=True)
    for range_id, start, end in zip(range_ids.tolist(), starts, [*starts[1:], None]):
        range_sums = sums[:, start:end]
        yield range_id, (cells[start:end], np.array([range_sums.real, range_sums.imag]))


def _accumulate_block(
    tree: Tree, block: BinnedBlock, cells: np.ndarray, sums: np.ndarray
) -> None:
    """Add a block's row counts and residuals to one tree level's ``sums``, by node and cell."""
    num_nodes = len(sums)
    leaf_ids = _assign_leaves(tree, block)
    is_active = leaf_ids >= num_nodes
    if tree.settings.row_fraction < 1:
        is_active &= _is_drawn(tree, block)
    # Inactive rows accumulate in a trailing dummy node, which is discarded.
    num_codes = max(len(cell_indices) for _, cell_indices in block["places"])
    offsets = np.where(is_active, leaf_ids - num_nodes, num_nodes) * num_codes
    # Pack counts (real part) and residuals (imaginary part) to sum both in a single pass.
    weights = np.ones(len(leaf_ids), complex)
    keys = np.empty_like(offsets)
    weights.imag = block["errors"]
    bundle_sums = {}
    node_offsets = np.arange(num_nodes)[:, None] * len(cells)
    for feature_cells, (bundle, cell_indices) in zip(block["cells"], block["places"]):
        if bundle not in bundle_sums:
            np.add(offsets, block["codes"][bundle], out=keys)
            bundle_sums[bundle] = _bincount_2d(keys, weights, num_nodes + 1, num_codes)[
                :num_nodes, : len(cell_indices)
            ].ravel()
        flat_indices = node_offsets + cells.searchsorted(feature_cells)[cell_indices]
        np.add.at(sums.ravel(), flat_indices.ravel(), bundle_sums[bundle])


def _bincount_2d(
    keys: np.ndarray, weights: np.ndarray, num_rows: int, num_cols: int
) -> np.ndarray:
    """Sum ``weights`` into a 2D array, using ``keys`` as flat row-major indices."""
    sums = np.zeros(num_rows * num_cols, complex)
    np.add.at(sums, keys, weights)
    return sums.reshape(num_rows, num_cols)


def _merge_shards(first: HistogramShard, second: HistogramShard) -> HistogramShard:
    merged = dict(first[1])
    for range_id, histogram in second[1].items():
        merged[range_id] = (
            _merge_histograms(merged[range_id], histogram)
            if range_id in merged
            else histogram
        )
    return first[0] + second[0], merged


def _merge_histograms(first: Histogram, second: Histogram) -> Histogram:
    cells = np.union1d(first[0], second[0])
    totals = np.zeros((*first[1].shape[:2], len(cells)))
    for partial_cells, partial_totals in (first, second):
        totals[:, :, np.searchsorted(cells, partial_cells)] += partial_totals
    return cells, totals


def _find_split_candidates(
    tree: Tree, depth: int, width: int, share: HistogramShard
) -> tuple[np.ndarray, list[SplitCandidate]]:
    """Return the root totals and the best splits in each feature range of a fully merged shard."""
    root_totals, histograms = share
    updated_tree = replace(tree, totals=tree.totals | {1: root_totals})
    return root_totals, [
        *chain(
            *(
                _find_best_splits(updated_tree, depth, width, item)
                for item in histograms.items()
            )
        )
    ]


def _find_best_splits(
    tree: Tree, depth: int, width: int, range_histogram: tuple[int, Histogram]
) -> Iterator[SplitCandidate]:
    """Yield each node's best split within its ``feature_fraction`` sample of one feature range."""
    settings, (range_id, (cells, left)) = tree.settings, range_histogram
    nodes = range(2**depth, 2 ** (depth + 1))
    feature_indices = cells // settings.max_bins - range_id * _INPUTS_PER_RANGE
    _, starts, num_bins = np.unique(
        feature_indices, return_index=True, return_counts=True
    )
    left = left.copy()
    for start, end in zip(starts[num_bins > 1], (starts + num_bins)[num_bins > 1]):
        left[:, :, start:end] = left[:, :, start:end].cumsum(axis=2)
    right = (
        np.transpose([tree.totals.get(node, (0, 0)) for node in nodes])[:, :, None]
        - left
    )

    size = min(_INPUTS_PER_RANGE, width - range_id * _INPUTS_PER_RANGE)
    sample_mask = np.tile(
        np.arange(size) < ceil(size * settings.feature_fraction), (len(nodes), 1)
    )
    is_sampled = tree.random(1 + depth, range_id).permuted(sample_mask, axis=1)[
        :, feature_indices
    ]
    is_valid = is_sampled & (np.minimum(left[0], right[0]) >= settings.min_leaf_rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[1] / left[0] - right[1] / right[0]
        gains = np.where(
            is_valid, left[0] * right[0] / (left[0] + right[0]) * mean_diff**2, 0
        )
    for i, best in enumerate(gains.argmax(axis=1)):
        if gains[i, best] > 0:
            yield float(gains[i, best]), int(cells[best]), nodes[i], left[
                :, i, best
            ].copy()
