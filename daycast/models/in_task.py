"""Fitting models on rows of bounded number, inside the task that holds them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from daycast.models.boosting import fit_boosted_trees, count_classes
from daycast.models.rounds import DERIVATIVE_STEP, Nodes, Residuals, Round
from daycast.models.settings import BoostSettings
from daycast.models.shards import Shard, build_shards
from daycast.models.trees import BoostedTrees, Trees, goes_right, to_matrix


def fit_table(
    rows: pa.Table,
    features: Sequence[str],
    labels: Sequence[str],
    settings: BoostSettings,
) -> list[BoostedTrees]:
    """One model per label column of rows that have a ``ROW_HASH``."""
    cuts = _compute_bin_edges(rows, features, settings)
    held = _InMemoryRows(list(build_shards(rows, features, labels, cuts)), len(labels))
    return [
        BoostedTrees(tuple(features), cuts, trees)
        for trees in fit_boosted_trees(held, len(features), settings)
    ]


def fit_tables(
    tables: Sequence[tuple[pa.Table, Sequence[str]]],
    features: Sequence[str],
    settings: BoostSettings,
) -> list[BoostedTrees]:
    """What ``fit_table`` gives for each of some small tables and its labels, one table after the other.

    On a few hundred rows, starting an array operation costs more than its arithmetic. So all models grow their
    trees in step and share each operation, though no row and no bin bound.
    """
    cuts, shards = [], []
    for rows, labels in tables:
        if labels:
            own_cuts = _compute_bin_edges(rows, features, settings)
            shards += [
                (len(cuts), shard)
                for shard in build_shards(rows, features, labels, own_cuts)
            ]
            cuts += [own_cuts] * len(labels)
    grown = (
        fit_boosted_trees(_PerModelRows(shards, len(cuts)), len(features), settings)
        if shards
        else []
    )
    return [
        BoostedTrees(tuple(features), own_cuts, trees)
        for own_cuts, trees in zip(cuts, grown, strict=True)
    ]


class _InMemoryRows:
    def __init__(self, shards: list[Shard], models: int):
        self._shards, self._models = shards, models
        self._residuals: list[Residuals] = []

    def class_sizes(self) -> np.ndarray:
        return count_classes(self._models, self._shards)

    def histograms(self, growing: Round, nodes: Nodes) -> np.ndarray:
        if nodes.level == 0:
            self._residuals = list(map(growing.residuals, self._shards))
        return growing.histograms(nodes, self._residuals)

    def advance(self, trees: Trees) -> None:
        self._shards = [shard.after(trees) for shard in self._shards]


class _PerModelRows:
    """Cases that belong to one model each: the known labels of shards, which come with their first model's number."""

    def __init__(self, shards: Sequence[tuple[int, Shard]], models: int):
        parts = []
        for first_model, shard in shards:
            label, row = np.nonzero((shard.labels == 0) | (shard.labels == 1))
            parts.append(
                (
                    first_model + label,
                    shard.bins.T[row],
                    shard.hashes[row],
                    shard.labels[label, row] == 1,
                )
            )
        self._model, self._bins, self._hashes, self._positive = map(
            np.concatenate, zip(*parts)
        )
        self._models, self._class = models, 2 * self._model + self._positive
        self._first_bin = np.arange(0, self._bins.size, self._bins.shape[1])
        self._log_odds = np.zeros(len(self._model), np.float32)
        self._derivatives = np.zeros(len(self._model), complex)
        # Where each case is in the growing trees. The nodes of a level are numbered through, model after model.
        self._level, self._node = 0, self._model

    def class_sizes(self) -> np.ndarray:
        return np.bincount(self._class, minlength=2 * self._models).reshape(-1, 2).T

    def histograms(self, growing: Round, nodes: Nodes) -> np.ndarray:
        if nodes.level == 0:
            self._derivatives = self._narrow_derivatives(growing)
        self._descend(growing.trees, nodes.level)
        shape = (growing.settings.bins + 1, len(nodes.model), len(growing.candidates))
        sums = np.zeros(shape, self._derivatives.dtype).ravel()
        cells_per_bin = np.intp(shape[1] * shape[2])

        first_cell = np.full(self._models << nodes.level, -1)
        first_cell[(nodes.model << nodes.level) + nodes.position] = np.arange(
            0, cells_per_bin, shape[2]
        )
        first_cell = first_cell.take(self._node)
        members = np.flatnonzero((first_cell >= 0) & (self._derivatives.real != 0))
        first_cell, own, bins = (
            part.take(members, axis=0)
            for part in (first_cell, self._derivatives, self._bins)
        )
        for candidate, feature in enumerate(growing.candidates):
            cells = bins[:, feature] * cells_per_bin
            cells += first_cell
            np.add.at(sums[candidate:], cells, own)
        return sums.view(sums.real.dtype).reshape(*shape, 2)

    def advance(self, trees: Trees) -> None:
        self._descend(trees, trees.depth)
        self._log_odds += trees.leaf.take(self._node)
        self._level, self._node = 0, self._model

    def _narrow_derivatives(self, growing: Round) -> np.ndarray:
        """In single precision if every sum is exact in it. Within a class, all gradients have the same sign."""
        weights = np.where(
            self._positive, growing.positive_weights.take(self._model), 1
        )
        both = growing.derivatives(
            self._hashes, self._positive, weights, self._log_odds
        )
        largest = max(
            np.abs(np.bincount(self._class, both.real)).max(),
            np.bincount(self._model, both.imag).max(),
        )
        return both.astype(np.complex64) if largest <= 2**24 * DERIVATIVE_STEP else both

    def _descend(self, trees: Trees, level: int) -> None:
        for width in (2**above for above in range(self._level, level)):
            tests = (trees.feature, trees.missing_right, trees.last_left_bin)
            feature, *test = (
                part[:, width - 1 : 2 * width - 1].take(self._node) for part in tests
            )
            self._node = 2 * self._node + goes_right(
                self._bins.take(self._first_bin + feature), *test
            )
        self._level = level


def _compute_bin_edges(
    rows: pa.Table, features: Sequence[str], settings: BoostSettings
) -> list[np.ndarray]:
    return [
        _quantile_cuts(to_matrix(rows, [name])[0], settings.bins) for name in features
    ]


def _quantile_cuts(values: np.ndarray, parts: int) -> np.ndarray:
    """What ``ranks.quantile_cuts`` gives for a column."""
    present = np.sort(values[~np.isnan(values)])
    if not len(present):
        return present
    ranks = (np.arange(1, parts) * len(present) + parts - 1) // parts
    return np.unique(present[ranks - 1])
