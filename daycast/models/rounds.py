"""Gradient and hessian histograms for a boosting round. They are additive, so they can be computed per partition.

Histograms have the axes (bin, node, candidate feature, derivative), with the gradient before the hessian. During
aggregation the two are packed into one complex number, so a single pass sums both.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from daycast.models.settings import BoostSettings
from daycast.models.shards import Shard
from daycast.models.trees import Trees, sigmoid

# Derivatives are quantized to this step, so their sums are exact regardless of row order or partitioning.
DERIVATIVE_STEP = 2.0**-16

# Two features are aggregated in one pass using a joint histogram if it has at most this many bin pairs per node.
MAX_BIN_PAIRS = 2_048


class Nodes(NamedTuple):
    """A batch of nodes at one tree level, each identified by its model index and position from the left."""

    level: int
    model: np.ndarray
    position: np.ndarray


class Residuals(NamedTuple):
    """A shard's binned features and per-model derivatives, which are 0 for rows excluded from the round.

    ``cells`` holds one array per aggregation pass, giving the index of each row's bin or bin pair.
    """

    bins: np.ndarray
    cells: np.ndarray
    derivatives: np.ndarray


@dataclass(frozen=True)
class Round:
    """One boosting round, which adds a tree to every model. All trees share the same row and feature sample."""

    trees: Trees
    candidates: np.ndarray
    row_multiplier: np.uint32
    positive_weights: np.ndarray
    settings: BoostSettings

    @classmethod
    def draw(
        cls,
        rng: np.random.Generator,
        feature_count: int,
        positive_weights: np.ndarray,
        settings: BoostSettings,
    ) -> "Round":
        """Create a round with unsplit trees and a new sample of rows and features."""
        candidates = np.sort(
            rng.permutation(feature_count)[
                : max(1, int(settings.feature_sample * feature_count))
            ]
        )
        trees = Trees.unsplit(len(positive_weights), settings.depth)
        return cls(
            trees,
            candidates,
            rng.integers(2**32, dtype=np.uint32) | 1,
            positive_weights,
            settings,
        )

    def residuals(self, shard: Shard) -> Residuals:
        """Compute a shard's histogram cell indices and its loss derivatives given all previous trees."""
        is_positive = shard.labels == 1
        weights = np.where(
            is_positive, self.positive_weights[:, None], shard.labels == 0
        )
        cells = shard.bins[self.candidates]
        if self._sums_pairs:
            first_bins, second_bins = cells[::2], cells[1::2]
            cells = first_bins * np.uint16(self.settings.bins + 1)
            cells[: len(second_bins)] += second_bins
        return Residuals(
            shard.bins,
            cells,
            self.derivatives(shard.hashes, is_positive, weights, shard.log_odds),
        )

    def derivatives(
        self,
        hashes: np.ndarray,
        is_positive: np.ndarray,
        weights: np.ndarray,
        log_odds: np.ndarray,
    ) -> np.ndarray:
        """Compute gradients and hessians of the weighted logistic loss. Rows outside this round's sample get 0."""
        in_sample = hashes * self.row_multiplier < self.settings.row_sample * 2**32
        probability = sigmoid(log_odds)
        scaled_weight = weights * in_sample / DERIVATIVE_STEP
        grad_hess = np.stack(
            [
                scaled_weight * (probability - is_positive),
                scaled_weight * probability * (1 - probability),
            ],
            axis=-1,
        )
        np.rint(grad_hess, out=grad_hess)
        grad_hess *= DERIVATIVE_STEP
        return grad_hess.view(complex)[..., 0]

    def histograms(
        self, nodes: Nodes, shard_residuals: Iterable[Residuals]
    ) -> np.ndarray:
        """Aggregate gradient and hessian histograms for ``nodes`` over the given shards."""
        num_bins = self.settings.bins + 1
        features_per_pass = 2 if self._sums_pairs else 1
        sums = np.zeros(
            (
                math.ceil(len(self.candidates) / features_per_pass),
                len(nodes.model) * num_bins**features_per_pass,
            ),
            complex,
        )
        for bins, cells, derivatives in shard_residuals:
            if nodes.level == 0 and len(derivatives) == 1:
                for histogram, cell_indices in zip(sums, cells):
                    np.add.at(histogram, cell_indices.astype(np.intp), derivatives[0])
                continue
            positions = self.trees.route(bins, nodes.level)
            has_gradient = derivatives.real != 0
            in_node = positions[nodes.model] == nodes.position.astype(np.uint8)[:, None]
            rows_by_node = list(
                map(np.flatnonzero, in_node & has_gradient[nodes.model])
            )
            active_derivatives = np.concatenate(
                [
                    derivatives[model].take(rows)
                    for model, rows in zip(nodes.model, rows_by_node)
                ]
            )
            cell_offsets = np.repeat(
                np.arange(len(rows_by_node)) * num_bins**features_per_pass,
                list(map(len, rows_by_node)),
            )
            active_rows = np.concatenate(rows_by_node)
            for histogram, cell_indices in zip(sums, cells):
                np.add.at(
                    histogram,
                    cell_offsets + cell_indices.take(active_rows),
                    active_derivatives,
                )
        if self._sums_pairs:
            joint_histograms = sums.reshape(len(sums), -1, num_bins, num_bins)
            sums = np.stack(
                [joint_histograms.sum(axis=3), joint_histograms.sum(axis=2)], axis=1
            )
        return (
            sums.view(float)
            .reshape(-1, len(nodes.model), num_bins, 2)[: len(self.candidates)]
            .swapaxes(0, 2)
        )

    @property
    def _sums_pairs(self) -> bool:
        return (self.settings.bins + 1) ** 2 <= MAX_BIN_PAIRS
