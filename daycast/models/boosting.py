"""Histogram-based, second-order gradient boosting with logistic loss.

Splits and leaf values follow Friedman (2001) and Chen and Guestrin (2016): each tree is fitted to the loss gradients
of the ensemble so far. Training needs only histograms of the data, computed in one pass per tree level.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np

from daycast.models.rounds import Nodes, Round
from daycast.models.settings import BoostSettings
from daycast.models.shards import Shard
from daycast.models.trees import MISSING_BIN, Trees

# Leaf values are quantized to this step, so scores do not depend on the order in which trees are summed.
LEAF_STEP = 2.0**-14

MIN_GAIN = 1e-6

# Gains are computed in float32. Their bounds are widened by this relative margin, well above the rounding error.
ROUNDING_MARGIN = 1e-5


class TrainingRows(Protocol):
    """Interface to sharded training data, whether local or distributed."""

    def class_sizes(self) -> np.ndarray:
        """Return the negative and positive counts for each model."""

    def histograms(self, boost_round: Round, nodes: Nodes) -> np.ndarray:
        """Aggregate histograms for ``nodes`` over all shards. Each round requests its root nodes first."""

    def advance(self, trees: Trees) -> None:
        """Add one completed tree to each model."""


class _Splits(NamedTuple):
    """The best split per node, with the gradient and hessian sums of its left and right children."""

    gain: np.ndarray
    candidate: np.ndarray
    last_left_bin: np.ndarray
    missing_right: np.ndarray
    left: np.ndarray
    right: np.ndarray


def fit_boosted_trees(
    training_rows: TrainingRows, feature_count: int, settings: BoostSettings
) -> list[Trees]:
    """Fit the trees of every model, weighting positives by ``negatives / max(positives, 1)``."""
    negatives, positives = training_rows.class_sizes()
    positive_weights = negatives / np.maximum(positives, 1)
    rng = np.random.default_rng(settings.seed)
    fitted_trees = []
    for _ in range(settings.trees):
        boost_round = Round.draw(rng, feature_count, positive_weights, settings)
        _grow_trees(boost_round, training_rows, settings)
        training_rows.advance(boost_round.trees)
        fitted_trees.append(boost_round.trees)
    return Trees.chain(fitted_trees).deal(len(positive_weights))


def count_classes(models: int, shards: Iterable[Shard]) -> np.ndarray:
    """Count the negative and positive labels for each model across ``shards``."""
    shard_counts = (
        np.stack([(shard.labels == label).sum(axis=1) for label in (0, 1)])
        for shard in shards
    )
    return sum(shard_counts, np.zeros((2, models)))


def _grow_trees(
    boost_round: Round, training_rows: TrainingRows, settings: BoostSettings
) -> None:
    """Grow trees level by level, aggregating only the smaller child (by hessian) and deriving its sibling by subtraction.

    Leaf values come from each split's left and right sums, so the last level needs no extra pass over the data.
    """
    trees = boost_round.trees

    def set_leaves(nodes: Nodes, sums: np.ndarray) -> None:
        leaf_values = -settings.learning_rate * sums[:, 0] / (sums[:, 1] + settings.l2)
        trees.leaf[nodes.model, nodes.position << (trees.depth - nodes.level)] = (
            np.rint(leaf_values / LEAF_STEP) * LEAF_STEP
        )

    model = np.arange(len(trees.leaf))
    position = np.zeros(len(trees.leaf), int)
    running = _cumulative_sums(
        training_rows.histograms(boost_round, Nodes(0, model, position))
    )
    set_leaves(Nodes(0, model, position), running[-1, :, 0].astype(float))
    for level in range(1, trees.depth + 1):
        splits = _best_splits(running, settings)
        should_split = splits.gain > MIN_GAIN
        model, position, splits = (
            model[should_split],
            position[should_split],
            _Splits(*(column[should_split] for column in splits)),
        )

        node = (model, 2 ** (level - 1) - 1 + position)
        trees.feature[node], trees.gain[node] = (
            boost_round.candidates[splits.candidate],
            splits.gain,
        )
        trees.last_left_bin[node], trees.missing_right[node] = (
            splits.last_left_bin,
            splits.missing_right,
        )
        set_leaves(Nodes(level, model, 2 * position), splits.left)
        set_leaves(Nodes(level, model, 2 * position + 1), splits.right)
        if level == trees.depth or not should_split.any():
            return

        smaller_position = 2 * position + (splits.right[:, 1] < splits.left[:, 1])
        smaller_sums = _cumulative_sums(
            training_rows.histograms(boost_round, Nodes(level, model, smaller_position))
        )
        larger_sums = running.compress(should_split, axis=1)
        larger_sums -= smaller_sums
        running = np.concatenate([smaller_sums, larger_sums], axis=1)
        model = np.tile(model, 2)
        position = np.concatenate([smaller_position, smaller_position ^ 1])


def _cumulative_sums(histograms: np.ndarray) -> np.ndarray:
    """Compute inclusive prefix sums over bins. Adding whole bin slices is several times faster than ``cumsum``."""
    sums = np.ascontiguousarray(histograms)
    for previous_bin, current_bin in pairwise(sums):
        current_bin += previous_bin
    return sums


def _best_splits(running: np.ndarray, settings: BoostSettings) -> _Splits:
    """Find the best split for each node, breaking ties by the lowest candidate index.

    The candidate with the highest gain bound is evaluated first. Candidates whose bound is below its gain are pruned.
    """
    bounds = _gain_bounds(running, settings)
    node = np.arange(len(bounds))
    top_candidates = bounds.argmax(axis=1)
    initial_splits = _evaluate_split_candidates(running, node, top_candidates, settings)
    bounds[node, top_candidates] = -np.inf
    remaining_nodes, remaining_candidates = np.nonzero(
        bounds >= np.maximum(initial_splits.gain, 0)[:, None]
    )
    splits = _Splits(
        *map(
            np.concatenate,
            zip(
                initial_splits,
                _evaluate_split_candidates(
                    running, remaining_nodes, remaining_candidates, settings
                ),
            ),
        )
    )

    split_nodes = np.concatenate([node, remaining_nodes])
    order = np.lexsort((splits.candidate, -splits.gain, split_nodes))
    best_indices = order[np.searchsorted(split_nodes[order], node)]
    return _Splits(*(column[best_indices] for column in splits))


def _gain_bounds(running: np.ndarray, settings: BoostSettings) -> np.ndarray:
    """Compute an upper bound on the split gain for each node and candidate feature.

    Gain is convex in the left child's gradient and hessian sums, so its maximum over a parallelogram is at a corner.
    The parallelogram used spans the allowed hessians and the range of ``gradient - slope * hessian`` over the bins.
    """
    gradient, hessian = running[-1, :, :1].astype(float).transpose(2, 0, 1)
    slope = gradient / (hessian + settings.l2)
    sheared = running[..., 1] * np.repeat(-slope, running.shape[2], axis=1).astype(
        running.dtype
    )
    sheared += running[..., 0]
    low = sheared.min(axis=0) - np.maximum(sheared[MISSING_BIN], 0)
    high = sheared.max(axis=0) - np.minimum(sheared[MISSING_BIN], 0)

    tolerance = ROUNDING_MARGIN * (high - low + np.abs(gradient))
    min_hessian = np.maximum(settings.min_child_weight - ROUNDING_MARGIN * hessian, 0)
    left_hessian = np.stack([min_hessian, hessian - min_hessian]).clip(0, hessian)[
        :, None
    ]
    left_gradient = np.stack([low - tolerance, high + tolerance]) + slope * left_hessian
    corner_scores = _score(left_gradient, left_hessian, settings)
    corner_scores += _score(gradient - left_gradient, hessian - left_hessian, settings)
    bounds = corner_scores.max(axis=(0, 1)) * (1 + ROUNDING_MARGIN) - _score(
        gradient, hessian, settings
    )
    return np.where(hessian >= 2 * min_hessian, bounds, -np.inf)


def _evaluate_split_candidates(
    running: np.ndarray,
    node: np.ndarray,
    candidate: np.ndarray,
    settings: BoostSettings,
) -> _Splits:
    """Find the best split per (node, candidate) pair over all bins and both missing-value directions."""
    num_bins, _, num_candidates, _ = running.shape
    # Left-child sums, with axes: gradient or hessian, (missing-value direction, last left bin), and pair.
    left = np.empty((2, 2 * num_bins, len(node)), np.float32)
    left[:, :num_bins] = (
        running.reshape(num_bins, -1, 2)
        .take(node * num_candidates + candidate, axis=1)
        .transpose(2, 0, 1)
    )
    np.subtract(left[:, :num_bins], left[:, MISSING_BIN, None], out=left[:, num_bins:])
    totals = left[:, num_bins - 1]
    right = totals[:, None] - left

    scores = _score(*left, settings)
    scores += _score(*right, settings)
    scores *= np.minimum(left[1], right[1]) >= settings.min_child_weight
    best_split = scores.argmax(axis=0)
    pair = np.arange(len(node))
    missing_right, last_left_bin = np.divmod(best_split, num_bins)
    child_sums = (side[:, best_split, pair].T for side in (left, right))
    return _Splits(
        scores[best_split, pair] - _score(*totals, settings),
        candidate,
        last_left_bin,
        missing_right,
        *child_sums
    )


def _score(
    gradient: np.ndarray, hessian: np.ndarray, settings: BoostSettings
) -> np.ndarray:
    score = np.square(gradient)
    score /= hessian + settings.l2
    return score
