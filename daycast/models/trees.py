"""Fitted gradient-boosted tree models: feature binning, prediction and serialization.

Matrices have one row per feature or tree and one column per data row. Missing values are NaN, or bin 0 once binned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa

MISSING_BIN = 0
LAST_BIN = 255

# Small enough that arrays of this many rows by a few hundred trees fit in the CPU cache.
ROWS_PER_CHUNK = 2_048

_NODE_TYPES = {
    "feature": np.int32,
    "last_left_bin": np.uint8,
    "missing_right": np.bool_,
    "gain": np.float32,
}


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth, with internal nodes indexed in level order.

    A node with no useful split has a gain of 0 and routes every row to the left.
    """

    feature: np.ndarray
    last_left_bin: np.ndarray
    missing_right: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> "Trees":
        """Create trees with no splits and all leaf values set to 0."""
        nodes = {
            name: np.zeros((num_trees, 2**depth - 1), dtype)
            for name, dtype in _NODE_TYPES.items()
        }
        nodes["last_left_bin"][:] = LAST_BIN
        return cls(**nodes, leaf=np.zeros((num_trees, 2**depth), np.float32))

    @classmethod
    def chain(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees of all parts in order."""
        return cls(
            **{
                name: np.concatenate([vars(part)[name] for part in parts])
                for name in vars(parts[0])
            }
        )

    def deal(self, num_models: int) -> list["Trees"]:
        """Distribute the trees round-robin across ``num_models`` models."""
        return [
            Trees(*(array[i::num_models].copy() for array in vars(self).values()))
            for i in range(num_models)
        ]

    @property
    def depth(self) -> int:
        """The number of splits between the root and a leaf."""
        return self.feature.shape[1].bit_length()

    def route(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Return the node each row reaches in each tree at ``level``, indexed from the left."""
        decisions = self._goes_right(bins, 2**level - 1)
        node_index = np.zeros((len(self.feature), bins.shape[1]), np.uint8)
        path = []
        for width in (2**depth for depth in range(level)):
            # Each earlier decision halves a row's candidate nodes, until only the node it reached remains.
            candidates = decisions[width - 1 : 2 * width - 1]
            for went_right in path:
                left = candidates[: len(candidates) // 2]
                right = candidates[len(candidates) // 2 :]
                candidates = (left & ~went_right) | (right & went_right)
            path.append(candidates[0])
            node_index += node_index + np.unpackbits(
                path[-1], axis=1, count=bins.shape[1]
            )
        return node_index

    def contributions(self, bins: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to the log-odds of each row."""
        leaf_offsets = np.arange(0, self.leaf.size, self.leaf.shape[1])[:, None]
        return self.leaf.take(leaf_offsets + self.route(bins, self.depth))

    def _goes_right(self, bins: np.ndarray, num_nodes: int) -> np.ndarray:
        """Return one bit per node, tree and row for the first ``num_nodes`` nodes, evaluating shared splits once."""
        shape = (len(bins), 2, LAST_BIN + 1)
        split_ids = np.ravel_multi_index(
            (self.feature, self.missing_right, self.last_left_bin), shape
        )
        unique_split_ids, node_to_split = np.unique(
            split_ids[:, :num_nodes].T, return_inverse=True
        )
        feature, missing_right, last_left_bin = np.unravel_index(
            unique_split_ids, shape
        )
        split_params = (
            param.astype(np.uint8)[:, None] for param in (missing_right, last_left_bin)
        )
        return np.packbits(goes_right(bins[feature], *split_params), axis=1)[
            node_to_split
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier. ``cuts`` holds each feature's upper bin boundaries, excluding the last bin."""

    features: Sequence[str]
    cuts: Sequence[np.ndarray]
    trees: Trees

    SCHEMA = (
        "struct<features: array<string>, cuts: array<array<float>>, feature: array<array<int>>,"
        " last_left_bin: array<array<int>>, missing_right: array<array<boolean>>, gain: array<array<float>>,"
        " leaf: array<array<float>>>"
    )

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "BoostedTrees":
        """Deserialize a model from the output of ``to_record``."""
        nodes = {
            name: np.array(record[name], dtype) for name, dtype in _NODE_TYPES.items()
        }
        cuts = [np.array(bounds, np.float32) for bounds in record["cuts"]]
        return cls(
            tuple(record["features"]),
            cuts,
            Trees(**nodes, leaf=np.array(record["leaf"], np.float32)),
        )

    def to_record(self) -> dict[str, Any]:
        """Serialize the model to a dict of plain lists, for JSON or a column of type ``SCHEMA``."""
        arrays = {name: array.tolist() for name, array in vars(self.trees).items()}
        return {
            "features": list(self.features),
            "cuts": [bounds.tolist() for bounds in self.cuts],
            **arrays,
        }

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return sigmoid(self.trees.contributions(to_bins(values, self.cuts)).sum(axis=0))

    def staged_log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the cumulative log-odds after each boosting round."""
        return np.stack(
            list(accumulate(self.trees.contributions(to_bins(values, self.cuts))))
        )

    def importance(self) -> list[dict[str, Any]]:
        """Return the importance of each feature used, by descending ``gain`` (mean loss reduction per split)."""
        is_split = self.trees.gain > 0
        split_counts = np.bincount(self.trees.feature[is_split])
        total_gains = np.bincount(
            self.trees.feature[is_split], self.trees.gain[is_split]
        )
        importances = [
            {
                "feature": self.features[i],
                "gain": float(total_gains[i] / split_counts[i]),
                "splits": int(split_counts[i]),
            }
            for i in np.flatnonzero(split_counts)
        ]
        return sorted(importances, key=lambda entry: (-entry["gain"], entry["feature"]))


def goes_right(
    bins: np.ndarray, missing_right: np.ndarray, last_left_bin: np.ndarray
) -> np.ndarray:
    """Return whether the splits route these bins to the right child. All three arrays must have one-byte dtypes."""
    # Subtracting 1 from both sides wraps the missing bin around to the last bin (uint8), which routes it right.
    shift = missing_right.view(np.uint8)
    return bins - shift > last_left_bin - shift


def to_struct_array(
    models: Sequence[BoostedTrees], struct: pa.StructType
) -> pa.StructArray:
    """Convert equally sized models to an Arrow struct array without creating a Python object per node."""
    fields = {
        "features": pa.array([model.features for model in models]),
        "cuts": pa.array([model.cuts for model in models]),
    }
    for name in vars(models[0].trees):
        stacked = np.stack([vars(model.trees)[name] for model in models])
        nested = pa.array(stacked.ravel())
        for length in reversed(stacked.shape[1:]):
            nested = pa.ListArray.from_arrays(
                np.arange(0, len(nested) + 1, length), nested
            )
        fields[name] = nested
    return pa.StructArray.from_arrays(
        [fields[field.name].cast(field.type) for field in struct], fields=list(struct)
    )


def to_matrix(data: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert Arrow columns to a float32 matrix, with nulls as NaN."""
    return np.stack(
        [data[name].to_numpy(zero_copy_only=False) for name in columns]
    ).astype(np.float32)


def to_bins(values: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Map values to 1-based bin indices, and NaN to ``MISSING_BIN``."""
    bins = np.stack(
        [np.searchsorted(bounds, feature) + 1 for feature, bounds in zip(values, cuts)]
    )
    return np.where(np.isnan(values), MISSING_BIN, bins).astype(np.uint8)


def chunks(
    data: pa.RecordBatch | pa.Table, size: int = ROWS_PER_CHUNK
) -> list[pa.RecordBatch | pa.Table]:
    """Split the data into consecutive slices of at most ``size`` rows."""
    return [data.slice(start, size) for start in range(0, data.num_rows, size)]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in double precision."""
    return 1 / (1 + np.exp(-log_odds.astype(np.float64)))
