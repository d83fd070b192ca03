"""Training data shards: batches of rows binned to one byte per feature, read by every training pass."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daycast.models.trees import Trees, chunks, to_bins, to_matrix

# Hash column used for sampling, so that samples do not depend on partitioning or row order.
ROW_HASH = "_row_hash"
ROWS_PER_SHARD = 65_536


class Shard(NamedTuple):
    """``bins`` has one row per feature, ``labels`` and ``log_odds`` one per model. Missing labels are NaN."""

    bins: np.ndarray
    hashes: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def after(self, trees: Trees) -> "Shard":
        """Return a shard with log-odds updated by ``trees``, which are ordered by boosting round, then by model."""
        num_models, num_rows = self.log_odds.shape
        delta = (
            trees.contributions(self.bins).reshape(-1, num_models, num_rows).sum(axis=0)
        )
        return self._replace(log_odds=self.log_odds + delta)


def build_shards(
    data: pa.RecordBatch | pa.Table,
    features: Sequence[str],
    labels: Sequence[str],
    cuts: Sequence[np.ndarray],
) -> Iterator[Shard]:
    """Yield shards from data with a ``ROW_HASH`` column. Log-odds start at 0 because weights balance the classes."""
    for chunk in chunks(data, ROWS_PER_SHARD):
        label_matrix = to_matrix(chunk, labels)
        hashes = chunk[ROW_HASH].to_numpy().astype(np.uint32)
        yield Shard(
            to_bins(to_matrix(chunk, features), cuts),
            hashes,
            label_matrix,
            np.zeros_like(label_matrix),
        )


def serialize_arrays(**arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize arrays as Arrow tensors in a single row, which Spark caches and shuffles as opaque binary columns."""
    columns = {}
    for name, array in arrays.items():
        sink = pa.BufferOutputStream()
        pa.ipc.write_tensor(pa.Tensor.from_numpy(np.ascontiguousarray(array)), sink)
        columns[name] = pa.array([memoryview(sink.getvalue())], pa.binary())
    return pa.record_batch(columns)


def deserialize_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the read-only arrays of each row written by ``serialize_arrays``, in column order."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [
                pa.ipc.read_tensor(pa.BufferReader(value.as_buffer())).to_numpy()
                for value in row
            ]
