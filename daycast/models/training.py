"""Model training on a DataFrame of any size, either separately on bounded samples or jointly on all rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, shiftrightunsigned, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from daycast.models.boosting import fit_boosted_trees, count_classes
from daycast.models.in_task import fit_table
from daycast.models.rounds import Nodes, Round
from daycast.models.settings import BoostSettings
from daycast.models.shards import (
    ROW_HASH,
    Shard,
    serialize_arrays,
    deserialize_arrays,
    build_shards,
)
from daycast.models.trees import BoostedTrees, Trees
from daycast.operators.ranks import compute_quantile_cuts
from daycast.session import materialize, max_result_bytes

# Task size limits: enough labels to justify the startup overhead, and few enough rows to keep retries cheap.
MIN_LABELS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 1_000_000
# Partial sums are combined by tree reduction, so that no process receives more than about this many.
SUMS_PER_REDUCER = 16
ROUNDS_PER_CHECKPOINT = 20
BATCHES_PER_PART = 5

_SHARD_SCHEMA = StructType([StructField(name, BinaryType()) for name in Shard._fields])
_SUMS_SCHEMA = StructType([StructField("sums", BinaryType())])

Batches = Iterable[pa.RecordBatch]


def fit_models(
    rows: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    keys: Sequence[str],
    settings: BoostSettings,
) -> list[BoostedTrees]:
    """Fit one classifier per label column.

    Null features are handled natively, and a row with a null label is excluded from that label's model only. ``keys``
    identify a row for sampling. The data stays on the executors. It is scanned more than once, so ``rows`` should be
    a materialized table.

    If ``settings.max_rows`` is set, each model is fitted in a separate task on its own sample, with bin boundaries
    computed from that sample. If it is None, the models share bin boundaries and every pass over the full dataset.
    """
    hashed_df = rows.select(*features, *labels, xxhash64(*keys).alias(ROW_HASH))
    fit = _fit_on_all_rows if settings.max_rows is None else _fit_on_samples
    return fit(hashed_df, features, labels, settings) if labels else []


def _fit_on_samples(
    rows: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    settings: BoostSettings,
) -> list[BoostedTrees]:
    schema = StructType.fromDDL(f"number int, model {BoostedTrees.SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def fit_group(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        files = (
            pq.ParquetFile(pa.BufferReader(part.as_buffer())) for part in parts["part"]
        )
        sample = pa.concat_tables(file.read(use_threads=False) for file in files)
        [model] = fit_table(sample, features, ["_label"], settings)
        return pa.Table.from_pylist(
            [{"number": key[0].as_py(), "model": model.to_record()}], arrow_schema
        )

    samples_df = _build_sample_parts(rows, features, labels, settings.max_rows)
    models_df = (
        samples_df.repartitionById(len(labels), "_model")
        .groupBy("_model")
        .applyInArrow(fit_group, schema)
    )
    models = {
        row["number"]: BoostedTrees.from_record(row["model"])
        for row in models_df.toArrow().to_pylist()
    }
    empty_cuts = [np.zeros(0, np.float32)] * len(features)
    fallback_model = BoostedTrees(
        tuple(features), empty_cuts, Trees.unsplit(settings.trees, settings.depth)
    )
    return [models.get(index, fallback_model) for index in range(len(labels))]


def _build_sample_parts(
    rows: DataFrame, features: Sequence[str], labels: Sequence[str], max_rows: int
) -> DataFrame:
    """Serialize each model's sample into Parquet ``part`` chunks, which are far smaller to shuffle and sort."""
    aliases = [f"_label_{index}" for index in range(len(labels))]

    def serialize_parts(batches: Batches) -> Batches:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_PART)):
            for index, name in enumerate(aliases):
                sample = table.select([*features, ROW_HASH]).append_column(
                    "_label", table[name]
                )
                if sample := sample.filter(table[name].is_valid()):
                    sink = pa.BufferOutputStream()
                    pq.write_table(
                        sample,
                        sink,
                        compression="zstd",
                        use_dictionary=list(features),
                        write_statistics=False,
                    )
                    part = pa.array([memoryview(sink.getvalue())], pa.binary())
                    yield pa.record_batch(
                        {"_model": pa.array([index], pa.int32()), "part": part}
                    )

    # Use the upper 32 bits of the hash, since per-tree row sampling uses the lower 32.
    uniform_hash = shiftrightunsigned(ROW_HASH, 32) / 2**32
    label_counts = rows.agg(*map(count, labels)).first()
    sampled_labels = (
        when(uniform_hash * n < max_rows, col(label))
        for label, n in zip(labels, label_counts)
    )
    samples_df = rows.select(
        *features,
        ROW_HASH,
        *(label.alias(name) for label, name in zip(sampled_labels, aliases)),
    )
    return samples_df.dropna("all", subset=aliases).mapInArrow(
        serialize_parts, "_model int, part binary"
    )


def _fit_on_all_rows(
    rows: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    settings: BoostSettings,
) -> list[BoostedTrees]:
    rows = rows.dropna("all", subset=list(labels))
    bounds = compute_quantile_cuts(rows, features, settings.bins).collect()
    cuts = [
        np.sort(np.array([cut for name, cut in bounds if name == feature], np.float32))
        for feature in features
    ]

    def to_shards(batches: Batches) -> Batches:
        return _serialize_shards(
            shard
            for batch in batches
            for shard in build_shards(batch, features, labels, cuts)
        )

    num_tasks = _estimate_num_tasks(rows, len(labels))
    shards_df = rows.repartition(num_tasks, ROW_HASH).mapInArrow(
        to_shards, _SHARD_SCHEMA
    )
    with closing(
        _DistributedTrainingData(shards_df, num_tasks, len(labels))
    ) as training_data:
        return [
            BoostedTrees(tuple(features), cuts, trees)
            for trees in fit_boosted_trees(training_data, len(features), settings)
        ]


class _DistributedTrainingData:
    """Training shards cached on the executors. Lost shards are reloaded from the last checkpoint in shared storage.

    Trees added since that checkpoint are sent to the executors on every pass, so adding a tree needs no extra pass.
    """

    def __init__(self, shards_df: DataFrame, num_tasks: int, models: int):
        self._shards = materialize(shards_df).cache()
        self._tasks, self._models = num_tasks, models
        self._collect_budget = max_result_bytes(shards_df.sparkSession) / 2
        self._recent: list[Trees] = []

    def class_sizes(self) -> np.ndarray:
        return self._total(partial(count_classes, self._models))

    def histograms(self, boost_round: Round, nodes: Nodes) -> np.ndarray:
        return self._total(
            lambda shards: boost_round.histograms(
                nodes, map(boost_round.residuals, shards)
            )
        )

    def advance(self, trees: Trees) -> None:
        pending_trees = self._recent = [*self._recent, trees]
        if len(pending_trees) == ROUNDS_PER_CHECKPOINT:
            checkpoint_df = materialize(
                self._shards.mapInArrow(
                    lambda batches: _serialize_shards(
                        _deserialize_shards(batches, pending_trees)
                    ),
                    _SHARD_SCHEMA,
                )
            )
            self.close()
            self._shards, self._recent = checkpoint_df.cache(), []

    def close(self) -> None:
        self._shards.unpersist()

    def _total(self, aggregate: Callable[[Iterable[Shard]], np.ndarray]) -> np.ndarray:
        pending_trees = self._recent

        def aggregate_partition(batches: Batches) -> Batches:
            yield serialize_arrays(
                sums=aggregate(_deserialize_shards(batches, pending_trees))
            )

        zeros = aggregate([])
        max_collect_partitions = max(
            1, min(SUMS_PER_REDUCER, self._collect_budget / zeros.nbytes)
        )
        partial_sums_df = self._shards.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
        num_partitions = self._tasks
        while num_partitions > max_collect_partitions:
            num_partitions = math.ceil(num_partitions / SUMS_PER_REDUCER)
            partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
                _reduce_partition, _SUMS_SCHEMA
            )
        return _sum_batches(partial_sums_df.toArrow().to_batches(), zeros)


def _serialize_shards(shards: Iterable[Shard]) -> Batches:
    return (serialize_arrays(**shard._asdict()) for shard in shards)


def _deserialize_shards(
    batches: Batches, pending_trees: list[Trees]
) -> Iterator[Shard]:
    shards = (Shard(*arrays) for arrays in deserialize_arrays(batches))
    return (
        (shard.after(Trees.chain(pending_trees)) for shard in shards)
        if pending_trees
        else shards
    )


def _sum_batches(
    batches: Batches, total: np.ndarray | None = None
) -> np.ndarray | None:
    for [sums] in deserialize_arrays(batches):
        total = sums.copy() if total is None else np.add(total, sums, out=total)
    return total


def _reduce_partition(batches: Batches) -> Batches:
    if (total := _sum_batches(batches)) is not None:
        yield serialize_arrays(sums=total)


def _estimate_num_tasks(rows: DataFrame, models: int) -> int:
    num_rows = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(
        math.ceil(num_rows * models / MIN_LABELS_PER_TASK), num_cores
    )
    return max(2, target_parallelism, math.ceil(num_rows / MAX_ROWS_PER_TASK))
