"""Score DataFrames with fitted models in Arrow batches, without shuffling the input rows.

Models are serialized in the task closure. Their size depends only on tree count and depth, and is about 60 KB each.
"""

import itertools
import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    try_divide,
)

from daycast.models.shards import serialize_arrays, deserialize_arrays
from daycast.models.trees import BoostedTrees, chunks, sigmoid, to_bins, to_matrix
from daycast.operators.quality import require_columns

# One million rows at the default Arrow batch size, buffered as one byte per feature.
BATCHES_PER_COUNT = 100
STAGES_PER_TASK = 8


def with_probability(
    df: DataFrame, models: Mapping[int, BoostedTrees], model_key_col: str
) -> DataFrame:
    """Add a ``probability`` from the model selected by the integer column ``model_key_col``, or null if none matches."""

    @arrow_udf("double")
    def predict(inputs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(inputs)
        model_keys = batch[model_key_col].to_numpy(zero_copy_only=False)
        probabilities = np.full(len(batch), np.nan)
        for key, model in models.items():
            probabilities[model_keys == key] = _predict_probability(
                model, batch.filter(model_keys == key)
            )
        return pa.array(probabilities, from_pandas=True)

    return df.withColumn(
        "probability",
        predict(struct(model_key_col, *_get_required_features(df, models.values()))),
    )


def with_all_model_probabilities(
    df: DataFrame, models: Mapping[int, BoostedTrees], model_key_col: str
) -> DataFrame:
    """Return one row per input row and model, with the model's key in ``model_key_col`` and its ``probability``.

    Each model selects its features by name, so column order does not matter.
    """

    @arrow_udf("array<double>")
    def predict_all(inputs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(inputs)
        return _to_list_array(
            np.stack([_predict_probability(model, batch) for model in models.values()])
        )

    probability_by_model = map_from_arrays(
        lit(list(models)),
        predict_all(struct(*_get_required_features(df, models.values()))),
    )
    return df.select(
        "*", explode(probability_by_model).alias(model_key_col, "probability")
    )


def staged_counts(labelled_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each ``probability`` predicted by the first ``tree_count`` trees.

    Returns one row per boosting stage and score. Scores are quantized, so the rows per stage are bounded by the score
    range regardless of input size. Map tasks emit partial counts as arrays, and each reduce task merges only a few
    boosting stages, so no task holds the scores of all stages in memory.
    """

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        binned = (
            (to_bins(to_matrix(batch, model.features), model.cuts), batch["outcome"])
            for batch in batches
        )
        for batch_group in itertools.batched(binned, BATCHES_PER_COUNT):
            bins, outcomes = (
                np.concatenate(arrays, axis=-1) for arrays in zip(*batch_group)
            )
            log_odds = np.zeros(len(outcomes), np.float32)
            positive_indices = np.flatnonzero(outcomes)
            for tree_count, tree in enumerate(
                model.trees.deal(len(model.trees.leaf)), start=1
            ):
                log_odds += tree.contributions(bins)[0]
                scores, totals = np.unique(log_odds, return_counts=True)
                positive_scores, positives = np.unique(
                    log_odds.take(positive_indices), return_counts=True
                )
                counts = np.zeros((2, len(scores)), np.min_scalar_type(totals.max()))
                counts[0, np.searchsorted(scores, positive_scores)], counts[1] = (
                    positives,
                    totals,
                )
                stage = pa.array([tree_count], pa.int32())
                yield serialize_arrays(scores=scores, counts=counts).append_column(
                    "tree_count", stage
                )

    input_df = labelled_df.select(
        "outcome", *_get_required_features(labelled_df, [model])
    )
    num_partitions = math.ceil(len(model.trees.leaf) / STAGES_PER_TASK)
    return (
        input_df.mapInArrow(
            compute_partial_counts, "scores binary, counts binary, tree_count int"
        )
        .repartitionById(num_partitions, col("tree_count") % num_partitions)
        .mapInArrow(
            _merge_stage_counts,
            "tree_count int, probability double, positives long, negatives long",
        )
    )


def staged_log_loss(
    labelled_df: DataFrame, model: BoostedTrees, positive_weight: float
) -> DataFrame:
    """Compute the weighted mean ``log_loss`` against ``outcome`` per ``tree_count``. Empty input yields no rows."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in chunks(batch)):
            log_odds = model.staged_log_odds(to_matrix(chunk, model.features))
            is_positive = chunk["outcome"].to_numpy() == 1
            weights = np.where(is_positive, positive_weight, 1.0)
            losses = (
                -np.log(sigmoid(np.where(is_positive, log_odds, -log_odds))) @ weights
            )
            tree_counts = np.arange(1, len(losses) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "tree_count": tree_counts,
                    "loss": losses,
                    "weight": [weights.sum()] * len(losses),
                }
            )

    return (
        labelled_df.select("outcome", *_get_required_features(labelled_df, [model]))
        .mapInArrow(compute_partial_sums, "tree_count int, loss double, weight double")
        .groupBy("tree_count")
        .agg(try_divide(F.sum("loss"), F.sum("weight")).alias("log_loss"))
    )


def _merge_stage_counts(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Merge partial aggregates, each holding one stage's distinct scores with their positive and total counts."""
    counts_by_stage = {}
    empty_counts = (np.zeros(0, np.float32), np.zeros((2, 0), np.int64))
    for batch in batches:
        partials = deserialize_arrays([batch.select(["scores", "counts"])])
        for tree_count, partial in zip(batch["tree_count"].to_pylist(), partials):
            accumulated = counts_by_stage.get(tree_count, empty_counts)
            scores = np.union1d(accumulated[0], partial[0])
            counts = np.zeros((2, len(scores)), np.int64)
            for source_scores, source_counts in (accumulated, partial):
                counts[
                    :, np.searchsorted(scores, source_scores)
                ] += source_counts.astype(np.int64)
            counts_by_stage[tree_count] = scores, counts
    for tree_count, (scores, (positives, totals)) in counts_by_stage.items():
        columns = [
            np.full(len(scores), tree_count, np.int32),
            sigmoid(scores),
            positives,
            totals - positives,
        ]
        yield pa.record_batch(
            columns, ["tree_count", "probability", "positives", "negatives"]
        )


def _get_required_features(df: DataFrame, models: Iterable[BoostedTrees]) -> list[str]:
    """Return the distinct feature columns used by the models. Raises if any are missing from ``df``."""
    features = list(dict.fromkeys(name for model in models for name in model.features))
    require_columns(df, features)
    return features


def _predict_probability(model: BoostedTrees, batch: pa.RecordBatch) -> np.ndarray:
    return np.concatenate(
        [
            [],
            *(
                model.probability(to_matrix(chunk, model.features))
                for chunk in chunks(batch)
            ),
        ]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), np.int32), matrix.T.ravel()
    )
