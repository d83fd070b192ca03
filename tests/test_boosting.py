"""Tests for gradient boosting: brute-force parity, holdout performance, repartitioning and partition loss."""

import json
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    rand,
    spark_partition_id,
    when,
)

from daycast.models import boosting, in_task, training
from daycast.models.boosting import LEAF_STEP
from daycast.models.scoring import (
    STAGES_PER_TASK,
    staged_counts,
    with_all_model_probabilities,
    with_probability,
)
from daycast.models.settings import BoostSettings
from daycast.models.shards import ROW_HASH
from daycast.models.training import fit_models
from daycast.models.trees import MISSING_BIN, BoostedTrees, sigmoid, to_bins
from daycast.operators.quality import DataQualityError
from tests.comparing import collect_sorted_tuples

FEATURES = ("a", "b", "c", "noise")
KEYS = ("key", "id")
SMALL_BOOST_SETTINGS = BoostSettings(trees=12, depth=3, learning_rate=0.2, l2=1.0)
UNSAMPLED_BOOST_SETTINGS = replace(SMALL_BOOST_SETTINGS, trees=5, max_rows=None)


def make_data(num_rows, seed=0):
    """Generate features, labels and log-odds. The odds rise with a, when a is missing, and when b and c are both high."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 6, (len(FEATURES), num_rows)).astype(np.float32)
    values[rng.random(values.shape) < 0.15] = np.nan
    log_odds = (
        np.nan_to_num(values[0], nan=6) * 0.7
        + 2.5 * ((values[1] > 2) & (values[2] > 2))
        - 4
    )
    return values, (rng.random(num_rows) < sigmoid(log_odds)).astype(np.int32), log_odds


def to_spark_df(spark, values, labels):
    columns = {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(FEATURES, values)
    }
    table = pa.table(
        {
            "key": np.ones(len(labels), int),
            "id": np.arange(len(labels)),
            **columns,
            "y": labels,
        }
    )
    return spark.createDataFrame(table)


def make_hashed_table(num_rows, seed):
    values, labels, _ = make_data(num_rows, seed)
    columns = {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(FEATURES, values * (1 + seed))
    }
    hashes = np.random.default_rng(seed).integers(2**63, size=num_rows)
    return pa.table(
        {
            **columns,
            "y": labels,
            "other": pa.array(1 - labels, mask=values[1] > 3),
            ROW_HASH: hashes,
        }
    )


def brute_force_boosting(values, labels, settings):
    """Return probabilities and split gains from a reference booster that tries every threshold and missing-value direction."""
    weight = np.where(labels == 1, (labels == 0).sum() / (labels == 1).sum(), 1)
    log_odds, gains = np.zeros(len(labels)), []
    split_masks = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for column in values
        for threshold in range(-1, 6)
        for missing_left in (True, False)
    ]

    def score_node(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + settings.l2)

    def grow_tree(rows, depth):
        splits = [(rows & left, rows & ~left) for left in split_masks]
        valid_splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= settings.min_child_weight
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if (
            depth
            and best_split
            and sum(map(score_node, best_split)) > score_node(rows) + 1e-6
        ):
            gains.append(sum(map(score_node, best_split)) - score_node(rows))
            return sum(grow_tree(child, depth - 1) for child in best_split)
        leaf_value = (
            -settings.learning_rate
            * gradient[rows].sum()
            / (hessian[rows].sum() + settings.l2)
        )
        return rows * round(leaf_value / LEAF_STEP) * LEAF_STEP

    for _ in range(settings.trees):
        probability = sigmoid(log_odds)
        gradient, hessian = weight * (probability - labels), weight * probability * (
            1 - probability
        )
        log_odds += grow_tree(np.ones(len(labels), bool), settings.depth)
    return sigmoid(log_odds), sorted(gains)


def auc(scores, labels):
    difference = scores[labels == 1][:, None] - scores[labels == 0]
    return np.mean((difference > 0) + (difference == 0) / 2)


@pytest.fixture(scope="module")
def rows(spark):
    return to_spark_df(spark, *make_data(5_000)[:2])


@pytest.fixture(scope="module")
def model(rows):
    return fit_models(rows, FEATURES, ["y"], KEYS, SMALL_BOOST_SETTINGS)[0]


@pytest.fixture(scope="module")
def short_model(rows):
    return fit_models(
        rows,
        FEATURES,
        ["y"],
        KEYS,
        replace(SMALL_BOOST_SETTINGS, trees=UNSAMPLED_BOOST_SETTINGS.trees),
    )[0]


@pytest.mark.parametrize(
    "settings",
    [
        BoostSettings(trees=40),
        replace(SMALL_BOOST_SETTINGS, trees=5),
        UNSAMPLED_BOOST_SETTINGS,
    ],
)
def test_boosting_matches_brute_force_reference(spark, settings):
    values, labels, _ = make_data(900)
    settings = replace(settings, row_sample=1.0, feature_sample=1.0)
    [fitted] = fit_models(
        to_spark_df(spark, values, labels), FEATURES, ["y"], KEYS, settings
    )
    probabilities, gains = brute_force_boosting(values, labels, settings)
    np.testing.assert_allclose(fitted.probability(values), probabilities, atol=2e-4)
    np.testing.assert_allclose(
        np.sort(fitted.trees.gain[fitted.trees.gain > 0]), gains, rtol=2e-3, atol=2e-3
    )
    assert len(fitted.importance()) >= 3


def test_max_rows_limits_training_sample_size(rows, model):
    [sampled] = fit_models(
        rows, FEATURES, ["y"], KEYS, replace(SMALL_BOOST_SETTINGS, max_rows=1_000)
    )
    # Split gain is proportional to the row count.
    assert sampled.trees.gain[:, 0].sum() / model.trees.gain[
        :, 0
    ].sum() == pytest.approx(1_000 / 5_000, rel=0.25)


def test_holdout_auc_is_near_optimal(rows):
    [fitted] = fit_models(rows, FEATURES, ["y"], KEYS, BoostSettings(trees=100))
    values, labels, true_log_odds = make_data(3_000, seed=1)
    assert auc(fitted.probability(values), labels) > auc(true_log_odds, labels) - 0.015
    ranking = [entry["feature"] for entry in fitted.importance()]
    assert ranking[0] == "a" and set(ranking[:3]) == {"a", "b", "c"}


@pytest.mark.parametrize("max_rows", [None, 5_000])
def test_model_is_independent_of_partitioning_and_other_labels(
    rows, short_model, monkeypatch, max_rows
):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 500)
    monkeypatch.setattr(training, "SUMS_PER_REDUCER", 4)
    shuffled_df = rows.orderBy(rand(1)).withColumn(
        "other", when(col("b") > 1, 1 - col("y"))
    )
    _, refitted = fit_models(
        shuffled_df,
        FEATURES,
        ["other", "y"],
        KEYS,
        replace(UNSAMPLED_BOOST_SETTINGS, max_rows=max_rows),
    )
    assert refitted.to_record() == short_model.to_record()


def test_histograms_are_reduced_on_executors_when_too_large_to_collect(
    rows, short_model, monkeypatch
):
    monkeypatch.setattr(training, "max_result_bytes", lambda _: 1)
    assert (
        fit_models(rows, FEATURES, ["y"], KEYS, UNSAMPLED_BOOST_SETTINGS)[0].to_record()
        == short_model.to_record()
    )


def test_training_recovers_from_losing_all_cached_shards(
    rows, short_model, monkeypatch
):
    original_total = training._DistributedTrainingData._total

    def unpersist_and_aggregate(self, measure):
        self._shards.unpersist(blocking=True)
        return original_total(self, measure)

    monkeypatch.setattr(training, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        training._DistributedTrainingData, "_total", unpersist_and_aggregate
    )
    assert (
        fit_models(rows, FEATURES, ["y"], KEYS, UNSAMPLED_BOOST_SETTINGS)[0].to_record()
        == short_model.to_record()
    )


@pytest.mark.parametrize("sizes", [(12, 40, 150, 300), (30, 4_000)])
def test_batched_split_search_matches_individual_fits(monkeypatch, sizes):
    tables = [
        (make_hashed_table(size, seed), ["y", "other"][: 1 + seed % 2])
        for seed, size in enumerate(sizes)
    ]
    individual = [
        model
        for table, labels in tables
        for model in in_task.fit_table(table, FEATURES, labels, SMALL_BOOST_SETTINGS)
    ]
    monkeypatch.setattr(
        boosting, "_best_splits", search_spy := Mock(wraps=boosting._best_splits)
    )
    batched = in_task.fit_tables(tables, FEATURES, SMALL_BOOST_SETTINGS)
    assert [model.to_record() for model in batched] == [
        model.to_record() for model in individual
    ]
    assert (
        search_spy.call_count <= SMALL_BOOST_SETTINGS.trees * SMALL_BOOST_SETTINGS.depth
    )


@pytest.mark.parametrize("l2", [0.01, 1.0, 1000.0])
def test_gain_bound_pruning_matches_exhaustive_search(monkeypatch, l2):
    tables = [
        (make_hashed_table(size, seed), ["y", "other"])
        for seed, size in enumerate([15, 60, 200, 700, 3_000])
    ]
    settings = BoostSettings(trees=40, l2=l2)
    pruned = in_task.fit_tables(tables, FEATURES, settings)
    monkeypatch.setattr(
        boosting,
        "_gain_bounds",
        lambda cumulative_sums, _: np.full(cumulative_sums.shape[1:3], np.inf),
    )
    exhaustive = in_task.fit_tables(tables, FEATURES, settings)
    assert [model.to_record() for model in pruned] == [
        model.to_record() for model in exhaustive
    ]


def test_probability_is_one_half_without_rows_or_labels(rows):
    values = make_data(5)[0]
    for train_df in (rows.limit(0), rows.withColumn("y", lit(None).cast("int"))):
        assert (
            fit_models(train_df, FEATURES, ["y"], KEYS, SMALL_BOOST_SETTINGS)[0]
            .probability(values)
            .tolist()
            == [0.5] * 5
        )


def test_routing_matches_per_row_tree_traversal(model):
    bins = to_bins(make_data(61, seed=4)[0], model.cuts)
    trees = model.trees

    def find_leaf(tree, row):
        node = 0
        for _ in range(trees.depth):
            bin_id = bins[trees.feature[tree, node], row]
            go_right = (
                trees.missing_right[tree, node]
                if bin_id == MISSING_BIN
                else bin_id > trees.last_left_bin[tree, node]
            )
            node = 2 * node + 1 + int(go_right)
        return node - trees.feature.shape[1]

    assert trees.missing_right.any()
    expected = [
        [find_leaf(tree, row) for row in range(bins.shape[1])]
        for tree in range(SMALL_BOOST_SETTINGS.trees)
    ]
    assert trees.route(bins, trees.depth).tolist() == expected


def test_json_round_trip_preserves_predictions(model):
    values = make_data(200, seed=2)[0]
    restored = BoostedTrees.from_record(json.loads(json.dumps(model.to_record())))
    np.testing.assert_array_equal(
        restored.probability(values), model.probability(values)
    )


def test_scoring_resolves_columns_by_name_and_models_by_key(spark, model):
    values, labels, _ = make_data(300, seed=3)
    values[:, 0], values[:, 1] = np.nan, np.inf
    test_df = to_spark_df(spark, values, labels)
    reordered_df = test_df.select(*reversed(test_df.columns)).withColumn(
        "choice", expr("IF(id < 299, 4, 5)")
    )
    scored = collect_sorted_tuples(
        with_probability(reordered_df, {4: model}, "choice"), "id", "probability"
    )
    assert [probability for _, probability in scored] == [
        *model.probability(values)[:-1],
        None,
    ]
    assert (
        collect_sorted_tuples(
            with_all_model_probabilities(reordered_df, {4: model}, "model"),
            "id",
            "probability",
        )[:-1]
        == scored[:-1]
    )

    eval_df = test_df.withColumnRenamed("y", "outcome").coalesce(1)
    last_stage_df = staged_counts(eval_df, model).where(
        col("tree_count") == SMALL_BOOST_SETTINGS.trees
    )
    scores = model.probability(values)
    expected = [
        (score, labels[scores == score].sum(), (1 - labels)[scores == score].sum())
        for score in np.unique(scores)
    ]
    assert (
        collect_sorted_tuples(last_stage_df, "probability", "positives", "negatives")
        == expected
    )
    with pytest.raises(DataQualityError, match="noise"):
        with_probability(reordered_df.drop("noise"), {4: model}, "choice")


def test_staged_counts_count_each_stage_once_and_limit_stages_per_task(rows, model):
    values, labels, _ = make_data(5_000)
    counts_df = staged_counts(
        rows.withColumnRenamed("y", "outcome").repartition(5), model
    )
    expected = [
        (
            tree_count,
            score,
            labels[scores == score].sum(),
            (1 - labels)[scores == score].sum(),
        )
        for tree_count, scores in enumerate(
            sigmoid(model.staged_log_odds(values)), start=1
        )
        for score in np.unique(scores)
    ]
    assert (
        collect_sorted_tuples(
            counts_df, "tree_count", "probability", "positives", "negatives"
        )
        == expected
    )
    stages_df = counts_df.groupBy(spark_partition_id()).agg(
        count_distinct("tree_count").alias("stages")
    )
    assert (
        max(row.stages for row in stages_df.collect())
        <= STAGES_PER_TASK
        < SMALL_BOOST_SETTINGS.trees
    )
