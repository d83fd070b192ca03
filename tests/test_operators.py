"""Test operators against brute-force results. Tiny block sizes force the code paths used for large, skewed tables."""

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from daycast.operators import (
    drift,
    fill,
    impute,
    metrics,
    pruning,
    quality,
    ranks,
    splits,
)
from daycast.operators.daily import DailySeries
from daycast.operators.fill import forward_fill, time_blocks
from daycast.operators.keyed import get_top_n_per_key, get_latest_per_key, salted_join
from tests.building import NAN, make_timestamp, day
from tests.comparing import collect_sorted_tuples, assert_same_rows

SERIES = DailySeries(("key",), "date")


def pairwise_auc(cases):
    positives, negatives = (
        [p for _, p, outcome in cases if outcome == label] for label in (1, 0)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        concordant_pairs / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), p := round(rng.random(), 2), int(rng.random() < p))
        for _ in range(600)
    ]
    return [*rows, ("one class", 0.3, 1), ("all tied", 0.5, 1), ("all tied", 0.5, 0)]


@pytest.fixture(scope="module")
def case_rows(spark, cases):
    return spark.createDataFrame(cases, "key string, probability double, outcome int")


@pytest.fixture(scope="module")
def readings():
    """Return rows for four series: one dense, one long and sparse, one short and one all-null."""
    rng = random.Random(5)
    keyed_timestamps = [(1, make_timestamp(9, 2 + n / 900)) for n in range(300)] + [
        (2, make_timestamp(1, 7 * n)) for n in range(150)
    ]
    keyed_timestamps += [(3, make_timestamp(1, n)) for n in range(5)]
    rows = [
        (key, ts, *(rng.random() if rng.random() < p else None for p in (0.5, 0.02)))
        for key, ts in keyed_timestamps
    ]
    return [*rng.sample(rows, len(rows)), (4, make_timestamp(1), None, None)]


@pytest.mark.parametrize("rows_per_block", [20, 10_000])
def test_forward_fill_matches_pandas(spark, readings, rows_per_block):
    df = spark.createDataFrame(
        readings, "key bigint, time timestamp_ntz, a double, b double"
    )
    filled_df = forward_fill(
        df,
        ["a", "b"],
        ["key"],
        ["time"],
        time_blocks(df, "key", "time", rows_per_block),
    )
    pandas_df = pd.DataFrame(readings, columns=df.columns).sort_values(["key", "time"])
    expected = pandas_df.groupby("key")[["a", "b"]].ffill()
    expected["filled_count"] = (expected.notna() & pandas_df[["a", "b"]].isna()).sum(
        axis=1
    )
    np.testing.assert_array_equal(
        np.array([row[2:] for row in collect_sorted_tuples(filled_df)], float),
        expected.to_numpy(float),
    )


def test_time_blocks_respect_size_limit_and_do_not_split_short_series(spark, readings):
    df = spark.createDataFrame(
        readings, "key bigint, time timestamp_ntz, a double, b double"
    )
    blocks = (
        df.groupBy("key", time_blocks(df, "key", "time", rows_per_block=20))
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) <= 20
    assert [block["count"] for block in blocks if block.key == 3] == [5]
    assert time_blocks(df, "key", "time") is None


def test_time_blocks_respect_size_limit_for_subsecond_bursts(spark):
    timestamps = [
        make_timestamp(1) + datetime.timedelta(microseconds=7 * n) for n in range(500)
    ] + [make_timestamp(2), make_timestamp(900), None]
    df = spark.createDataFrame(
        [(1, ts) for ts in timestamps], "key bigint, time timestamp_ntz"
    )
    blocks = (
        df.dropna()
        .groupBy(time_blocks(df, "key", "time", rows_per_block=40))
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) <= 40


def test_time_blocks_split_duplicate_timestamps_by_secondary_sort_key(spark):
    rng = random.Random(8)
    timestamps = [make_timestamp(1, 5)] * 200 + [
        make_timestamp(1, rng.uniform(0, 9)) for _ in range(100)
    ]
    rows = [
        (1, ts, n, rng.choice((None, n)))
        for ts, n in zip(timestamps, rng.sample(range(10**12), len(timestamps)))
    ]
    df = spark.createDataFrame(
        rows, "key bigint, time timestamp_ntz, id bigint, v bigint"
    )
    block_col = time_blocks(df, "key", "time", rows_per_block=30, then_by="id")
    order_by = ["time", "id"]
    assert df.groupBy(block_col).count().agg(F.max("count")).first()[0] <= 30
    assert_same_rows(
        forward_fill(df, ["v"], ["key"], order_by, block_col),
        forward_fill(df, ["v"], ["key"], order_by),
    )


def test_forward_fill_is_unchanged_when_max_listed_series_is_exceeded(
    spark, readings, monkeypatch
):
    monkeypatch.setattr(fill, "MAX_LISTED_SERIES", 0)
    df = spark.createDataFrame(
        readings, "key bigint, time timestamp_ntz, a double, b double"
    )
    blockwise_df = forward_fill(
        df, ["a", "b"], ["key"], ["time"], time_blocks(df, "key", "time", 20)
    )
    assert_same_rows(blockwise_df, forward_fill(df, ["a", "b"], ["key"], ["time"]))


@pytest.mark.parametrize(
    ("at_most", "expected"),
    [
        (1, [(1, 90)]),
        (2, [(1, 9), (90, 90)]),
        (3, [(1, 4), (9, 9), (90, 90)]),
        (9, [(1, 2), (4, 4), (9, 9), (90, 90)]),
    ],
)
def test_covering_ranges_exclude_largest_gaps(at_most, expected):
    assert pruning.compute_covering_ranges([1, 2, 4, 9, 90], at_most) == expected


def test_date_pruning_selects_only_days_affected_by_late_arriving_rows(spark):
    history_df = spark.createDataFrame(
        [(make_timestamp(n, hour),) for n in range(1, 40) for hour in (0, 23.99)],
        "time timestamp_ntz",
    )
    incoming_df = spark.createDataFrame(
        [(make_timestamp(3, 5),), (make_timestamp(30),), (None,)], history_df.schema
    )
    actual = collect_sorted_tuples(
        pruning.Days.of(incoming_df, "time", margin_days=1).filter(history_df, "time")
    )
    assert actual == [
        (make_timestamp(n, hour),) for n in (2, 3, 4, 29, 30, 31) for hour in (0, 23.99)
    ]
    assert (
        pruning.Days.of(incoming_df.limit(0), "time").filter(history_df, "time").count()
        == 0
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(500).selectExpr("id", "least(id, 3) AS key")
    summary_df = spark.createDataFrame(
        [(1, "small"), (3, "huge"), (9, "absent")], "key bigint, size string"
    )
    assert_same_rows(
        salted_join(skewed_df, summary_df, ["key"], spread_by=["id"]),
        skewed_df.join(summary_df, "key"),
    )


def test_consecutive_day_runs_split_at_gaps_and_series_boundaries(spark):
    df = spark.createDataFrame(
        [(1, day(n)) for n in (1, 2, 3, 5)] + [(2, day(4))], "key int, date date"
    )
    assert collect_sorted_tuples(SERIES.runs(df)) == [
        (1, day(1), day(3), 3),
        (1, day(5), day(5), 1),
        (2, day(4), day(4), 1),
    ]


def test_psi_distinguishes_drift_from_noise(spark):
    df = spark.range(8_000).selectExpr(
        "id < 4000 AS old",
        "randn(1) AS same",
        "randn(2) + int(NOT old) AS moved",
        "IF(old, 1D, NULL) AS lost",
    )
    drift_by_feature = {
        row.feature: row
        for row in drift.compute_psi(df, df.columns[1:], col("old")).collect()
    }
    # Two unit-variance normals whose means differ by 1 have a PSI of 1; decile binning captures nearly all of it.
    assert (
        drift_by_feature["same"].psi < 0.02
        and 0.8 < drift_by_feature["moved"].psi < 1.1 < drift_by_feature["lost"].psi
    )
    assert (
        drift_by_feature["lost"].baseline_missing,
        drift_by_feature["lost"].current_missing,
    ) == (0, 1)


def test_deduplication_keeps_entire_latest_row(spark):
    df = spark.createDataFrame(
        [(1, 1, 9, 5.0), (1, 2, 1, None), (1, 2, 1, None)],
        "key int, a int, b int, v float",
    )
    assert collect_sorted_tuples(get_latest_per_key(df, ["key"], ["a"])) == [
        (1, 2, 1, None)
    ]
    assert collect_sorted_tuples(get_latest_per_key(df, ["key"], ["a", "b"])) == [
        (1, 2, 1, None)
    ]
    assert collect_sorted_tuples(get_top_n_per_key(df, ["key"], ["b"], 2), "b") == [
        (1,),
        (9,),
    ]


def test_calendar_windows_handle_gaps_and_nulls(spark):
    values_by_day = {1: 1.0, 2: 2.0, 3: 6.0, 5: 4.0, 6: None, 7: 1.0}
    df = spark.createDataFrame(
        [(1, day(n), v) for n, v in values_by_day.items()],
        "key int, date date, v double",
    )
    windowed_df = df.select(
        "date",
        SERIES.days_earlier("v", 2).alias("a"),
        SERIES.rolling(avg, "v", 3).alias("b"),
    )
    expected = [
        (None, None),
        (None, None),
        (1.0, 3.0),
        (6.0, None),
        (None, None),
        (4.0, None),
    ]
    assert [row[1:] for row in collect_sorted_tuples(windowed_df)] == expected
    assert collect_sorted_tuples(SERIES.densify(df), "date", "v") == [
        (day(n), values_by_day.get(n)) for n in range(1, 8)
    ]
    assert collect_sorted_tuples(SERIES.gaps(df)) == [(1, day(4), day(4), 1)]


@pytest.mark.parametrize("values_per_block", [None, 7])
def test_auc_matches_pairwise_reference(case_rows, cases, values_per_block):
    actual = dict(
        collect_sorted_tuples(
            metrics.evaluate(case_rows, ["key"], values_per_block), "key", "roc_auc"
        )
    )
    expected = {
        key: pairwise_auc([case for case in cases if case[0] == key])
        for key in {case[0] for case in cases}
    }
    assert actual == pytest.approx(expected)


def test_blockwise_threshold_sweep_matches_brute_force_counts(case_rows, cases):
    sweep_df = metrics.threshold_sweep(case_rows, ["key"], values_per_block=7)
    assert_same_rows(
        sweep_df, metrics.threshold_sweep(case_rows, ["key"], values_per_block=None)
    )
    rows = sweep_df.where("key = 'a'").collect()
    for row in rows:
        predicted_positive_labels = [
            outcome for key, p, outcome in cases if key == "a" and p >= row.threshold
        ]
        assert (row.tp, row.fp) == (
            sum(predicted_positive_labels),
            len(predicted_positive_labels) - sum(predicted_positive_labels),
        )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: (row.f1, row.threshold))
    ]


@pytest.mark.parametrize(
    "probability", ["0.5 + 1e-9 * score", "round(score)", "pow(score / 2, 9)"]
)
def test_approx_auc_stays_within_error_bound_for_clustered_scores(spark, probability):
    df = spark.range(40_000).selectExpr(
        "1 AS key", "int(rand(1) < 0.1) AS outcome", "rand(2) AS noise"
    )
    scored_df = df.selectExpr("*", "noise + 0.3 * outcome AS score").selectExpr(
        "*", f"{probability} AS probability"
    )
    exact = metrics.evaluate(scored_df, ["key"]).first()
    estimate = metrics.compute_approx_auc(scored_df, ["key"]).first()
    assert (estimate.positives, estimate.negatives) == (
        exact.positives,
        exact.negatives,
    )
    assert estimate.roc_auc == pytest.approx(exact.roc_auc, abs=0.003)


def test_approx_auc_matches_pairwise_reference_for_small_groups(case_rows, cases):
    for key, auc in collect_sorted_tuples(
        metrics.compute_approx_auc(case_rows, ["key"]), "key", "roc_auc"
    ):
        assert auc == pytest.approx(
            pairwise_auc([case for case in cases if case[0] == key]), abs=0.003
        )


@pytest.mark.parametrize("values_per_block", [9, 10_000])
def test_quantile_cuts_are_exact_order_statistics(spark, values_per_block):
    rng = random.Random(1)
    values = [float(rng.randint(-40, 40)) for _ in range(203)]
    df = spark.createDataFrame(
        [(value, None) for value in (*values, None)], "a float, b float"
    )
    expected = {sorted(values)[math.ceil(k * len(values) / 8) - 1] for k in range(1, 8)}
    assert collect_sorted_tuples(
        ranks.compute_quantile_cuts(df, ["a", "b"], 8, values_per_block)
    ) == [("a", v) for v in sorted(expected)]


def test_imputation_uses_lower_median_and_adds_missing_indicators(spark):
    df = spark.createDataFrame(
        [(value, None) for value in (1.0, 2.0, 8.0, 9.0, None)], "a float, b float"
    )
    medians = impute.compute_exact_medians(df, ["a", "b"])
    assert medians == {"a": 2.0, "b": None}
    assert collect_sorted_tuples(
        impute.impute_with_indicators(df, medians).where("a = 2")
    ) == [(2.0, None, 0, 1), (2.0, None, 1, 1)]


def test_range_checks_accept_boundary_and_missing_values(spark):
    df = spark.createDataFrame(
        list(zip([0.01, 500.0, 0.009, 501.0, None, NAN])), "v float"
    )
    rules = [
        quality.between("v", 0.01, 500),
        quality.between("v", 0),
        quality.not_null("v"),
        quality.exists("w"),
    ]
    columns = (
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    )
    assert [
        tuple(row)
        for row in quality.run_quality_checks(df, rules).select(*columns).collect()
    ] == [
        (6, 2, 2, 50.0, False),
        (6, 2, 0, 0.0, True),
        (6, 2, 2, pytest.approx(100 / 3), False),
        (None, None, None, None, False),
    ]


def test_row_count_and_column_checks_raise_descriptive_errors(spark):
    df = spark.range(3)
    quality.require_row_count(df, "Window", at_least=3, at_most=3)
    with pytest.raises(
        quality.DataQualityError, match="Window has 3 rows but needs at least 7"
    ):
        quality.require_row_count(df, "Window", at_least=7)
    with pytest.raises(quality.DataQualityError, match="more than 1"):
        quality.require_row_count(df, "Window", at_most=1)
    with pytest.raises(quality.DataQualityError, match="absent: a, b"):
        quality.require_columns(df, ["a", "id", "b"])


def test_ratio_split_keeps_each_date_in_one_subset(spark):
    df = spark.createDataFrame(
        [(day(n),) for n in (1, 1, 2, 3, 3, 4, 5, 5, 5, 6)], "date date"
    )
    cutoff = splits.cutoff_date(df, "date")
    assert cutoff == day(5)
    assert (
        splits.validate_split(splits.split_by_cutoff(df, "date", cutoff), "date")[
            "train_rows"
        ]
        == 6
    )


def test_validate_split_rejects_overlapping_dates(spark):
    df = spark.createDataFrame(
        [(day(2), "train"), (day(2), "test")], "date date, subset string"
    )
    with pytest.raises(quality.DataQualityError, match="testing starts"):
        splits.validate_split(df, "date")
