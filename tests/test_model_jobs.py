"""Tests for training, diagnostics and inference. Counts must match exactly; metrics are compared to a baseline."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull

from daycast.domain import HORIZONS
from daycast.models.in_task import fit_table
from daycast.models.settings import DEFAULT_SETTINGS, BoostSettings
from daycast.models.shards import ROW_HASH
from daycast.plans import diagnostics, inference, inference_sql
from daycast.recipes import STORM, STORM_WITH_SOLAR
from daycast.steps.documents import get_published_documents
from daycast.steps.modelling import load_models
from daycast.store import FeatureStore
from daycast.store.registry import ModelRegistry
from daycast.workspace import Workspace
from tests.comparing import collect_sorted_tuples, assert_same_rows, run_sql
from tests.scoring import (
    CLASS_COUNT_COLUMNS,
    FAST_BOOST_SETTINGS,
    class_counts,
    to_sorted_pandas,
    load_labelled_days,
    rank_auc,
    score_pandas_frame,
)


@pytest.fixture(scope="module")
def sample_days(sample_dir):
    return load_labelled_days(sample_dir)


def compute_min_auc_by_horizon(labelled_pdf):
    """Return the minimum acceptable AUC per horizon: the test-set AUC of the daily mean Kp baseline minus 0.07."""
    test_pdf = labelled_pdf[labelled_pdf.subset == "test"]
    return [
        rank_auc(test_pdf.kp_mean, test_pdf[f"y_{horizon}"]) - 0.07
        for horizon in HORIZONS
    ]


def test_default_l2_has_best_validation_auc(sample_days):
    pdf = sample_days[sample_days.subset == "train"].sort_values(
        "obs_date", kind="stable"
    )
    pdf[ROW_HASH] = np.random.default_rng(0).integers(2**62, size=len(pdf))
    is_validation = pdf.obs_date >= pdf.obs_date.iloc[len(pdf) * 4 // 5]
    labels = [f"y_{h}" for h in HORIZONS]
    train_table = pa.Table.from_pandas(pdf[~is_validation])
    validation_pdf = pdf[is_validation]

    def compute_mean_auc(l2):
        models = fit_table(
            train_table, STORM.features, labels, replace(DEFAULT_SETTINGS, l2=l2)
        )
        scores = (
            pd.Series(score_pandas_frame(model, validation_pdf), validation_pdf.index)
            for model in models
        )
        return np.mean(
            [
                rank_auc(score, validation_pdf[label])
                for score, label in zip(scores, labels)
            ]
        )

    assert max((1, 100, 1_000, 10_000), key=compute_mean_auc) == DEFAULT_SETTINGS.l2


def test_daily_inference_has_no_training_serving_skew(spark, awkward_dir, store_dir):
    workspace = Workspace(spark, awkward_dir, store_dir)
    models = load_models(workspace, STORM, settings=FAST_BOOST_SETTINGS)
    result_df = inference.daily_inference(spark, awkward_dir, store_dir)
    forecasts_pdf = to_sorted_pandas(result_df, "site_id", "horizon_days")

    windows_pdf = run_sql(
        inference_sql.INFERENCE_REFRESH_WINDOW, awkward_dir
    ).to_pandas()
    latest_dates_pdf = windows_pdf.groupby("site_id", as_index=False).obs_date.max()
    features_pdf = latest_dates_pdf.merge(
        to_sorted_pandas(
            STORM.labelled_rows(workspace.store, workspace.read), "site_id"
        )
    )
    assert len(forecasts_pdf) == 5 * len(latest_dates_pdf) > 0
    for horizon, horizon_pdf in forecasts_pdf.groupby("horizon_days"):
        assert list(horizon_pdf.target_date) == [
            date + pd.Timedelta(days=horizon) for date in latest_dates_pdf.obs_date
        ]
        np.testing.assert_array_equal(
            horizon_pdf.probability,
            score_pandas_frame(models[horizon].model, features_pdf),
        )

    assert_same_rows(
        inference.daily_inference(spark, awkward_dir, store_dir, model_version=1),
        result_df,
    )
    assert workspace.store.read("storm_predictions").count() == len(forecasts_pdf)
    assert get_published_documents(
        workspace.store, "predictions"
    ).read().count() == len(latest_dates_pdf)
    assert (
        get_published_documents(workspace.store, "context")
        .read()
        .first()
        .context[0]
        .geomagnetic.kp_max
        is not None
    )


def test_solar_inference_scores_every_site_with_saved_threshold(
    spark, awkward_dir, store_dir
):
    workspace = Workspace(spark, awkward_dir, store_dir)
    models = load_models(workspace, STORM_WITH_SOLAR, settings=FAST_BOOST_SETTINGS)
    ModelRegistry(workspace.store).register(replace(models[2], threshold=0.0))
    forecasts_pdf = to_sorted_pandas(
        inference.daily_inference_solar(spark, awkward_dir, store_dir),
        "site_id",
        "horizon_days",
    )
    history_pdf = to_sorted_pandas(
        STORM_WITH_SOLAR.labelled_rows(workspace.store, workspace.read),
        "site_id",
        "obs_date",
    )
    latest_pdf = history_pdf.groupby("site_id").tail(1)
    assert len(models[1].model.features) == 40 and len(forecasts_pdf) == 5 * len(
        latest_pdf
    )
    for horizon, horizon_pdf in forecasts_pdf.groupby("horizon_days"):
        assert list(horizon_pdf.scored_date) == list(latest_pdf.obs_date)
        np.testing.assert_array_equal(
            horizon_pdf.probability,
            score_pandas_frame(models[horizon].model, latest_pdf),
        )
        assert list(horizon_pdf.prediction) == list(
            horizon_pdf.probability >= (0.0 if horizon == 2 else 0.5)
        )


def test_backtest_trains_only_on_labels_known_before_each_quarter(
    spark, sample_dir, sample_days
):
    results_df = diagnostics.walk_forward_backtest(
        spark, sample_dir, settings=BoostSettings(trees=20)
    )
    quarters_pdf = to_sorted_pandas(results_df, "quarter_start").set_index(
        "quarter_start"
    )
    labelled_pdf = sample_days.assign(
        known_on=sample_days.groupby("site_id").obs_date.shift(-1)
    ).dropna(subset="y_1")
    quarter_starts = (
        pd.to_datetime(labelled_pdf.obs_date).dt.to_period("Q").dt.start_time.dt.date
    )
    assert list(quarters_pdf.index) == sorted(set(quarter_starts))[1:]
    for start, result in quarters_pdf.iterrows():
        test_pdf = labelled_pdf[quarter_starts == start]
        assert list(result[CLASS_COUNT_COLUMNS]) == class_counts(
            labelled_pdf.y_1[labelled_pdf.known_on < start], test_pdf.y_1
        )
        assert (result.tp + result.fn, result.fp + result.tn) == (
            result.test_pos,
            result.test_neg,
        )
        assert result.roc_auc > rank_auc(test_pdf.kp_mean, test_pdf.y_1) - 0.05


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (diagnostics.boosting_curve, FAST_BOOST_SETTINGS.trees),
        (diagnostics.walk_forward_backtest, 0),
        (inference.end_to_end_run, 0),
    ],
)
def test_model_jobs_handle_empty_tables(spark, empty_dir, store_dir, job, rows):
    assert len(job(spark, empty_dir, store_dir, FAST_BOOST_SETTINGS).collect()) == rows


def test_end_to_end_run_resumes_without_retraining(
    spark, awkward_dir, store_dir, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(inference, "publish_predictions", interrupt)
        inference.end_to_end_run(spark, awkward_dir, store_dir, FAST_BOOST_SETTINGS)
    forecasts_df = inference.end_to_end_run(
        spark, awkward_dir, store_dir, FAST_BOOST_SETTINGS
    )
    store = FeatureStore(spark, store_dir)
    assert collect_sorted_tuples(forecasts_df, "site_id", "horizon_days") == [
        (site, h) for site in (1, 6) for h in HORIZONS
    ]
    assert store.read("storm_predictions").count() == 10
    assert ModelRegistry(store).latest_version("storm") == 1


def test_open_future_zero_fills_null_labels(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    unknown_df, zero_filled_df = (
        replace(STORM, open_future=policy).rows(workspace.store, workspace.read)
        for policy in ("unknown", "zero")
    )
    assert unknown_df.where(isnull("y_5")).count() > 0
    assert_same_rows(
        zero_filled_df, unknown_df.fillna(0, [f"y_{horizon}" for horizon in HORIZONS])
    )
