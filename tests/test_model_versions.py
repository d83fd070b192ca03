"""Tests for model versions, aliases, thresholds and saved feature views, from training to stored forecasts."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from daycast.catalog import WEATHER_VIEW
from daycast.domain import HORIZONS
from daycast.features.solar import SOLAR_MODEL_FEATURES
from daycast.plans import backfill_sql, inference, monitoring, promotion, solar_wind_sql
from daycast.recipes import STORM, STORM_WITH_SOLAR, Recipe
from daycast.steps.modelling import load_models
from daycast.store.registry import ModelRegistry, build_model_schema
from daycast.workspace import Workspace
from tests.awkward import make_edge_case_tables
from tests.building import (
    append_input_rows,
    make_timestamp,
    day,
    index_line,
    make_index_row,
    write_inputs,
)
from tests.comparing import collect_sorted_tuples, assert_same_rows, run_sql
from tests.scoring import (
    FAST_BOOST_SETTINGS,
    to_sorted_pandas,
    load_labelled_days,
    rank_auc,
    score_pandas_frame,
)


def test_unregistered_champion_is_reported_then_used_once_registered(
    spark, tmp_path, store_dir
):
    log_rows = [
        (n, 4, day(61), n, 0.5, 2 if n == 3 else 1, make_timestamp(60))
        for n in HORIZONS
    ]
    data_dir = write_inputs(
        tmp_path, **make_edge_case_tables() | {"forecast_log": log_rows}
    )
    workspace = Workspace(spark, data_dir, store_dir)
    models = load_models(workspace, STORM, settings=FAST_BOOST_SETTINGS)
    monitoring.champion_selection(spark, data_dir, store_dir)
    assert collect_sorted_tuples(
        workspace.store.reports("unregistered_champions").read()
    ) == [("storm_h3", "champion", 2)]
    with pytest.raises(LookupError, match="storm_h3 has no version 2, its champion,"):
        inference.daily_inference(spark, data_dir, store_dir, "champion")

    ModelRegistry(workspace.store).register(*models.values())
    inference.daily_inference(spark, data_dir, store_dir, "champion")
    versions_df = (
        workspace.store.read("storm_predictions")
        .select("horizon_days", "model_version")
        .distinct()
    )
    assert collect_sorted_tuples(versions_df) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]


def test_scoring_both_model_families_preserves_forecasts_across_days(
    spark, tmp_path, store_dir
):
    data_dir = write_inputs(tmp_path, **make_edge_case_tables())
    workspace = Workspace(spark, data_dir, store_dir)
    recipes = {"plain": STORM, "solar": STORM_WITH_SOLAR}
    models = {
        family: load_models(workspace, recipe, settings=FAST_BOOST_SETTINGS)
        for family, recipe in recipes.items()
    }
    replace(WEATHER_VIEW, version=3, joins=()).get_or_create(workspace.store)
    forecasts = to_sorted_pandas(
        inference.score_registered_models(spark, data_dir, store_dir), "site_id"
    )
    for family, recipe in recipes.items():
        latest_days = (
            to_sorted_pandas(
                recipe.labelled_rows(workspace.store, workspace.read),
                "site_id",
                "obs_date",
            )
            .groupby("site_id")
            .tail(1)
        )
        for horizon, horizon_forecasts in forecasts[forecasts.family == family].groupby(
            "horizon_days"
        ):
            np.testing.assert_array_equal(
                horizon_forecasts.probability,
                score_pandas_frame(models[family][horizon].model, latest_days),
            )
            assert list(horizon_forecasts.missing_features) == list(
                latest_days[list(recipe.features)].isna().sum(axis=1)
            )
    view_metadata = set(
        zip(forecasts.family, forecasts.view_version, forecasts.feature_count)
    )
    assert view_metadata == {("plain", 1, 27), ("solar", 2, 40)}

    append_input_rows(data_dir, "geomagnetic_daily", [make_index_row(1, 71)])
    inference.score_registered_models(spark, data_dir, store_dir)
    for table_name in ("storm_predictions", "storm_solar_predictions"):
        assert (
            workspace.store.read(table_name).dropna().count() == len(forecasts) / 2 + 5
        )

    unknown_view = {"view": {"name": "storm_features", "version": 9}}
    ModelRegistry(workspace.store).register(
        *(
            replace(saved_model, details=unknown_view)
            for saved_model in models["plain"].values()
        )
    )
    with pytest.raises(
        LookupError, match="no version 9 of the feature view storm_features"
    ):
        inference.score_registered_models(spark, data_dir, store_dir)


def test_live_inference_scores_latest_solar_fetch_and_reports_missing_sources(
    spark, tmp_path, store_dir
):
    file_rows = [
        (site, site, make_timestamp(10), "nowcast", index_line(9, kp=6.0))
        for site in (1, 2, 6)
    ]
    file_rows.append((9, 3, make_timestamp(10), "nowcast", ""))
    data_dir = write_inputs(
        tmp_path, **make_edge_case_tables() | {"index_files": file_rows}
    )
    workspace = Workspace(spark, data_dir, store_dir)
    models = load_models(workspace, STORM_WITH_SOLAR, settings=FAST_BOOST_SETTINGS)
    result = inference.live_solar_inference(spark, data_dir, store_dir).toArrow()
    forecasts = to_sorted_pandas(result, "horizon_days")

    solar_features = (
        run_sql(solar_wind_sql.SOLAR_NOWCAST_FEATURES, data_dir)
        .to_pandas()
        .query("fetch_id == 2")
    )
    stored_features = to_sorted_pandas(
        STORM_WITH_SOLAR.labelled_rows(workspace.store, workspace.read).where(
            "site_id = 1"
        ),
        "obs_date",
    )
    model_input = stored_features.drop(columns=list(SOLAR_MODEL_FEATURES)).merge(
        solar_features, on="obs_date"
    )
    assert set(
        zip(forecasts.site_id, forecasts.scored_date, forecasts.solar_fetch_id)
    ) == {(1, day(9), 2)}
    assert list(forecasts.bz_7d_min) == list(solar_features.bz_7d_min) * 5 and list(
        model_input.kp_max
    ) == [6.0]
    assert list(forecasts.probability) == [
        score_pandas_frame(models[horizon].model, model_input)[0]
        for horizon in HORIZONS
    ]
    skipped_sites = collect_sorted_tuples(
        workspace.store.reports("sites_without_live_source").read()
    )
    assert skipped_sites == [
        (2, "weather"),
        (3, "index"),
        (4, "index"),
        (6, "solar"),
        (9, "index"),
    ]
    assert_same_rows(inference.live_solar_inference(spark, data_dir, store_dir), result)
    assert workspace.store.read("storm_solar_predictions").count() == 5


def test_tuned_thresholds_maximize_validation_f1(spark, sample_dir, store_dir):
    predictions = to_sorted_pandas(
        promotion.tune_model_thresholds(spark, sample_dir, store_dir),
        "site_id",
        "obs_date",
    )
    labelled_days = load_labelled_days(sample_dir)
    training_dates = sorted(labelled_days.obs_date[labelled_days.subset == "train"])
    registry = ModelRegistry(Workspace(spark, sample_dir, store_dir).store)
    for horizon, horizon_predictions in predictions.groupby("horizon_days"):
        holdout_days = labelled_days[
            labelled_days.obs_date >= training_dates[len(training_dates) * 4 // 5]
        ].dropna(subset=f"y_{horizon}")
        assert list(horizon_predictions.label) == list(holdout_days[f"y_{horizon}"])
        assert list(horizon_predictions.subset) == list(
            holdout_days.subset.replace("train", "validation")
        )
        scores, labels = (
            horizon_predictions[horizon_predictions.subset == "validation"][
                ["probability", "label"]
            ]
            .to_numpy()
            .T
        )
        f1_by_threshold = {
            t: Fraction(
                2 * int(labels[scores >= t].sum()),
                int((scores >= t).sum() + labels.sum()),
            )
            for t in scores
        }
        best_threshold = max(
            f1_by_threshold,
            key=lambda threshold: (f1_by_threshold[threshold], threshold),
        )
        assert (
            set(horizon_predictions.threshold)
            == {best_threshold}
            == {registry.load(f"storm_tuned_h{horizon}").threshold}
        )
        assert list(horizon_predictions.prediction) == list(
            horizon_predictions.probability >= best_threshold
        )
        test_set = horizon_predictions[horizon_predictions.subset == "test"].merge(
            labelled_days
        )
        assert (
            rank_auc(test_set.probability, test_set.label)
            > rank_auc(test_set.kp_mean, test_set.label) - 0.07
        )
    assert registry.latest_version(STORM.name) == 0


def test_promotes_best_models_without_retraining_after_interruption(
    spark, sample_dir, store_dir, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ModelRegistry, "assign", raise_interrupt)
        promotion.retrain_and_promote(spark, sample_dir, store_dir)
    results = to_sorted_pandas(
        promotion.retrain_and_promote(spark, sample_dir, store_dir),
        "horizon_days",
        "role",
    )
    workspace = Workspace(spark, sample_dir, store_dir)
    registry = ModelRegistry(workspace.store)
    assert registry.latest_version(STORM.name) == 2
    assert_same_rows(
        workspace.read("weather_daily"),
        run_sql(backfill_sql.WEATHER_BACKFILL, sample_dir),
    )

    original_days = load_labelled_days(sample_dir)
    updated_days = to_sorted_pandas(
        STORM.rows(workspace.store, workspace.read), "site_id", "obs_date"
    )
    for result in results.itertuples():
        version, dataset = (
            (1, original_days) if result.role == "incumbent" else (2, updated_days)
        )
        model_name = f"storm_h{result.horizon_days}"
        label_col = f"y_{result.horizon_days}"
        holdout_days = updated_days[updated_days.obs_date >= results.cutoff_date.max()]
        scores = pd.Series(
            score_pandas_frame(registry.load(model_name, version).model, holdout_days),
            holdout_days.index,
        )
        assert result.cutoff_date == dataset.obs_date[dataset.subset == "test"].min()
        assert (result.train_pos, result.test_pos) == (
            dataset[label_col][dataset.subset == "train"].sum(),
            holdout_days[label_col].sum(),
        )
        assert result.roc_auc == pytest.approx(
            rank_auc(scores, holdout_days[label_col])
        )
        assert (
            result.roc_auc
            > rank_auc(holdout_days.kp_mean, holdout_days[label_col]) - 0.07
        )
        assert result.is_champion == (
            registry.load(model_name, "champion").version == version
        )
    assert list(results.index[results.is_champion]) == list(
        results.groupby("horizon_days").roc_auc.idxmax()
    )


def test_new_challengers_are_evaluated_without_rebuilding_labelled_rows(
    spark, awkward_dir, store_dir, monkeypatch
):
    original_labelled_rows = Recipe.labelled_rows
    calls = []
    monkeypatch.setattr(
        Recipe,
        "labelled_rows",
        lambda *args: calls.append(args) or original_labelled_rows(*args),
    )
    first_result = collect_sorted_tuples(
        promotion.retrain_and_promote(
            spark, awkward_dir, store_dir, FAST_BOOST_SETTINGS
        )
    )
    assert len(calls) == 2
    assert (
        collect_sorted_tuples(
            promotion.retrain_and_promote(
                spark, awkward_dir, store_dir, FAST_BOOST_SETTINGS
            )
        )
        == first_result
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [(promotion.tune_model_thresholds, 0), (promotion.retrain_and_promote, 10)],
)
def test_tuning_and_promotion_handle_empty_tables(
    spark, empty_dir, store_dir, job, rows
):
    assert len(job(spark, empty_dir, store_dir, FAST_BOOST_SETTINGS).collect()) == rows


def test_model_schema_maps_spark_types_to_portable_types():
    schema = StructType.fromDDL(
        "a tinyint, b bigint, c float, d double, e boolean, f date, g string"
    )
    types = [entry["type"] for entry in build_model_schema(schema)["inputs"]]
    assert types == [
        "int32",
        "int32",
        "float32",
        "float32",
        "boolean",
        "string",
        "string",
    ]
