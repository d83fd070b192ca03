"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from daycast.jobs import JOBS
from daycast.models.settings import BoostSettings
from daycast.plans.inference import daily_inference
from daycast.recipes import STORM
from daycast.steps.modelling import load_models
from daycast.store import FeatureStore
from daycast.store.registry import ModelRegistry
from daycast.store.tables import Table
from daycast.streaming import live_readings
from daycast.streaming.forecasts import stream_daily_scoring
from daycast.streaming.live_readings import stream_solar_daily_means
from daycast.streaming.settlement import stream_forecast_settlement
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
from tests.expected import EXPECTED_SQL

STREAMED_TABLES = {
    "stream_nowcast_upsert": ["index_files"],
    "stream_weather_upsert": ["weather_payloads"],
    "stream_feature_refresh": ["solar_daily"],
    "stream_solar_join": ["plasma_readings", "mag_readings"],
    "stream_solar_daily_means": ["plasma_readings"],
    "stream_latest_reading": ["plasma_readings"],
    "stream_quality_monitor": ["plasma_readings"],
    "stream_hindcast_counts": ["forecast_log"],
    "stream_forecast_settlement": ["forecast_log", "index_files"],
    "stream_dashboard_publish": ["forecast_log", "index_files", "weather_payloads"],
}
NUM_BATCHES = 3


def run_in_batches_with_failure(monkeypatch, input_dir, streamed_tables, run_job):
    """Append shuffled rows in three batches, calling ``run_job`` after each.

    For the second batch, inject a failure after the first commit, then rerun the job.
    """
    tables = make_edge_case_tables()
    original_commit = Table._commit
    data_dir = write_inputs(
        input_dir,
        **{name: rows for name, rows in tables.items() if name not in streamed_tables},
    )

    def commit_and_fail(*args):
        original_commit(*args)
        raise OSError("lost the connection")

    for batch_index in range(NUM_BATCHES):
        for name in streamed_tables:
            shuffled = random.Random(name).sample(tables[name], len(tables[name]))
            append_input_rows(data_dir, name, shuffled[batch_index::NUM_BATCHES])
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost the connection"
            ):
                patch.setattr(Table, "_commit", commit_and_fail)
                run_job(data_dir)
        result_df = run_job(data_dir)
    return result_df


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result(
    spark, monkeypatch, tmp_path, awkward_dir, store_dir, name
):
    result_df = run_in_batches_with_failure(
        monkeypatch,
        tmp_path,
        STREAMED_TABLES[name],
        lambda d: JOBS[name](spark, d, store_dir),
    )
    assert_same_rows(result_df, run_sql(EXPECTED_SQL[name], awkward_dir))


def test_streaming_scores_match_daily_inference(
    spark, monkeypatch, tmp_path, awkward_dir, store_dir
):
    models = load_models(
        Workspace(spark, awkward_dir, store_dir),
        STORM,
        settings=BoostSettings(trees=10, l2=1.0),
    )
    second_store_dir = str(tmp_path / "store")
    ModelRegistry(FeatureStore(spark, second_store_dir)).register(*models.values())
    STORM.view.get_or_create(FeatureStore(spark, second_store_dir))

    single_run_df = stream_daily_scoring(spark, awkward_dir, store_dir)
    next_day_rows = collect_sorted_tuples(
        single_run_df.filter("horizon_days = 1"), "site_id", "target_date", "fetch_id"
    )
    assert next_day_rows == [(1, day(69), 12), (1, day(72), 11), (4, day(69), 16)]
    incremental_df = run_in_batches_with_failure(
        monkeypatch,
        tmp_path / "inputs",
        ["index_files"],
        lambda d: stream_daily_scoring(spark, d, second_store_dir),
    )
    assert_same_rows(incremental_df, single_run_df)

    # Site 4 has no weather payload, so the daily run sees the same inputs as the stream.
    columns = ("target_date", "horizon_days", "probability")
    daily_df = daily_inference(spark, awkward_dir, store_dir)
    assert collect_sorted_tuples(
        single_run_df.filter("site_id = 4"), *columns
    ) == collect_sorted_tuples(daily_df.filter("site_id = 4"), *columns)


def test_scoring_falls_back_to_older_file_when_latest_has_gap(
    spark, tmp_path, store_dir
):
    complete_text, text_with_gap = (
        "\n".join(map(index_line, days)) for days in (range(2, 9), (2, 3, 5, 6, 7, 8))
    )
    files = [
        (1, 1, make_timestamp(9), "nowcast", complete_text),
        (2, 1, make_timestamp(9), "nowcast", complete_text),
        (3, 1, make_timestamp(10), "nowcast", text_with_gap),
    ]
    data_dir = write_inputs(
        tmp_path, index_files=files, geomagnetic_daily=[make_index_row(1, 1)]
    )
    load_models(
        Workspace(spark, data_dir, store_dir), STORM, settings=BoostSettings(trees=1)
    )
    forecasts_df = stream_daily_scoring(spark, data_dir, store_dir)
    assert collect_sorted_tuples(forecasts_df, "target_date", "fetch_id") == [
        (day(n), 2) for n in range(8, 13)
    ]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_missing_input_directory_raises_file_not_found(
    spark, tmp_path, store_dir, name
):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        JOBS[name](spark, str(tmp_path / "mistyped"), store_dir)


def test_late_reading_rewrites_only_affected_probe_and_day(spark, tmp_path, store_dir):
    data_dir = write_inputs(tmp_path, **make_edge_case_tables())
    stream_solar_daily_means(spark, data_dir, store_dir)
    append_input_rows(
        data_dir,
        "plasma_readings",
        [(1_000, 1, make_timestamp(8, 5), 4.0, 400.0, 1e5, make_timestamp(30))],
    )
    stream_solar_daily_means(spark, data_dir, store_dir)
    first_batch, second_batch = (
        FeatureStore(spark, store_dir).open("plasma_daily_means").batches()
    )
    assert first_batch.rows > 1 and (second_batch.rows, second_batch.earliest) == (
        1,
        str(day(8)),
    )


@pytest.mark.parametrize(
    ("name", "derive", "hours"),
    [
        ("stream_solar_daily_means", "_changed_means", {1, 2}),
        ("stream_quality_monitor", "_changed_fault_counts", {1, 2}),
        ("stream_solar_join", "_new_pairs", {2}),
    ],
)
def test_late_reading_recomputes_only_affected_probe_and_day(
    spark, monkeypatch, tmp_path, store_dir, name, derive, hours
):
    keys = enumerate(
        (probe, make_timestamp(n, hour))
        for probe in (1, 2)
        for n in (7, 8)
        for hour in (1, 2)
    )
    data_dir = write_inputs(
        tmp_path,
        plasma_readings=[(n, *key, 4.0, 400.0, 1e5, key[1]) for n, key in keys],
    )
    JOBS[name](spark, data_dir, store_dir)
    processed_keys = set()
    original_transform = getattr(live_readings, derive)

    def spy_transform(df):
        processed_keys.update(collect_sorted_tuples(df, "probe_id", "time_tag"))
        return original_transform(df)

    monkeypatch.setattr(live_readings, derive, spy_transform)
    append_input_rows(
        data_dir,
        "plasma_readings",
        [(99, 1, make_timestamp(8, 2), 5.0, 500.0, 1e5, make_timestamp(8, 9))],
    )
    JOBS[name](spark, data_dir, store_dir)
    assert processed_keys == {(1, make_timestamp(8, hour)) for hour in hours}


def test_forecast_verdict_updates_on_observation_and_revision(
    spark, tmp_path, store_dir
):
    data_dir = write_inputs(
        tmp_path,
        forecast_log=[(n, n, day(5), 1, 0.9, 1, make_timestamp(4)) for n in (1, 2)],
    )
    assert (
        collect_sorted_tuples(
            stream_forecast_settlement(spark, data_dir, store_dir), "verdict"
        )
        == [("pending",)] * 2
    )
    store = FeatureStore(spark, store_dir)
    for fetch_id, ap, verdict in ((1, 20, "tp"), (2, 9, "fp")):
        append_input_rows(
            data_dir,
            "index_files",
            [(fetch_id, 1, make_timestamp(6), "nowcast", index_line(5, ap=ap))],
        )
        settled_df = stream_forecast_settlement(spark, data_dir, store_dir).filter(
            "site_id = 1"
        )
        assert collect_sorted_tuples(
            settled_df, "source_fetch_id", "verdict", "initial_verdict"
        ) == [(fetch_id, verdict, "pending")]
        assert store.open("settled_forecasts").batches()[-1].rows == 1
    assert collect_sorted_tuples(
        store.read("verdict_counts"), "tp", "fp", "pending"
    ) == [(0, 1, 1)]
