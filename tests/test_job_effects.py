"""Tests for job side effects on the feature store, and for rerunning and resuming jobs."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from daycast.domain import INDEX_VALUES
from daycast.jobs import JOBS
from daycast.operators.fill import time_blocks
from daycast.plans import (
    backfill,
    backfill_sql,
    daily_update,
    daily_update_sql,
    data_quality,
    feature_views,
    fetched_files,
    monitoring,
    monitoring_sql,
    publishing,
    solar_wind,
    training_sets,
)
from daycast.store import FeatureStore
from daycast.store.tables import Table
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


@pytest.fixture
def store(spark, store_dir):
    return FeatureStore(spark, store_dir)


def run_until_commit(monkeypatch, table_name, job, *args):
    """Run a job and interrupt it after it writes the given table's files but before it commits them."""
    original_commit = Table._commit

    def commit_or_interrupt(self, after, batches, *commit_args):
        if self.spec.name == table_name and not batches[-1].is_starting_state:
            raise KeyboardInterrupt
        original_commit(self, after, batches, *commit_args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_commit", commit_or_interrupt)
        job(*args)


def read_published_lines(directory, suffix):
    return [
        line
        for path in Path(directory).rglob(f"*.{suffix}")
        for line in path.read_text().splitlines()
    ]


def test_csv_export_uses_source_header_and_counts_malformed_lines(
    spark, awkward_dir, store, store_dir
):
    fetched_files.index_text_to_csv(spark, awkward_dir, store_dir)
    header = read_published_lines(store.dataset("index_records").location(), "csv")[0]
    assert header.startswith(
        "fetch_id,site_id,line_no,YYYY,MM,DD,"
    ) and header.endswith("Ap,SN,F10.7obs,F10.7adj,D")
    assert store.notes("index_csv_export").read() == {"malformed_lines": 17}


def test_index_backfill_writes_reports_and_is_idempotent(
    spark, awkward_dir, store, store_dir
):
    first_run = backfill.index_backfill(spark, awkward_dir, store_dir).toArrow()
    results = store.open("geomagnetic_daily").validation()
    assert [result["column_name"] for result in results] == list(INDEX_VALUES)
    assert [result["unexpected_count"] for result in results] == [2] * 8 + [0] * 9
    assert collect_sorted_tuples(
        store.reports("files_without_yesterday").read(), "fetch_id"
    ) == [(1,), (3,), (5,)]
    assert all(
        field.metadata["comment"] for field in store.read("geomagnetic_daily").schema
    )
    assert_same_rows(backfill.index_backfill(spark, awkward_dir, store_dir), first_run)


def test_backfills_report_rejected_input(spark, awkward_dir, store, store_dir):
    for job in (
        backfill.index_csv_backfill,
        backfill.weather_backfill,
        backfill.solar_backfill,
    ):
        job(spark, awkward_dir, store_dir)
    rejected_df = store.reports("rejected_csv_files").read()
    assert collect_sorted_tuples(rejected_df, "fetch_id", "missing_count") == [
        (5, 12),
        (8, 20),
        (9, 20),
    ]
    invalid_df = store.reports("unsound_weather_payloads").read()
    assert [row[0] for row in collect_sorted_tuples(invalid_df)] == [
        4,
        5,
        6,
        7,
        9,
        10,
        11,
        12,
    ]
    extent = collect_sorted_tuples(
        store.reports("solar_archive_extent").read(),
        "probe_id",
        "last_hour",
        "rows_dropped",
    )
    assert extent == [(1, make_timestamp(30, 22), 13), (2, make_timestamp(3), 3)]


def test_full_backfill_resumes_after_interruption(
    spark, awkward_dir, store, store_dir, monkeypatch
):
    run_until_commit(
        monkeypatch,
        "weather_daily",
        backfill.full_backfill,
        spark,
        awkward_dir,
        store_dir,
    )
    assert [
        store.versions(name) for name in ("geomagnetic_daily", "weather_daily")
    ] == [[1], []]
    resumed_df = backfill.full_backfill(spark, awkward_dir, store_dir)
    assert_same_rows(resumed_df, run_sql(backfill_sql.FULL_BACKFILL, awkward_dir))
    assert len(store.open("geomagnetic_daily").history) == 1


def test_daily_update_resumes_after_interruption_between_upserts(
    spark, awkward_dir, store, store_dir, monkeypatch
):
    run_until_commit(
        monkeypatch,
        "weather_daily",
        daily_update.daily_feature_update,
        spark,
        awkward_dir,
        store_dir,
    )
    resumed_df = daily_update.daily_feature_update(spark, awkward_dir, store_dir)
    assert_same_rows(
        resumed_df, run_sql(daily_update_sql.DAILY_FEATURE_UPDATE, awkward_dir)
    )
    unusable_files = collect_sorted_tuples(
        store.reports("geomagnetic_daily_unusable_files").read(), "site_id", "status"
    )
    assert unusable_files == [(2, "empty"), (3, "no_complete_day"), (5, "empty")]


def test_catch_up_handles_interruption_and_late_arriving_files(
    spark, tmp_path, store, store_dir, monkeypatch
):
    tables = make_edge_case_tables()
    late_files = [row for row in tables["index_files"] if row[0] in (12, 18)]
    data_dir = write_inputs(
        tmp_path,
        **tables | {"index_files": set(tables["index_files"]) - set(late_files)},
    )
    run_until_commit(
        monkeypatch,
        "nowcast_ledger",
        daily_update.daily_update_catch_up,
        spark,
        data_dir,
        store_dir,
    )
    daily_update.daily_update_catch_up(spark, data_dir, store_dir)
    append_input_rows(data_dir, "index_files", late_files)
    ledger_df = daily_update.daily_update_catch_up(spark, data_dir, store_dir)
    assert_same_rows(
        ledger_df, run_sql(daily_update_sql.DAILY_UPDATE_CATCH_UP, data_dir)
    )
    daily_df = store.read("geomagnetic_daily").where(
        f"site_id = 1 AND obs_date IN ('{day(63)}', '{day(68)}')"
    )
    assert collect_sorted_tuples(daily_df, "obs_date", "kp1") == [
        (day(63), 5.0),
        (day(68), 3.0),
    ]

    batches = store.open("geomagnetic_daily").batches()
    daily_update.daily_update_catch_up(spark, data_dir, store_dir)
    assert store.open("geomagnetic_daily").batches() == batches


@pytest.mark.parametrize("runs_per_block", [2, 12])
def test_catch_up_ledger_is_independent_of_block_size(
    spark, tmp_path, monkeypatch, runs_per_block
):
    tables = make_edge_case_tables()
    tables["index_files"] += [
        (100 + n, 1, make_timestamp(70 + n % 2), "nowcast", index_line(68, ap=n // 3))
        for n in range(16)
    ]
    data_dir = write_inputs(tmp_path, **tables)
    monkeypatch.setattr(
        daily_update, "time_blocks", partial(time_blocks, rows_per_block=runs_per_block)
    )
    ledger_df = daily_update.daily_update_catch_up(spark, data_dir)
    assert_same_rows(
        ledger_df, run_sql(daily_update_sql.DAILY_UPDATE_CATCH_UP, data_dir)
    )


def test_catch_up_preserves_corrections_for_dates_not_in_new_files(
    spark, tmp_path, store, store_dir
):
    data_dir = write_inputs(
        tmp_path, index_files=[(1, 1, make_timestamp(3), "nowcast", index_line(2))]
    )
    daily_update.daily_update_catch_up(spark, data_dir, store_dir)
    append_input_rows(
        data_dir,
        "index_files",
        [(2, 1, make_timestamp(9), "archive", index_line(2, ap=30))],
    )
    backfill.index_backfill(spark, data_dir, store_dir)
    append_input_rows(
        data_dir, "index_files", [(3, 1, make_timestamp(20), "nowcast", index_line(19))]
    )
    daily_update.daily_update_catch_up(spark, data_dir, store_dir)
    assert collect_sorted_tuples(store.read("geomagnetic_daily"), "obs_date", "ap") == [
        (day(2), 30.0),
        (day(19), 7.0),
    ]


def test_backfill_runs_without_initial_state(spark, tmp_path):
    append_input_rows(
        tmp_path, "index_files", [(1, 1, make_timestamp(9), "archive", index_line(2))]
    )
    assert collect_sorted_tuples(backfill.index_backfill(spark, str(tmp_path))) == [
        make_index_row(1, 2)
    ]


def test_daily_update_writes_to_requested_table_version(
    spark, awkward_dir, store, store_dir
):
    backfill.table_version_compare(spark, awkward_dir, store_dir)
    latest_version_batches = store.open("geomagnetic_daily").batches()
    updated_df = daily_update.daily_feature_update(
        spark, awkward_dir, store_dir, table_version=1
    )
    assert_same_rows(
        updated_df, run_sql(daily_update_sql.DAILY_FEATURE_UPDATE, awkward_dir)
    )
    assert store.open("geomagnetic_daily").batches() == latest_version_batches


def test_incremental_refresh_matches_full_recomputation(
    spark, awkward_dir, store, store_dir
):
    refreshed_df = daily_update.incremental_feature_refresh(
        spark, awkward_dir, store_dir
    ).drop("upserted")
    full_df = feature_views.geomagnetic_features(spark, awkward_dir, store_dir).select(
        *refreshed_df.columns
    )
    assert_same_rows(
        store.read("geomagnetic_features"),
        full_df.join(refreshed_df, ["site_id", "obs_date"], "left_semi"),
    )


def test_incremental_refresh_keeps_saved_features_complete_and_current(
    spark, awkward_dir, store, store_dir
):
    feature_views.geomagnetic_features(spark, awkward_dir, store_dir, save=True)
    daily_update.incremental_feature_refresh(spark, awkward_dir, store_dir)
    saved_df = store.read("geomagnetic_features")
    assert_same_rows(
        saved_df,
        feature_views.geomagnetic_features(spark, awkward_dir, store_dir).select(
            *saved_df.columns
        ),
    )


def test_index_day_lookup_returns_requested_date(spark, awkward_dir):
    found_df = fetched_files.index_day_lookup(spark, awkward_dir, day(6)).where(
        "status = 'found'"
    )
    assert collect_sorted_tuples(found_df, "fetch_id", "obs_date", "ap") == [
        (1, day(6), 7.0),
        (2, day(6), 7.0),
    ]


def test_solar_nowcast_stores_latest_fetch_per_day(
    spark, awkward_dir, store, store_dir
):
    assert collect_sorted_tuples(
        solar_wind.solar_nowcast_features(spark, awkward_dir, store_dir), "fetch_id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(
        store.read("solar_nowcast_features"), "probe_id", "obs_date", "fetch_id"
    ) == [(1, day(9), 2)]
    assert [
        row[0]
        for row in collect_sorted_tuples(
            store.reports("solar_fetches_without_row").read()
        )
    ] == [3, 4, 5, 6, 7]


def test_published_documents_match_dashboard_schema(spark, tmp_path, store, store_dir):
    log_rows = [
        (1, 1, day(3), 2, None, 1, make_timestamp(1)),
        (2, 1, day(2), 1, 0.25, 1, make_timestamp(1)),
        (3, 1, day(3), 3, 0.9, 1, make_timestamp(1)),
    ]
    data_dir = write_inputs(
        tmp_path, **make_edge_case_tables() | {"forecast_log": log_rows}
    )
    publishing.prediction_export(spark, data_dir, store_dir)
    assert read_published_lines(f"{store_dir}/published/predictions", "json") == [
        '{"site_id":1,"predictions":[{"timestamp":1740873600000,"horizon_days":1,"probability":0.25},'
        '{"timestamp":1740960000000,"horizon_days":2,"probability":null}]}'
    ]

    publishing.context_export(spark, data_dir, store_dir)
    lines = read_published_lines(f"{store_dir}/published/context", "json")
    documents = {document["site_id"]: document for document in map(json.loads, lines)}
    assert [entry["date"] for entry in documents[1]["context"]] == [
        str(day(n)) for n in (66, 67, 68, 71, 72)
    ]
    assert documents[1]["context"][3] == {
        "date": str(day(71)),
        "geomagnetic": {"ap": 40.0, "kp_max": 2.0},
        "weather": {"cloud_cover": 120.0, "precipitation": -3.0},
    }


def test_export_rerun_overwrites_documents_and_preserves_other_files(spark, tmp_path):
    publish_dir = tmp_path / "site"
    (publish_dir / "predictions").mkdir(parents=True)
    (publish_dir / "predictions" / "_headers").write_text("not ours")
    for run, site_ids in enumerate((range(40), (3, 50))):
        log_rows = [(n, n, day(2), 1, run / 2, 1, make_timestamp(1)) for n in site_ids]
        publishing.prediction_export(
            spark,
            write_inputs(tmp_path / str(run), forecast_log=log_rows),
            publish_dir=str(publish_dir),
        )
    documents_df = spark.read.json(str(publish_dir / "predictions"))
    assert collect_sorted_tuples(
        documents_df.selectExpr("site_id", "predictions[0].probability AS p")
    ) == [(3, 0.5), (50, 0.5)]
    assert (publish_dir / "predictions" / "_headers").read_text() == "not ours"


def test_solar_jobs_share_store_without_interference(spark, awkward_dir, store_dir):
    job_names = (
        "solar_backfill",
        "stream_feature_refresh",
        "solar_nowcast_features",
        "feature_view_solar",
    )
    for name in (*job_names, "solar_backfill"):
        assert_same_rows(
            JOBS[name](spark, awkward_dir, store_dir),
            run_sql(EXPECTED_SQL[name], awkward_dir),
        )


def test_batch_window_read_includes_start_and_excludes_end(spark, awkward_dir):
    window_df = feature_views.batch_window_read(
        spark, awkward_dir, start=day(2), end=day(5)
    ).where("site_id = 5")
    assert collect_sorted_tuples(
        window_df, "obs_date", "window_rows", "enough_rows"
    ) == [(day(n), 3, False) for n in (2, 3, 4)]


def test_reports_sites_with_insufficient_history(spark, awkward_dir, store, store_dir):
    features_df = feature_views.inference_feature_rows(spark, awkward_dir, store_dir)
    assert collect_sorted_tuples(features_df, "site_id") == [(1,), (4,)]
    assert collect_sorted_tuples(
        store.reports("sites_with_short_history").read(), "site_id"
    ) == [(2,), (3,), (5,)]


def test_quality_report_records_table_and_version(spark, awkward_dir, store, store_dir):
    data_quality.index_quality_report(spark, awkward_dir, store_dir)
    record = store.reports("geomagnetic_daily_quality").history.read()
    assert (record["table"], record["table_version"], record["rows"]) == (
        "geomagnetic_daily",
        1,
        17,
    )


def test_saves_training_set_metadata_and_medians(spark, awkward_dir, store, store_dir):
    training_df = training_sets.training_set_ratio_split(spark, awkward_dir, store_dir)
    metadata = store.notes("storm_training").read()
    assert (
        metadata["version"],
        metadata["rows"],
        metadata["columns"],
        metadata["first_date"],
    ) == (1, training_df.count(), 35, str(day(-70)))
    assert [row["obs_date"] for row in metadata["first_rows"]] == [
        str(day(n)) for n in range(-70, -65)
    ]

    imputed_df = training_sets.impute_missing_features(spark, awkward_dir, store_dir)
    assert (
        imputed_df.where("kp3_missing = 1").first().kp3
        == store.notes("feature_medians").read()["kp3"]
    )


@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_approx_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    estimates = training_sets.feature_medians_approx(spark, data_dir).collect()
    source_tables = {
        name: run_sql(f"SELECT * FROM {name}", data_dir)
        for name in {row.table_name for row in estimates}
    }
    assert len(estimates) == 24
    for table, column, non_null_count, missing_count, median in estimates:
        values = source_tables[table][column].to_numpy()
        non_null = values[~np.isnan(values)]
        assert (non_null_count, missing_count) == (
            len(non_null),
            len(values) - len(non_null),
        )
        assert (median is None) == (len(non_null) == 0)
        if median is not None:
            assert (
                median in non_null
                and max((non_null < median).mean(), (non_null > median).mean()) <= 0.501
            )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_approx_auc_is_close_to_exact_auc(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    exact = (
        run_sql(monitoring_sql.ROC_AUC, data_dir)
        .sort_by("horizon_days")
        .to_pandas()
        .to_numpy()
    )
    estimates = np.array(
        collect_sorted_tuples(monitoring.roc_auc_approx(spark, data_dir)), float
    )
    np.testing.assert_allclose(estimates, exact, rtol=0, atol=0.003)
