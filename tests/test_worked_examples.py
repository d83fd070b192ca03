"""Test monitoring jobs on small datasets against hand-calculated results."""

import math

import pytest

from daycast.plans import data_quality, diagnostics, monitoring, publishing
from tests.building import make_timestamp, day, index_line, make_index_row, write_inputs
from tests.comparing import collect_sorted_tuples


def make_geomagnetic_rows(*ap_values):
    return [make_index_row(1, n, ap=ap) for n, ap in enumerate(ap_values, start=1)]


def forecast_log(*forecasts):
    return [
        (n, 1, day(target_day), horizon, probability, 1, make_timestamp(1))
        for n, (target_day, horizon, probability) in enumerate(forecasts)
    ]


def test_forecast_skill_against_persistence_and_climatology_baselines(spark, tmp_path):
    # Outcomes are 1, 1, 0, 0; persistence predicts 0, 1, 1, 0. Forecast squared errors are 1/4, 0, 1/4, 0.
    log_rows = forecast_log(
        (2, 1, 0.5), (3, 1, 1.0), (4, 1, 0.5), (5, 1, 0.0), (6, 1, 0.9)
    )
    data_dir = write_inputs(
        tmp_path,
        geomagnetic_daily=make_geomagnetic_rows(3.0, 20.0, 15.0, 14.0, 3.0),
        forecast_log=log_rows,
    )
    assert collect_sorted_tuples(monitoring.forecast_skill(spark, data_dir)) == [
        (1, 4, 0.125, 0.5, 0.25, 0.75, 0.5)
    ]


def test_warning_lead_time_is_longest_horizon_predicting_storm_onset(spark, tmp_path):
    log_rows = forecast_log(
        (2, 1, 0.9), (2, 3, 0.5), (2, 4, 0.8), (2, 4, 0.1), (2, 5, None), (3, 5, 0.9)
    )
    data_dir = write_inputs(
        tmp_path,
        geomagnetic_daily=make_geomagnetic_rows(3.0, 20.0, 45.0, 3.0, 15.0),
        forecast_log=log_rows,
    )
    columns = ("first_date", "last_date", "peak_ap", "onset_forecasts", "warning_days")
    warnings = collect_sorted_tuples(
        monitoring.storm_warnings(spark, data_dir), *columns
    )
    assert warnings == [(day(2), day(3), 45.0, 3, 3), (day(5), day(5), 15.0, 0, None)]


def test_nowcast_revisions_are_grouped_by_observation_age(spark, tmp_path):
    files = [
        (
            1,
            1,
            make_timestamp(9),
            "archive",
            f"{index_line(1, ap=16)}\n{index_line(2, ap=8)}",
        ),
        (2, 1, make_timestamp(2, 6), "nowcast", index_line(1, ap=12)),
        (
            3,
            1,
            make_timestamp(3, 6),
            "nowcast",
            f"{index_line(1, ap=16)}\n{index_line(2, ap=9)}",
        ),
        (4, 1, make_timestamp(4, 6), "nowcast", index_line(3, ap=50)),
    ]
    revisions_df = data_quality.nowcast_revisions(
        spark, write_inputs(tmp_path, index_files=files)
    )
    assert collect_sorted_tuples(revisions_df) == [(1, 2, 2, 1, 2.5), (2, 1, 0, 0, 0.0)]


def test_flags_daily_ap_more_than_half_a_unit_from_slot_mean(spark, tmp_path):
    # Every slot has an ap value of 4.
    data_dir = write_inputs(
        tmp_path,
        geomagnetic_daily=make_geomagnetic_rows(4.0, 4.5, 5.0, 15.0, -1.0, None),
    )
    inconsistent_rows = collect_sorted_tuples(
        data_quality.index_consistency(spark, data_dir)
    )
    assert inconsistent_rows == [
        (1, day(3), 5.0, 4.0, False),
        (1, day(4), 15.0, 4.0, True),
    ]


def test_context_cards_have_one_decimal_and_units(spark, tmp_path):
    files = [
        (
            1,
            1,
            make_timestamp(3),
            "nowcast",
            f"{index_line(1)}\n{index_line(2, kp=2.667, ap=12)}",
        )
    ]
    payloads = [
        (
            1,
            1,
            make_timestamp(3),
            make_timestamp(2),
            make_timestamp(3),
            86_400,
            [87.25],
            [0.04],
            [0.0],
        )
    ]
    data_dir = write_inputs(tmp_path, index_files=files, weather_payloads=payloads)
    cards_df = publishing.dashboard_context_cards(spark, data_dir)
    assert collect_sorted_tuples(cards_df) == [
        (1, day(2), "12.0", "2.7", "87.3%", "0.0 mm")
    ]


def test_detects_drift_when_feature_becomes_null(spark, tmp_path):
    # Eight non-null training days and two null test days; every bin count is smoothed by adding 0.5.
    daily_rows = [
        make_index_row(1, n, kp=2.0 if n <= 8 else None) for n in range(1, 11)
    ]
    drift_df = diagnostics.feature_drift(
        spark, write_inputs(tmp_path, geomagnetic_daily=daily_rows)
    )
    expected_psi = sum(
        (test_frac - train_frac) * math.log(test_frac / train_frac)
        for train_frac, test_frac in ((8.5 / 9, 0.5 / 3), (0.5 / 9, 2.5 / 3))
    )
    assert collect_sorted_tuples(drift_df.filter("feature = 'kp1'")) == [
        ("kp1", 0.0, 1.0, pytest.approx(expected_psi))
    ]
