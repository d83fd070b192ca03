"""Tests for the physical plan properties that keep jobs fast on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from daycast.catalog import DELIVERED_FORECASTS, GEOMAGNETIC
from daycast.features.forecasts import with_prediction
from daycast.jobs import JOBS
from daycast.operators.fill import forward_fill, time_blocks
from daycast.operators.pruning import Days
from daycast.sources import index_text
from daycast.sources.inputs import read_input, get_schema_ddl
from daycast.sources.solar_feeds import deduplicate_readings
from daycast.sources.weather import get_weather_for_days
from daycast.steps.loading import read_days_with_lookback
from daycast.store import FeatureStore
from daycast.workspace import Workspace
from tests.building import make_timestamp, day, make_index_row
from tests.comparing import collect_sorted_tuples


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("nowcast_complete_days", 0),
        ("index_file_audit", 0),
        ("index_day_lookup", 0),
        ("weather_payload_rows", 0),
        ("solar_feed_parse", 0),
        ("solar_reading_join", 1),
        ("solar_window_features", 1),
        ("solar_drop_report", 1),
        ("geomagnetic_features", 1),
        ("horizon_labels", 1),
        ("class_balance", 1),
        ("coverage_gaps", 1),
    ],
)
def test_shuffle_count(spark, sample_dir, name, shuffles):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_filters_do_not_duplicate_parsing_expressions(spark, sample_dir):
    files_df = read_input(spark, sample_dir, "index_files")
    for df in (
        index_text.find_unusable_files(index_text.parse_files(files_df)),
        index_text.index_records(files_df),
    ):
        assert get_physical_plan(df).count("{27}") == 1


def test_date_range_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    plan = get_physical_plan(
        JOBS["batch_window_read"](spark, sample_dir, start=day(1), end=day(8))
    )
    assert (
        plan.count(f"GreaterThanOrEqual(obs_date,{day(1)})")
        == plan.count(f"LessThan(obs_date,{day(8)})")
        == 2
    )


def test_monitoring_prunes_columns_and_pushes_down_date_filter(spark, sample_dir):
    plan = get_physical_plan(JOBS["binary_metrics"](spark, sample_dir))
    assert (
        "struct<site_id:bigint,obs_date:date,ap:float>" in plan
        and "GreaterThanOrEqual(obs_date," in plan
    )


def test_forward_fill_shuffles_only_block_aggregates_by_series_key(spark, sample_dir):
    readings_df = read_input(spark, sample_dir, "plasma_readings")
    block_col = time_blocks(readings_df, "probe_id", "time_tag", rows_per_block=500)
    filled_df = forward_fill(
        deduplicate_readings(readings_df, ["speed"]),
        ["speed"],
        ["probe_id"],
        ["time_tag"],
        block_col,
    )
    filled_df.collect()
    plan = get_physical_plan(filled_df)
    probe_shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(probe_id#\d+L, \d+\).*\n(.*)", plan
    )
    assert len(probe_shuffle_inputs) == 1 and "Aggregate" in probe_shuffle_inputs[0]
    assert re.search(r"ReusedExchange .*hashpartitioning\(probe_id#\d+L, _block", plan)


def test_daily_upsert_writes_only_new_rows_and_joins_only_recent_rows(
    spark, sample_dir
):
    table = Workspace(spark, sample_dir).table(GEOMAGNETIC)
    table.upsert(
        spark.createDataFrame(
            [make_index_row(1, 200)], get_schema_ddl(GEOMAGNETIC.name)
        )
    )
    assert [batch.rows for batch in table.batches()] == [None, 1]
    assert (
        f"GreaterThanOrEqual(obs_date,{day(200)})"
        in get_physical_plan(table.read()).partition("LeftAnti")[2]
    )


def test_weather_scan_reads_only_payloads_overlapping_requested_days(spark, sample_dir):
    requested_days_df = spark.createDataFrame(
        [(1, day(5)), (2, day(6))], "site_id bigint, obs_date date"
    )
    plan = get_physical_plan(
        get_weather_for_days(
            read_input(spark, sample_dir, "weather_payloads"), requested_days_df
        )
    )
    assert (
        f"GreaterThan(end_at,{day(5)}T00:00)" in plan
        and f"LessThan(start_at,{day(7)}T00:00)" in plan
    )
    assert plan.index("Window") < plan.index("LeftSemi")


def test_date_filtered_read_prunes_month_partitions(spark, store_dir):
    table = FeatureStore(spark, store_dir).table(GEOMAGNETIC)
    written_df = table.upsert(
        spark.createDataFrame(
            [make_index_row(1, n) for n in range(1, 120)],
            get_schema_ddl(GEOMAGNETIC.name),
        )
    )
    pruned_df = table.read(
        days=Days.of(
            written_df.filter(written_df.obs_date == day(40)), "obs_date", margin_days=1
        )
    )
    assert re.search(
        r"PartitionFilters: \[.*month#\d+ >= 2025-04-01.*month#\d+ < 2025-04-11",
        get_physical_plan(pruned_df),
    )
    assert collect_sorted_tuples(pruned_df) == [
        make_index_row(1, n) for n in (39, 40, 41)
    ]


def test_read_after_small_upsert_ranks_only_upserted_keys(spark, store_dir):
    table = FeatureStore(spark, store_dir).table(DELIVERED_FORECASTS)
    for ids in (range(50), [7]):
        log_df = spark.createDataFrame(
            [(n, n, day(1), 1, 0.5, 1, make_timestamp(1)) for n in ids],
            get_schema_ddl("forecast_log"),
        )
        table.upsert(with_prediction(log_df))
    ranked_plan, _, passthrough_plan = get_physical_plan(table.read()).partition(
        "LeftAnti"
    )
    assert (
        "LeftSemi" in ranked_plan.partition("Window")[2]
        and "Window" not in passthrough_plan
    )


def test_refresh_reads_only_affected_sites_with_per_site_lookback(spark, store_dir):
    table = FeatureStore(spark, store_dir).table(GEOMAGNETIC)
    days_by_site = {
        1: range(1, 61),
        2: range(1, 21),
        3: [1, 2, 3, 30, 59, 60],
        4: range(1, 61),
    }
    rows = [
        make_index_row(site, n) for site, days in days_by_site.items() for n in days
    ]
    table.upsert(spark.createDataFrame(rows, get_schema_ddl(GEOMAGNETIC.name)))
    requested_days_df = spark.createDataFrame(
        [(1, day(60)), (2, day(19)), (3, day(60))], "site_id bigint, obs_date date"
    )
    expected = {1: range(57, 61), 2: range(16, 21), 3: [3, 30, 59, 60]}
    actual = collect_sorted_tuples(read_days_with_lookback(table, requested_days_df))
    assert actual == [
        make_index_row(site, n) for site, days in expected.items() for n in days
    ]
