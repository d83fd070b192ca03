"""Test the optimizations that keep the pipeline fast on large tables, from ingestion to forecast publishing."""

import threading
from collections import Counter
from pathlib import Path

import pytest

from daycast.catalog import GEOMAGNETIC
from daycast.plans import backfill, inference
from daycast.recipes import STORM
from daycast.sources.inputs import read_input, get_schema_ddl
from daycast.sources.weather import get_weather_for_days
from daycast.steps import modelling
from daycast.store import FeatureStore
from daycast.store.registry import ModelRegistry
from tests.building import make_timestamp, day, index_line, make_index_row, write_inputs
from tests.comparing import collect_sorted_tuples
from tests.scoring import FAST_BOOST_SETTINGS
from tests.test_query_plans import get_physical_plan

SITES = range(1, 5)
HISTORY = range(1, 41)
NOWCAST = range(38, 45)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write 40 days of synthetic storm-free history across two months, plus storm nowcasts that revise and extend it."""
    archive, nowcast = (
        "\n".join(index_line(n, ap=ap) for n in days)
        for days, ap in [(HISTORY, 7), (NOWCAST, 90)]
    )
    timestamps = [make_timestamp(1, hour) for hour in range(0, 24 * len(HISTORY), 12)]
    return write_inputs(
        tmp_path_factory.mktemp("histories"),
        index_files=[
            (site, site, make_timestamp(41), "archive", archive) for site in SITES
        ]
        + [(10 + site, site, make_timestamp(45), "nowcast", nowcast) for site in SITES],
        weather_payloads=[
            (
                site,
                site,
                make_timestamp(45),
                make_timestamp(1),
                make_timestamp(45),
                86_400,
                *[[1.0] * 44] * 3,
            )
            for site in SITES
        ],
        solar_archive=[
            (
                probe,
                probe,
                make_timestamp(41),
                timestamps,
                *([value] * len(timestamps) for value in (400.0, -1.0, 5.0, 2.0)),
            )
            for probe in SITES
        ],
    )


@pytest.fixture
def configure(spark):
    modified_keys = []

    def set_conf(key, value):
        modified_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


def count_files_per_month(df):
    return list(Counter(Path(file).parent for file in df.inputFiles()).values())


def test_backfill_writes_one_file_per_small_month_partition_regardless_of_task_count(
    spark, data_dir, store_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    backfill.full_backfill(spark, data_dir, store_dir)
    store = FeatureStore(spark, store_dir)
    assert [
        count_files_per_month(store.read(name)) for name in store.table_names()
    ] == [[1, 1]] * 3
    assert collect_sorted_tuples(store.read(GEOMAGNETIC.name)) == [
        make_index_row(site, n) for site in SITES for n in HISTORY
    ]


def test_upsert_history_splits_large_month_partition_across_tasks(
    spark, store_dir, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    rows = [make_index_row(site, 1) for site in range(2_000)]
    history_df = spark.createDataFrame(
        rows, get_schema_ddl(GEOMAGNETIC.name)
    ).repartition(4)
    written_df = (
        FeatureStore(spark, store_dir).table(GEOMAGNETIC).upsert_history(history_df)
    )
    assert count_files_per_month(written_df) == [4]
    assert collect_sorted_tuples(written_df) == rows


def test_weather_payload_is_filtered_to_requested_days_before_shuffle(
    spark, data_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    requested_days_df = spark.createDataFrame(
        [(1, day(5)), (2, day(30))], "site_id bigint, obs_date date"
    )
    weather_df = get_weather_for_days(
        read_input(spark, data_dir, "weather_payloads"), requested_days_df
    )
    pre_shuffle_plan = (
        get_physical_plan(weather_df)
        .partition("posexplode")[0]
        .rpartition("Exchange")[2]
    )
    assert all(
        f">= {day(n)}" in pre_shuffle_plan and f"< {day(n + 1)}" in pre_shuffle_plan
        for n in (5, 30)
    )
    assert pre_shuffle_plan.count("timestampadd") == 1
    assert collect_sorted_tuples(
        weather_df, "site_id", "obs_date"
    ) == collect_sorted_tuples(requested_days_df)


def test_daily_update_runs_during_training_and_does_not_leak_into_it_after_restart(
    spark, data_dir, store_dir, monkeypatch
):
    original_update = inference.daily_feature_update
    update_done = threading.Event()

    def update_and_signal(*args):
        original_update(*args)
        update_done.set()

    def interrupt_after_update(*_):
        assert update_done.wait(timeout=180), "The daily update waited for the fit"
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(inference, "daily_feature_update", update_and_signal)
        patch.setattr(modelling, "fit_models", interrupt_after_update)
        inference.end_to_end_run(spark, data_dir, store_dir, FAST_BOOST_SETTINGS)
    store = FeatureStore(spark, store_dir)
    assert store.read(GEOMAGNETIC.name).filter("ap = 90").count() == len(SITES) * len(
        NOWCAST
    )

    assert inference.end_to_end_run(
        spark, data_dir, store_dir, FAST_BOOST_SETTINGS
    ).count() == 5 * len(SITES)
    training_set = modelling.get_training_set(STORM, store)
    assert len(training_set.history) == 1
    assert collect_sorted_tuples(training_set.read(), "site_id", "obs_date") == [
        (site, day(n)) for site in SITES for n in HISTORY
    ]
    for saved_model in ModelRegistry(store).load_family(STORM.name).values():
        assert saved_model.details["training_set_version"] == 1
        assert (
            saved_model.details["metrics"]["train_pos"]
            == saved_model.details["metrics"]["test_pos"]
            == 0
        )
