"""Tests for read consistency of keyed tables, datasets and views after upserts, failures and reruns."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from daycast.catalog import WEATHER_VIEW
from daycast.operators.quality import DataQualityError, between
from daycast.store import FeatureStore, tables
from daycast.store.specs import Field, TableSpec
from daycast.workspace import Workspace
from tests.building import NAN, day
from tests.comparing import collect_sorted_tuples

LEVELS = TableSpec(
    name="levels",
    description="A level per day",
    keys=("date",),
    event_time="date",
    fields=(
        Field("date", "date", "The day"),
        Field("level", "float", "Its level"),
        Field("edition", "int", "Its age"),
    ),
    rules=(between("level", 0, 9),),
)


@pytest.fixture
def store(spark, store_dir):
    return FeatureStore(spark, store_dir)


def make_levels_df(spark, *rows):
    return spark.createDataFrame(
        [(day(n), *rest) for n, *rest in rows], "date date, level float, edition int"
    )


def test_upsert_replaces_entire_rows_and_keeps_earlier_commits_readable(spark, store):
    table = store.table(LEVELS)
    assert not table.exists() and table.read().count() == 0
    table.upsert(make_levels_df(spark, (1, 1.0, 5), (2, 2.0, 5)))
    for _ in range(2):
        table.upsert(make_levels_df(spark, (2, None, 1), (3, 3.0, 1)))
        assert collect_sorted_tuples(store.read("levels")) == [
            (day(1), 1.0, 5),
            (day(2), None, 1),
            (day(3), 3.0, 1),
        ]
    assert collect_sorted_tuples(table.read(commit=1), "level") == [(1.0,), (2.0,)]


@pytest.mark.parametrize("precedence", [(), ("edition",)])
def test_repeated_upserts_match_reference_dict_and_respect_max_batches(
    spark, store, monkeypatch, precedence
):
    monkeypatch.setattr(tables, "MAX_BATCHES", 3)
    table, expected, rng = (
        store.table(replace(LEVELS, precedence=precedence)),
        {},
        random.Random(2),
    )
    for batch_size, edition in zip((20, 2, 3, 0, 2, 9, 19, 1), rng.sample(range(8), 8)):
        rows = [
            (n, float(rng.randint(0, 9)), edition)
            for n in rng.sample(range(25), batch_size)
        ]
        table.upsert(make_levels_df(spark, *rows))
        expected |= {
            n: (v, e)
            for n, v, e in rows
            if not precedence or e > expected.get(n, (0, -1))[1]
        }
        assert collect_sorted_tuples(table.read()) == [
            (day(n), *expected[n]) for n in sorted(expected)
        ]
        assert len(table.batches()) <= 3


def test_shallow_clone_does_not_modify_source_files(spark, store, tmp_path):
    source_dir = tmp_path / "original"
    make_levels_df(spark, (1, NAN, 1), (2, 2.0, 1)).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = store.table(LEVELS).start_from(str(source_dir))
    table.upsert(make_levels_df(spark, (2, 5.0, 2)))
    assert collect_sorted_tuples(
        table.start_from(str(source_dir)).read(), "date", "level"
    ) == [(day(1), None), (day(2), 5.0)]

    table.compact()
    assert collect_sorted_tuples(table.read(), "date", "level") == [
        (day(1), None),
        (day(2), 5.0),
    ]
    assert not any(str(source_dir) in path for path in table.read().inputFiles())
    assert len(store.unused_folders("levels")) == 1
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_new_version_shares_files_without_modifying_previous_version(spark, store):
    table_v1 = store.table(LEVELS, 1)
    table_v1.upsert(make_levels_df(spark, (1, 1.0, 1), (2, 2.0, 1)))
    table_v1.upsert(make_levels_df(spark, (2, 3.0, 1)))
    store.table(LEVELS, 2).start_from_version(table_v1).upsert(
        make_levels_df(spark, (1, 4.0, 2))
    )
    table_v1.compact()
    assert collect_sorted_tuples(store.read("levels", version=1), "level") == [
        (1.0,),
        (3.0,),
    ]
    assert collect_sorted_tuples(store.read("levels"), "level") == [(3.0,), (4.0,)]
    assert store.unused_folders("levels") == []


def test_table_spec_rejects_invalid_keys():
    with pytest.raises(ValueError, match="no field site"):
        replace(LEVELS, keys=("site", "date"))
    with pytest.raises(ValueError, match="one of its keys"):
        replace(LEVELS, keys=("edition",))


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table(LEVELS)
    table.upsert(make_levels_df(spark, (1, 1.0, 1)))
    failing_expr = expr("IF(level > 2, raise_error('disk on fire'), level)")
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(
            make_levels_df(spark, (1, 2.0, 2), (2, 3.0, 2)).withColumn(
                "level", failing_expr
            )
        )
    assert collect_sorted_tuples(store.read("levels")) == [(day(1), 1.0, 1)]


def test_second_concurrent_writer_fails(store):
    history = store.notes("race")
    history.append({"writer": "first"}, after=0)
    with pytest.raises(FileExistsError):
        history.append({"writer": "second"}, after=0)
    assert history.read() == {"writer": "first"}


def test_upsert_reports_raises_or_quarantines_on_rule_violation(spark, store):
    df = make_levels_df(spark, (1, 9.0, 1), (2, 9.5, 1), (3, None, 1))
    reporting_table, raising_table, quarantining_table = (
        store.table(LEVELS, version) for version in (1, 2, 3)
    )

    reporting_table.upsert(df)
    [result] = reporting_table.validation()
    assert (
        reporting_table.read().count(),
        result["unexpected_count"],
        result["success"],
    ) == (3, 1, False)

    with pytest.raises(DataQualityError, match="level"):
        raising_table.upsert(df, on_failure="raise")

    quarantining_table.upsert(df, on_failure="quarantine")
    assert collect_sorted_tuples(quarantining_table.read(), "date") == [
        (day(1),),
        (day(3),),
    ]
    assert collect_sorted_tuples(quarantining_table.quarantine.read()) == [
        (day(2), 9.5, 1, ["level"])
    ]
    assert store.versions("levels") == [1, 3]
    assert store.open("levels").version == 3


def test_column_comments_are_stored_in_parquet_and_table_metadata(spark, store):
    written_df = store.table(LEVELS).upsert(make_levels_df(spark, (1, 1.0, 1)))
    assert (
        spark.read.parquet(*written_df.inputFiles()).schema["level"].metadata["comment"]
        == "Its level"
    )
    assert store.read("levels").schema["level"].metadata["comment"] == "Its level"
    assert store.open("levels").spec.rules == LEVELS.rules
    with pytest.raises(LookupError):
        store.open("never written")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_dataset_write_replaces_all_rows(spark, store, file_format):
    dataset = store.dataset("export")
    dataset.write(make_levels_df(spark, (1, 1.5, 1), (2, None, 1)), file_format)
    assert collect_sorted_tuples(
        dataset.write(make_levels_df(spark, (3, 3.0, 2)), file_format)
    ) == [(day(3), 3.0, 2)]
    assert collect_sorted_tuples(dataset.read(version=1)) == [
        (day(1), 1.5, 1),
        (day(2), None, 1),
    ]
    assert list(Path(dataset.location()).glob(f"*.{file_format}"))


def test_saved_view_takes_precedence_over_later_definition(
    spark, awkward_dir, store_dir
):
    workspace = Workspace(spark, awkward_dir, store_dir)
    replace(WEATHER_VIEW, how="inner").get_or_create(workspace.store)
    inner_join_df = WEATHER_VIEW.get_or_create(workspace.store).read(workspace.read)
    left_join_df = WEATHER_VIEW.read(workspace.read)
    geomagnetic_keys = set(
        collect_sorted_tuples(
            workspace.read("geomagnetic_daily"), "site_id", "obs_date"
        )
    )
    weather_keys = set(
        collect_sorted_tuples(workspace.read("weather_daily"), "site_id", "obs_date")
    )
    assert (
        set(collect_sorted_tuples(inner_join_df, "site_id", "obs_date"))
        == geomagnetic_keys & weather_keys
        != geomagnetic_keys
    )
    assert (
        inner_join_df.columns == left_join_df.columns
        and left_join_df.count() == len(geomagnetic_keys)
    )
