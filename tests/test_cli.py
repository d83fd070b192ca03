"""Tests for the CLI and Spark session helpers."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from daycast import cli, session
from daycast.jobs import JOBS
from daycast.models.settings import DEFAULT_SETTINGS
from daycast.store import FeatureStore
from tests.building import day
from tests.comparing import collect_sorted_tuples, assert_same_rows


def test_runs_job_with_options_and_writes_output(
    spark, monkeypatch, awkward_dir, tmp_path
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output = str(tmp_path / "result")
    cli.main(
        f"batch_window_read --input {awkward_dir} --start {day(4)} --end {day(5)} --output {output}".split()
    )
    assert collect_sorted_tuples(spark.read.parquet(output), "site_id", "obs_date") == [
        (site, day(4)) for site in (1, 2, 5)
    ]


def test_compaction_merges_batches_and_preserves_rows(
    spark, monkeypatch, awkward_dir, store_dir
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    JOBS["daily_feature_update"](spark, awkward_dir, store_dir)
    table = FeatureStore(spark, store_dir).open("weather_daily")
    before = table.read().toArrow()
    assert len(table.batches()) == 2
    cli.main(["compact_store", "--store", store_dir])
    assert len(table.batches()) == 1
    assert_same_rows(table.read(), before)


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(JOBS)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_parses_options_into_job_arguments():
    parse = cli.build_parser().parse_args
    assert (
        parse("daily_inference --input x --model-version 3".split()).model_version == 3
    )
    assert (
        parse(
            "daily_inference --input x --model-version champion".split()
        ).model_version
        == "champion"
    )
    settings = parse(
        ["boosting_curve", "--input", "x", "--boosting", '{"trees": 9}']
    ).settings
    assert settings == replace(DEFAULT_SETTINGS, trees=9)
    with pytest.raises(SystemExit):
        parse(["boosting_curve", "--input", "x", "--boosting", '{"depth": 99}'])


def test_scratch_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn",
        applicationId="app-1",
        getCheckpointDir=lambda: "hdfs:///shared/0a1b",
    )
    fake_spark = SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert session.new_scratch_path(fake_spark).startswith(
        "hdfs:///shared/daycast-app-1/run-"
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("setting", "expected"),
    [("1g", 2**30), ("64MB", 2**26), ("500", 500), ("0", float("inf"))],
)
def test_max_result_bytes_parses_size_units(setting, expected):
    context = SimpleNamespace(getConf=lambda: {"spark.driver.maxResultSize": setting})
    assert session.max_result_bytes(SimpleNamespace(sparkContext=context)) == expected
