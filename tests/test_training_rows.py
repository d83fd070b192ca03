"""Test how training data is assembled, partitioned and serialized."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from daycast.features.geomagnetic import with_index_features, with_labels
from daycast.models import training
from daycast.models.shards import ROW_HASH
from daycast.recipes import STORM, STORM_WITH_SOLAR
from daycast.store import views
from daycast.workspace import Workspace
from tests.building import day, make_index_row, write_inputs
from tests.test_query_plans import get_physical_plan


@pytest.fixture
def work(spark, tmp_path):
    """Yield a workspace with edge-case inputs and automatic broadcast joins disabled.

    The inputs cover sites with a probe, without a probe and missing from the sites table,
    as well as date gaps and a duplicate date in both the geomagnetic and weather tables.
    """
    data_dir = write_inputs(
        tmp_path,
        sites=[
            (site, "site", 0.0, 0.0, probe, 1, 1.0)
            for site, probe in [(1, 7), (2, 7), (3, None)]
        ],
        geomagnetic_daily=[
            make_index_row(site, n, n / 4, 2.0 * n)
            for site in (1, 2, 3, 4, None)
            for n in [*range(15), 9]
        ],
        weather_daily=[
            (site, day(n), 1.0 * n, 2.0, 3.0)
            for site in (1, 3, 5, None)
            for n in [*range(0, 20, 2), 4]
        ],
        solar_daily=[(7, day(n), 400.0 + n, -1.0, 5.0, 2.0) for n in range(12)],
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Workspace(spark, data_dir)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_each_table_is_shuffled_and_sorted_once_with_bounded_partition_size(
    work, monkeypatch
):
    monkeypatch.setattr(views, "ROWS_PER_BUCKET", 1)
    labelled_df = STORM.labelled_rows(work.store, work.read)
    plan = get_physical_plan(labelled_df)
    assert plan.count("Exchange") == plan.count("Sort [") == 2
    assert labelled_df.rdd.getNumPartitions() >= 80


@pytest.mark.parametrize(
    "recipe", [STORM, STORM_WITH_SOLAR], ids=lambda recipe: recipe.name
)
def test_bucketed_result_matches_unbucketed_result(work, recipe):
    bucketed_df = recipe.labelled_rows(work.store, work.read)
    unbucketed_df = with_labels(
        with_index_features(recipe.view.read(work.read))
    ).select(bucketed_df.columns)
    assert sorted(map(repr, bucketed_df.collect())) == sorted(
        map(repr, unbucketed_df.collect())
    )


def test_sample_is_serialized_into_few_compact_parts(spark):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "float(id % 9) AS a", "int(id % 2) AS y", f"id AS {ROW_HASH}"
    )
    num_parts, total_bytes = (
        training._build_sample_parts(df, ["a"], ["y"], 20_000)
        .agg(count("*"), F.sum(length("part")))
        .first()
    )
    assert num_parts == 2 and total_bytes < 20_000 * 8
