"""Tests for the per-class feature means reported alongside feature importance."""

from daycast.features.geomagnetic import LABELS
from daycast.plans import diagnostics
from daycast.recipes import STORM
from tests.test_query_plans import get_physical_plan


def test_aggregates_rows_before_unpivoting_features(spark):
    samples = [
        (1.0, 1, 0),
        (2.0, 1, 0),
        (6.0, 1, 1),
        (None, 1, 1),
        (None, 0, None),
        (9.0, None, 0),
    ]
    schema = ", ".join(
        [
            *(f"{name} float" for name in STORM.features),
            *(f"{name} int" for name in LABELS.values()),
        ]
    )
    rows = [
        (*[value] * len(STORM.features), y_1, y_2, None, None, None)
        for value, y_1, y_2 in samples
    ]
    means_df = diagnostics._compute_means_by_label(spark.createDataFrame(rows, schema))
    assert "Aggregate" in get_physical_plan(means_df).partition("Expand")[2]

    expected = {1: (3.0, None), 2: (6.0, 4.0), **dict.fromkeys((3, 4, 5), (None, None))}
    actual = {
        (row.feature, row.horizon_days): (row.storm_mean, row.quiet_mean)
        for row in means_df.collect()
    }
    assert actual == {
        (name, horizon): means
        for name in STORM.features
        for horizon, means in expected.items()
    }
