"""Check that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

import pytest

from daycast.jobs import JOBS
from daycast.operators.quality import DataQualityError
from tests.comparing import assert_same_rows, run_sql
from tests.expected import EXPECTED_SQL

CASES = [
    (dataset, name)
    for dataset in ("awkward", "empty", "sample")
    for name in EXPECTED_SQL
]
CASES.remove(("empty", "latest_feature_row"))


@pytest.mark.parametrize("name", ["latest_feature_row", "daily_inference_solar"])
def test_latest_row_jobs_raise_on_empty_feature_view(spark, empty_dir, name):
    with pytest.raises(DataQualityError, match="Feature view"):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    expected = run_sql(EXPECTED_SQL[name], data_dir)
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(JOBS[name](spark, data_dir), expected)
