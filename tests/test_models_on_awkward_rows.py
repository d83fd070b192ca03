"""Tests for model jobs on a few hundred edge-case rows with gaps, nulls and single-day series."""

import datetime

import numpy as np
import pandas as pd
import pytest

from daycast.plans import diagnostics
from tests.awkward import make_edge_case_tables
from tests.building import make_index_row, write_inputs
from tests.scoring import (
    FAST_BOOST_SETTINGS,
    to_sorted_pandas,
    load_labelled_days,
    rank_auc,
    score_pandas_frame,
)


@pytest.fixture(scope="module")
def days(awkward_dir):
    return load_labelled_days(awkward_dir)


@pytest.fixture(scope="module")
def trained_store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("trained"))


def held_out_auc(model, labelled_days, horizon):
    test_set = labelled_days[labelled_days.subset == "test"]
    return rank_auc(
        pd.Series(score_pandas_frame(model, test_set), test_set.index),
        test_set[f"y_{horizon}"],
    )


def test_backtest_does_not_leak_future_data_into_earlier_quarters(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    tables["geomagnetic_daily"] += [
        make_index_row(7, n, kp=n / 10, ap=30.0 * (n % 2)) for n in range(35, 110)
    ]
    before, after = (
        to_sorted_pandas(
            diagnostics.walk_forward_backtest(
                spark, data_dir, settings=FAST_BOOST_SETTINGS
            ),
            "quarter_start",
        )
        for data_dir in (awkward_dir, write_inputs(tmp_path, **tables))
    )
    assert list(before.quarter_start) == [
        datetime.date(2025, 1, 1),
        datetime.date(2025, 4, 1),
    ]
    assert list(before.iloc[0]) == list(after.iloc[0])
    assert before.test_pos[1] < after.test_pos[1]
