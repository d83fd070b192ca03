"""Tests for column expressions against hand-computed values."""

import datetime

import pytest
from pyspark.sql.functions import col

from daycast.functions import display, physics, text, times, values
from tests.building import NAN, make_timestamp


def evaluate_expression(spark, expression, schema, *rows):
    return [
        row[0]
        for row in spark.createDataFrame(list(rows), schema)
        .select(expression)
        .collect()
    ]


def test_parse_float_accepts_only_plain_decimals(spark):
    inputs = [
        "-1",
        "007.50",
        "1e3",
        "+1",
        ".5",
        "5.",
        "NaN",
        "1f",
        " 1",
        "1\n",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, text.parse_float(col("c")), "c string", *zip(inputs)
    ) == [-1.0, 7.5, *[None] * 10]


def test_parse_date_returns_null_for_invalid_dates(spark):
    parts = [
        ("2024", "2", "029"),
        ("2025", "02", "29"),
        ("25", "1", "1"),
        ("2025", "1.0", "1"),
        ("2025", None, "1"),
    ]
    parsed = evaluate_expression(
        spark, text.parse_date(*map(col, "ymd")), "y string, m string, d string", *parts
    )
    assert parsed == [datetime.date(2024, 2, 29), None, None, None, None]


def test_parse_time_ignores_daylight_saving(spark):
    inputs = [
        "2025-03-09 02:30:00.000",
        "2025-03-09 02:30:00",
        "2025-03-09 24:00:00.000",
    ]
    assert evaluate_expression(
        spark, text.parse_time(col("c")), "c string", *zip(inputs)
    ) == [make_timestamp(9, 2.5), None, None]


def test_step_count_excludes_end_time(spark):
    axes = [
        (make_timestamp(1), make_timestamp(3), 86_400),
        (make_timestamp(1), make_timestamp(3, 1e-4), 86_400),
        (make_timestamp(3), make_timestamp(1), 60),
        (make_timestamp(1), make_timestamp(3), 0),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz, s bigint"
    assert evaluate_expression(
        spark, times.step_count(*map(col, "abs")), schema, *axes
    ) == [2, 3, 0, None]


def test_midnight_millis_uses_utc(spark):
    millis = evaluate_expression(
        spark, times.midnight_millis(col("d")), "d date", (datetime.date(2026, 1, 10),)
    )
    assert millis == [1_768_003_200_000]


def test_fill_values_match_at_float32_precision(spark):
    cleaned = values.fill_values_to_null(col("v"), [999.9])
    assert evaluate_expression(
        spark, cleaned, "v float", (999.9,), (NAN,), (999.5,)
    ) == [None, None, 999.5]


def test_row_mean_skips_nulls(spark):
    rows = [(1.0, 2.0), (None, 3.0), (None, None)]
    assert evaluate_expression(
        spark, values.row_mean(["a", "b"]), "a float, b float", *rows
    ) == [1.5, 3.0, None]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    large = 10**17
    assert (large - 1) / large == large / (large + 1)
    fractions = [(large - 1, large), (large, large + 1), (1, 3), (2, 6)]
    keys = evaluate_expression(
        spark, values.fraction_sort_key("n", "d"), "n bigint, d bigint", *fractions
    )
    assert keys[0] < keys[1] and keys[2] == keys[3]


def test_southward_coupling_propagates_nulls(spark):
    rows = [(400.0, -2.0), (400.0, 2.0), (400.0, None), (None, 2.0)]
    coupling = physics.southward_coupling(col("v"), col("bz"))
    assert evaluate_expression(spark, coupling, "v float, bz float", *rows) == [
        -800.0,
        0.0,
        None,
        None,
    ]


def test_dynamic_pressure(spark):
    pressure = physics.dynamic_pressure(col("n"), col("v"))
    assert evaluate_expression(spark, pressure, "n float, v float", (5.0, 400.0)) == [
        pytest.approx(1.33808)
    ]


def test_risk_category_lower_bounds_are_inclusive(spark):
    categories = evaluate_expression(
        spark,
        display.risk_category(col("p")),
        "p double",
        *zip([0.19, 0.2, 0.4, 0.6, None]),
    )
    assert categories == [
        "Very unlikely",
        "Moderate chance",
        "Likely",
        "Very likely",
        None,
    ]


def test_one_decimal_omits_thousands_separator_and_negative_zero(spark):
    formatted = evaluate_expression(
        spark,
        display.one_decimal(col("v"), "%"),
        "v double",
        *zip([99.96, 1234.0, -0.0, None]),
    )
    assert formatted == ["100.0%", "1234.0%", "0.0%", None]


def test_heat_intensity_handles_negative_values_and_zero_max(spark):
    rows = [(25.0, 100.0), (-1.0, 100.0), (-1.0, 0.0)]
    intensity = display.heat_intensity(col("v"), col("top"))
    assert evaluate_expression(spark, intensity, "v double, top double", *rows) == [
        0.5,
        None,
        pytest.approx(0.5**0.5),
    ]
