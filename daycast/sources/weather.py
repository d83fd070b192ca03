"""Parse and validate weather payloads, which have a regular time axis and one array per variable.

The axis runs from ``start_at`` to ``end_at`` (exclusive) in steps of ``interval_seconds``. A payload is
*aligned* if each array has exactly one element per step, and *valid* if its interval is also one day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrays_zip, col, isnull, posexplode, when

from daycast.domain import DATE, FETCH_ORDER, SITE_DAY, WEATHER_VALUES
from daycast.functions.times import SECONDS_PER_DAY, step_count, step_time
from daycast.functions.values import count_true, nan_to_null
from daycast.operators.columns import with_column_no_pushdown
from daycast.operators.keyed import get_latest_per_key
from daycast.operators.pruning import Days

_FETCH_COLUMNS = ("fetch_id", "site_id", "fetched_at")


def explode_payload_steps(payloads_df: DataFrame) -> DataFrame:
    """Explode aligned payloads into one row per time step; ``is_complete`` flags rows with all three values."""
    steps_df = payloads_df.filter(_is_aligned()).select(
        *_FETCH_COLUMNS,
        "start_at",
        "interval_seconds",
        posexplode(arrays_zip(*WEATHER_VALUES)).alias("position", "step"),
    )
    values_df = steps_df.select(
        *_FETCH_COLUMNS,
        step_time(col("start_at"), col("interval_seconds"), col("position")).alias(
            "step_at"
        ),
        *(nan_to_null(col("step")[name]).alias(name) for name in WEATHER_VALUES),
    )
    return values_df.withColumn(
        "is_complete", count_true(isnull(name) for name in WEATHER_VALUES) == 0
    )


def extract_complete_days(payloads_df: DataFrame) -> DataFrame:
    """Return one row per valid payload and day, keeping only days with all three values."""
    steps_df = explode_payload_steps(
        payloads_df.filter(col("interval_seconds") == SECONDS_PER_DAY)
    )
    return steps_df.filter("is_complete").select(
        *_FETCH_COLUMNS, col("step_at").cast("date").alias(DATE), *WEATHER_VALUES
    )


def get_latest_weather(payloads_df: DataFrame) -> DataFrame:
    """Return the latest complete record from a valid payload for each site and day."""
    return get_latest_per_key(extract_complete_days(payloads_df), SITE_DAY, FETCH_ORDER)


def get_weather_for_days(payloads_df: DataFrame, site_days_df: DataFrame) -> DataFrame:
    """Return the result of ``get_latest_weather`` for only the sites and dates in ``site_days_df``.

    Payloads for other dates are pruned at read time, and long payloads are filtered by date before the shuffle.
    """
    dates = Days.of(site_days_df, DATE)
    complete_df = extract_complete_days(
        payloads_df.filter(dates.overlap("start_at", "end_at"))
    )
    filtered_df = dates.filter(
        with_column_no_pushdown(complete_df, DATE, col(DATE)), DATE
    )
    return get_latest_per_key(
        filtered_df.join(site_days_df, list(SITE_DAY), "left_semi"),
        SITE_DAY,
        FETCH_ORDER,
    )


def find_invalid_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return one row per invalid payload, with the first failed check as ``reason``."""
    reason = (
        when(isnull("start_at") | isnull("end_at"), "no_time_range")
        .when(~col("interval_seconds").eqNullSafe(SECONDS_PER_DAY), "not_daily")
        .when(~_is_aligned().eqNullSafe(True), "arrays_do_not_match_steps")
    )
    return payloads_df.select(*_FETCH_COLUMNS, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def _is_aligned() -> Column:
    num_steps = step_count(col("start_at"), col("end_at"), col("interval_seconds"))
    cloud_size, precipitation_size, sunshine_size = map(array_size, WEATHER_VALUES)
    return (
        (cloud_size == precipitation_size)
        & (cloud_size == sunshine_size)
        & (cloud_size == num_steps)
    )
