"""Arithmetic on dates and UTC ``timestamp_ntz`` values. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    date_add,
    date_sub,
    expr,
    timestamp_add,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400


def day_before(timestamp: Column) -> Column:
    """Return the date one day before ``timestamp``."""
    return date_sub(timestamp.cast("date"), 1)


def days_around(date: Column, start_offset: int, end_offset: int) -> Column:
    """Return an array of dates from ``date + start_offset`` to ``date + end_offset``, inclusive."""
    return array(
        *(date_add(date, offset) for offset in range(start_offset, end_offset + 1))
    )


def midnight_millis(date: Column) -> Column:
    """Convert a date to Unix epoch milliseconds at midnight UTC."""
    return unix_date(date).cast("bigint") * (SECONDS_PER_DAY * 1000)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to fractional Unix epoch seconds."""
    return (
        (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'"))
        .cast("decimal(20, 6)")
        .cast("double")
    )


def step_count(start: Column, end: Column, interval_seconds: Column) -> Column:
    """Count the time steps ``start, start + interval, ...`` up to but excluding ``end``.

    Return null if any input is null or the interval is not positive.
    """
    # Steps are whole-second offsets from the start, so round the duration up to whole seconds.
    seconds = ceil((end - start).cast("decimal(20, 6)")).cast("bigint")
    num_steps = when(seconds <= 0, 0).otherwise(
        call_function("div", seconds - 1, interval_seconds) + 1
    )
    return when(interval_seconds > 0, num_steps)


def step_time(start: Column, interval_seconds: Column, step_index: Column) -> Column:
    """Return the timestamp at a zero-based index in a fixed-interval time series."""
    return timestamp_add("SECOND", step_index * interval_seconds, start)
