"""Strict parsers for fetched text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    replace,
    split,
    try_make_timestamp_ntz,
    when,
)

# Plain decimal notation. Spark's built-in cast would also accept "NaN", "1e3" and "1f".
NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+"
_YEAR = r"(?!0000)[0-9]{4}"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def parse_float(text: Column) -> Column:
    """Parse a number in plain decimal notation as a float."""
    return when(text.rlike(rf"\A{NUMBER}\z"), text.try_cast("double").cast("float"))


def parse_date(year: Column, month: Column, day: Column) -> Column:
    """Parse a date from numeric year (four digits), month and day strings. Invalid dates return null."""
    is_well_formed = concat_ws("-", year, month, day).rlike(
        rf"\A{_YEAR}-[0-9]+-[0-9]+\z"
    )
    parts = [part.try_cast("int") for part in (year, month, day)]
    midnight = [lit(0)] * 3
    return when(is_well_formed, try_make_timestamp_ntz(*parts, *midnight).cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss.SSS`` string as ``timestamp_ntz``. Invalid timestamps return null."""
    pattern = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
