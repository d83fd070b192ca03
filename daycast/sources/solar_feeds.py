"""Parse JSON documents and deduplicate readings from the two live solar wind feeds.

Each document is an array of arrays of strings or nulls. The first inner array is the header row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    from_json,
    get,
    lit,
    posexplode,
    when,
)

from daycast.domain import PLASMA_VALUES, PROBE, READING_KEY
from daycast.functions.text import parse_float, parse_time
from daycast.operators.columns import with_column_no_pushdown
from daycast.operators.keyed import get_latest_per_key

_FETCH_COLUMNS = ("fetch_id", PROBE, "fetched_at")


def _json_array_pattern(element_pattern: str) -> str:
    return rf"\[\s*+(?:(?:{element_pattern}|null)\s*+,?+\s*+)*+\]"


# Spark's JSON parser coerces any cell to a string and ignores trailing content, so validate the structure first.
# All quantifiers are possessive to keep matching linear and avoid stack overflows on long documents.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DOCUMENT_PATTERN = (
    rf"\A\s*+{_json_array_pattern(_json_array_pattern(_JSON_STRING_PATTERN))}\s*+\z"
)


def parse_feed_readings(files_df: DataFrame) -> DataFrame:
    """Parse each fetch's plasma and mag documents into one row per reading."""
    return union_feeds(
        parse_document_rows(files_df, "plasma_json", PLASMA_VALUES),
        parse_document_rows(files_df, "mag_json", ["bz_gsm"]),
    )


def union_feeds(plasma_df: DataFrame, mag_df: DataFrame) -> DataFrame:
    """Union both feeds, tagging each row with its ``feed`` and filling missing columns with null."""
    tagged_mag_df = mag_df.withColumn("feed", lit("mag"))
    return plasma_df.withColumn("feed", lit("plasma")).unionByName(
        tagged_mag_df, allowMissingColumns=True
    )


def parse_document_rows(
    files_df: DataFrame, json_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Parse a JSON column into rows with ``row_no``, a valid ``time_tag`` and ``value_columns`` as floats.

    Documents that are null, malformed or missing a required column produce no rows.
    """
    required_columns = ["time_tag", *value_columns]
    parsed_table = when(
        col(json_column).rlike(_DOCUMENT_PATTERN),
        from_json(json_column, "array<array<string>>"),
    )
    positions = array(
        *(
            (array_position(get("table", 0), name) - 1).cast("int")
            for name in required_columns
        )
    )
    valid_table = when(array_min("positions") >= 0, col("table"))
    exploded_df = (
        files_df.withColumn("table", parsed_table)
        .withColumn("positions", positions)
        .select(
            *_FETCH_COLUMNS,
            "positions",
            posexplode(valid_table).alias("row_no", "cells"),
        )
        .filter(col("row_no") > 0)
    )
    raw_time, *raw_values = (
        get("cells", col("positions")[i]) for i in range(len(required_columns))
    )
    valid_df = with_column_no_pushdown(
        exploded_df, "time_tag", parse_time(raw_time)
    ).filter(col("time_tag").isNotNull())
    parsed_values = (
        parse_float(value).alias(name) for name, value in zip(value_columns, raw_values)
    )
    return valid_df.select(*_FETCH_COLUMNS, "row_no", "time_tag", *parsed_values)


def deduplicate_readings(
    readings_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Keep the reading with the highest ``reading_id`` per probe and timestamp, even if its values are missing.

    This applies corrections and removes redelivered duplicates. Rows with a null probe or timestamp are dropped.
    """
    valid_df = readings_df.filter(f"{PROBE} IS NOT NULL AND time_tag IS NOT NULL")
    latest_df = get_latest_per_key(
        valid_df.select(*READING_KEY, "reading_id", *value_columns),
        READING_KEY,
        ["reading_id"],
    )
    return latest_df.drop("reading_id")
