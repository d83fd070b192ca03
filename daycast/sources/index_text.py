"""Parsers for geomagnetic index files in text format.

Text from '#' to the end of a line is a comment. After comments are stripped, a *record* is a line of exactly
28 space- or tab-separated numbers whose first three form a valid date. Any other non-blank line is *malformed*.
The sentinel -1 means "not known yet"; a day is *complete* if none of its 17 index values is negative.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from daycast.domain import DATE, INDEX_VALUES
from daycast.functions.text import NUMBER, split_lines, parse_date
from daycast.operators.columns import with_column_no_pushdown

# The 28 field names of a record, in order, as defined by the index publisher.
HEADER = (
    "YYYY MM DD days days_m BSR dB Kp1 Kp2 Kp3 Kp4 Kp5 Kp6 Kp7 Kp8 ap1 ap2 ap3 ap4 ap5 ap6 ap7 ap8"
    " Ap SN F10.7obs F10.7adj D"
).split()

# Column names and data types for the same fields.
FIELDS = {
    **dict.fromkeys(("yyyy", "mm", "dd"), "int"),
    **dict.fromkeys(
        (
            "days",
            "days_m",
            "bsr",
            "db",
            *INDEX_VALUES,
            "sn",
            "f107_obs",
            "f107_adj",
            "d",
        ),
        "double",
    ),
}
RECENT_DAYS = 7

_RECORD_PATTERN = rf"\A{NUMBER}(?: ++{NUMBER}){{{len(FIELDS) - 1}}}\z"
_FIRST_VALUE_POSITION = list(FIELDS).index(INDEX_VALUES[0])
_FETCH_COLUMNS = ("fetch_id", "site_id", "fetched_at")


def index_records(
    files: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return one row per record with its fetch metadata, 1-based ``line_no``, ``obs_date`` and 28 source fields.

    ``observation`` receives the ``malformed_lines`` count once an action has run on the result.
    """
    lines = files.select(
        *_FETCH_COLUMNS, posexplode(_clean_lines(col("body"))).alias("at", "text")
    )
    tokenized = with_column_no_pushdown(
        lines, "fields", when(col("text").rlike(_RECORD_PATTERN), _fields(col("text")))
    )
    parsed = with_column_no_pushdown(tokenized, DATE, _parse_record_date(col("fields")))
    if observation is not None:
        parsed = parsed.observe(
            observation,
            expr(f"count_if(text <> '' AND {DATE} IS NULL) AS malformed_lines"),
        )
    field_exprs = [
        f"{data_type}(fields[{i}]) AS {name}"
        for i, (name, data_type) in enumerate(FIELDS.items())
    ]
    return parsed.filter(col(DATE).isNotNull()).selectExpr(
        *_FETCH_COLUMNS, "at + 1 AS line_no", DATE, *field_exprs
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its line counts, date range and ``recent_days``.

    ``recent_days`` holds the complete days among the seven latest dates, keeping the last line for a duplicate date.
    The seven dates are selected before filtering, so an incomplete day is not replaced by an older one.
    """
    dedup_expr = f"filter(records, (record, at) -> NOT record.{DATE} <=> get(records, at - 1).{DATE})"
    summary = struct(
        size("records").alias("record_lines"),
        (size("content") - size("records")).alias("malformed_lines"),
        size("days").alias("distinct_dates"),
        array_min(f"days.{DATE}").alias("first_date"),
        array_max(f"days.{DATE}").alias("last_date"),
        _filter_recent_complete_days(col("days")).alias("recent_days"),
    )
    parsed = (
        files.withColumn(
            "content", array_remove(_clean_lines(coalesce("body", lit(""))), "")
        )
        .withColumn("records", sort_array(_parse_records(col("content")), asc=False))
        .withColumn("days", expr(dedup_expr))
    )
    return with_column_no_pushdown(parsed, "summary", summary).select(
        *_FETCH_COLUMNS, "feed", "summary.*"
    )


def explode_recent_days(parsed: DataFrame) -> DataFrame:
    """Explode ``recent_days`` into one row per file and date, with the 17 index values."""
    value_exprs = [f"values[{i}] AS {name}" for i, name in enumerate(INDEX_VALUES)]
    return parsed.select(*_FETCH_COLUMNS, inline("recent_days")).selectExpr(
        *_FETCH_COLUMNS, DATE, *value_exprs
    )


def parse_recent_complete_days(files: DataFrame) -> DataFrame:
    """Return one row per complete day among each file's seven latest dates."""
    return explode_recent_days(parse_files(files))


def audit_files(parsed: DataFrame) -> DataFrame:
    """Return each parsed file's counts and date range, with a ``status`` of 'empty', 'no_complete_day' or 'ok'."""
    complete_count = size("recent_days")
    status = (
        when(col("record_lines") == 0, "empty")
        .when(complete_count == 0, "no_complete_day")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {"complete_recent_days": complete_count, "status": status}
    ).drop("fetched_at", "recent_days")


def find_unusable_files(parsed: DataFrame) -> DataFrame:
    """Return the audit rows for parsed files with no complete recent day."""
    return audit_files(parsed).filter(col("status") != "ok")


def _clean_lines(body: Column) -> Column:
    """Split ``body`` into trimmed lines, stripping comments and replacing tabs with spaces."""
    normalized = replace(body, lit("\t"), lit(" "))
    return transform(
        split_lines(normalized), lambda line: trim(substring_index(line, "#", 1))
    )


def _fields(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def _parse_record_date(fields: Column) -> Column:
    return parse_date(fields[0], fields[1], fields[2])


def _parse_records(lines: Column) -> Column:
    tokenized = transform(
        F.filter(lines, lambda text: text.rlike(_RECORD_PATTERN)), _fields
    )
    records = transform(
        tokenized,
        lambda fields, i: struct(
            _parse_record_date(fields).alias(DATE), i, fields.alias("fields")
        ),
    )
    return F.filter(records, lambda record: record[DATE].isNotNull())


def _filter_recent_complete_days(days: Column) -> Column:
    def extract_index_values(day: Column) -> Column:
        values = (
            F.slice(day["fields"], _FIRST_VALUE_POSITION + 1, len(INDEX_VALUES))
            .cast("array<double>")
            .cast("array<float>")
        )
        return struct(day[DATE].alias(DATE), values.alias("values"))

    recent_days = transform(F.slice(days, 1, RECENT_DAYS), extract_index_values)
    return F.filter(recent_days, lambda day: array_min(day["values"]) >= 0)
