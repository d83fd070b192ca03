"""Parsers for geomagnetic index histories in CSV format.

Each file has its own header, so columns are resolved by name per file. Names are case-sensitive, a duplicate
name resolves to its first column, cells are never quoted, and spaces around names and cells are trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from daycast.domain import DATE, INDEX_VALUES
from daycast.functions.text import NUMBER, split_lines, parse_date, parse_float
from daycast.operators.columns import with_column_no_pushdown

# Header names of the date and of the 17 index values, which are stored under the same names in lower case.
REQUIRED_COLUMNS = "YYYY MM DD Kp1 Kp2 Kp3 Kp4 Kp5 Kp6 Kp7 Kp8 ap1 ap2 ap3 ap4 ap5 ap6 ap7 ap8 Ap".split()

_NUM_DATE_CELLS = 3
_NUMERIC_ROW_PATTERN = rf"\A{NUMBER}(?:,{NUMBER}){{{len(REQUIRED_COLUMNS) - 1}}}\z"


def check_headers(files: DataFrame) -> DataFrame:
    """Return one row per file, listing the required columns missing from its header."""
    return _with_header(files).select(
        "fetch_id",
        "site_id",
        size("absent").alias("missing_count"),
        array_join("absent", ",").alias("missing_columns"),
        (size("absent") == 0).alias("accepted"),
    )


def parse_complete_lines(files: DataFrame) -> DataFrame:
    """Return one row per line with a valid date and all 17 values, skipping files with an invalid header."""
    fetch_columns = ("fetch_id", "site_id", "fetched_at")
    required_cells = transform(
        _data_lines(), lambda cells: _select_cells(cells, col("positions"))
    )
    exploded = _with_header(files).select(
        *fetch_columns, posexplode(required_cells).alias("position", "cells")
    )
    numeric_lines = exploded.filter(
        array_join("cells", ",").rlike(_NUMERIC_ROW_PATTERN)
    )
    value_exprs = [
        f"float(double(cells[{i}])) AS {name}"
        for i, name in enumerate(INDEX_VALUES, _NUM_DATE_CELLS)
    ]
    valid_lines = with_column_no_pushdown(
        numeric_lines, DATE, _parse_row_date(col("cells"))
    ).filter(col(DATE).isNotNull())
    return valid_lines.selectExpr(*fetch_columns, "position", DATE, *value_exprs)


def look_up_day(files: DataFrame, lookup_date: Column) -> DataFrame:
    """Return one row per file with the 17 values from its last line for ``lookup_date``.

    ``status`` is 'found' or the failure reason: 'no_file', 'missing_columns' or 'no_data'.
    """
    positions = col("positions")

    def matches_date(cells: Column) -> Column:
        return (
            parse_date(
                *(_get_cell(cells, positions[i]) for i in range(_NUM_DATE_CELLS))
            )
            == lookup_date
        )

    matches = F.filter(_data_lines(), matches_date)
    status = (
        when(col("body").isNull(), "no_file")
        .when(size("absent") > 0, "missing_columns")
        .when(col("cells").isNull(), "no_data")
        .otherwise("found")
    )
    value_exprs = [
        parse_float(_get_cell(col("cells"), positions[i])).alias(name)
        for i, name in enumerate(INDEX_VALUES, _NUM_DATE_CELLS)
    ]
    with_last_match = _with_header(files).withColumn(
        "cells", try_element_at(matches, lit(-1))
    )
    return with_last_match.select(
        "fetch_id",
        "site_id",
        lookup_date.alias(DATE),
        status.alias("status"),
        *value_exprs,
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``lines``, ``header``, the required columns' zero-based ``positions``, and missing names as ``absent``."""
    required = lit(REQUIRED_COLUMNS)
    positions = transform(
        required, lambda name: (array_position("header", name) - 1).cast("int")
    )
    return (
        files.withColumn("lines", split_lines(coalesce("body", lit(""))))
        .withColumn(
            "header", transform(split(get("lines", 0), ","), lambda name: trim(name))
        )
        .withColumns(
            {"positions": positions, "absent": array_except(required, "header")}
        )
    )


def _data_lines() -> Column:
    """Split each line after the header into cells; return null if the header is invalid."""
    cells_per_line = transform(
        F.slice("lines", 2, size("lines")), lambda line: split(line, ",")
    )
    return when(size("absent") == 0, cells_per_line)


def _select_cells(cells: Column, positions: Column) -> Column:
    return transform(positions, lambda position: _get_cell(cells, position))


def _get_cell(cells: Column, position: Column) -> Column:
    return trim(get(cells, position))


def _parse_row_date(cells: Column) -> Column:
    return parse_date(cells[0], cells[1], cells[2])
