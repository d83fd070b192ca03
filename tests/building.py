"""Helpers for building and writing small input tables."""

import datetime
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daycast.sources.inputs import SCHEMAS, get_input_path

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<timestamp_ntz>": pa.list_(pa.timestamp("us")),
}


def day(number: int) -> datetime.date:
    """Return the date for a day number. Day 1 is 1 March 2025, so the first weeks include a DST transition."""
    return datetime.date(2025, 3, 1) + datetime.timedelta(days=number - 1)


def make_timestamp(number: int, hours: float = 0) -> datetime.datetime:
    """Return the timestamp ``hours`` after the start of ``day(number)``."""
    return datetime.datetime.combine(day(number), datetime.time()) + datetime.timedelta(
        hours=hours
    )


def make_index_fields(number: int, kp: object = 2.0, ap: object = 7) -> list[str]:
    """Build the 28 fields of an index record for ``day(number)``."""
    date = day(number)
    fields = [
        date.year,
        f"{date.month:02}",
        f"{date.day:02}",
        1,
        1.5,
        2,
        3,
        *[kp] * 8,
        *[4] * 8,
        ap,
        9,
        1.5,
        2.5,
        0,
    ]
    return [str(field) for field in fields]


def index_line(number: int, kp: object = 2.0, ap: object = 7) -> str:
    """Build one line of an index text file."""
    return " ".join(make_index_fields(number, kp, ap))


def make_index_row(
    site_id: int, number: int, kp: float | None = 2.0, ap: float | None = 7.0
) -> tuple:
    """Build the geomagnetic table row corresponding to ``index_line(number, kp, ap)``."""
    return (site_id, day(number), *[kp] * 8, *[4.0] * 8, ap)


def append_input_rows(
    folder: Path | str, table_name: str, rows: Sequence[tuple]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in SCHEMAS[table_name].items()
        }
    )
    path = Path(get_input_path(str(folder), table_name))
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables and return their directory. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        append_input_rows(folder, table_name, tables.get(table_name, ()))
    return str(folder)
