"""Input table readers. Each table is a ``<name>.parquet`` file or directory, read with an explicit schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from daycast.domain import INDEX_VALUES, PLASMA_VALUES, SOLAR_VALUES, WEATHER_VALUES
from daycast.folders import Folder
from daycast.operators.columns import nan_to_null

# Approximate micro-batch size limit, so that a large backlog is processed incrementally.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def _columns_of_type(names: Iterable[str], data_type: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_SITE_FETCH_FIELDS = {
    "fetch_id": "bigint",
    "site_id": "bigint",
    "fetched_at": "timestamp_ntz",
}
_PROBE_FETCH_FIELDS = {
    "fetch_id": "bigint",
    "probe_id": "bigint",
    "fetched_at": "timestamp_ntz",
}
_READING_FIELDS = {
    "reading_id": "bigint",
    "probe_id": "bigint",
    "time_tag": "timestamp_ntz",
}

SCHEMAS = {
    "sites": {
        "site_id": "bigint",
        "site_name": "string",
        "latitude": "double",
        "longitude": "double",
        "probe_id": "bigint",
        "aqi": "int",
        "pm25": "double",
    },
    "index_files": {**_SITE_FETCH_FIELDS, "feed": "string", "body": "string"},
    "index_csv_files": {**_SITE_FETCH_FIELDS, "body": "string"},
    "weather_payloads": {
        **_SITE_FETCH_FIELDS,
        "start_at": "timestamp_ntz",
        "end_at": "timestamp_ntz",
        "interval_seconds": "bigint",
        **_columns_of_type(WEATHER_VALUES, "array<float>"),
    },
    "solar_archive": {
        **_PROBE_FETCH_FIELDS,
        "epochs": "array<timestamp_ntz>",
        **_columns_of_type(
            ("v1800", "bz_gsm1800", "n1800", "pressure1800"), "array<float>"
        ),
    },
    "solar_feed_files": {
        **_PROBE_FETCH_FIELDS,
        "plasma_json": "string",
        "mag_json": "string",
    },
    "plasma_readings": {
        **_READING_FIELDS,
        **_columns_of_type(PLASMA_VALUES, "float"),
        "received_at": "timestamp_ntz",
    },
    "mag_readings": {
        **_READING_FIELDS,
        "bz_gsm": "float",
        "bt": "float",
        "received_at": "timestamp_ntz",
    },
    "geomagnetic_daily": {
        "site_id": "bigint",
        "obs_date": "date",
        **_columns_of_type(INDEX_VALUES, "float"),
    },
    "weather_daily": {
        "site_id": "bigint",
        "obs_date": "date",
        **_columns_of_type(WEATHER_VALUES, "float"),
    },
    "solar_daily": {
        "probe_id": "bigint",
        "obs_date": "date",
        **_columns_of_type(SOLAR_VALUES, "float"),
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "site_id": "bigint",
        "target_date": "date",
        "horizon_days": "int",
        "probability": "double",
        "model_version": "int",
        "issued_at": "timestamp_ntz",
    },
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, keep_nan: bool = False
) -> DataFrame:
    """Read an input table, converting NaN to null in scalar columns unless ``keep_nan`` is set."""
    df = spark.read.schema(get_schema_ddl(table_name)).parquet(
        get_input_path(data_dir, table_name)
    )
    return df if keep_nan else nan_to_null(df)


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream, converting NaN to null in scalar columns."""
    reader = spark.readStream.schema(get_schema_ddl(table_name)).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # A streaming source needs a directory or a glob. The glob also matches single-file tables, but would treat
    # a wrong path as an empty table, so check that the path exists first.
    Folder(spark, get_input_path(data_dir, table_name)).require()
    return nan_to_null(reader.parquet(get_input_path(data_dir, f"{{{table_name}}}")))


def get_schema_ddl(table_name: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )
