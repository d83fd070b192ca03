"""Ingest downloaded files into the input tables, with one task per group of files.

Partition directories identify a file's site or probe, and its modification time is used as the fetch time::

    index_files         site_id=7/feed=nowcast/<any name>         text
    index_csv_files     site_id=7/<any name>                      CSV with a header
    weather_payloads    site_id=7/<any name>                      one JSON object with the table's other columns
    solar_archive       probe_id=3/<any name>                     one JSON object with the table's other columns
    solar_feed_files    probe_id=3/fetch=<any>/{plasma,mag}.json  the two documents of one fetch
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, from_json

from daycast.domain import PROBE
from daycast.folders import Folder
from daycast.sources.inputs import SCHEMAS, get_input_path, read_input, get_schema_ddl

DOWNLOADED_TABLES = (
    "index_files",
    "index_csv_files",
    "weather_payloads",
    "solar_archive",
    "solar_feed_files",
)


def read_downloads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the files under ``folder`` into an input table's schema. A modified file counts as a new fetch."""
    if table not in DOWNLOADED_TABLES:
        raise ValueError(f"{table} is not made of downloaded files")
    files = spark.read.text(folder, wholetext=True).selectExpr(
        "* EXCEPT (value)",
        "value AS body",
        "_metadata.file_name",
        "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS fetch_id",
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970') AS fetched_at",
    )
    if table == "solar_feed_files":
        files = _group_documents_by_fetch(files)
    elif "body" not in SCHEMAS[table]:
        payload = from_json("body", get_schema_ddl(table))
        files = files.withColumns(
            {
                name: payload[name]
                for name in SCHEMAS[table]
                if name not in files.columns
            }
        )
    return files.selectExpr(
        *(f"CAST({name} AS {data_type})" for name, data_type in SCHEMAS[table].items())
    )


def import_downloads(
    spark: SparkSession, folder: str, data_dir: str, table: str
) -> None:
    """Append the fetches under ``folder`` to an input table, skipping those already imported."""
    fetches = read_downloads(spark, folder, table)
    path = get_input_path(data_dir, table)
    if Folder(spark, path).count("*.parquet"):
        fetches = fetches.join(
            read_input(spark, data_dir, table), "fetch_id", "left_anti"
        )
    fetches.write.mode("append").parquet(path)


def _group_documents_by_fetch(files: DataFrame) -> DataFrame:
    document_aggs = (
        expr(f"max(IF(file_name = '{feed}.json', body, NULL)) AS {feed}_json")
        for feed in ("plasma", "mag")
    )
    return files.groupBy(PROBE, "fetch").agg(
        bit_xor("fetch_id").alias("fetch_id"),
        F.max("fetched_at").alias("fetched_at"),
        *document_aggs,
    )
