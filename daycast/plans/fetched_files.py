"""Jobs that parse and validate fetched files before ingestion."""

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from daycast.domain import PLASMA_VALUES, PROBE, SITE, WEATHER_VALUES
from daycast.functions.times import day_before
from daycast.sources import index_csv, index_text
from daycast.sources.inputs import read_input
from daycast.sources.solar_feeds import parse_feed_readings
from daycast.sources.weather import explode_payload_steps
from daycast.steps.loading import export_records
from daycast.workspace import Workspace


def index_text_to_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert the historical index text files to CSV with a header.

    Values are unchanged. Comments and malformed lines are skipped, and the malformed line count is recorded.
    Returns the exported CSV as a DataFrame, with one row per file and line.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    line_counts = Observation()
    exported_df = export_records(
        workspace.store,
        index_text.index_records(workspace.index_feed("archive"), line_counts),
    )
    workspace.store.note(
        "index_csv_export", malformed_lines=line_counts.get.get("malformed_lines", 0)
    )
    return exported_df


def nowcast_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the complete days among the last seven days of each nowcast file.

    A day is complete if none of its 17 values is negative. The filter runs after the last seven days are selected,
    so fewer may remain. Returns one row per file and day.
    """
    return index_text.parse_recent_complete_days(
        Workspace(spark, data_dir).index_feed("nowcast")
    ).drop("fetched_at")


def index_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each index file for empty content, malformed lines and at least one complete recent day.

    Returns one row per file across all feeds, with line counts, date range and a ``status`` of 'empty',
    'no_complete_day' or 'ok', so that corrupt downloads can be detected before ingestion.
    """
    return index_text.audit_files(
        index_text.parse_files(read_input(spark, data_dir, "index_files"))
    )


def csv_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from the header of each index CSV file.

    Returns one row per file. Matching is case-sensitive and ignores column order and extra columns. A file is
    ``accepted`` if no required column is missing.
    """
    return index_csv.check_headers(read_input(spark, data_dir, "index_csv_files"))


def index_day_lookup(
    spark: SparkSession, data_dir: str, day: datetime.date | None = None
) -> DataFrame:
    """Look up ``day`` in each index CSV file, defaulting to the day before the file was fetched.

    Serves as a quick freshness check for the historical data. Returns one row per file, with a ``status`` of
    'found' or the failure reason: 'no_file', 'missing_columns' or 'no_data'.
    """
    target_date = lit(day) if day else day_before(col("fetched_at"))
    return index_csv.look_up_day(
        read_input(spark, data_dir, "index_csv_files"), target_date
    )


def weather_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode weather payloads into one row per time step, at any interval.

    Overlapping payloads are not deduplicated. Payloads whose arrays do not match their time axis produce no rows.
    """
    steps_df = explode_payload_steps(read_input(spark, data_dir, "weather_payloads"))
    return steps_df.select("fetch_id", "step_at", SITE, *WEATHER_VALUES, "is_complete")


def solar_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON documents of both solar wind feeds into typed readings, resolving columns by name.

    Returns one row per fetch, feed and row number with a valid timestamp. Non-numeric values become null. A
    malformed document produces no rows and does not affect the other feed.
    """
    readings_df = parse_feed_readings(read_input(spark, data_dir, "solar_feed_files"))
    return readings_df.select(
        "fetch_id", "feed", "row_no", PROBE, "time_tag", *PLASMA_VALUES, "bz_gsm"
    )
