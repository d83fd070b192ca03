"""Solar wind jobs for the hourly archive, live readings, seven-day feeds and daily values."""

from pyspark.sql import DataFrame, SparkSession

from daycast.domain import PLASMA_VALUES, PROBE, SOLAR_VALUES
from daycast.features.solar import (
    PROBE_SERIES,
    clean_series,
    build_completeness_report,
    join_feeds,
    with_solar_features,
)
from daycast.operators.columns import cast_doubles_to_float
from daycast.operators.fill import forward_fill, time_blocks
from daycast.sources.inputs import read_input
from daycast.sources.solar_archive import explode_archive_epochs, parse_archive_hours
from daycast.sources.solar_feeds import union_feeds, deduplicate_readings
from daycast.steps.loading import load_solar_feeds
from daycast.workspace import Workspace


def solar_archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the hourly archive and forward-fill sentinel values with the probe's last valid measurement.

    Returns one row per probe and hour in the archive, keeping the latest fetch. The fill spans fetches and gaps of
    any length; ``filled_count`` is the number of values in a row that came from an earlier hour.
    """
    archive = read_input(spark, data_dir, "solar_archive")
    time_block = time_blocks(explode_archive_epochs(archive), PROBE, "epoch_at")
    return forward_fill(
        parse_archive_hours(archive), SOLAR_VALUES, [PROBE], ["epoch_at"], time_block
    )


def solar_reading_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plasma and magnetic readings on probe and timestamp, keeping the latest correction of each.

    Returns one row per probe and timestamp present in both feeds. Values are not filled or range-checked.
    """
    plasma, mag = (
        read_input(spark, data_dir, name)
        for name in ("plasma_readings", "mag_readings")
    )
    return join_feeds(union_feeds(plasma, mag), [PROBE], "reading_id")


def plasma_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each probe's plasma series, with no limit on gap length.

    Returns one row per probe and timestamp, keeping the latest correction. Long series are filled in time blocks,
    so they never have to fit in a single task.
    """
    readings = read_input(spark, data_dir, "plasma_readings")
    time_block = time_blocks(readings, PROBE, "time_tag")
    return forward_fill(
        deduplicate_readings(readings, PLASMA_VALUES),
        PLASMA_VALUES,
        [PROBE],
        ["time_tag"],
        time_block,
    )


def solar_reading_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned readings: join both feeds, forward-fill, and add dynamic pressure.

    The fill runs after the join. Leading rows that still have missing values are dropped, so the result
    has no nulls.
    """
    return cast_doubles_to_float(_load_clean_readings(spark, data_dir))


def solar_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cleaned readings per probe and day; days without readings get a count of 0 and null means.

    Each probe's series is densified from its first date to its last, so a one-row lag is a one-day lag.
    """
    daily_means = PROBE_SERIES.resample(
        _load_clean_readings(spark, data_dir), "time_tag", SOLAR_VALUES
    )
    return PROBE_SERIES.densify(cast_doubles_to_float(daily_means)).fillna(
        {"reading_count": 0}
    )


def solar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the solar features per probe and calendar day; features with missing inputs are null.

    The features are three lags of speed, field and pressure, four rolling statistics that require a full window,
    and two coupling terms. None uses future data.
    """
    return with_solar_features(
        PROBE_SERIES.densify(read_input(spark, data_dir, "solar_daily"))
    )


def solar_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per probe that are dropped from the solar feature table because of incomplete history.

    One missing day drops up to seven rows, since the longest window requires a full week. The report shows which
    probes are affected.
    """
    return build_completeness_report(
        with_solar_features(read_input(spark, data_dir, "solar_daily"))
    )


def solar_nowcast_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the previous day's feature row from each fetch of the two seven-day feeds.

    Fetches are processed independently; one missing any of the seven days is reported instead. Rows are
    upserted by probe and date, keeping the latest fetch, and returned per fetch.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return load_solar_feeds(workspace.input("solar_feed_files"), workspace.store).drop(
        "fetched_at", "reading_count"
    )


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    time_block = time_blocks(
        read_input(spark, data_dir, "plasma_readings"), PROBE, "time_tag"
    )
    return clean_series(solar_reading_join(spark, data_dir), [PROBE], time_block)
