"""Streaming jobs that incrementally update the daily feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from daycast.catalog import GEOMAGNETIC, WEATHER, with_fetch_ordering
from daycast.domain import PROBE
from daycast.features.solar import (
    LOOKBACK_DAYS,
    PROBE_SERIES,
    build_complete_solar_features,
)
from daycast.sources.inputs import stream_input
from daycast.sources.weather import extract_complete_days
from daycast.steps.loading import load_nowcasts
from daycast.store import FeatureStore
from daycast.store.specs import TableSpec
from daycast.store.tables import Table
from daycast.streaming.catalog import SOLAR_DAYS, STREAMED_SOLAR
from daycast.streaming.runner import process_available_batches, refresh_derived_table
from daycast.workspace import Workspace


def stream_nowcast_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert incoming nowcast files into a copy of the geomagnetic table and report unusable files.

    Each day comes from the latest file with complete data for it, regardless of arrival order. Returns the full
    table; ``source_fetch_id`` identifies the source file and is null for rows that were never updated.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    table = _get_streaming_table(workspace, GEOMAGNETIC)
    nowcast_stream = stream_input(spark, data_dir, "index_files").filter(
        "feed = 'nowcast'"
    )
    process_available_batches(
        workspace.store,
        table.spec.name,
        nowcast_stream,
        lambda batch_df, _: load_nowcasts(batch_df, table, workspace.store),
    )
    return _read_with_source_fetch_id(table)


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert payloads, including overlapping and late ones, into a copy of the weather table, validating each batch.

    Each day comes from the latest payload with complete data for it, regardless of arrival order. Returns the
    full table; ``source_fetch_id`` identifies the source payload and is null for rows that were never updated.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    table = _get_streaming_table(workspace, WEATHER)
    weather_stream = extract_complete_days(
        stream_input(spark, data_dir, "weather_payloads")
    )
    process_available_batches(
        workspace.store,
        table.spec.name,
        weather_stream,
        lambda batch_df, _: table.upsert(batch_df),
    )
    return _read_with_source_fetch_id(table)


def stream_feature_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a dedicated solar feature table from daily rows that may arrive out of order.

    Features are computed for each new day and the following six, whose lookback windows depend on it. Returns one
    row per probe and day that has all 19 features.
    """
    store = FeatureStore(spark, store_dir)
    solar_stream = stream_input(spark, data_dir, "solar_daily")
    return refresh_derived_table(
        store,
        solar_stream,
        SOLAR_DAYS,
        STREAMED_SOLAR,
        _compute_changed_features,
        [PROBE],
        margin_days=LOOKBACK_DAYS,
    )


def _compute_changed_features(days: DataFrame) -> DataFrame:
    has_changed = bool_or("is_new").over(PROBE_SERIES.calendar_frame(-LOOKBACK_DAYS, 0))
    return build_complete_solar_features(
        days.withColumn("has_changed", has_changed)
    ).filter("has_changed")


def _get_streaming_table(workspace: Workspace, spec: TableSpec) -> Table:
    return workspace.table(
        with_fetch_ordering(spec, f"streamed_{spec.name}"), starting_state=spec.name
    )


def _read_with_source_fetch_id(table: Table) -> DataFrame:
    return (
        table.read().drop("fetched_at").withColumnRenamed("fetch_id", "source_fetch_id")
    )
