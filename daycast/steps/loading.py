"""Ingest fetched files into the feature store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, unix_date

from daycast.catalog import GEOMAGNETIC, SOLAR_NOWCAST, WEATHER
from daycast.domain import DATE, FETCH_ORDER, PROBE, SITE, SOLAR_VALUES
from daycast.features.geomagnetic import MAX_LAG
from daycast.features.solar import (
    clean_series,
    build_complete_solar_features,
    join_feeds,
)
from daycast.functions.times import day_before
from daycast.operators.daily import DailySeries
from daycast.operators.keyed import get_top_n_per_key, get_latest_per_key
from daycast.operators.pruning import Days
from daycast.session import materialize, run_concurrently
from daycast.sources.index_text import (
    FIELDS,
    HEADER,
    parse_files,
    explode_recent_days,
    find_unusable_files,
)
from daycast.sources.solar_feeds import parse_feed_readings
from daycast.sources.weather import get_weather_for_days
from daycast.store import FeatureStore
from daycast.store.tables import Table
from daycast.workspace import Workspace


def get_latest_nowcasts(workspace: Workspace) -> DataFrame:
    """Return each site's latest nowcast file, even if unusable: a fallback would present stale data as current."""
    return get_latest_per_key(workspace.index_feed("nowcast"), [SITE], FETCH_ORDER)


def load_latest_nowcasts(workspace: Workspace) -> DataFrame:
    """Load each site's latest nowcast into the geomagnetic table and return the upserted rows."""
    return load_nowcasts(
        get_latest_nowcasts(workspace), workspace.table(GEOMAGNETIC), workspace.store
    )


def load_nowcasts(files_df: DataFrame, table: Table, store: FeatureStore) -> DataFrame:
    """Upsert and return the complete recent days in each file, and report files that have none."""
    parsed_df = materialize(parse_files(files_df))
    upserted_df, _ = run_concurrently(
        store.spark,
        lambda: table.upsert(explode_recent_days(parsed_df)),
        lambda: store.report(
            f"{table.spec.name}_unusable_files", find_unusable_files(parsed_df)
        ),
    )
    return upserted_df


def load_weather(workspace: Workspace, site_days_df: DataFrame) -> DataFrame:
    """Upsert and return the latest complete weather records for the given sites and days, where available."""
    return workspace.table(WEATHER).upsert(
        get_weather_for_days(workspace.input("weather_payloads"), site_days_df)
    )


def load_solar_feeds(files_df: DataFrame, store: FeatureStore) -> DataFrame:
    """Upsert and return each fetch's previous-day feature row, and report fetches that produce none."""
    fetch_series = DailySeries(("fetch_id", PROBE, "fetched_at"), DATE)
    # Rows per fetch are bounded by its two documents, and all downstream steps reuse this single shuffle.
    readings_df = parse_feed_readings(files_df).repartition("fetch_id")
    cleaned_df = clean_series(
        join_feeds(readings_df, fetch_series.keys, "row_no"), fetch_series.keys
    )
    features_df = build_complete_solar_features(
        fetch_series.resample(cleaned_df, "time_tag", SOLAR_VALUES), fetch_series
    )
    previous_day_df = materialize(
        features_df.filter(col(DATE) == day_before(col("fetched_at")))
    )
    unmatched_df = files_df.select(*fetch_series.keys).join(
        previous_day_df, "fetch_id", "left_anti"
    )
    run_concurrently(
        store.spark,
        lambda: store.table(SOLAR_NOWCAST).upsert(previous_day_df),
        lambda: store.report("solar_fetches_without_row", unmatched_df),
    )
    return previous_day_df


def read_days_with_lookback(table: Table, requested_df: DataFrame) -> DataFrame:
    """Read each requested site's rows from its earliest requested date onward, plus three lookback rows.

    The immediately preceding days are checked first. Only sites with a gap there need a full history scan.
    """
    start_dates_df = materialize(
        requested_df.groupBy(SITE).agg(F.min(DATE).alias("start"))
    )
    first_day = start_dates_df.agg(unix_date(F.min("start"))).first()[0] or 0
    lookback_start = date_sub("start", MAX_LAG)
    is_before_start = col(DATE) < col("start")
    recent_df = table.read(days=Days.since(first_day - MAX_LAG)).join(
        start_dates_df, SITE
    )
    in_range_df = materialize(recent_df.filter(col(DATE) >= lookback_start))
    gap_sites_df = (
        in_range_df.groupBy(SITE, "start")
        .agg(count_if(is_before_start).alias("found"))
        .filter(col("found") < MAX_LAG)
    )
    if gap_sites_df.isEmpty():
        return in_range_df.drop("start")
    lookback_df = get_top_n_per_key(
        table.read().join(gap_sites_df.drop("found"), SITE).filter(is_before_start),
        [SITE],
        [DATE],
        MAX_LAG,
    )
    return in_range_df.unionByName(lookback_df.filter(col(DATE) < lookback_start)).drop(
        "start"
    )


def export_records(store: FeatureStore, records_df: DataFrame) -> DataFrame:
    """Export index records as CSV with the publisher's headers, and read them back with internal column names."""
    lineage_columns = ("fetch_id", SITE, "line_no")
    export_df = records_df.select(*lineage_columns, *FIELDS).toDF(
        *lineage_columns, *HEADER
    )
    return (
        store.dataset("index_records")
        .write(export_df, "csv")
        .toDF(*lineage_columns, *FIELDS)
    )
