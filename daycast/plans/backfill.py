"""Jobs that backfill historical data into the feature store or report what a backfill changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, size, struct, when

from daycast.catalog import GEOMAGNETIC, SOLAR_ARCHIVE, WEATHER
from daycast.domain import (
    AP_THRESHOLD,
    DATE,
    FETCH_ORDER,
    INDEX_VALUES,
    PROBE,
    SITE,
    SITE_DAY,
    SOLAR_VALUES,
    WEATHER_VALUES,
)
from daycast.features.solar import (
    PROBE_SERIES,
    build_completeness_report,
    is_complete,
    with_solar_features,
)
from daycast.functions.times import day_before
from daycast.functions.values import names_where
from daycast.operators.keyed import union_all
from daycast.plans.solar_wind import solar_archive_hourly
from daycast.session import materialize, run_concurrently
from daycast.sources import index_csv, index_text, weather
from daycast.sources.solar_archive import explode_archive_epochs
from daycast.steps.loading import export_records
from daycast.store.specs import TableSpec
from daycast.store.tables import Table
from daycast.workspace import Workspace


def index_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the historical index text files into the geomagnetic table, and return the table.

    Days are deduplicated by keeping the last line of the latest file. Out-of-range values are reported but still
    loaded. The records are also exported as CSV, and files with no record for the day before their fetch are
    reported as stale.
    """
    work = Workspace(spark, data_dir, store_dir)
    table = work.table(GEOMAGNETIC)
    _load_index_archive(work, table)
    return _as_single_batch(table)


def index_csv_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the geomagnetic table from historical CSV files, and return it.

    Files missing a required column are reported and skipped, and rows with missing values are dropped.
    """
    work = Workspace(spark, data_dir, store_dir)
    files = work.input("index_csv_files")
    table = work.store.table(GEOMAGNETIC)
    run_concurrently(
        spark,
        lambda: table.upsert(
            index_csv.parse_complete_lines(files), newest_by=[*FETCH_ORDER, "position"]
        ),
        lambda: work.store.report(
            "rejected_csv_files", index_csv.check_headers(files).filter("NOT accepted")
        ),
    )
    return table.read()


def weather_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all weather payloads from each site's first geomagnetic date onward, and return the weather table.

    Only complete days from valid payloads are loaded, keeping the latest payload per site and day. Invalid
    payloads are reported. Out-of-range values are reported but still loaded.
    """
    work = Workspace(spark, data_dir, store_dir)
    table = work.table(WEATHER)
    _load_weather_history(work, table)
    return _as_single_batch(table)


def solar_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the solar feature table from the hourly archive, and return it.

    Hourly values are forward-filled and averaged per day, and only days with all 19 features are kept. A report
    lists each probe's last available hour and number of dropped days. The archive has its own table, so the
    features of the daily and live solar products are unaffected.
    """
    work = Workspace(spark, data_dir, store_dir)
    table = work.store.table(SOLAR_ARCHIVE)
    _load_solar_archive(work, table)
    return table.read()


def full_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Populate an empty store with the geomagnetic, weather and solar tables.

    Returns the row count and date range of every series. Each table is created atomically, so an interrupted run
    resumes from the first missing table.
    """
    work = Workspace(spark, data_dir, store_dir)
    backfill_site_tables(work)
    _load_if_absent(work, SOLAR_ARCHIVE, _load_solar_archive)
    entity_dates = (
        work.store.table(spec)
        .read()
        .selectExpr(f"'{label}' AS table_name", f"{spec.keys[0]} AS entity_id", DATE)
        for label, spec in (
            ("geomagnetic", GEOMAGNETIC),
            ("weather", WEATHER),
            ("solar", SOLAR_ARCHIVE),
        )
    )
    return (
        union_all(entity_dates)
        .groupBy("table_name", "entity_id")
        .agg(
            count("*").alias("row_count"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
    )


def backfill_site_tables(work: Workspace) -> None:
    """Backfill the geomagnetic table, then the weather table, skipping any that already exist.

    This is the first step of ``full_backfill``.
    """
    _load_if_absent(work, GEOMAGNETIC, _load_index_archive)
    _load_if_absent(work, WEATHER, _load_weather_history)


def upsert_change_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dry-run the weather upsert and report which rows would be inserted, updated or left unchanged.

    Returns one row per site and day in the payloads, with the latest fetch and the columns it would
    change.
    """
    work = Workspace(spark, data_dir, store_dir)
    incoming = weather.get_latest_weather(work.input("weather_payloads"))
    stored = work.read(WEATHER.name).select(
        *SITE_DAY, struct(*WEATHER_VALUES).alias("stored")
    )
    is_stored = col("stored").isNotNull()
    changed_columns = names_where(
        (name, is_stored & ~col(name).eqNullSafe(col("stored")[name]))
        for name in WEATHER_VALUES
    )
    change_type = (
        when(~is_stored, "insert")
        .when(size(changed_columns) > 0, "update")
        .otherwise("unchanged")
    )
    return incoming.join(stored, list(SITE_DAY), "left").select(
        *SITE_DAY,
        "fetch_id",
        change_type.alias("change_type"),
        array_join(changed_columns, ",").alias("changed_columns"),
    )


def table_version_compare(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill version 2 of the geomagnetic table, and count the differences from version 1 per site.

    ``label_flips`` counts the days whose storm label changed, which indicates whether retraining is needed.
    """
    work = Workspace(spark, data_dir, store_dir)
    table_v1, table_v2 = (work.store.table(GEOMAGNETIC, version) for version in (1, 2))
    if not table_v1.exists():
        table_v1.upsert(work.input(GEOMAGNETIC.name))
    archive = index_text.index_records(work.index_feed("archive"))
    table_v2.start_from_version(table_v1).upsert(
        archive, newest_by=[*FETCH_ORDER, "line_no"]
    )

    values = struct(*INDEX_VALUES)
    before = work.store.read(GEOMAGNETIC.name, version=1).select(
        *SITE_DAY, values.alias("before")
    )
    after = work.store.read(GEOMAGNETIC.name).select(*SITE_DAY, values.alias("after"))
    was_storm, is_storm = (
        col(name)["ap"] >= AP_THRESHOLD for name in ("before", "after")
    )
    return (
        after.join(before, list(SITE_DAY), "left")
        .groupBy(SITE)
        .agg(
            count("before").alias("rows_v1"),
            count("*").alias("rows_v2"),
            count_if(col("before") != col("after")).alias("changed_rows"),
            count_if(was_storm != is_storm).alias("label_flips"),
        )
    )


def _as_single_batch(table: Table) -> DataFrame:
    """Compact the table into a single batch and read it.

    A backfill overlaps most of the existing data, so every later read would otherwise have to join the two.
    """
    if len(table.batches()) > 1:
        table.compact()
    return table.read()


def _load_if_absent(
    work: Workspace, spec: TableSpec, load: Callable[[Workspace, Table], None]
) -> None:
    table = work.store.table(spec)
    if not table.exists():
        load(work, table)


def _load_index_archive(work: Workspace, table: Table) -> None:
    files = work.index_feed("archive")
    records = materialize(index_text.index_records(files))
    fresh_fetch_ids = records.filter(col(DATE) == day_before(col("fetched_at"))).select(
        "fetch_id"
    )
    stale_files = files.select("fetch_id", SITE, "fetched_at").join(
        fresh_fetch_ids, "fetch_id", "left_anti"
    )
    run_concurrently(
        work.spark,
        lambda: table.upsert_history(records, newest_by=[*FETCH_ORDER, "line_no"]),
        lambda: export_records(work.store, records),
        lambda: work.store.report("files_without_yesterday", stale_files),
    )


def _load_weather_history(work: Workspace, table: Table) -> None:
    payloads = work.input("weather_payloads")
    first_dates = (
        work.read(GEOMAGNETIC.name).groupBy(SITE).agg(F.min(DATE).alias("first_date"))
    )
    # Deduplicate before the join, so each site contributes at most one row per day however often it was fetched.
    daily_weather = weather.get_latest_weather(payloads)
    run_concurrently(
        work.spark,
        lambda: table.upsert_history(
            daily_weather.join(first_dates, SITE).filter(col(DATE) >= col("first_date"))
        ),
        lambda: work.store.report(
            "unsound_weather_payloads", weather.find_invalid_payloads(payloads)
        ),
    )


def _load_solar_archive(work: Workspace, table: Table) -> None:
    hourly_records = solar_archive_hourly(work.spark, work.data_dir)
    features = materialize(
        with_solar_features(
            PROBE_SERIES.resample(hourly_records, "epoch_at", SOLAR_VALUES)
        )
    )
    last_hours = (
        explode_archive_epochs(work.input("solar_archive"))
        .groupBy(PROBE)
        .agg(F.max("epoch_at").alias("last_hour"))
    )
    run_concurrently(
        work.spark,
        lambda: table.upsert_history(features.filter(is_complete())),
        lambda: work.store.report(
            "solar_archive_extent",
            last_hours.join(build_completeness_report(features), PROBE),
        ),
    )
