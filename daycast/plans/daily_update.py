"""Jobs that incrementally update the stored tables from the daily nowcast files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from daycast.catalog import GEOMAGNETIC, KP_SUMMARIES, RUN_LEDGER, WEATHER
from daycast.domain import DATE, FETCH_ORDER, INDEX_VALUES, SITE, SITE_DAY
from daycast.features.geomagnetic import (
    KP_FEATURES,
    MAX_LAG,
    SITE_SERIES,
    with_index_features,
)
from daycast.features.scoring_window import get_run_dates
from daycast.operators.fill import time_blocks, with_previous_non_null
from daycast.operators.keyed import semi_join, get_latest_per_key
from daycast.operators.pruning import Days
from daycast.session import materialize
from daycast.sources.index_text import parse_recent_complete_days
from daycast.steps.loading import (
    read_days_with_lookback,
    load_latest_nowcasts,
    load_weather,
)
from daycast.store import FeatureStore
from daycast.store.tables import Table
from daycast.workspace import Workspace


def daily_feature_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    table_version: int | None = None,
) -> DataFrame:
    """Upsert the complete days from each site's latest nowcast, and the weather for the most recent of those days.

    Both tables are opened by name at ``table_version`` (the latest by default), and the new rows are checked
    against their data quality rules. Sites whose file is empty or has no complete day are reported. Returns the
    full geomagnetic table left-joined with the weather table. Both upserts are idempotent, so an interrupted job
    can safely be rerun.
    """
    work = Workspace(spark, data_dir, store_dir, table_version)
    latest_dates = get_run_dates(load_latest_nowcasts(work)).withColumnRenamed(
        "run_date", DATE
    )
    load_weather(work, latest_dates)
    return work.read(GEOMAGNETIC.name).join(
        work.read(WEATHER.name), list(SITE_DAY), "left"
    )


def daily_update_catch_up(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all nowcast files after an outage, and return the run ledger with each file's change counts.

    Runs are not replayed sequentially: each run sees the values written by the previous run for the same site and
    day, so a window function computes the changes for all runs at once. The ledger is written last. Later calls
    reprocess only the sites with a file missing from the ledger, always against the table snapshot from before the
    first call, so neither an interruption nor a late-arriving file causes double counting.
    """
    work = Workspace(spark, data_dir, store_dir)
    table = work.table(GEOMAGNETIC)
    ledger = work.store.table(RUN_LEDGER, table.version)
    start_commit = _get_catch_up_start_commit(work.store, table)
    runs = work.index_feed("nowcast")
    pending_runs = (
        runs.join(ledger.read(), "fetch_id", "left_anti") if ledger.exists() else None
    )
    if pending_runs is not None:
        runs = semi_join(runs, pending_runs, [SITE])

    records = materialize(parse_recent_complete_days(runs))
    latest_records = get_latest_per_key(records, SITE_DAY, FETCH_ORDER)
    if pending_runs is not None:
        # Skip days that appear only in already processed runs, since another job may have corrected them.
        latest_records = semi_join(
            latest_records, semi_join(records, pending_runs, ["fetch_id"]), SITE_DAY
        )
    table.upsert(latest_records)
    ledger.upsert(
        _build_change_log(
            runs, records, table.read(start_commit, Days.of(records, DATE))
        )
    )
    return ledger.read()


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all nowcast days, then recompute and merge only the affected feature rows.

    These are the upserted rows (flagged by ``upserted``) and the three rows after each, whose lag features depend
    on them.
    """
    work = Workspace(spark, data_dir, store_dir)
    table = work.table(GEOMAGNETIC)
    upserted = table.upsert(
        parse_recent_complete_days(work.index_feed("nowcast")), newest_by=FETCH_ORDER
    )
    upsert_flags = upserted.select(*SITE_DAY, lit(True).alias("upserted"))
    daily_records = (
        read_days_with_lookback(table, upserted)
        .join(upsert_flags, list(SITE_DAY), "left")
        .fillna({"upserted": False})
    )
    is_affected = F.max("upserted").over(SITE_SERIES.in_order.rowsBetween(-MAX_LAG, 0))
    features = with_index_features(daily_records).withColumn("is_reached", is_affected)
    refreshed = materialize(
        features.filter("is_reached").select(*SITE_DAY, "upserted", *KP_FEATURES)
    )
    work.store.table(KP_SUMMARIES).upsert(refreshed)
    return refreshed


def _get_catch_up_start_commit(store: FeatureStore, table: Table) -> int:
    checkpoint_log = store.notes(f"catch_up_start_v{table.version}")
    if not len(checkpoint_log):
        checkpoint_log.append({"commit": len(table.history)})
    return checkpoint_log.read()["commit"]


def _build_change_log(
    runs: DataFrame, records: DataFrame, start: DataFrame
) -> DataFrame:
    """Build the ledger rows by comparing each record with the previous version for the same site and day.

    Rows from the ``start`` snapshot serve as the initial versions: their fetch columns are null, so they sort first.
    """
    record_versions = records.unionByName(start, allowMissingColumns=True).select(
        *SITE_DAY, *FETCH_ORDER, array(*INDEX_VALUES).alias("values")
    )
    block = time_blocks(runs, SITE, "fetched_at", then_by="fetch_id")
    previous_values = col("previous_values")
    current_values = col("values")
    changes = (
        with_previous_non_null(
            record_versions, ["values"], SITE_DAY, FETCH_ORDER, block
        )
        .filter("fetch_id IS NOT NULL")
        .groupBy("fetch_id")
        .agg(
            F.max(DATE).alias("latest_date"),
            count_if(previous_values.isNull()).alias("inserted"),
            count_if(previous_values != current_values).alias("updated"),
            count_if(previous_values == current_values).alias("unchanged"),
        )
    )
    return runs.select("fetch_id", SITE).join(changes, "fetch_id", "left").fillna(0)
