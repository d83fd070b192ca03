"""Streaming jobs for live plasma and magnetic readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    when,
)

from daycast.catalog import DENSITY_RULE, SPEED_RULE
from daycast.domain import DATE, PLASMA_VALUES, PROBE, READING_KEY
from daycast.functions.physics import dynamic_pressure
from daycast.operators.quality import violates_rule
from daycast.sources.inputs import stream_input
from daycast.sources.solar_feeds import union_feeds
from daycast.store import FeatureStore
from daycast.streaming.catalog import (
    CURRENT_PLASMA,
    LAST_KNOWN_PLASMA,
    PLASMA_DAYS,
    PLASMA_FAULTS,
    READING_PAIRS,
    RECEIVED_PLASMA,
    SEEN_READINGS,
)
from daycast.streaming.runner import process_available_batches, refresh_derived_table


def stream_solar_join(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join the plasma and magnetic streams on probe and time, with no lateness limit, and add dynamic pressure.

    Corrections are separate readings and produce additional pairs; redeliveries are deduplicated. Returns one row
    per ``plasma_id`` and ``mag_id``. Missing values are not imputed, and unmatched readings are omitted.
    """
    mag_stream = stream_input(spark, data_dir, "mag_readings").withColumnRenamed(
        "bz_gsm", "bz"
    )
    readings = union_feeds(_read_plasma_stream(spark, data_dir), mag_stream).filter(
        "time_tag IS NOT NULL"
    )
    return refresh_derived_table(
        FeatureStore(spark, store_dir),
        readings,
        SEEN_READINGS,
        READING_PAIRS,
        _new_pairs,
        READING_KEY,
    )


def stream_solar_daily_means(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain daily plasma means per probe, recomputing days that receive a late reading or a correction.

    Returns one row per probe and day with readings. Missing values are excluded from the means, not imputed.
    """
    readings = _read_plasma_stream(spark, data_dir).filter("time_tag IS NOT NULL")
    return refresh_derived_table(
        FeatureStore(spark, store_dir),
        readings,
        CURRENT_PLASMA,
        PLASMA_DAYS,
        _changed_means,
        [PROBE],
    )


def stream_latest_reading(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track each probe's latest non-null density, speed and temperature, along with their measurement times.

    Values are never overwritten by older, late-arriving readings or by null corrections. This needs only one row
    of state per probe, so a plain streaming aggregation is sufficient.
    """
    store = FeatureStore(spark, store_dir)
    table = store.table(LAST_KNOWN_PLASMA)
    last_known_exprs = []
    for name in PLASMA_VALUES:
        latest = F.max(
            when(col(name).isNotNull(), struct("time_tag", "reading_id", name))
        )
        last_known_exprs += [
            latest[name].alias(name),
            latest["time_tag"].alias(f"{name}_at"),
        ]
    readings = stream_input(spark, data_dir, "plasma_readings").filter(
        "time_tag IS NOT NULL"
    )
    last_known_stream = readings.groupBy(PROBE).agg(
        F.max("time_tag").alias("last_time"), *last_known_exprs
    )
    process_available_batches(
        store,
        table.spec.name,
        last_known_stream,
        lambda batch_df, _: table.upsert(batch_df),
        output_mode="update",
    )
    return table.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count plasma readings that violate the solar wind quality rules, per probe and arrival date.

    Redeliveries are deduplicated and corrections count as separate readings. Missing values are counted but do not
    fail validation.
    """
    readings = _read_plasma_stream(spark, data_dir).withColumn(
        "received_date", col("received_at").cast("date")
    )
    store = FeatureStore(spark, store_dir)
    return refresh_derived_table(
        store, readings, RECEIVED_PLASMA, PLASMA_FAULTS, _changed_fault_counts, [PROBE]
    )


def _read_plasma_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "plasma_readings").withColumnRenamed(
        "speed", "vsw"
    )


def _new_pairs(readings: DataFrame) -> DataFrame:
    plasma_df = readings.filter("feed = 'plasma'").selectExpr(
        *READING_KEY,
        "reading_id AS plasma_id",
        "vsw",
        "density",
        "is_new AS new_plasma",
    )
    mag_df = readings.filter("feed = 'mag'").selectExpr(
        *READING_KEY, "reading_id AS mag_id", "bz", "is_new AS new_mag"
    )
    return (
        plasma_df.join(mag_df, list(READING_KEY))
        .filter("new_plasma OR new_mag")
        .withColumn("pressure", _dynamic_pressure_expr())
    )


def _changed_means(readings: DataFrame) -> DataFrame:
    means_df = readings.groupBy(PROBE, col("time_tag").cast("date").alias(DATE)).agg(
        count("*").alias("reading_count"),
        avg("vsw").alias("vsw"),
        avg("density").alias("density"),
        avg(_dynamic_pressure_expr()).alias("pressure"),
        bool_or("is_new").alias("has_changed"),
    )
    return means_df.filter("has_changed")


def _changed_fault_counts(readings: DataFrame) -> DataFrame:
    counts_df = readings.groupBy(*PLASMA_FAULTS.keys).agg(
        count("*").alias("reading_count"),
        count_if(isnull("time_tag")).alias("null_times"),
        count_if(isnull("vsw") | isnull("density")).alias("missing_values"),
        count_if(violates_rule(readings, SPEED_RULE)).alias("bad_speed"),
        count_if(violates_rule(readings, DENSITY_RULE)).alias("bad_density"),
        bool_or("is_new").alias("has_changed"),
    )
    return counts_df.filter("has_changed").withColumn(
        "success", expr("null_times + bad_speed + bad_density = 0")
    )


def _dynamic_pressure_expr() -> Column:
    return dynamic_pressure(col("density"), col("vsw"))
