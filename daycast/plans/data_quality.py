"""Data quality jobs: rule validation, date coverage and consistency checks for the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, datediff, lit, size

from daycast.catalog import ACCEPTED, GEOMAGNETIC, SOLAR, WEATHER
from daycast.domain import (
    AP_SLOTS,
    AP_THRESHOLD,
    DATE,
    FETCH_ORDER,
    PROBE,
    SITE,
    SITE_DAY,
)
from daycast.features.geomagnetic import SITE_SERIES
from daycast.functions.values import row_mean
from daycast.operators.daily import DailySeries
from daycast.operators.keyed import get_latest_per_key, union_all
from daycast.operators.quality import run_quality_checks
from daycast.sources.index_text import index_records, parse_recent_complete_days
from daycast.sources.inputs import read_input
from daycast.store import FeatureStore
from daycast.store.specs import TableSpec
from daycast.store.tables import OnFailure
from daycast.workspace import Workspace

# The published daily ap is rounded to an integer.
AP_ROUNDING_TOLERANCE = 0.5


def index_quality_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the geomagnetic table's 17 range checks in a single pass, then save and return the results.

    Returns one row per column. Nulls pass the checks, but the sentinel value -1 fails. Failed checks do not fail
    the job.
    """
    return _write_quality_report(
        Workspace(spark, data_dir, store_dir), GEOMAGNETIC
    ).drop("rule_name")


def weather_quality_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the weather table's quality checks per site, then save and return the results.

    Returns one row per site and column. Cloud cover must be between 0 and 100; precipitation and sunshine must be
    non-negative.
    """
    return _write_quality_report(
        Workspace(spark, data_dir, store_dir), WEATHER, by=[SITE]
    ).drop("rule_name")


def solar_quality_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the solar feature table's 25 existence, not-null and range checks, then save and return the results.

    Returns one row per rule and column. Existence checks only inspect the schema, so they have no row counts.
    """
    report = _write_quality_report(Workspace(spark, data_dir, store_dir), SOLAR)
    return report.select(
        "rule_name", "column_name", "element_count", "unexpected_count", "success"
    )


def quality_quarantine(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_failure: OnFailure = "quarantine",
) -> DataFrame:
    """Validate and upsert daily geomagnetic rows, returning each row's destination and failed columns.

    With ``on_failure='report'`` every row is accepted; with 'raise' any invalid row aborts the entire load.
    """
    table = FeatureStore(spark, store_dir).table(ACCEPTED)
    daily_df = read_input(spark, data_dir, GEOMAGNETIC.name, keep_nan=True)
    if on_failure == "quarantine":
        accepted_df, quarantined_df = table.upsert_or_quarantine(daily_df)
        result_dfs = [
            quarantined_df.selectExpr(
                *SITE_DAY, "'quarantine' AS destination", "failed_columns"
            )
        ]
    else:
        accepted_df = table.upsert(daily_df, on_failure=on_failure)
        result_dfs = []
    result_dfs.append(
        accepted_df.selectExpr(
            *SITE_DAY, "'accepted' AS destination", "array() AS failed_columns"
        )
    )
    return union_all(result_dfs).select(
        *SITE_DAY,
        "destination",
        size("failed_columns").alias("failed_count"),
        array_join("failed_columns", ",").alias("failed_columns"),
    )


def coverage_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the date range, coverage ratio and longest gap of each stored daily series.

    Returns one row per table and site or probe. A day counts as present if it has a row, regardless of its values.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return union_all(
        DailySeries(("entity_id",), DATE)
        .coverage(workspace.read(table_name).withColumnRenamed(entity_col, "entity_id"))
        .select(lit(table_name).alias("table_name"), "*")
        for table_name, entity_col in (
            (GEOMAGNETIC.name, SITE),
            (WEATHER.name, SITE),
            ("solar_daily", PROBE),
        )
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List date gaps in the geomagnetic table. Lags and labels use row offsets, so gaps silently shift them."""
    return SITE_SERIES.gaps(
        Workspace(spark, data_dir, store_dir).read(GEOMAGNETIC.name)
    )


def index_consistency(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find days whose daily ap is inconsistent with their slot values, which range checks cannot detect.

    The daily ap is the rounded mean of the eight slots and the source of every label. A complete day is returned
    if its ap and slot mean differ by more than 0.5; ``flips_label`` is true if they give different storm labels.
    """
    daily_df = Workspace(spark, data_dir, store_dir).read(GEOMAGNETIC.name)
    complete_df = daily_df.filter(
        " AND ".join(f"{name} >= 0" for name in (*AP_SLOTS, "ap"))
    )
    ap, slot_mean = col("ap"), col("slot_mean")
    return (
        complete_df.select(*SITE_DAY, "ap", row_mean(AP_SLOTS).alias("slot_mean"))
        .filter(F.abs(ap - slot_mean) > AP_ROUNDING_TOLERANCE)
        .withColumn("flips_label", (ap >= AP_THRESHOLD) != (slot_mean >= AP_THRESHOLD))
    )


def nowcast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provisional nowcast ap values with the final archive values, grouped by observation age.

    Models train on the archive but score nowcasts, so this measures training-serving skew. Returns one row per
    ``age_days`` (days from observation to fetch), aggregated over all deliveries with a matching archive record.
    """
    workspace = Workspace(spark, data_dir)
    records_df = index_records(workspace.index_feed("archive"))
    archive_df = get_latest_per_key(
        records_df, SITE_DAY, [*FETCH_ORDER, "line_no"]
    ).filter("ap >= 0")
    age = datediff(col("fetched_at").cast("date"), DATE).alias("age_days")
    # Pre-aggregate deliveries so that frequently fetched sites do not skew the join.
    nowcast_df = (
        parse_recent_complete_days(workspace.index_feed("nowcast"))
        .groupBy(*SITE_DAY, age, "ap")
        .count()
    )
    ap = col("ap").cast("double")
    final_ap = col("final_ap")
    delivery_count = col("count")
    flips_label = (ap >= AP_THRESHOLD) != (final_ap >= AP_THRESHOLD)
    return (
        nowcast_df.join(
            archive_df.selectExpr(*SITE_DAY, "float(ap) AS final_ap"), list(SITE_DAY)
        )
        .groupBy("age_days")
        .agg(
            F.sum(delivery_count).alias("deliveries"),
            F.sum(delivery_count * (ap != final_ap).cast("int")).alias("revised"),
            F.sum(delivery_count * flips_label.cast("int")).alias("label_flips"),
            (
                F.sum(delivery_count * F.abs(final_ap - ap)) / F.sum(delivery_count)
            ).alias("mean_abs_revision"),
        )
    )


def _write_quality_report(
    workspace: Workspace, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    results = run_quality_checks(workspace.read(spec.name), spec.rules, by)
    version = workspace.store.table(spec).version
    return workspace.store.report(
        f"{spec.name}_quality", results, table=spec.name, table_version=version
    )
