"""Jobs that publish forecasts and their context to the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, inline, lit

from daycast.catalog import DELIVERED_FORECASTS
from daycast.domain import HORIZON, SITE, SITE_DAY
from daycast.features.forecasts import get_latest_run, with_prediction
from daycast.functions.display import heat_intensity, one_decimal, risk_category
from daycast.session import materialize
from daycast.sources.index_text import parse_recent_complete_days
from daycast.sources.inputs import read_input
from daycast.sources.weather import get_weather_for_days
from daycast.steps.documents import (
    build_context_days,
    publish_context,
    publish_predictions,
)
from daycast.steps.loading import get_latest_nowcasts
from daycast.workspace import Workspace

# Fallback heat map value for sites with no air quality data.
DEFAULT_MAP_VALUE = 50.0


def context_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Publish each site's last five complete days and their weather as nested JSON, and return the flattened rows.

    Days without weather are dropped, not replaced by earlier days. Reruns overwrite the documents in
    ``context/`` under ``publish_dir``, which defaults to the store's ``published/`` directory.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    documents = publish_context(
        workspace.store, _get_latest_context(workspace), publish_dir
    )
    entries = documents.select(SITE, inline("context"))
    return entries.selectExpr(SITE, "date AS date_text", "geomagnetic.*", "weather.*")


def prediction_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Publish the forecasts for each site's latest scored day as JSON, then read them back and return them.

    Writes one document per site, with forecasts sorted by ascending horizon and dates in epoch milliseconds.
    Reruns overwrite the documents in ``predictions/`` under ``publish_dir`` (default: the store's ``published/``).
    """
    workspace = Workspace(spark, data_dir, store_dir)
    documents = publish_predictions(
        workspace.store, get_latest_run(workspace.input("forecast_log")), publish_dir
    )
    records = documents.select(SITE, inline("predictions"))
    return records.selectExpr(SITE, HORIZON, "timestamp AS timestamp_ms", "probability")


def prediction_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the forecast log into a table with one row per site, day and horizon, and return that table.

    The latest delivery is kept regardless of load order, so the log can be batched, loaded out of order or replayed.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    table = workspace.store.table(DELIVERED_FORECASTS)
    table.upsert(with_prediction(workspace.input("forecast_log")))
    return table.read()


def dashboard_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each site's latest forecasts as risk categories and percentages.

    Returns one row per site and horizon for the site's latest scored day, excluding null probabilities.
    """
    probability = col("probability")
    return (
        get_latest_run(read_input(spark, data_dir, "forecast_log"))
        .filter(probability.isNotNull())
        .select(
            "*",
            concat(lit("Day +"), col(HORIZON).cast("string")).alias("day_label"),
            risk_category(probability).alias("category"),
            one_decimal(100 * probability, "%").alias("percent_text"),
        )
    )


def dashboard_context_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each site's context values for the dashboard, to one decimal place and with units.

    Returns one row for each of a site's last five complete days that has weather data.
    """
    return _get_latest_context(Workspace(spark, data_dir)).select(
        *SITE_DAY,
        one_decimal(col("ap")).alias("ap_text"),
        one_decimal(col("kp_max")).alias("kp_max_text"),
        one_decimal(col("cloud_cover"), "%").alias("cloud_cover_text"),
        one_decimal(col("precipitation"), " mm").alias("precipitation_text"),
    )


def map_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heat map intensities by scaling each site's air quality value against the maximum across sites.

    Uses the site's air quality index, falling back to its PM2.5 reading, then to 50. Intensities range from 0 to 1.
    """
    map_value = coalesce(col("aqi").cast("double"), "pm25", lit(DEFAULT_MAP_VALUE))
    sites = read_input(spark, data_dir, "sites").select(
        SITE, "latitude", "longitude", map_value.alias("map_value")
    )
    return sites.withColumn(
        "intensity",
        heat_intensity(col("map_value"), sites.agg(F.max("map_value")).scalar()),
    )


def _get_latest_context(workspace: Workspace) -> DataFrame:
    complete_days = materialize(
        parse_recent_complete_days(get_latest_nowcasts(workspace))
    )
    return build_context_days(
        complete_days,
        get_weather_for_days(workspace.input("weather_payloads"), complete_days),
    )
