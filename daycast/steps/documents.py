"""Build and publish JSON documents for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, transform

from daycast.domain import DATE, HORIZON, KP_SLOTS, SITE, SITE_DAY, TARGET_DATE
from daycast.folders import Folder
from daycast.functions.times import midnight_millis
from daycast.operators.keyed import get_top_n_per_key
from daycast.store import FeatureStore
from daycast.store.published import PublishedDocuments

CONTEXT_DAYS = 5

_SCHEMAS = {
    "predictions": "timestamp: bigint, horizon_days: int, probability: double",
    "context": "date: string, geomagnetic: struct<ap: double, kp_max: double>,"
    " weather: struct<cloud_cover: double, precipitation: double>",
}


def get_published_documents(
    store: FeatureStore, doc_type: str, publish_dir: str | None = None
) -> PublishedDocuments:
    """Return the 'predictions' or 'context' documents from that subfolder of ``publish_dir`` (default: the store)."""
    root = Folder(store.spark, publish_dir) if publish_dir else store.root / "published"
    return PublishedDocuments(
        root / doc_type,
        SITE,
        f"{SITE} bigint, {doc_type} array<struct<{_SCHEMAS[doc_type]}>>",
    )


def build_context_days(geomagnetic_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Inner-join each site's last five geomagnetic days with weather and select the four dashboard metrics."""
    return (
        get_top_n_per_key(geomagnetic_df, [SITE], [DATE], CONTEXT_DAYS)
        .join(weather_df, list(SITE_DAY))
        .selectExpr(
            *SITE_DAY,
            "double(ap) AS ap",
            f"double(greatest({', '.join(KP_SLOTS)})) AS kp_max",
            "double(cloud_cover_mean) AS cloud_cover",
            "double(precipitation_sum) AS precipitation",
        )
    )


def build_context_documents(context_df: DataFrame) -> DataFrame:
    """Build one context document per site, with entries sorted by date."""
    entry = struct(
        col(DATE).cast("string").alias("date"),
        struct("ap", "kp_max").alias("geomagnetic"),
        struct("cloud_cover", "precipitation").alias("weather"),
    )
    return context_df.groupBy(SITE).agg(
        sort_array(collect_list(entry)).alias("context")
    )


def build_prediction_documents(forecasts_df: DataFrame) -> DataFrame:
    """Build one prediction document per site. Expects one forecast per site and horizon."""
    sorted_forecasts = sort_array(
        collect_list(struct(HORIZON, TARGET_DATE, "probability"))
    )
    records = transform(
        sorted_forecasts,
        lambda forecast: struct(
            midnight_millis(forecast[TARGET_DATE]).alias("timestamp"),
            forecast[HORIZON].alias(HORIZON),
            forecast["probability"].alias("probability"),
        ),
    )
    return forecasts_df.groupBy(SITE).agg(records.alias("predictions"))


def publish_context(
    store: FeatureStore, context_df: DataFrame, publish_dir: str | None = None
) -> DataFrame:
    """Overwrite all context documents using ``context_df`` and read back the result."""
    return get_published_documents(store, "context", publish_dir).replace(
        build_context_documents(context_df)
    )


def publish_predictions(
    store: FeatureStore, forecasts_df: DataFrame, publish_dir: str | None = None
) -> DataFrame:
    """Overwrite all prediction documents using ``forecasts_df`` and read back the result."""
    return get_published_documents(store, "predictions", publish_dir).replace(
        build_prediction_documents(forecasts_df)
    )
