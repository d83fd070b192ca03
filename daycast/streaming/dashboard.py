"""Streaming job that publishes up-to-date dashboard documents to fixed paths."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode

from daycast.domain import DATE, SITE
from daycast.features.forecasts import get_latest_run, with_prediction
from daycast.operators.pruning import Days
from daycast.session import materialize
from daycast.sources.index_text import parse_files, explode_recent_days
from daycast.sources.inputs import stream_input
from daycast.sources.weather import extract_complete_days
from daycast.steps.documents import (
    build_context_days,
    build_context_documents,
    build_prediction_documents,
    get_published_documents,
)
from daycast.store import FeatureStore
from daycast.store.published import PublishedDocuments
from daycast.store.tables import Table
from daycast.streaming.catalog import (
    DASHBOARD_FORECASTS,
    DASHBOARD_NOWCASTS,
    DASHBOARD_WEATHER,
)
from daycast.streaming.runner import process_available_batches

_INPUTS = ("forecast_log", "weather_payloads", "index_files")


def stream_dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Republish a site's forecast and context documents whenever it receives forecasts, nowcasts or weather data.

    Documents and output folders match ``prediction_export`` and ``context_export``. A site's context document is
    removed if its latest nowcast has no complete day. Returns one row per published document entry.
    """
    store = FeatureStore(spark, store_dir)
    prediction_docs, context_docs = (
        get_published_documents(store, kind, publish_dir)
        for kind in ("predictions", "context")
    )
    forecast_table, nowcast_table, weather_table = map(
        store.table, (DASHBOARD_FORECASTS, DASHBOARD_NOWCASTS, DASHBOARD_WEATHER)
    )

    def build_site_predictions(site_filter: Column) -> DataFrame:
        return build_prediction_documents(
            get_latest_run(forecast_table.read().filter(site_filter))
        )

    def build_site_context(site_filter: Column) -> DataFrame:
        recent_days_df = materialize(
            explode_recent_days(nowcast_table.read().filter(site_filter))
        )
        return build_context_documents(
            build_context_days(
                recent_days_df,
                weather_table.read(days=Days.of(recent_days_df, DATE)).filter(
                    site_filter
                ),
            )
        )

    forecast_stream, weather_stream, index_stream = (
        stream_input(spark, data_dir, name) for name in _INPUTS
    )
    _upsert_and_publish(
        store,
        with_prediction(forecast_stream),
        forecast_table,
        prediction_docs,
        build_site_predictions,
    )
    _upsert_and_publish(
        store,
        extract_complete_days(weather_stream),
        weather_table,
        context_docs,
        build_site_context,
    )
    _upsert_and_publish(
        store,
        parse_files(index_stream.filter("feed = 'nowcast'")),
        nowcast_table,
        context_docs,
        build_site_context,
    )

    context_entries_df = _explode_document_entries(context_docs, "context").selectExpr(
        "*", "date(date) AS entry_date", "geomagnetic.*", "weather.*"
    )
    return (
        _explode_document_entries(prediction_docs, "predictions")
        .withColumn(
            "timestamp", expr("date_from_unix_date(int(timestamp div 86400000))")
        )
        .withColumnRenamed("timestamp", "entry_date")
        .unionByName(
            context_entries_df.drop("date", "geomagnetic", "weather"),
            allowMissingColumns=True,
        )
    )


def _upsert_and_publish(
    store: FeatureStore,
    stream: DataFrame,
    table: Table,
    documents: PublishedDocuments,
    build_documents: Callable[[Column], DataFrame],
) -> None:
    """Upsert each micro-batch into ``table`` and rewrite only the document files for the affected sites."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_files_df = (
            table.upsert(batch_df).select(documents.file_number()).distinct()
        )
        # The first batch rewrites every file to remove any documents published by other jobs.
        file_numbers = (
            [number for [number] in affected_files_df.collect()]
            if batch_id
            else list(range(documents.file_count))
        )
        documents.replace(
            build_documents(documents.file_number().isin(file_numbers)), file_numbers
        )

    if not documents.folder.exists():
        documents.replace(build_documents(lit(True)))
    process_available_batches(store, table.spec.name, stream, publish_batch)


def _explode_document_entries(documents: PublishedDocuments, kind: str) -> DataFrame:
    exploded_df = documents.read().select(SITE, posexplode(kind))
    return exploded_df.selectExpr(
        SITE, f"'{kind}' AS document", "pos + 1 AS position", "col.*"
    )
