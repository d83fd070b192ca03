"""Inference jobs that score the latest days with registered models and publish the forecasts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, isnull, lit, when

from daycast.catalog import GEOMAGNETIC, LIVE_SOLAR_VIEW, build_predictions_spec
from daycast.domain import (
    DATE,
    HORIZON,
    INDEX_SLOTS,
    SITE,
    SITE_DAY,
    TARGET_DATE,
    WEATHER_VALUES,
)
from daycast.features.geomagnetic import with_index_features
from daycast.features.scoring_window import (
    WINDOW_DAYS,
    get_complete_windows,
    get_run_dates,
    get_scoring_days,
    explode_window_dates,
)
from daycast.features.solar import SOLAR_MODEL_FEATURES
from daycast.models.settings import DEFAULT_SETTINGS, BoostSettings
from daycast.operators.keyed import union_all
from daycast.operators.pruning import Days
from daycast.operators.quality import require_row_count
from daycast.plans.backfill import backfill_site_tables, full_backfill
from daycast.plans.daily_update import daily_feature_update, daily_update_catch_up
from daycast.recipes import STORM, STORM_WITH_SOLAR
from daycast.session import materialize, run_concurrently, new_scratch_path
from daycast.steps.documents import (
    build_context_days,
    publish_context,
    publish_predictions,
)
from daycast.steps.loading import (
    read_days_with_lookback,
    load_latest_nowcasts,
    load_solar_feeds,
    load_weather,
)
from daycast.steps.modelling import (
    ModelFamily,
    load_models,
    get_latest_day_features,
    score_horizons,
    load_feature_view,
    write_training_set,
)
from daycast.store.registry import ModelRegistry, parse_model_family
from daycast.store.views import FeatureView
from daycast.workspace import Workspace

_FORECAST_COLUMNS = (SITE, HORIZON, "scored_date", TARGET_DATE)


class _RefreshResult(NamedTuple):
    """The geomagnetic and weather rows upserted by a refresh, and the feature view rows for complete windows."""

    days: DataFrame
    weather: DataFrame
    windows: DataFrame


def inference_refresh_window(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the geomagnetic and weather tables from each site's latest files and return the seven-day scoring window.

    Sites with no complete day, or missing any of the seven preceding days, are excluded and reported.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    windows = _refresh_features(
        workspace, STORM.view.get_or_create(workspace.store)
    ).windows
    return windows.select(*SITE_DAY, "run_date", *INDEX_SLOTS, *WEATHER_VALUES)


def daily_inference(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_version: int | str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Refresh the feature store, score five horizons per site, and publish the forecasts and context.

    ``model_version`` is a version number or alias. It defaults to the latest models, which are trained first
    if none exist. Every step upserts or overwrites its output, so reruns do not create duplicates.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    models = load_models(workspace, STORM, model_version)
    refresh = _refresh_features(workspace, load_feature_view(workspace, models))
    forecasts = materialize(score_horizons(get_scoring_days(refresh.windows), models))
    run_concurrently(
        spark,
        lambda: workspace.store.table(build_predictions_spec(STORM.name)).upsert(
            forecasts
        ),
        lambda: publish_predictions(workspace.store, forecasts, publish_dir),
        lambda: publish_context(
            workspace.store,
            build_context_days(refresh.days, refresh.weather),
            publish_dir,
        ),
    )
    return forecasts.select(*_FORECAST_COLUMNS, "probability")


def daily_inference_solar(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_version: int | str | None = None,
) -> DataFrame:
    """Score each site's latest day with the solar models, then upsert and return the thresholded predictions.

    All sites are scored, including those with missing values, a short history or no probe.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    require_row_count(
        workspace.read(GEOMAGNETIC.name), f"Feature view {STORM_WITH_SOLAR.view.name}"
    )
    forecasts = _score_latest_days(
        workspace, load_models(workspace, STORM_WITH_SOLAR, model_version)
    )
    return forecasts.select(
        *_FORECAST_COLUMNS, "ap_threshold", "probability", "prediction"
    )


def live_solar_inference(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_version: int | str | None = None,
) -> DataFrame:
    """Run daily inference on the latest data from the live geomagnetic index, weather and solar wind feeds.

    A site's latest complete nowcast day is scored with the solar models if both its weather and its probe's
    features are available for that day. Other sites are reported with their first missing source. Returns five
    forecasts per site along with the solar features used. Reruns do not create duplicates.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    models = load_models(workspace, STORM_WITH_SOLAR, model_version)
    latest_dates = materialize(
        get_run_dates(load_latest_nowcasts(workspace)).withColumnRenamed(
            "run_date", DATE
        )
    )
    fetch_days = Days.of(latest_dates.select(date_add(DATE, 1).alias(DATE)), DATE)
    feeds = fetch_days.filter(workspace.input("solar_feed_files"), "fetched_at")
    weather, _ = run_concurrently(
        spark,
        lambda: load_weather(workspace, latest_dates),
        lambda: load_solar_feeds(feeds, workspace.store),
    )
    index_features = with_index_features(
        read_days_with_lookback(workspace.table(GEOMAGNETIC), latest_dates)
    ).join(latest_dates, list(SITE_DAY))
    sites_with_weather = weather.select(SITE, lit(True).alias("has_weather"))
    view = LIVE_SOLAR_VIEW.get_or_create(workspace.store)
    features = view.attach(
        index_features, workspace.within(Days.of(latest_dates, DATE))
    ).join(sites_with_weather, SITE, "left")

    missing_source = (
        when(isnull(DATE), "index")
        .when(isnull("has_weather"), "weather")
        .when(isnull("fetch_id"), "solar")
    )
    sites = materialize(
        workspace.input("sites")
        .select(SITE)
        .join(features, SITE, "full")
        .withColumn("lacks", missing_source)
    )
    workspace.store.report(
        "sites_without_live_source", sites.select(SITE, "lacks").dropna()
    )
    forecasts = materialize(score_horizons(sites.filter("lacks IS NULL"), models))
    workspace.store.table(build_predictions_spec(STORM_WITH_SOLAR.name)).upsert(
        forecasts
    )
    solar_fetch_id = col("fetch_id").alias("solar_fetch_id")
    return forecasts.select(
        *_FORECAST_COLUMNS,
        solar_fetch_id,
        *SOLAR_MODEL_FEATURES,
        "probability",
        "prediction",
    )


def score_registered_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_version: int | str | None = None,
) -> DataFrame:
    """Score each site's latest day with the plain and solar models, each using its saved feature view.

    Each model family writes to its own predictions table. Returns the union of their forecasts, with the number
    of model features missing on each scored day.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    forecasts = union_all(
        _score_latest_days(
            workspace, load_models(workspace, recipe, model_version)
        ).withColumn("family", lit(family))
        for family, recipe in (("plain", STORM), ("solar", STORM_WITH_SOLAR))
    )
    metadata_columns = ("view_version", "feature_count", "missing_features")
    return forecasts.select(
        SITE,
        "family",
        HORIZON,
        "scored_date",
        TARGET_DATE,
        *metadata_columns,
        "probability",
    )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline from raw files and an empty store, and return the published forecasts.

    Backfills historical data, trains the models on it, catches up on later nowcasts, then runs the daily update
    and daily inference. Rerunning after an interruption skips existing tables, models and completed loads, and
    the remaining steps do not create duplicates.

    Training uses only one core per model, so the loads it does not depend on run concurrently.
    """
    store_dir = store_dir or new_scratch_path(spark)
    workspace = Workspace(spark, data_dir, store_dir)

    def load_remaining_data() -> None:
        full_backfill(spark, data_dir, store_dir)
        daily_update_catch_up(spark, data_dir, store_dir)
        daily_feature_update(spark, data_dir, store_dir)

    backfill_site_tables(workspace)
    version = _ensure_initial_training_set(workspace)
    run_concurrently(
        spark,
        lambda: load_models(
            workspace, STORM, settings=settings, training_set_version=version
        ),
        load_remaining_data,
    )
    return daily_inference(spark, data_dir, store_dir)


def _ensure_initial_training_set(workspace: Workspace) -> int | None:
    """Write the initial training set if needed and return its version, or None if models already exist.

    It is written once, before any nowcast is loaded, so an interrupted training run is retried on the same rows.
    """
    if ModelRegistry(workspace.store).latest_version(STORM.name):
        return None
    version_log = workspace.store.notes(f"{STORM.name}_first_training")
    if not len(version_log):
        version_log.append(
            {
                "version": len(
                    write_training_set(STORM, workspace.store, workspace.read).history
                )
            }
        )
    return version_log.read()["version"]


def _score_latest_days(workspace: Workspace, models: ModelFamily) -> DataFrame:
    """Upsert and return a model family's forecasts. The view's joined tables are pruned to the scored days."""
    view = load_feature_view(workspace, models)
    latest_features = materialize(get_latest_day_features(view.base(workspace.read)))
    forecasts = score_horizons(
        view.attach(latest_features, workspace.within(Days.of(latest_features, DATE))),
        models,
    )
    [family] = {parse_model_family(model.name) for model in models.values()}
    upserted = workspace.store.table(build_predictions_spec(family)).upsert(forecasts)
    return upserted.withColumn("scored_date", date_sub(TARGET_DATE, HORIZON))


def _refresh_features(workspace: Workspace, view: FeatureView) -> _RefreshResult:
    nowcast_days = load_latest_nowcasts(workspace)
    run_dates = get_run_dates(nowcast_days)
    read_recent = workspace.within(Days.of(nowcast_days, DATE, WINDOW_DAYS))

    def read_windows() -> DataFrame:
        complete_windows = materialize(
            get_complete_windows(view.base(read_recent), run_dates)
        )
        workspace.store.report(
            "sites_with_short_history",
            run_dates.join(complete_windows, SITE, "left_anti"),
        )
        return complete_windows

    weather, windows = run_concurrently(
        workspace.spark,
        lambda: load_weather(
            workspace, explode_window_dates(run_dates, with_run_date=True)
        ),
        read_windows,
    )
    return _RefreshResult(nowcast_days, weather, view.attach(windows, read_recent))
