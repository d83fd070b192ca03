"""Streaming jobs that generate forecasts and aggregate their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_list,
    count_if,
    datediff,
    isnull,
    sort_array,
    struct,
)

from daycast.catalog import GEOMAGNETIC
from daycast.domain import (
    DATE,
    FETCH_ORDER,
    HORIZON,
    INDEX_VALUES,
    SITE,
    SITE_DAY,
    TARGET_DATE,
)
from daycast.features.forecasts import with_outcome, with_prediction
from daycast.features.scoring_window import (
    WINDOW_DAYS,
    filter_complete_windows,
    get_scoring_days,
    explode_window_dates,
)
from daycast.operators.daily import DailySeries
from daycast.operators.keyed import get_latest_per_key
from daycast.operators.metrics import confusion_aggregates
from daycast.operators.pruning import Days
from daycast.recipes import STORM
from daycast.session import materialize
from daycast.sources.index_text import parse_recent_complete_days
from daycast.sources.inputs import stream_input
from daycast.steps.modelling import load_models, score_horizons, load_feature_view
from daycast.streaming.catalog import (
    HINDCAST_COUNTS,
    RECEIVED_FORECASTS,
    STREAMED_PREDICTIONS,
)
from daycast.streaming.runner import process_available_batches, refresh_derived_table
from daycast.workspace import Workspace

_FILE_SERIES = DailySeries((SITE, *FETCH_ORDER), DATE)


def stream_hindcast_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update confusion counts per day and horizon as forecasts arrive; a rerun supersedes the previous forecast.

    Forecasts are evaluated against the observations stored at arrival time. Those missing a probability or an
    observation count as ``unscored``.
    """
    workspace = Workspace(spark, data_dir, store_dir)

    def compute_changed_counts(forecasts_df: DataFrame) -> DataFrame:
        outcomes_df = with_outcome(forecasts_df, workspace.read(GEOMAGNETIC.name))
        counts_df = outcomes_df.groupBy(*HINDCAST_COUNTS.keys).agg(
            *confusion_aggregates(),
            count_if(isnull("probability") | isnull("outcome")).alias("unscored"),
            bool_or("is_new").alias("has_changed"),
        )
        return counts_df.filter("has_changed")

    forecast_stream = with_prediction(stream_input(spark, data_dir, "forecast_log"))
    return refresh_derived_table(
        workspace.store,
        forecast_stream,
        RECEIVED_FORECASTS,
        HINDCAST_COUNTS,
        compute_changed_counts,
        [HORIZON],
    )


def stream_daily_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_version: int | str | None = None,
) -> DataFrame:
    """Score five horizons for each incoming nowcast file, keeping the latest file's result per forecast day.

    Each file is merged with the stored geomagnetic data separately, so its forecast is independent of other files.
    A file is skipped unless the merged data covers all seven days before its latest complete day. The last of
    those seven days is scored.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    models = load_models(workspace, STORM, model_version)
    view = load_feature_view(workspace, models)
    table = workspace.store.table(STREAMED_PREDICTIONS)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        nowcast_df = materialize(batch_df)
        read_table = workspace.within(Days.of(nowcast_df, DATE, WINDOW_DAYS))
        windows_df = _build_scoring_windows(nowcast_df, view.base(read_table))
        table.upsert(
            score_horizons(
                view.attach(get_scoring_days(windows_df, _FILE_SERIES), read_table),
                models,
            )
        )

    nowcast_stream = stream_input(spark, data_dir, "index_files").filter(
        "feed = 'nowcast'"
    )
    process_available_batches(
        workspace.store,
        STREAMED_PREDICTIONS.name,
        parse_recent_complete_days(nowcast_stream),
        score_batch,
    )
    return table.read().select(SITE, TARGET_DATE, HORIZON, "fetch_id", "probability")


def _select_candidate_runs(nowcast_df: DataFrame) -> DataFrame:
    """Select the candidate files for each ``run_date``; the number per site is bounded regardless of fetch frequency.

    Files covering the same dates in the same window are all scored or all skipped, so only the latest is kept.
    """
    window_dates = F.filter(
        "dates", lambda day: datediff("run_date", day) <= WINDOW_DAYS
    )
    files_df = (
        nowcast_df.groupBy(*_FILE_SERIES.keys)
        .agg(F.max(DATE).alias("run_date"), collect_list(DATE).alias("dates"))
        .withColumn("dates", sort_array(window_dates))
    )
    return get_latest_per_key(files_df, [SITE, "dates"], FETCH_ORDER).drop("dates")


def _build_scoring_windows(nowcast_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Build each candidate file's complete scoring window, falling back to stored data for missing days."""
    file_day_keys = [*_FILE_SERIES.keys, DATE]
    values_struct = struct(*INDEX_VALUES)
    window_days_df = (
        explode_window_dates(_select_candidate_runs(nowcast_df))
        .join(
            nowcast_df.select(*file_day_keys, values_struct.alias("delivered")),
            file_day_keys,
            "left",
        )
        .join(
            stored_df.select(*SITE_DAY, values_struct.alias("stored")),
            list(SITE_DAY),
            "left",
        )
        .withColumn("day", coalesce("delivered", "stored"))
    )
    return filter_complete_windows(
        window_days_df.filter("day IS NOT NULL").select(
            *file_day_keys, "run_date", "day.*"
        ),
        _FILE_SERIES,
    )
