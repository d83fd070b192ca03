"""Streaming job that evaluates forecasts when their observations arrive or are revised."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when

from daycast.catalog import GEOMAGNETIC
from daycast.domain import (
    AP_THRESHOLD,
    DATE,
    DECISION_THRESHOLD,
    FORECAST_KEY,
    SITE,
    TARGET_DATE,
)
from daycast.features.forecasts import with_prediction
from daycast.operators.keyed import semi_join
from daycast.operators.pruning import Days
from daycast.sources.inputs import stream_input
from daycast.steps.loading import load_nowcasts
from daycast.streaming.catalog import (
    OPEN_FORECASTS,
    SETTLED_FORECASTS,
    SETTLEMENT_OBSERVATIONS,
    OUTCOME_COUNTS,
    OUTCOME_COLUMNS,
)
from daycast.streaming.runner import process_available_batches
from daycast.workspace import Workspace

_SITE_TARGET_KEYS = [SITE, TARGET_DATE]


def stream_forecast_settlement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each forecast's outcome as forecasts and nowcasts arrive in any order, and return all forecasts.

    A forecast is 'pending' without an observation, 'unscored' without a probability, and otherwise 'tp', 'fp', 'fn'
    or 'tn'. ``initial_verdict`` is the outcome against the observations stored before any nowcast. Each batch rewrites
    only the forecasts it contains or provides observations for, plus the outcome counts for their target dates.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    observations_table = workspace.table(
        SETTLEMENT_OBSERVATIONS, starting_state=GEOMAGNETIC.name
    )
    forecasts_table, settled_table, counts_table = map(
        workspace.store.table, (OPEN_FORECASTS, SETTLED_FORECASTS, OUTCOME_COUNTS)
    )

    def update_outcomes(updates_df: DataFrame, join_keys: list[str]) -> None:
        days = Days.of(updates_df, TARGET_DATE)
        current_obs_df = observations_table.read(days=days).selectExpr(
            SITE,
            f"{DATE} AS {TARGET_DATE}",
            "ap AS observed_ap",
            "fetch_id AS source_fetch_id",
        )
        initial_obs_df = observations_table.read(1, days).selectExpr(
            SITE, f"{DATE} AS {TARGET_DATE}", "ap AS initial_ap"
        )
        affected_df = semi_join(forecasts_table.read(days=days), updates_df, join_keys)
        joined_df = affected_df.join(current_obs_df, _SITE_TARGET_KEYS, "left").join(
            initial_obs_df, _SITE_TARGET_KEYS, "left"
        )
        outcome_exprs = {
            "verdict": _classify_outcome("observed_ap"),
            "initial_verdict": _classify_outcome("initial_ap"),
        }
        settled_table.upsert(joined_df.withColumns(outcome_exprs))
        count_exprs = (
            count_if(col("verdict") == outcome).alias(outcome)
            for outcome in OUTCOME_COLUMNS
        )
        counts_table.upsert(
            settled_table.read(days=days)
            .groupBy(*OUTCOME_COUNTS.keys)
            .agg(*count_exprs)
        )

    def process_nowcast_batch(files_df: DataFrame, _: int) -> None:
        update_outcomes(
            load_nowcasts(
                files_df, observations_table, workspace.store
            ).withColumnRenamed(DATE, TARGET_DATE),
            _SITE_TARGET_KEYS,
        )

    def process_forecast_batch(batch_df: DataFrame, _: int) -> None:
        update_outcomes(forecasts_table.upsert(batch_df), list(FORECAST_KEY))

    nowcasts_df = stream_input(spark, data_dir, "index_files").filter(
        "feed = 'nowcast'"
    )
    forecasts_df = with_prediction(stream_input(spark, data_dir, "forecast_log"))
    if not observations_table.exists():
        observations_table.upsert(observations_table.read())
    process_available_batches(
        workspace.store,
        SETTLEMENT_OBSERVATIONS.name,
        nowcasts_df,
        process_nowcast_batch,
    )
    process_available_batches(
        workspace.store, OPEN_FORECASTS.name, forecasts_df, process_forecast_batch
    )
    return settled_table.read()


def _classify_outcome(ap: str) -> Column:
    predicted = col("probability") >= DECISION_THRESHOLD
    actual = col(ap) >= AP_THRESHOLD
    return (
        when(isnull(ap), "pending")
        .when(isnull("probability"), "unscored")
        .when(predicted, when(actual, "tp").otherwise("fp"))
        .otherwise(when(actual, "fn").otherwise("tn"))
    )
