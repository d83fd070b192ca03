"""Deduplicate the forecast delivery log and join forecasts to observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from daycast.domain import (
    AP_THRESHOLD,
    DATE,
    DECISION_THRESHOLD,
    FORECAST_KEY,
    HORIZON,
    SITE,
    TARGET_DATE,
)
from daycast.functions.values import threshold_indicator
from daycast.operators.keyed import get_latest_per_key


def get_current_forecasts(
    log_df: DataFrame, keys: Sequence[str] = FORECAST_KEY
) -> DataFrame:
    """Return the latest forecast per key, even if its probability is null. Redeliveries are deduplicated."""
    return get_latest_per_key(
        log_df.select(*keys, "forecast_id", "probability"), keys, ["forecast_id"]
    )


def get_latest_run(log_df: DataFrame) -> DataFrame:
    """Return the current forecasts for each site's latest scored date. Missing horizons are not filled in."""
    # Only the latest target date per horizon can match that date, so each map task emits just a few rows per site.
    candidates_df = get_latest_per_key(
        log_df, [SITE, HORIZON], [TARGET_DATE, "forecast_id"]
    )
    scored_date = date_sub(TARGET_DATE, HORIZON)
    flagged_df = candidates_df.withColumn(
        "_is_latest", scored_date == F.max(scored_date).over(Window.partitionBy(SITE))
    )
    return flagged_df.filter("_is_latest").select(
        SITE, HORIZON, TARGET_DATE, "probability"
    )


def with_prediction(
    forecasts_df: DataFrame, threshold: Column | float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``ap_threshold`` and ``prediction`` (1 at or above ``threshold``, 0 below, null for a null probability)."""
    return forecasts_df.withColumns(
        {
            "ap_threshold": lit(AP_THRESHOLD),
            "prediction": threshold_indicator(col("probability"), threshold),
        }
    )


def with_outcome(forecasts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add the target date's ``observed_ap`` and ``outcome`` (1 for a storm). Both are null without an observation."""
    observed_df = daily_df.selectExpr(
        SITE, f"{DATE} AS {TARGET_DATE}", "ap AS observed_ap"
    )
    joined_df = forecasts_df.join(observed_df, [SITE, TARGET_DATE], "left")
    return joined_df.withColumn(
        "outcome", threshold_indicator(col("observed_ap"), AP_THRESHOLD)
    )


def get_verified_forecasts(
    log_df: DataFrame, daily_df: DataFrame, keys: Sequence[str] = FORECAST_KEY
) -> DataFrame:
    """Return the current forecasts that have both a probability and an observed outcome."""
    joined_df = with_outcome(get_current_forecasts(log_df, keys), daily_df)
    return joined_df.filter(
        "probability IS NOT NULL AND observed_ap IS NOT NULL"
    ).select(*keys, "probability", "outcome")
