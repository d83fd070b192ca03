"""Model features and labels derived from each site's daily geomagnetic indices.

Lags and leads are row offsets within a site, not calendar-day offsets, so they skip over missing dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lag, lead

from daycast.domain import (
    AP_THRESHOLD,
    DATE,
    HORIZONS,
    INDEX_SLOTS,
    KP_SLOTS,
    SITE,
    WEATHER_VALUES,
)
from daycast.features.solar import SOLAR_MODEL_FEATURES
from daycast.functions.values import threshold_indicator, row_mean
from daycast.operators.daily import DailySeries

SITE_SERIES = DailySeries((SITE,), DATE)
MAX_LAG = 3


def _build_lag_specs(*columns: str) -> dict[str, tuple[str, int]]:
    return {
        f"{column}_lag_{offset}": (column, offset)
        for column in columns
        for offset in range(1, MAX_LAG + 1)
    }


KP_LAGS = _build_lag_specs("kp_mean", "kp_max")
AP_LAGS = _build_lag_specs("ap")
KP_FEATURES = ("kp_mean", "kp_max", *KP_LAGS)

# The three training feature sets (27, 30 and 40 features). None includes the current day's daily ap.
BASE_FEATURES = (*INDEX_SLOTS, *WEATHER_VALUES, *KP_FEATURES)
FEATURES_WITH_AP_LAGS = (*BASE_FEATURES, *AP_LAGS)
FEATURES_WITH_SOLAR = (*FEATURES_WITH_AP_LAGS, *SOLAR_MODEL_FEATURES)

AP_LEADS = {horizon: f"ap_lead_{horizon}" for horizon in HORIZONS}
LABELS = {horizon: f"y_{horizon}" for horizon in HORIZONS}


def with_index_features(df: DataFrame, series: DailySeries = SITE_SERIES) -> DataFrame:
    """Add the daily mean and maximum of the non-null Kp slots, plus lags of both and of ap."""
    summary_df = df.select(
        "*",
        row_mean(KP_SLOTS).cast("float").alias("kp_mean"),
        greatest(*KP_SLOTS).alias("kp_max"),
    )
    window = series.in_order
    lag_specs = KP_LAGS | AP_LAGS
    return summary_df.select(
        "*", *(lag(*spec).over(window).alias(name) for name, spec in lag_specs.items())
    )


def with_labels(df: DataFrame, series: DailySeries = SITE_SERIES) -> DataFrame:
    """Add an ap lead and a binary storm label for each horizon. Both are null if the future ap is unknown."""
    window = series.in_order
    leads_df = df.select(
        "*",
        *(
            lead("ap", horizon).over(window).alias(name)
            for horizon, name in AP_LEADS.items()
        ),
    )
    return leads_df.select(
        "*",
        *(
            threshold_indicator(col(AP_LEADS[horizon]), AP_THRESHOLD).alias(name)
            for horizon, name in LABELS.items()
        ),
    )


def with_future_flag(df: DataFrame, series: DailySeries = SITE_SERIES) -> DataFrame:
    """Add ``has_all_futures``, true if the site has a later row for every horizon, regardless of its values."""
    return df.withColumn(
        "has_all_futures", lead(DATE, max(HORIZONS)).over(series.in_order).isNotNull()
    )
