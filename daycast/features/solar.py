"""Build daily features from solar wind readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, when

from daycast.domain import DATE, PLASMA_VALUES, PROBE, SOLAR_VALUES
from daycast.functions.physics import coupling, dynamic_pressure, southward_coupling
from daycast.operators.columns import all_not_null_sql, cast_doubles_to_float
from daycast.operators.daily import DailySeries
from daycast.operators.fill import forward_fill

PROBE_SERIES = DailySeries((PROBE,), DATE)

# Derived feature specs, each with its source column and lookback in calendar days.
SOLAR_LAGS = {
    f"{column}_lag{days}": (column, days)
    for column in ("vsw", "bz", "pressure")
    for days in (1, 2, 3)
}
SOLAR_ROLLING = {
    "bz_3d_mean": (avg, "bz", 3),
    "bz_7d_min": (F.min, "bz", 7),
    "vsw_3d_mean": (avg, "vsw", 3),
    "pressure_3d_max": (F.max, "pressure", 3),
}
SOLAR_FEATURES = (*SOLAR_VALUES, *SOLAR_LAGS, *SOLAR_ROLLING, "vbz", "vbz_neg")
SOLAR_MODEL_FEATURES = (
    "vsw_lag1",
    "vsw_lag2",
    "bz_lag1",
    "bz_lag2",
    "pressure_lag1",
    *SOLAR_ROLLING,
    "vbz_neg",
)

# Number of preceding days needed to compute one day's features.
LOOKBACK_DAYS = max(days for _, _, days in SOLAR_ROLLING.values()) - 1

_JOINED_VALUES = ("vsw", "density", "temperature", "bz")


def join_feeds(readings_df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Inner-join the plasma and mag feeds on ``keys`` and ``time_tag``, returning vsw, density, temperature and bz.

    Each feed is deduplicated to its latest reading by ``order_by``, even if that reading has null values, so
    corrections supersede earlier readings. Deduplication and the join share one aggregation and thus one shuffle.
    """

    def get_latest_value(feed: str, column: str) -> Column:
        return expr(
            f"max_by({column}, IF(feed = '{feed}', {order_by}, NULL)) AS {column}"
        )

    joined_df = (
        readings_df.filter(all_not_null_sql([*keys, "time_tag"]))
        .groupBy(*keys, "time_tag")
        .agg(
            *(get_latest_value("plasma", name) for name in PLASMA_VALUES),
            get_latest_value("mag", "bz_gsm"),
            expr("bool_or(feed = 'plasma') AND bool_or(feed = 'mag') AS in_both"),
        )
    )
    return joined_df.filter("in_both").selectExpr(
        *keys, "time_tag", "speed AS vsw", "density", "temperature", "bz_gsm AS bz"
    )


def clean_series(
    df: DataFrame, keys: Sequence[str], block: Column | None = None
) -> DataFrame:
    """Forward-fill joined readings, drop rows that still have nulls, and add dynamic pressure in double precision.

    Pressure is nonlinear in speed, so it is computed here, before any averaging.
    """
    filled_df = forward_fill(df, _JOINED_VALUES, keys, ["time_tag"], block).filter(
        all_not_null_sql(_JOINED_VALUES)
    )
    pressure = dynamic_pressure(col("density"), col("vsw"))
    return filled_df.select(
        *keys, "time_tag", "vsw", "bz", "density", pressure.alias("pressure")
    )


def with_solar_features(
    daily_df: DataFrame, series: DailySeries = PROBE_SERIES
) -> DataFrame:
    """Add the 15 derived features (null if a required day is missing or null) and cast all 19 features to float.

    The windows use range frames over calendar days, so date gaps do not need padding rows.
    """
    speed, bz = col("vsw"), col("bz")
    features_df = daily_df.select(
        "*",
        *(series.days_earlier(*spec).alias(name) for name, spec in SOLAR_LAGS.items()),
        *(series.rolling(*spec).alias(name) for name, spec in SOLAR_ROLLING.items()),
        coupling(speed, bz).alias("vbz"),
        southward_coupling(speed, bz).alias("vbz_neg"),
    )
    return cast_doubles_to_float(features_df)


def build_completeness_report(features_df: DataFrame) -> DataFrame:
    """Count total, complete and dropped days in each probe's date range, with the first and last complete dates."""
    complete_date = when(is_complete(), col(DATE))
    calendar_days = (datediff(F.max(DATE), F.min(DATE)) + 1).cast("bigint")
    return features_df.groupBy(PROBE).agg(
        calendar_days.alias("rows_before"),
        count(complete_date).alias("rows_after"),
        (calendar_days - count(complete_date)).alias("rows_dropped"),
        F.min(complete_date).alias("first_kept"),
        F.max(complete_date).alias("last_kept"),
    )


def is_complete() -> Column:
    """Return a predicate that is true when all 19 features are non-null."""
    return expr(all_not_null_sql(SOLAR_FEATURES))


def build_complete_solar_features(
    daily_df: DataFrame, series: DailySeries = PROBE_SERIES
) -> DataFrame:
    """Build the solar feature table rows, keeping only days where all 19 features are non-null."""
    return with_solar_features(daily_df, series).filter(is_complete())
