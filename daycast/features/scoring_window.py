"""Lookback windows for scoring runs.

A run's ``run_date`` is the site's latest complete day. The run reads the preceding seven days and scores the
last of them. Requiring seven consecutive days ensures that lag features match those computed in training.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode

from daycast.domain import DATE, SITE_DAY
from daycast.features.geomagnetic import SITE_SERIES, with_index_features
from daycast.functions.times import days_around
from daycast.operators.daily import DailySeries

WINDOW_DAYS = 7


def get_run_dates(daily_df: DataFrame, series: DailySeries = SITE_SERIES) -> DataFrame:
    """Return the latest date of each series as its ``run_date``."""
    return daily_df.groupBy(*series.keys).agg(F.max(DATE).alias("run_date"))


def explode_window_dates(runs_df: DataFrame, with_run_date: bool = False) -> DataFrame:
    """Explode each run into one row per ``obs_date`` in its window, turning a range join into an equi-join."""
    return runs_df.withColumn(
        DATE,
        explode(days_around(col("run_date"), -WINDOW_DAYS, 0 if with_run_date else -1)),
    )


def get_complete_windows(daily_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the rows in each site's window with their ``run_date``, excluding sites with an incomplete window."""
    return filter_complete_windows(
        daily_df.join(explode_window_dates(runs_df), list(SITE_DAY))
    )


def filter_complete_windows(
    windows_df: DataFrame, series: DailySeries = SITE_SERIES
) -> DataFrame:
    """Keep only rows from windows with no missing days."""
    counted_df = windows_df.withColumn("_days", count("*").over(series.whole))
    return counted_df.filter(col("_days") == WINDOW_DAYS).drop("_days")


def get_scoring_days(
    windows_df: DataFrame, series: DailySeries = SITE_SERIES
) -> DataFrame:
    """Return the last day of each complete window with its geomagnetic features."""
    return with_index_features(windows_df, series).filter(
        col(DATE) == date_sub("run_date", 1)
    )
