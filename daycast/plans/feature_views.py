"""Jobs that read the stored tables through the feature views."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff, lit, when

from daycast.catalog import GEOMAGNETIC, KP_SUMMARIES, SOLAR_VIEW, WEATHER, WEATHER_VIEW
from daycast.domain import DATE, PROBE, PROBE_DAY, SITE, SITE_DAY
from daycast.features.geomagnetic import (
    AP_LAGS,
    BASE_FEATURES,
    KP_FEATURES,
    SITE_SERIES,
    with_index_features,
)
from daycast.features.scoring_window import (
    WINDOW_DAYS,
    filter_complete_windows,
    get_scoring_days,
)
from daycast.operators.keyed import get_top_n_per_key, get_latest_per_key
from daycast.operators.quality import DataQualityError
from daycast.session import materialize
from daycast.workspace import Workspace


def geomagnetic_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, save: bool = False
) -> DataFrame:
    """Compute the daily Kp mean and maximum, plus three lags each of the mean, the maximum and ap.

    The mean and maximum ignore missing slots. Lags use row offsets within a site, so they span date gaps. With
    ``save``, the Kp features are also upserted into the table that ``incremental_feature_refresh`` then maintains.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    features_df = with_index_features(workspace.read(GEOMAGNETIC.name)).select(
        *SITE_DAY, *KP_FEATURES, *AP_LAGS
    )
    if save:
        workspace.store.table(KP_SUMMARIES).upsert(features_df)
    return features_df


def feature_view_weather(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read version 1 of the feature view (daily geomagnetic data left-joined to weather), creating it if needed.

    Training and scoring both read through the view, so they use the same columns. Weather columns are null for
    days with no matching weather row.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return WEATHER_VIEW.get_or_create(workspace.store).read(workspace.read)


def feature_view_solar(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read version 2 of the feature view, which adds ten solar features from the site's probe.

    The solar join key is probe and date, which limits skew when many sites share a probe.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return SOLAR_VIEW.get_or_create(workspace.store).read(workspace.read)


def view_join_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the days per site that have a match in every source table of the feature views.

    Shows how many rows would be lost by using inner joins instead of left joins. Rows match on join keys alone,
    regardless of their other values.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    weather_df = workspace.read(WEATHER.name).select(
        *SITE_DAY, lit(True).alias("has_weather")
    )
    solar_df = workspace.input("solar_daily").select(
        *PROBE_DAY, lit(True).alias("has_solar")
    )
    matched_date = when(col("has_weather") & col("has_solar"), col(DATE))
    return (
        workspace.read(GEOMAGNETIC.name)
        .join(weather_df, list(SITE_DAY), "left")
        .join(workspace.input("sites"), SITE, "left")
        .join(solar_df, [PROBE, DATE], "left")
        .groupBy(SITE)
        .agg(
            count("*").alias("index_days"),
            count("has_weather").alias("weather_days"),
            count("has_solar").alias("solar_days"),
            count(matched_date).alias("all_source_days"),
            F.min(matched_date).alias("first_date"),
            F.max(matched_date).alias("last_date"),
        )
    )


def batch_window_read(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read the view for dates in ``[start, end)``, drop the label and flag sites with insufficient history.

    ``end`` defaults to the table's latest date and ``start`` to seven days before ``end``. Both date filters are
    pushed down to the scans of all joined tables.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    view = WEATHER_VIEW.get_or_create(workspace.store)
    end_date = lit(end or _get_latest_date(view.base(workspace.read))).cast("date")
    start_date = lit(start) if start else date_sub(end_date, WINDOW_DAYS)
    window_df = (
        view.read(workspace.read)
        .filter((col(DATE) >= start_date) & (col(DATE) < end_date))
        .drop(view.label)
    )
    with_counts_df = window_df.withColumn(
        "window_rows", count("*").over(SITE_SERIES.whole).cast("int")
    )
    return with_counts_df.withColumn("enough_rows", col("window_rows") >= WINDOW_DAYS)


def latest_feature_row(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each site's latest row in the view, with the number of days it trails the latest date of any site.

    Nulls are not forward-filled from earlier rows. Raises ``DataQualityError`` if the view is empty.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    view = WEATHER_VIEW.get_or_create(workspace.store)
    base_df = view.base(workspace.read)
    latest_date = _get_latest_date(base_df)
    if latest_date is None:
        raise DataQualityError(f"Feature view {view.name} is empty")
    latest_df = view.attach(get_latest_per_key(base_df, [SITE], [DATE]), workspace.read)
    return latest_df.withColumn("days_behind", datediff(lit(latest_date), DATE))


def inference_feature_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the 27 model features for a scoring run on each site's latest stored date.

    Sites missing any of the preceding seven days are excluded and written to a report.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    view = WEATHER_VIEW.get_or_create(workspace.store)
    latest_days_df = get_top_n_per_key(
        view.base(workspace.read), [SITE], [DATE], WINDOW_DAYS + 1
    )
    recent_df = materialize(
        latest_days_df.withColumn("run_date", F.max(DATE).over(SITE_SERIES.whole))
    )
    in_window = datediff("run_date", DATE).between(1, WINDOW_DAYS)
    counts_df = recent_df.groupBy(SITE, "run_date").agg(
        count_if(in_window).alias("window_rows")
    )
    workspace.store.report(
        "sites_with_short_history",
        counts_df.filter(col("window_rows") < WINDOW_DAYS).drop("window_rows"),
    )
    return view.attach(
        get_scoring_days(filter_complete_windows(recent_df.filter(in_window))),
        workspace.read,
    ).select(*SITE_DAY, *BASE_FEATURES)


def _get_latest_date(days: DataFrame) -> datetime.date | None:
    return days.agg(F.max(DATE)).first()[0]
