"""Jobs that label, split and prepare training data."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from daycast.catalog import GEOMAGNETIC, WEATHER
from daycast.domain import (
    HORIZON,
    HORIZONS,
    INDEX_VALUES,
    SITE,
    SITE_DAY,
    SOLAR_VALUES,
    WEATHER_VALUES,
)
from daycast.features.geomagnetic import (
    AP_LEADS,
    LABELS,
    SITE_SERIES,
    with_future_flag,
    with_labels,
)
from daycast.operators.impute import (
    compute_approx_medians,
    compute_exact_medians,
    impute_with_indicators,
)
from daycast.operators.keyed import union_all
from daycast.operators.splits import is_train, split_each_series
from daycast.recipes import DEFAULT_CUTOFF, STORM, STORM_AT_CUTOFF, count_labels
from daycast.session import materialize
from daycast.steps.modelling import write_training_set
from daycast.workspace import Workspace


def horizon_labels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the ap values of the next five rows, and the labels derived from them, for each site and day.

    Where the future value is unknown, ``y_<h>`` is null and ``y_zero_<h>`` is 0 (a quiet day).
    """
    labelled = with_future_flag(
        with_labels(Workspace(spark, data_dir, store_dir).read(GEOMAGNETIC.name))
    )
    zero_filled = (
        coalesce(label, lit(0)).alias(f"y_zero_{horizon}")
        for horizon, label in LABELS.items()
    )
    return labelled.select(
        *SITE_DAY, *AP_LEADS.values(), *LABELS.values(), *zero_filled, "has_all_futures"
    )


def training_set_ratio_split(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the training set of 27 features and five labels, holding out the latest 20% of rows.

    All sites share one cutoff date, so no date is in both subsets. Each run writes a new version of the set and
    records its shape. Returns one row per site and day.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return write_training_set(STORM, workspace.store, workspace.read).read()


def training_set_cutoff_split(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the training set of 30 features, split at a fixed date.

    Each site's last five rows are dropped because their labels are incomplete. Days before ``cutoff`` form the
    training subset and the rest form the test subset.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return write_training_set(
        replace(STORM_AT_CUTOFF, cutoff=cutoff), workspace.store, workspace.read
    ).read()


def site_time_split(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split each site's days 80/20 chronologically, flagging training rows whose labels come from test rows.

    Excluding the ``in_embargo`` rows prevents label leakage from the test period at every horizon.
    """
    geomagnetic = Workspace(spark, data_dir, store_dir).read(GEOMAGNETIC.name)
    return split_each_series(
        geomagnetic.select(*SITE_DAY), SITE_SERIES, embargo=max(HORIZONS)
    )


def class_balance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count storm and quiet training labels per site and horizon, and compute the positive class weight.

    Training rows are the first 80% of a site's days. Storms are the minority class, so they are weighted by the
    ratio of quiet days to storm days.
    """
    geomagnetic = Workspace(spark, data_dir, store_dir).read(GEOMAGNETIC.name)
    return count_labels(
        split_each_series(with_labels(geomagnetic), SITE_SERIES), [SITE]
    ).selectExpr(
        SITE,
        HORIZON,
        "train_pos AS positives",
        "train_neg AS negatives",
        "try_divide(train_pos, train_pos + train_neg) AS positive_ratio",
        "train_neg / greatest(train_pos, 1) AS positive_weight",
    )


def impute_missing_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Impute features with their exact training medians and add missing indicators, so no rows are dropped.

    The medians are saved as the note 'feature_medians', to be passed to ``impute_with_indicators`` at scoring time.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    features_df = materialize(
        STORM.rows(workspace.store, workspace.read).drop(*LABELS.values())
    )
    medians = compute_exact_medians(features_df.filter(is_train()), STORM.features)
    workspace.store.note("feature_medians", **medians)
    return impute_with_indicators(features_df.drop("subset"), medians)


def feature_medians_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the median of every stored measurement in one pass per table, shuffling only quantile sketches.

    Use these to impute tables that are too large for exact medians. Returns one row per table and column; the
    counts are exact.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    columns_by_table = {
        GEOMAGNETIC.name: INDEX_VALUES,
        WEATHER.name: WEATHER_VALUES,
        "solar_daily": SOLAR_VALUES,
    }
    return union_all(
        compute_approx_medians(workspace.read(table), columns).select(
            lit(table).alias("table_name"), "*"
        )
        for table, columns in columns_by_table.items()
    )
