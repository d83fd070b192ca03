"""Training recipes that define the feature view, features and train/test split of each model family."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from daycast.catalog import ARCHIVE_SOLAR_VIEW, SOLAR_VIEW, WEATHER_VIEW
from daycast.domain import DATE, HORIZON, SITE, SITE_DAY
from daycast.features.geomagnetic import (
    BASE_FEATURES,
    FEATURES_WITH_AP_LAGS,
    FEATURES_WITH_SOLAR,
    LABELS,
    with_future_flag,
    with_index_features,
    with_labels,
)
from daycast.operators.daily import DailySeries
from daycast.operators.splits import (
    class_count_aggregates,
    cutoff_date,
    split_by_cutoff,
)
from daycast.store import FeatureStore
from daycast.store.views import BUCKET_COLUMN, FeatureView, TableReader

UnknownLabelPolicy = Literal["unknown", "zero", "drop_tail"]

# Solar feature views available for training, based on the daily input table or the archive backfill.
SOLAR_VIEWS = {"daily": SOLAR_VIEW, "archive": ARCHIVE_SOLAR_VIEW}

DEFAULT_CUTOFF = datetime.date(2025, 5, 1)


@dataclass(frozen=True)
class Recipe:
    """Training configuration for one model per horizon, with shared rows, features and split but different labels.

    Without a ``cutoff``, the latest 20% of rows form the test set. ``open_future`` controls unknown future labels:
    exclude the row from that horizon only ('unknown'), label it as a quiet day ('zero'), or drop each site's last
    five rows from all horizons ('drop_tail').
    """

    name: str
    view: FeatureView
    features: Sequence[str]
    cutoff: datetime.date | None = None
    open_future: UnknownLabelPolicy = "unknown"

    def rows(self, store: FeatureStore, read_table: TableReader) -> DataFrame:
        """Return the labelled rows with a ``subset`` column, using one cutoff date for all sites."""
        cutoff = self.cutoff or cutoff_date(self.view.base(read_table), DATE)
        return split_by_cutoff(self.labelled_rows(store, read_table), DATE, cutoff)

    def labelled_rows(self, store: FeatureStore, read_table: TableReader) -> DataFrame:
        """Return one row per site and day with the features and a label for each horizon."""
        daily_df = self.view.get_or_create(store).read_in_buckets(read_table)
        series = DailySeries((BUCKET_COLUMN, SITE), DATE)
        labelled = with_labels(with_index_features(daily_df, series), series)
        if self.open_future == "zero":
            labelled = labelled.fillna(0, list(LABELS.values()))
        if self.open_future == "drop_tail":
            labelled = with_future_flag(labelled, series).filter("has_all_futures")
        return labelled.select(*SITE_DAY, *self.features, *LABELS.values())


def label_for_horizon() -> Column:
    """Select the label that matches the row's ``horizon_days``."""
    return coalesce(
        *(
            when(col(HORIZON) == horizon, col(label))
            for horizon, label in LABELS.items()
        )
    )


def count_labels(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count training and test rows by class, per group and horizon; counts are zero if there are no rows."""
    horizon_counts = [
        struct(lit(horizon).alias(HORIZON), *class_count_aggregates(label))
        for horizon, label in LABELS.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*horizon_counts).alias("counts"))
        .select(*keys, inline("counts"))
    )


STORM = Recipe("storm", WEATHER_VIEW, BASE_FEATURES)
STORM_WITH_SOLAR = Recipe("storm_solar", SOLAR_VIEW, FEATURES_WITH_SOLAR)
STORM_WITHOUT_SOLAR = Recipe("storm_ap_lags", WEATHER_VIEW, FEATURES_WITH_AP_LAGS)
STORM_AT_CUTOFF = Recipe(
    "storm_cutoff", WEATHER_VIEW, FEATURES_WITH_AP_LAGS, DEFAULT_CUTOFF, "drop_tail"
)
