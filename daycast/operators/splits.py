"""Chronological train/test splits, recorded in a ``subset`` column as 'train' or 'test'."""

import datetime
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number, when

from daycast.operators.daily import DailySeries
from daycast.operators.quality import DataQualityError

# Use an exact fraction because floor(0.8 * n) can be off by one in floating point.
TRAIN_FRACTION = Fraction(4, 5)

CLASS_COUNTS = ("train_pos", "train_neg", "test_pos", "test_neg")


def is_train() -> Column:
    """Return whether a row belongs to the training set."""
    return col("subset") == "train"


def cutoff_date(
    df: DataFrame, date_col: str, train_fraction: Fraction = TRAIN_FRACTION
) -> datetime.date:
    """Return the date of row ``floor(train_fraction * n) + 1`` when all n rows are ordered by date.

    Rows are counted per date rather than sorted, so only one row per date is collected to the driver.
    """
    daily_counts = sorted(df.groupBy(date_col).count().collect())
    train_size = int(train_fraction * sum(count for _, count in daily_counts))
    cumulative_counts = accumulate(count for _, count in daily_counts)
    return next(
        (
            day
            for (day, _), total in zip(daily_counts, cumulative_counts)
            if total > train_size
        ),
        datetime.date.max,
    )


def split_by_cutoff(df: DataFrame, date_col: str, cutoff: datetime.date) -> DataFrame:
    """Assign rows before ``cutoff`` to the training set and the rest to the test set, so no date is in both."""
    return df.withColumn("subset", _subset_label(col(date_col) < cutoff))


def split_each_series(
    df: DataFrame,
    series: DailySeries,
    embargo: int = 0,
    train_fraction: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Assign the first ``floor(train_fraction * n)`` of each series' n rows to the training set.

    Also adds a 1-based ``row_no`` and an ``in_embargo`` flag for the last ``embargo`` training rows, whose labels
    at that forecast horizon would leak from the test set.
    """
    numbered = df.withColumns(
        {
            "row_no": row_number().over(series.in_order),
            "_length": F.count("*").over(series.whole),
        }
    )
    train_size = expr(
        f"_length * {train_fraction.numerator} div {train_fraction.denominator}"
    )
    in_train = col("row_no") <= train_size
    in_embargo = in_train & (col("row_no") > train_size - embargo)
    return numbered.withColumns(
        {"subset": _subset_label(in_train), "in_embargo": in_embargo}
    ).drop("_length")


def validate_split(df: DataFrame, date_col: str) -> dict:
    """Return the split's row counts and date ranges; raise unless all training dates precede all test dates."""
    summary = df.agg(
        F.count("*").alias("rows"),
        count_if(is_train()).alias("train_rows"),
        F.min(date_col).alias("first_date"),
        F.max(when(is_train(), col(date_col))).alias("last_train_date"),
        F.min(when(~is_train(), col(date_col))).alias("first_test_date"),
        F.max(date_col).alias("last_date"),
    ).first()
    last_train = summary.last_train_date
    first_test = summary.first_test_date
    if last_train and first_test and last_train >= first_test:
        raise DataQualityError(
            f"Training runs until {last_train}, but testing starts on {first_test}"
        )
    return summary.asDict()


def class_count_aggregates(label_col: str) -> list[Column]:
    """Return aggregate expressions counting positive (1) and negative (0) labels in the training and test sets."""
    conditions = [
        f"subset = '{subset}' AND `{label_col}` = {value}"
        for subset in ("train", "test")
        for value in (1, 0)
    ]
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in zip(CLASS_COUNTS, conditions)
    ]


def _subset_label(in_train: Column) -> Column:
    return when(in_train, "train").otherwise("test")
