"""Feature drift metrics between a baseline and a current dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, when

from daycast.operators.ranks import with_running_totals
from daycast.session import materialize

BINS = 10

# Additive smoothing for bin counts, so that an empty bin in either dataset does not make the PSI infinite.
SMOOTHING = 0.5


def compute_psi(
    df: DataFrame, columns: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Compute the population stability index ``psi`` per ``feature``, comparing non-baseline rows to the baseline.

    The bins are the baseline's exact deciles, plus one for nulls. A value absent from the baseline is binned with the
    next greater baseline value. ``baseline_missing`` and ``current_missing`` are the null rates. ``psi`` is null
    if either dataset is empty.
    """
    counts_df = materialize(
        df.withColumn("_is_baseline", is_baseline)
        .unpivot("_is_baseline", list(columns), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            expr("count_if(_is_baseline) AS baseline"),
            expr("count_if(NOT _is_baseline) AS current"),
        )
    )
    ranked_df = with_running_totals(
        counts_df.filter("value IS NOT NULL"), ["feature"], "value", ["baseline"]
    )
    decile = expr(
        f"least(baseline_below * {BINS} div greatest(baseline_total, 1), {BINS - 1})"
    )
    bins_df = (
        ranked_df.withColumn("bin", decile)
        .unionByName(counts_df.filter("value IS NULL"), allowMissingColumns=True)
        .groupBy("feature", "bin")
        .agg(F.sum("baseline").alias("baseline"), F.sum("current").alias("current"))
    )
    expected = _smoothed_proportion("baseline")
    actual = _smoothed_proportion("current")
    has_both_datasets = (F.sum("baseline") > 0) & (F.sum("current") > 0)
    return (
        bins_df.withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy("feature")
        .agg(
            _null_rate("baseline").alias("baseline_missing"),
            _null_rate("current").alias("current_missing"),
            when(has_both_datasets, F.sum("shift")).alias("psi"),
        )
    )


def _smoothed_proportion(count_col: str) -> Column:
    smoothed = col(count_col) + SMOOTHING
    return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))


def _null_rate(count_col: str) -> Column:
    return expr(f"try_divide(sum(IF(bin IS NULL, {count_col}, 0)), sum({count_col}))")
