"""Forward fill for series of any length.

A window over a whole series would put all of it into one task. Given a ``block`` expression, values are
instead filled within each block and propagated between blocks through a summary with one row per block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from daycast.functions.times import epoch_seconds
from daycast.functions.values import count_below, count_true
from daycast.operators.ranks import estimate_block_bounds

ROWS_PER_BLOCK = 250_000
MAX_LISTED_SERIES = 10_000


def time_blocks(
    rows: DataFrame,
    key: str,
    time: str,
    rows_per_block: int = ROWS_PER_BLOCK,
    then_by: str | None = None,
) -> Column | None:
    """Build a block expression based on each series' size and density, or return None if none needs splitting.

    A series with more than ``rows_per_block`` rows is split by day. If a single day exceeds that limit, the series is
    split at quantiles of ``time`` instead, to handle bursts. If timestamps can repeat, ``then_by`` names a numeric
    tiebreaker column, so that skewed timestamps are split too. Only these columns are scanned, and the choice
    affects only partitioning, never results.
    """
    day = unix_date(col(time).cast("date"))
    large_series = _find_large_series(rows, key, day, rows_per_block)
    if not large_series:
        return None
    day_block = when(_is_in_series(key, large_series), day).otherwise(0)
    dense_series = [series for series in large_series if series.dense]
    if not dense_series:
        return day_block

    # Double the number of blocks, since their boundaries are approximate.
    num_blocks = 2 * math.ceil(
        sum(series.length for series in dense_series) / rows_per_block
    )
    is_dense = _is_in_series(key, dense_series)
    seconds = epoch_seconds(col(time))
    bounds = estimate_block_bounds(rows.filter(is_dense), seconds, num_blocks)
    time_block = when(is_dense, count_below(bounds, seconds)).otherwise(day_block)
    if then_by is None:
        return time_block

    # A skewed timestamp always falls on a boundary, so it is the last timestamp in its block.
    is_on_bound = is_dense & seconds.isin(bounds)
    sub_block = count_below(
        estimate_block_bounds(rows.filter(is_on_bound), col(then_by), num_blocks),
        col(then_by),
    )
    return struct(time_block, when(is_on_bound, struct(time, sub_block)))


def with_previous_non_null(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add ``previous_<column>`` with the column's last non-null value from an earlier row of the same series.

    Keys must not be null and ``order_by`` must be unique within a series. ``block`` must be non-decreasing when
    sorted by ``order_by``; omit it only if every series is known to be small.
    """
    if block is None:
        return rows.withColumns(
            {
                f"previous_{name}": _previous_non_null(name, keys, order_by)
                for name in columns
            }
        )

    block_keys = [*keys, "_block"]
    partitioned_df = rows.withColumn("_block", block).repartition(*block_keys)
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    last_values_df = partitioned_df.groupBy(*block_keys).agg(
        *(
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in columns
        )
    )
    carryover_df = last_values_df.select(
        *block_keys,
        *(
            _previous_non_null(name, keys, ["_block"]).alias(f"previous_{name}")
            for name in columns
        ),
    )
    previous_cols = {
        f"previous_{name}": coalesce(
            _previous_non_null(name, block_keys, order_by), f"previous_{name}"
        )
        for name in columns
    }
    # The window leaves the summary partitioned by series. Repartition so the join doesn't impose that on all rows.
    joined_df = partitioned_df.join(
        carryover_df.repartition(*block_keys), block_keys, "left"
    ).withColumns(previous_cols)
    return joined_df.select(*rows.columns, *previous_cols)


def forward_fill(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Replace each null with the column's previous non-null value in the series, with no lookback limit.

    Adds ``filled_count``, the number of values filled in each row.
    """
    filled_count = count_true(
        col(name).isNull() & col(f"previous_{name}").isNotNull() for name in columns
    )
    filled_cols = [
        coalesce(name, f"previous_{name}").alias(name) if name in columns else name
        for name in rows.columns
    ]
    return with_previous_non_null(rows, columns, keys, order_by, block).select(
        *filled_cols, filled_count.alias("filled_count")
    )


def _find_large_series(
    rows: DataFrame, key: str, day: Column, rows_per_block: int
) -> list[Row]:
    """Return the series that need splitting, dense ones first, up to ``MAX_LISTED_SERIES + 1`` to signal overflow."""
    return (
        rows.filter(day.isNotNull())
        .groupBy(key, day)
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("length"),
            (F.max("count") > rows_per_block).alias("dense"),
        )
        .filter(col("length") > rows_per_block)
        .orderBy(desc("dense"), desc("length"))
        .take(MAX_LISTED_SERIES + 1)
    )


def _is_in_series(key: str, series: list[Row]) -> Column:
    """Build a predicate matching rows in ``series``, or all rows if there are too many keys to inline in the plan."""
    return (
        lit(True)
        if len(series) > MAX_LISTED_SERIES
        else col(key).isin([row[key] for row in series])
    )


def _previous_non_null(
    column: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(column, ignorenulls=True).over(preceding_window)
