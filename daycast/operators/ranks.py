"""Exact running totals and quantiles over groups of any size.

Rows are first counted per distinct value. High-cardinality values are then range-partitioned into blocks of
roughly equal size: each block is summed by its own task, then offset by the totals of the preceding blocks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from daycast.functions.values import count_below
from daycast.session import materialize

VALUES_PER_BLOCK = 250_000
MAX_BLOCKS = 20_000


def with_running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    values_per_block: int | None = VALUES_PER_BLOCK,
) -> DataFrame:
    """Add each group's exclusive running sum by ``order_col`` (``<column>_below``) and total (``<column>_total``).

    ``counts`` must have one row per group and non-null ``order_col`` value. Pass ``values_per_block=None`` only
    when every group is known to be small; this skips the size check and keeps the plan lazy.
    """
    num_blocks = 1
    if values_per_block is not None:
        counts = materialize(counts)
        num_blocks = math.ceil(counts.count() / values_per_block)
    if num_blocks <= 1:
        return counts.withColumns(_running_total_columns(keys, order_col, columns))

    block_keys = [*keys, "_block"]
    bucketed = counts.withColumn(
        "_block",
        count_below(
            estimate_block_bounds(counts, col(order_col), num_blocks), col(order_col)
        ),
    )
    offsets = (
        bucketed.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns(_running_total_columns(keys, "_block", columns))
        .drop(*columns)
    )
    running_sums = {
        f"{name}_below": col(f"{name}_below") + _sum_below(block_keys, order_col, name)
        for name in columns
    }
    return bucketed.join(offsets, block_keys).withColumns(running_sums).drop("_block")


def compute_quantile_cuts(
    df: DataFrame,
    columns: Sequence[str],
    parts: int,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each column's distinct cut points for ``parts`` equal-frequency bins, as ``column_name, value``.

    For a column with m non-null values, cut point k is exactly the ``ceil(k * m / parts)``-th smallest value, so
    ``parts=2`` gives the median. Columns with no non-null values produce no rows.
    """
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
    )
    cumulative_counts = with_running_totals(
        counts, ["column_name"], "value", ["copies"], values_per_block
    )
    cuts_below = f"copies_below * {parts} div copies_total"
    cuts_at_or_below = (
        f"least((copies_below + copies) * {parts} div copies_total, {parts - 1})"
    )
    return cumulative_counts.filter(f"{cuts_below} < {cuts_at_or_below}").select(
        "column_name", "value"
    )


def estimate_block_bounds(df: DataFrame, value: Column, num_blocks: int) -> list[float]:
    """Estimate ascending upper bounds on ``value`` that partition ``df`` into blocks of roughly equal size.

    The bounds are approximate, but only affect how rows are distributed across tasks, never the results.
    """
    num_blocks = min(num_blocks, MAX_BLOCKS)
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    return sorted(
        set(
            df.select(value.alias("value")).approxQuantile(
                "value", probabilities, relativeError=0.25 / num_blocks
            )
        )
    )


def _running_total_columns(
    keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> dict[str, Column]:
    running_sums = {
        f"{name}_below": _sum_below(keys, order_col, name) for name in columns
    }
    return running_sums | {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*keys)) for name in columns
    }


def _sum_below(keys: Sequence[str], order_col: str, column: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))
