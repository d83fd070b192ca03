"""Joins, unions and per-key row selection. Selection starts map-side, so a hot key never overloads one task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order_by`` columns, which must be non-null."""
    if len(order_by) > 1:
        return get_top_n_per_key(df, keys, order_by, 1)
    # With one ordering column the aggregation buffers are fixed-width, so Spark uses hash aggregation without a sort.
    value_cols = [name for name in df.columns if name not in keys]
    latest_exprs = [
        expr(f"max_by(`{name}`, `{order_by[0]}`) AS `{name}`") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*latest_exprs).select(*df.columns)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, ranked by the ``order_by`` columns descending with nulls last."""
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    ranked_df = df.withColumn("_recency", row_number().over(window))
    return ranked_df.filter(col("_recency") <= n).drop("_recency")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join keys appear at least once in ``other_df``."""
    return df.join(other_df.select(*keys).distinct(), list(keys), "left_semi")


def salted_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` with a summary of a few very large groups, salting the join keys to avoid skew.

    The summary is replicated once per salt value, and each row of ``df`` is salted by a hash of ``spread_by``.
    """
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    replicated_df = summary_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return (
        df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
        .join(replicated_df, [*keys, "_salt"])
        .drop("_salt")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
