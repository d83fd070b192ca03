"""Median imputation for models that do not support missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, spark_partition_id

from daycast.operators.ranks import compute_quantile_cuts

# At this sketch size, the median's normalized rank error is below 0.0002 with 99% confidence.
SKETCH_SIZE = 16_384
MERGE_GROUPS = 512


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's lower median (rank ``ceil(m / 2)`` of m non-null values), or None if it has no values."""
    medians = dict(compute_quantile_cuts(df, columns, parts=2).collect())
    return {name: medians.get(name) for name in columns}


def compute_approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts and an approximate median (always an observed value) per float column in a single pass.

    Each task builds a KLL sketch per column (Karnin, Lang and Liberty, 2016). The sketches are merged in two
    stages, so that no single task has to merge them all.
    """
    sketch_exprs = (
        f"struct(count(`{name}`) AS present, kll_sketch_agg_float(`{name}`, {SKETCH_SIZE}) AS sketch) AS `{name}`"
        for name in columns
    )
    merge_exprs = (
        f"struct('{name}' AS column_name, coalesce(sum(`{name}`.present), 0) AS present_count,"
        f" kll_merge_agg_float(`{name}`.sketch, {SKETCH_SIZE}) AS sketch)"
        for name in columns
    )
    return (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *map(expr, sketch_exprs))
        .selectExpr(
            "coalesce(sum(_rows), 0) AS row_count",
            f"array({', '.join(merge_exprs)}) AS summaries",
        )
        .selectExpr("row_count", "inline(summaries)")
        .selectExpr(
            "column_name",
            "present_count",
            "row_count - present_count AS missing_count",
            "IF(present_count > 0, kll_sketch_get_quantile_float(sketch, 0.5D), NULL) AS approx_median",
        )
    )


def impute_with_indicators(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace nulls with each column's fill value and add a ``<column>_missing`` indicator (1 where it was null)."""
    indicator_exprs = [
        f"int(`{name}` IS NULL) AS `{name}_missing`" for name in fill_values
    ]
    replacements = {
        name: value for name, value in fill_values.items() if value is not None
    }
    flagged_df = df.selectExpr("*", *indicator_exprs)
    return flagged_df.fillna(replacements) if replacements else flagged_df
