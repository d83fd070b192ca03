"""Helpers for adding and converting columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

FLOATING_TYPES = ("float", "double")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, {data_type}(NULL)) AS `{name}`"
                if data_type in FLOATING_TYPES
                else f"`{name}`"
            )
            for name, data_type in df.dtypes
        )
    )


def cast_doubles_to_float(df: DataFrame) -> DataFrame:
    """Cast every double column to float, the storage type for measurements."""
    return df.selectExpr(
        *(
            f"float(`{name}`) AS `{name}`" if data_type == "double" else f"`{name}`"
            for name, data_type in df.dtypes
        )
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Predicate pushdown inlines a projected expression at every reference in a filter. Spark cannot do that
    with generator output, so the value is passed through ``explode``.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def all_not_null_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate that requires all the columns to be non-null."""
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
