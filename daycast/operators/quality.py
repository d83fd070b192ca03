"""Data quality rules. A suite of any size is evaluated in a single aggregation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, lit

from daycast.functions.values import names_where
from daycast.operators.columns import FLOATING_TYPES


class DataQualityError(ValueError):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class Rule:
    """An expectation about one column. Build rules with ``between``, ``not_null`` and ``exists``."""

    name: Literal["between", "not_null", "exists"]
    column: str
    min_value: float | None = None
    max_value: float | None = None


def between(
    column: str, min_value: float | None = None, max_value: float | None = None
) -> Rule:
    """Expect values to lie within the inclusive bounds. Null and NaN pass; either bound is optional."""
    return Rule("between", column, min_value, max_value)


def not_null(column: str) -> Rule:
    """Expect the column to contain no null or NaN values."""
    return Rule("not_null", column)


def exists(column: str) -> Rule:
    """Expect the column to exist in the schema."""
    return Rule("exists", column)


def run_quality_checks(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the rules and return one result row per rule, or per group and rule.

    ``element_count`` counts the rows checked, ``missing_count`` those with a null or NaN value, and
    ``unexpected_count`` those that violate the rule. ``exists`` rules and rules on a missing column have null
    counts, and succeed only if the column exists.
    """
    return (
        df.groupBy(*group_by)
        .agg(quality_results_agg(df, rules).alias("results"))
        .select(*group_by, inline("results"))
    )


def quality_results_agg(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return an aggregate expression that yields the ``run_quality_checks`` results as an array.

    It can also be observed during a write, avoiding an extra pass over the data.
    """
    dtypes = dict(df.dtypes)
    return expr(
        f"""transform(array({", ".join(_rule_counts_sql(rule, dtypes) for rule in rules)}), rule -> struct(
            rule.rule_name,
            rule.column_name,
            rule.min_value,
            rule.max_value,
            nvl2(rule.missing_count, count(*), NULL) AS element_count,
            rule.missing_count,
            rule.unexpected_count,
            try_divide(100D * rule.unexpected_count, count(*) - IF(rule.rule_name = 'not_null', 0, rule.missing_count))
                AS unexpected_percent,
            coalesce(rule.unexpected_count = 0, rule.has_column) AS success))"""
    )


def violates_rule(df: DataFrame, rule: Rule) -> Column:
    """Return whether a row violates a ``between`` or ``not_null`` rule. The result is never null."""
    return expr(_violation_sql(rule, dict(df.dtypes)))


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows. Invalid rows get a ``failed_columns`` array, in rule order."""
    dtypes = dict(df.dtypes)
    violations = [
        (rule.column, _violation_sql(rule, dtypes))
        for rule in rules
        if _is_row_rule(rule, dtypes)
    ]
    is_invalid = expr(
        " OR ".join(["false", *(condition for _, condition in violations)])
    )
    failed_columns = names_where(
        (name, expr(condition)) for name, condition in violations
    ).cast("array<string>")
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "failed_columns", failed_columns
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``DataQualityError`` listing all required columns missing from ``df``, if there are any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise DataQualityError(f"Required columns are absent: {', '.join(missing)}")


def require_row_count(
    df: DataFrame, dataset_name: str, at_least: int = 1, at_most: int | None = None
) -> None:
    """Raise ``DataQualityError`` if the row count is out of bounds. Uses a limit to avoid counting every row."""
    row_count = (
        df.select(lit(1)).limit(at_least if at_most is None else at_most + 1).count()
    )
    if row_count < at_least:
        raise DataQualityError(
            f"{dataset_name} has {row_count} rows but needs at least {at_least}"
        )
    if at_most is not None and row_count > at_most:
        raise DataQualityError(f"{dataset_name} has more than {at_most} rows")


def _rule_counts_sql(rule: Rule, dtypes: dict[str, str]) -> str:
    missing_count = unexpected_count = "bigint(NULL)"
    if _is_row_rule(rule, dtypes):
        missing_count = f"count_if({_is_missing_sql(rule.column, dtypes)})"
        unexpected_count = f"count_if({_violation_sql(rule, dtypes)})"
    return (
        f"struct('{rule.name}' AS rule_name, '{rule.column}' AS column_name, {rule.column in dtypes} AS has_column,"
        f" {_numeric_literal_sql(rule.min_value)} AS min_value, {_numeric_literal_sql(rule.max_value)} AS max_value,"
        f" {missing_count} AS missing_count, {unexpected_count} AS unexpected_count)"
    )


def _is_row_rule(rule: Rule, dtypes: dict[str, str]) -> bool:
    return rule.name != "exists" and rule.column in dtypes


def _is_missing_sql(column: str, dtypes: dict[str, str]) -> str:
    nan_clause = f" OR isnan(`{column}`)" if dtypes[column] in FLOATING_TYPES else ""
    return f"(`{column}` IS NULL{nan_clause})"


def _violation_sql(rule: Rule, dtypes: dict[str, str]) -> str:
    is_missing = _is_missing_sql(rule.column, dtypes)
    if rule.name == "not_null":
        return is_missing
    # Match the column's precision: a float value of 0.01 equals a bound of 0.01 only if the bound is also a float.
    data_type = "float" if dtypes[rule.column] == "float" else "double"
    lower = _numeric_literal_sql(rule.min_value, data_type)
    upper = _numeric_literal_sql(rule.max_value, data_type)
    return f"(NOT {is_missing} AND (`{rule.column}` < {lower} OR `{rule.column}` > {upper}) IS TRUE)"


def _numeric_literal_sql(value: float | None, data_type: str = "double") -> str:
    return f"{data_type}(NULL)" if value is None else f"{data_type}('{value}')"
