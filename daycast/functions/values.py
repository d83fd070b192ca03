"""Numeric expressions that represent missing values as null.

Spark orders NaN above every number, so ``NaN >= 15`` is true. Sources therefore convert NaN to null, and
downstream code only needs to handle nulls.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    expr,
    isnan,
    lit,
    transform,
    try_divide,
    try_element_at,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving the floating-point type."""
    return when(~isnan(value), value)


def fill_values_to_null(value: Column, fill_values: Iterable[float]) -> Column:
    """Replace NaN and the given sentinel values with null in a float column.

    Sentinels are cast to float first because the double 999.9 does not equal the float 999.9.
    """
    sentinels = [lit(fill_value).cast("float") for fill_value in fill_values]
    return when(~isnan(value) & ~value.isin(sentinels), value)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must be non-null."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of non-null values as a double, or null if all values are null."""
    sum_sql = " + ".join(f"coalesce(double(`{name}`), 0)" for name in columns)
    count_sql = " + ".join(f"int(`{name}` IS NOT NULL)" for name in columns)
    return expr(f"try_divide({sum_sql}, {count_sql})")


def threshold_indicator(value: Column, threshold: Column | float) -> Column:
    """Return 1 if ``value`` is at least ``threshold``, 0 if it is lower, or null if it is null."""
    return (value >= threshold).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for a ratio of two count expressions in the range [0, 1].

    Doubles can no longer distinguish such ratios at about 10^8 rows. The key stores 36 decimal digits computed
    by long division, enough to distinguish any two fractions with denominators below 10^18.
    """
    scale = "1000000000000000000BD"
    scaled = f"CAST({numerator} AS DECIMAL(19, 0)) * {scale}"
    return expr(
        f"named_struct('high', {scaled} div ({denominator}),"
        f" 'low', ({scaled} % ({denominator})) * {scale} div ({denominator}))"
    )


def count_below(bounds: Sequence[float], value: Column) -> Column:
    """Count the ``bounds`` less than ``value`` using binary search. ``bounds`` must be sorted ascending."""
    bounds_array = expr(
        "array({})".format(", ".join(f"'{bound}'" for bound in bounds))
    ).cast("array<double>")
    steps = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                try_element_at(bounds_array, count + step) < target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once instead of at every step.
    return transform(array(value), binary_search)[0]


def names_where(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions))
    )
