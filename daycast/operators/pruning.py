"""Date-range pruning that limits scans of historical data to the days relevant to incoming rows."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_date

MAX_DAY_RANGES = 32
# 9999-12-31 as days since the Unix epoch.
MAX_EPOCH_DAY = 2_932_896


@dataclass(frozen=True)
class Days:
    """A small set of inclusive date ranges, in days since the Unix epoch.

    The generated predicates have literal bounds, so they can be pushed down to Parquet scans: a late-arriving row
    adds only its own day to the scan, rather than every day since.
    """

    ranges: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, time_col: str, margin_days: int = 0) -> "Days":
        """Build ranges covering at least the days within ``margin_days`` of any ``time_col`` value in ``df``.

        Only distinct dates are collected to the driver.
        """
        days = (
            df.select(unix_date(col(time_col).cast("date")))
            .dropna()
            .distinct()
            .collect()
        )
        return cls(
            compute_covering_ranges(sorted(day for [day] in days), MAX_DAY_RANGES)
        ).widened(margin_days)

    @classmethod
    def since(cls, start_day: int) -> "Days":
        """Build a range covering all days from ``start_day`` onward."""
        return cls([(start_day, MAX_EPOCH_DAY)])

    def widened(self, margin_days: int) -> "Days":
        """Return a copy with each range extended by ``margin_days`` on both sides."""
        return Days(
            [(first - margin_days, last + margin_days) for first, last in self.ranges]
        )

    def filter(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the rows whose ``time_col`` falls within any of the ranges."""
        return df.filter(
            self._any(
                f"`{time_col}` >= {{start}} AND `{time_col}` < {{end}}",
                dict(df.dtypes)[time_col],
            )
        )

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return whether the half-open timestamp interval ``[start_col, end_col)`` overlaps any of the ranges."""
        return self._any(
            f"`{end_col}` > {{start}} AND `{start_col}` < {{end}}", "timestamp_ntz"
        )

    def in_month(self, month_col: str) -> Column:
        """Return whether the month starting on the date in ``month_col`` overlaps any of the ranges."""
        return self._any(
            f"`{month_col}` >= trunc({{start}}, 'month') AND `{month_col}` < {{end}}",
            "date",
        )

    def _any(self, template: str, data_type: str) -> Column:
        def day_start_sql(day: int) -> str:
            return f"CAST(date_from_unix_date({day}) AS {data_type})"

        predicates = (
            template.format(start=day_start_sql(first), end=day_start_sql(last + 1))
            for first, last in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")


def compute_covering_ranges(
    sorted_values: Sequence[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Cover ascending integers with at most ``max_ranges`` inclusive ranges of minimal total length."""
    if not sorted_values:
        return []
    gaps = (
        (before, after)
        for before, after in pairwise(sorted_values)
        if after > before + 1
    )
    largest_gaps = sorted(
        heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        sorted_values[0],
        *(bound for gap in largest_gaps for bound in gap),
        sorted_values[-1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
