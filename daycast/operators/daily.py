"""Daily time series: resampling, calendar gaps, lags and rolling statistics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)


@dataclass(frozen=True)
class DailySeries:
    """Operations on time series identified by ``keys``, each with at most one row per date.

    All windows share the same partitioning, so any number of them costs one shuffle.
    """

    keys: tuple[str, ...]
    date: str

    @property
    def in_order(self) -> WindowSpec:
        """Per-series window ordered by date. Offsets count rows rather than days, so they skip over gaps."""
        return Window.partitionBy(*self.keys).orderBy(self.date)

    @property
    def whole(self) -> WindowSpec:
        """Unordered window over all rows of a series."""
        return Window.partitionBy(*self.keys)

    def calendar_frame(self, start: int, end: int) -> WindowSpec:
        """Return a range frame from ``start`` to ``end`` calendar days after a row; negative offsets look back."""
        return self.whole.orderBy(unix_date(self.date)).rangeBetween(start, end)

    def days_earlier(self, column: str, days: int) -> Column:
        """Lag a column by ``days`` calendar days; null if that date has no row."""
        return first(column).over(self.calendar_frame(-days, -days))

    def rolling(
        self, agg_func: Callable[[str], Column], column: str, days: int
    ) -> Column:
        """Aggregate over the ``days`` calendar days ending at the current row; null unless every day has a value."""
        window = self.calendar_frame(1 - days, 0)
        return when(count(column).over(window) == days, agg_func(column).over(window))

    def resample(
        self, readings_df: DataFrame, time_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Aggregate readings by series and day, returning ``reading_count`` and the mean of each column."""
        return readings_df.groupBy(
            *self.keys, col(time_col).cast("date").alias(self.date)
        ).agg(
            count("*").alias("reading_count"),
            *(avg(name).alias(name) for name in columns),
        )

    def densify(self, df: DataFrame) -> DataFrame:
        """Add a row of nulls for every missing date within each series' date range.

        Each row is exploded over the missing dates that follow it, which avoids a join to a calendar table.
        """
        value_cols = [
            name for name in df.columns if name not in (*self.keys, self.date)
        ]
        exploded_df = self._with_gap_after(df).withColumn(
            "_offset", explode(sequence(lit(0), "gap_days"))
        )
        return exploded_df.select(
            *self.keys,
            date_add(self.date, "_offset").alias(self.date),
            *(when(col("_offset") == 0, col(name)).alias(name) for name in value_cols),
        )

    def gaps(self, df: DataFrame) -> DataFrame:
        """Return ``gap_start``, ``gap_end`` and ``gap_days`` for each run of missing dates between two rows."""
        return (
            self._with_gap_after(df)
            .filter(col("gap_days") > 0)
            .select(
                *self.keys,
                date_add(self.date, 1).alias("gap_start"),
                date_add(self.date, "gap_days").alias("gap_end"),
                "gap_days",
            )
        )

    def runs(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return ``first_date``, ``last_date``, ``run_days`` and the aggregates for each run of consecutive days."""
        # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
        run_id = unix_date(self.date) - row_number().over(self.in_order)
        return (
            df.withColumn("_run", run_id)
            .groupBy(*self.keys, "_run")
            .agg(
                F.min(self.date).alias("first_date"),
                F.max(self.date).alias("last_date"),
                count("*").cast("int").alias("run_days"),
                *aggregates,
            )
            .drop("_run")
        )

    def coverage(self, df: DataFrame) -> DataFrame:
        """Return each series' date range, day counts, longest gap and coverage ratio."""
        summary_df = (
            self._with_gap_after(df)
            .groupBy(*self.keys)
            .agg(
                F.min(self.date).alias("first_date"),
                F.max(self.date).alias("last_date"),
                count("*").cast("int").alias("present_days"),
                F.max("gap_days").alias("longest_gap"),
            )
        )
        expected_days = datediff("last_date", "first_date") + 1
        return summary_df.select(
            *self.keys,
            "first_date",
            "last_date",
            expected_days.alias("expected_days"),
            "present_days",
            (expected_days - col("present_days")).alias("missing_days"),
            "longest_gap",
            (col("present_days") / expected_days).alias("coverage"),
        )

    def _with_gap_after(self, df: DataFrame) -> DataFrame:
        days_to_next = datediff(lead(self.date).over(self.in_order), self.date)
        return df.withColumn("gap_days", coalesce(days_to_next - 1, lit(0)))
