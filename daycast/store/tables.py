"""Primary-key tables with upsert support, backed by plain Parquet.

A table is a list of Parquet directories called *batches*. Each upsert appends a batch containing only the incoming
rows, so the cost of a daily load is independent of table size. Reads apply later batches to the first with a join
(merge-on-read), and batches are compacted before their number degrades read performance. Each batch is partitioned
by event month, so date-filtered reads benefit from partition pruning.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from daycast.folders import Folder
from daycast.operators.columns import nan_to_null
from daycast.operators.keyed import get_latest_per_key, union_all
from daycast.operators.pruning import Days
from daycast.operators.quality import (
    DataQualityError,
    Rule,
    require_columns,
    split_by_rules,
    quality_results_agg,
)
from daycast.session import run_concurrently
from daycast.store.history import VersionLog, generate_data_dir_name
from daycast.store.specs import Field, TableSpec

log = logging.getLogger(__name__)

OnFailure = Literal["report", "raise", "quarantine"]

MAX_BATCHES = 16
MONTH_COLUMN = "event_month"


@dataclass(frozen=True)
class Batch:
    """A Parquet dataset with unique keys.

    ``path`` is relative to the table's folder, and ``earliest`` is the minimum event time. A starting state is
    written externally, so only its absolute path is known.
    """

    path: str
    rows: int | None = None
    earliest: str | None = None

    @property
    def is_starting_state(self) -> bool:
        """Whether this batch references external seed data rather than data written by the table."""
        return self.rows is None


class Table:
    """One version of a primary-key table. If two jobs commit concurrently, the second one fails."""

    def __init__(self, folder: Folder, spec: TableSpec, version: int = 1):
        self.folder = folder
        self.spec = spec
        self.version = version
        self.history = VersionLog(folder)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return len(self.history) > 0

    def start_from(self, path: str) -> "Table":
        """Create the table as a shallow clone of the Parquet data at ``path``, unless it already exists.

        The source must have unique keys and is never modified. ``compact`` copies the data into the table's folder.
        """
        if not self.exists():
            self._commit(
                0, [Batch(Folder(self.folder.spark, path).require().absolute())]
            )
        return self

    def start_from_version(self, source_table: "Table") -> "Table":
        """Create this version as a shallow clone of another version's current state, unless it already exists."""
        if not self.exists():
            shared_batches = [
                (
                    batch
                    if batch.is_starting_state
                    else replace(batch, path=f"../v{source_table.version}/{batch.path}")
                )
                for batch in source_table.batches()
            ]
            self._commit(0, shared_batches)
        return self

    def upsert(
        self,
        df: DataFrame,
        newest_by: Sequence[str] = (),
        on_failure: OnFailure = "report",
    ) -> DataFrame:
        """Insert or replace rows by primary key and return the written batch.

        ``df`` is deduplicated by key, keeping the row that ranks highest by ``newest_by``, which defaults to the
        table's precedence columns. If neither is set, keys must already be unique. Quality rules are evaluated
        during the write and their results are stored in the commit. On a violation, 'report' still loads all rows,
        'raise' loads nothing, and 'quarantine' routes the invalid rows to ``self.quarantine``.
        """
        if on_failure == "quarantine":
            valid_df, _ = self.upsert_or_quarantine(df, newest_by)
            return valid_df
        return self._add_batch(
            self._one_per_key(df, newest_by), must_pass=on_failure == "raise"
        )

    def upsert_history(self, df: DataFrame, newest_by: Sequence[str] = ()) -> DataFrame:
        """Upsert a multi-month backfill, rebalancing by month so that tasks do not each write a file per month.

        Adaptive query execution splits large months across several tasks.
        """
        with_month_df = self._one_per_key(df, newest_by).withColumn(
            MONTH_COLUMN, self._month()
        )
        return self._add_batch(with_month_df.hint("rebalance", MONTH_COLUMN))

    def upsert_or_quarantine(
        self, df: DataFrame, newest_by: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Upsert valid rows into this table and invalid rows into ``self.quarantine``; return both batches."""
        valid_df, invalid_df = split_by_rules(
            self._one_per_key(df, newest_by), self.spec.rules
        )
        return run_concurrently(
            self.folder.spark,
            lambda: self._add_batch(valid_df),
            lambda: self.quarantine.upsert(invalid_df),
        )

    def read(self, commit: int | None = None, days: Days | None = None) -> DataFrame:
        """Return one row per key as of ``commit`` (default: latest). A table with no commits is empty.

        If ``days`` is given, return only rows whose event time falls on those days.
        """
        batches = self.batches(commit)
        if not batches:
            return self.folder.spark.createDataFrame([], self.spec.schema)
        return self._overlay(batches, days).to(self.spec.schema)

    def compact(self) -> None:
        """Rewrite the table as a single batch in its own folder, so that reads need no join."""
        commit = len(self.history)
        if batches := self.batches(commit):
            self._commit(commit, [self._merge(batches)], self.validation(commit))

    def batches(self, commit: int | None = None) -> list[Batch]:
        """Return the table's batches as of ``commit`` (default: latest), oldest first."""
        commit_number = len(self.history) if commit is None else commit
        return (
            [Batch(**batch) for batch in self.history.read(commit_number)["batches"]]
            if commit_number
            else []
        )

    def validation(self, commit: int | None = None) -> list[dict[str, Any]]:
        """Return each rule's result for the most recent insert as of ``commit`` (default: latest)."""
        return self.history.read(commit)["validation"]

    @property
    def quarantine(self) -> "Table":
        """The table of rejected rows, each listing the columns that failed validation."""
        fields = (
            *self.spec.fields,
            Field(
                "failed_columns", "array<string>", "Columns whose rules the row breaks"
            ),
        )
        spec = replace(
            self.spec, name=f"{self.spec.name}_quarantine", fields=fields, rules=()
        )
        return Table(self.folder / "quarantine", spec, self.version)

    def _one_per_key(self, df: DataFrame, newest_by: Sequence[str]) -> DataFrame:
        require_columns(df, self.spec.columns)
        order_columns = newest_by or self.spec.precedence
        return (
            get_latest_per_key(df, self.spec.keys, order_columns)
            if order_columns
            else df
        )

    def _add_batch(self, df: DataFrame, must_pass: bool = False) -> DataFrame:
        batch, results = self._write(df, self.spec.rules)
        if failed_columns := [
            result["column_name"] for result in results if not result["success"]
        ]:
            message = f"Rows for table {self.spec.name} break the rules on {', '.join(failed_columns)}"
            if must_pass:
                raise DataQualityError(message)
            log.warning(message)

        commit = len(self.history)
        batches = self.batches(commit)
        if batch.rows or not batches:
            batches.append(batch)
        self._commit(commit, self._merged_if_many(batches), results)
        return self._read_batch(batch)

    def _commit(
        self,
        after: int,
        batches: list[Batch],
        validation: Sequence[dict[str, Any]] = (),
    ) -> None:
        metadata = {
            "batches": [asdict(batch) for batch in batches],
            "validation": validation,
        }
        self.history.append(
            {"table": asdict(self.spec), "version": self.version, **metadata}, after
        )

    def _write(
        self, df: DataFrame, rules: Sequence[Rule] = ()
    ) -> tuple[Batch, list[dict[str, Any]]]:
        typed_df = df.select(*(field.column() for field in self.spec.fields))
        metric_exprs = [count("*").alias("rows")]
        partition_columns = []
        if event_time := self.spec.event_time:
            typed_df = typed_df.withColumn(MONTH_COLUMN, self._month())
            partition_columns = [MONTH_COLUMN]
            metric_exprs.append(F.min(event_time).cast("string").alias("earliest"))
        if rules:
            metric_exprs.append(quality_results_agg(typed_df, rules).alias("results"))
        dir_name = generate_data_dir_name()
        observation = Observation()
        observed_df = typed_df.observe(observation, *metric_exprs)
        output_df = (
            observed_df.sortWithinPartitions(MONTH_COLUMN, event_time)
            if event_time
            else observed_df
        )
        output_df.write.partitionBy(*partition_columns).parquet(
            (self.folder / dir_name).path
        )
        metrics = observation.get
        results = [result.asDict() for result in metrics.get("results", ())]
        return Batch(dir_name, metrics["rows"], metrics.get("earliest")), results

    def _month(self) -> Column:
        return trunc(col(self.spec.event_time).cast("date"), "month")

    def _read_batch(self, batch: Batch, days: Days | None = None) -> DataFrame:
        reader = self.folder.spark.read.schema(self.spec.schema)
        if batch.is_starting_state:
            df = nan_to_null(reader.parquet(batch.path))
        else:
            df = reader.parquet((self.folder / batch.path).path)
        if days is not None:
            pruned_df = (
                df.filter(days.in_month(MONTH_COLUMN))
                if MONTH_COLUMN in df.columns
                else df
            )
            df = days.filter(pruned_df, self.spec.event_time)
        return df.drop(MONTH_COLUMN)

    def _overlay(self, batches: list[Batch], days: Days | None = None) -> DataFrame:
        """Merge batches by key. Rows of the base batch, usually the largest, are ranked only if their key recurs."""
        base_df, *update_dfs = (self._read_batch(batch, days) for batch in batches)
        if not update_dfs:
            return base_df
        passthrough_dfs, keys = [], list(self.spec.keys)
        if self.spec.event_time:
            # Rows that predate all later batches cannot have been updated, so they bypass the join.
            is_older = col(self.spec.event_time) < min(
                batch.earliest for batch in batches[1:]
            )
            base_df, passthrough_dfs = base_df.filter(~is_older), [
                base_df.filter(is_older)
            ]
        updated_keys_df = union_all(df.select(keys) for df in update_dfs)
        if self.spec.precedence and not batches[0].is_starting_state:
            update_dfs.insert(0, base_df.join(updated_keys_df, keys, "left_semi"))
        return union_all(
            [
                self._newest(update_dfs),
                *passthrough_dfs,
                base_df.join(updated_keys_df, keys, "left_anti"),
            ]
        )

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        if len(parts) == 1:
            return parts[0]
        indexed_dfs = (df.withColumn("_batch", lit(i)) for i, df in enumerate(parts))
        order_columns = [*self.spec.precedence, "_batch"]
        return get_latest_per_key(
            union_all(indexed_dfs), self.spec.keys, order_columns
        ).drop("_batch")

    def _merged_if_many(self, batches: list[Batch]) -> list[Batch]:
        """Compact the trailing batches when the batch count exceeds ``MAX_BATCHES``.

        Leading batches are kept while each is larger than all later ones combined, so large ones are rarely rewritten.
        """
        if len(batches) <= MAX_BATCHES:
            return batches
        sizes = [
            math.inf if batch.is_starting_state else batch.rows for batch in batches
        ]
        start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return [*batches[:start], self._merge(batches[start:])]

    def _merge(self, batches: list[Batch]) -> Batch:
        batch, _ = self._write(self._overlay(batches))
        return batch
