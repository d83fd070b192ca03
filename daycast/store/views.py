"""Feature views: saved join definitions that keep columns consistent between training and scoring."""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from daycast.store.feature_store import FeatureStore

# Reads a table by name, e.g. ``FeatureStore.read``.
TableReader = Callable[[str], DataFrame]

BUCKET_COLUMN = "_bucket"
# Target bucket size, small enough for one task to sort in memory.
ROWS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class Join:
    """A lookup of ``columns`` from a table that is unique on the join keys ``on``."""

    table: str
    on: Sequence[str]
    columns: Sequence[str]


@dataclass(frozen=True)
class FeatureView:
    """A base ``table`` enriched with columns joined from other tables.

    Unmatched rows get nulls with ``how='left'`` and are dropped with 'inner'. Columns fetched only to serve as
    keys for another join are excluded from the result.
    """

    name: str
    version: int
    description: str
    table: str
    keys: Sequence[str]
    columns: Sequence[str]
    label: str
    joins: Sequence[Join]
    how: Literal["left", "inner"] = "left"

    @staticmethod
    def load(store: FeatureStore, name: str, version: int) -> "FeatureView":
        """Load a saved feature view definition from the store."""
        record = (store.root / "views" / name).read_record(f"v{version}")
        if record is None:
            raise LookupError(
                f"The store {store.root.path} has no version {version} of the feature view {name}"
            )
        return FeatureView(
            **record | {"joins": [Join(**join) for join in record["joins"]]}
        )

    def get_or_create(self, store: FeatureStore) -> "FeatureView":
        """Return the stored definition for this name and version, saving this one if none exists."""
        try:
            return self.load(store, self.name, self.version)
        except LookupError:
            (store.root / "views" / self.name).write_record(
                f"v{self.version}", asdict(self)
            )
            return self

    def read(self, read_table: TableReader) -> DataFrame:
        """Read the full view with all joins applied."""
        return self.attach(self.base(read_table), read_table)

    def read_in_buckets(self, read_table: TableReader) -> DataFrame:
        """Read the full view, partitioned by an added ``BUCKET_COLUMN`` derived from a hash of the first key.

        Joins on the view's own keys run last. They share one shuffle and one sort with any downstream window
        partitioned by the bucket and the first key. The number of buckets scales with the row count.
        """
        base_df = self.base(read_table)
        join_keys = {name for join in self.joins for name in join.on}
        num_buckets = max(
            base_df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(base_df.count() / ROWS_PER_BUCKET),
        )

        def repartition_by_bucket(df: DataFrame) -> DataFrame:
            return df.withColumn(
                BUCKET_COLUMN, pmod(F.hash(self.keys[0]), num_buckets)
            ).repartitionById(num_buckets, BUCKET_COLUMN)

        copartitioned_joins = [
            join
            for join in self.joins
            if set(join.on) == set(self.keys) and join_keys.isdisjoint(join.columns)
        ]
        unbucketed_view = replace(
            self, joins=[join for join in self.joins if join not in copartitioned_joins]
        )
        bucketed_view = replace(
            self,
            joins=[
                replace(join, on=(BUCKET_COLUMN, *self.keys))
                for join in copartitioned_joins
            ],
        )
        return bucketed_view.attach(
            repartition_by_bucket(unbucketed_view.attach(base_df, read_table)),
            lambda name: repartition_by_bucket(read_table(name)),
        )

    def base(self, read_table: TableReader) -> DataFrame:
        """Read the view's keys and columns from the base table, without any joins."""
        return read_table(self.table).select(*self.keys, *self.columns)

    def attach(self, base_df: DataFrame, read_table: TableReader) -> DataFrame:
        """Join the lookup tables to ``base_df``. Filter it beforehand to keep the joins small."""
        joined_df = base_df
        for join in self.joins:
            joined_df = joined_df.join(
                read_table(join.table).select(*join.on, *join.columns),
                list(join.on),
                self.how,
            )
        join_keys = {name for join in self.joins for name in join.on}
        added_columns = [
            name
            for join in self.joins
            for name in join.columns
            if name not in join_keys
        ]
        return joined_df.selectExpr(*base_df.columns, *added_columns)
