"""Access to a job's input tables and output store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daycast.catalog import SOLAR
from daycast.domain import DATE
from daycast.features.solar import LOOKBACK_DAYS, build_complete_solar_features
from daycast.folders import Folder
from daycast.operators.pruning import Days
from daycast.session import get_shared_dir
from daycast.sources.inputs import get_input_path, read_input
from daycast.store import FeatureStore
from daycast.store.specs import TableSpec
from daycast.store.tables import Table
from daycast.store.views import TableReader


class Workspace:
    """A folder of input tables, which is never written, and a feature store.

    The inputs may hold a starting state of the daily tables. It counts until the store has that table itself.
    Stored tables are opened in their ``table_version``, by default the newest.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        table_version: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store = FeatureStore(spark, store_dir)
        self.table_version = table_version
        self._has_own_store = store_dir is not None

    def input(self, name: str) -> DataFrame:
        """Read an input table, converting NaN to null."""
        return read_input(self.spark, self.data_dir, name)

    def index_feed(self, feed: str) -> DataFrame:
        """Read the fetched index files for a feed: 'archive' for a site's history, 'nowcast' for recent days."""
        return self.input("index_files").filter(col("feed") == feed)

    def read(self, name: str, days: Days | None = None) -> DataFrame:
        """Read a stored table, optionally filtered to ``days``, falling back to its initial snapshot."""
        if self.store.versions(name):
            return self.store.open(name, self.table_version).read(days=days)
        if name == SOLAR.name:
            df = build_complete_solar_features(
                self.read("solar_daily", days and days.widened(LOOKBACK_DAYS))
            )
        else:
            df = self.input(name)
        return df if days is None else days.filter(df, DATE)

    def within(self, days: Days) -> TableReader:
        """Return a table reader for views that filters daily tables to ``days`` and leaves ``sites`` unfiltered."""
        return lambda name: self.read(name, None if name == "sites" else days)

    def table(self, spec: TableSpec, starting_state: str | None = None) -> Table:
        """Return a store table to upsert into.

        A new table is seeded from the input table ``starting_state``, which defaults to ``spec.name``.
        It starts empty if that input table does not exist.
        """
        table = self.store.table(spec, self.table_version)
        path = get_input_path(self.data_dir, starting_state or spec.name)
        return table.start_from(path) if Folder(self.spark, path).exists() else table

    def model_store(self) -> FeatureStore:
        """Return the model store. Without ``store_dir``, an application's jobs share one per input fingerprint."""
        if self._has_own_store:
            return self.store
        return FeatureStore(
            self.spark, f"{get_shared_dir(self.spark)}/models-{self.fingerprint()}"
        )

    def fingerprint(self) -> str:
        """Return a fingerprint of the input directory's current state."""
        return Folder(self.spark, self.data_dir).fingerprint()
