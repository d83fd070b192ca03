"""Entry point for accessing a feature store."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daycast.folders import Folder
from daycast.session import new_scratch_path
from daycast.store.datasets import Dataset
from daycast.store.history import VersionLog
from daycast.store.specs import TableSpec
from daycast.store.tables import Table

log = logging.getLogger(__name__)


class FeatureStore:
    """A store at ``path``. Without a path it is a new, empty one below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path or new_scratch_path(spark))

    def table(self, spec: TableSpec, version: int | None = None) -> Table:
        """Return a table version (default: latest). The table is created on its first upsert."""
        version = version or max(self.versions(spec.name), default=1)
        return Table(self._table_folder(spec.name, version), spec, version)

    def open(self, name: str, version: int | None = None) -> Table:
        """Open an existing table by name, using its stored spec."""
        version = version or max(self.versions(name), default=1)
        record = VersionLog(self._table_folder(name, version)).read()
        return self.table(TableSpec.from_record(record["table"]), version)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read an existing table."""
        return self.open(name, version).read()

    def table_names(self) -> list[str]:
        """List the tables with at least one committed version."""
        return [
            name for name in (self.root / "tables").names("*") if self.versions(name)
        ]

    def versions(self, name: str) -> list[int]:
        """List a table's committed versions."""
        all_versions = sorted(
            int(folder[1:]) for folder in (self.root / "tables" / name).names("v[0-9]*")
        )
        return [
            version
            for version in all_versions
            if len(VersionLog(self._table_folder(name, version)))
        ]

    def unused_folders(self, name: str) -> list[str]:
        """List the data folders that no version of a table currently references, for a retention job to remove.

        The result includes folders referenced by earlier commits and those of in-progress writes.
        """
        tables = [self.open(name, version) for version in self.versions(name)]
        referenced_dirs = {
            batch.path.rpartition("/")[2]
            for table in tables
            for batch in table.batches()
        }
        data_dirs = (
            (table.folder, dir_name)
            for table in tables
            for dir_name in table.folder.names("data-*")
        )
        return [
            (folder / dir_name).path
            for folder, dir_name in data_dirs
            if dir_name not in referenced_dirs
        ]

    def dataset(self, name: str) -> Dataset:
        """Return the named export or training set."""
        return Dataset(self.root / "datasets" / name)

    def reports(self, name: str) -> Dataset:
        """Return the named report dataset, with one version per run."""
        return Dataset(self.root / "reports" / name)

    def report(self, name: str, df: DataFrame, **details: Any) -> DataFrame:
        """Write rows for operator review, such as rejected files, and read back the result."""
        reports = self.reports(name)
        report_df = reports.write(df, **details)
        log.info("Report %s has %d rows", name, reports.history.read()["rows"])
        return report_df

    def notes(self, name: str) -> VersionLog:
        """Return the named log of run statistics, with one record per run."""
        return VersionLog(self.root / "notes" / name)

    def note(self, name: str, **stats: Any) -> None:
        """Persist and log summary statistics for a run."""
        self.notes(name).append(stats)
        log.info("%s: %s", name, stats)

    def _table_folder(self, name: str, version: int) -> Folder:
        return self.root / "tables" / name / f"v{version}"
