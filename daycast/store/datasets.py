"""Versioned datasets written as full snapshots: exports, reports and training sets."""

from typing import Any, Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from daycast.folders import Folder
from daycast.store.history import VersionLog, generate_data_dir_name

Format = Literal["parquet", "csv", "json"]

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true"},
    "json": {"ignoreNullFields": "false"},
}


class Dataset:
    """A versioned dataset. Each write creates a version, and reads default to the latest committed one."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.history = VersionLog(folder)

    def write(
        self, df: DataFrame, file_format: Format = "parquet", **details: Any
    ) -> DataFrame:
        """Write ``df`` as the next version, with ``details`` as metadata, and read back the result."""
        data_dir_name = generate_data_dir_name()
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write
        writer.save(
            f"{self.folder.path}/{data_dir_name}",
            file_format,
            **_FORMAT_OPTIONS[file_format],
        )
        record = {
            "data": data_dir_name,
            "format": file_format,
            "schema": df.schema.jsonValue(),
            **observation.get,
            **details,
        }
        return self.read(self.history.append(record))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest) using the schema it was written with."""
        record = self.history.read(version)
        return self.folder.spark.read.load(
            f"{self.folder.path}/{record['data']}",
            record["format"],
            StructType.fromJson(record["schema"]),
            **_FORMAT_OPTIONS[record["format"]],
        )

    def location(self, version: int | None = None) -> str:
        """Return the path to a version's data files, for consumers outside Spark."""
        return f"{self.folder.path}/{self.history.read(version)['data']}"
