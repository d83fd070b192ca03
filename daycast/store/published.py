"""JSON documents published at a stable path, for consumers that do not use the store API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from daycast.folders import Folder


class PublishedDocuments:
    """One JSON line per ``key``, hash-partitioned into a fixed set of ``documents-<n>-of-<count>.json`` files.

    A key always maps to the same file, and each file is replaced atomically. Readers therefore see each document
    exactly once, old or new, even during publishing. Other files in the folder are left untouched. The file count
    is the number of shuffle partitions at the time of the first write.
    """

    def __init__(self, folder: Folder, key: str, schema: str):
        self.folder = folder
        self.key = key
        self.schema = schema
        file_counts = [
            name.removesuffix(".json").rpartition("-")[2]
            for name in folder.names("documents-0-of-*.json")
        ]
        self.file_count = int(
            file_counts[0]
            if file_counts
            else folder.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def replace(
        self, documents: DataFrame, file_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Overwrite the given files (default: all) with ``documents`` and return all published documents."""
        partitioned_df = documents.withColumn(
            "file", self.file_number()
        ).repartitionById(self.file_count, "file")
        with self.folder.draft() as staging_dir:
            partitioned_df.write.partitionBy("file").json(
                staging_dir.path, ignoreNullFields=False
            )
            for file_number in (
                range(self.file_count) if file_numbers is None else file_numbers
            ):
                file_name = f"documents-{file_number}-of-{self.file_count}.json"
                self.folder.take_file(
                    file_name, staging_dir / f"file={file_number}", "*.json"
                )
        return self.read()

    def read(self) -> DataFrame:
        """Read the published documents directly from the folder."""
        return self.folder.spark.read.json(self.folder.path, self.schema)

    def file_number(self) -> Column:
        """Return an expression that hashes a row's key to its file number."""
        return pmod(F.hash(self.key), lit(self.file_count))
