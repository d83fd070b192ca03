"""List directories and read and write small JSON records through the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to Spark. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._locate(".")
        return fs.exists(path)

    def require(self) -> "Folder":
        """Return ``self``, or raise ``FileNotFoundError`` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._glob(pattern))

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of every entry in the directory (non-recursive)."""
        entries = sorted(
            f"{s.getPath().toString()} {s.getLen()} {s.getModificationTime()}"
            for s in self._glob("*")
        )
        return uuid.uuid5(uuid.NAMESPACE_URL, "\n".join(entries)).hex

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        fs, path = self._locate(".")
        return fs.makeQualified(path).toString()

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read ``<name>.json``, or return None if it does not exist."""
        fs, path = self._locate(f"{name}.json")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Create ``<name>.json`` by renaming a temporary file, so readers never see a partial write."""
        fs, path = self._locate(f"{name}.json")
        _, temp_path = self._locate(f"_{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(record, default=str).encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}.json was written by another job")

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a staging subdirectory and delete it on exit. Its underscore prefix hides it from readers."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        fs, path = staging_dir._locate(".")
        try:
            yield staging_dir
        finally:
            fs.delete(path, True)

    def take_file(self, name: str, source: "Folder", pattern: str) -> None:
        """Atomically move the single matching file in ``source`` to ``name``, using an empty file if none matches."""
        [source_name] = source.names(pattern) or ["empty"]
        (fs, src_path), (_, dst_path) = source._locate(source_name), self._locate(name)
        fs.createNewFile(src_path)
        if not fs.rename(src_path, dst_path):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                src_path, dst_path, options
            )

    def _glob(self, pattern: str) -> Any:
        fs, path = self._locate(pattern)
        return fs.globStatus(path) or []

    def _locate(self, name: str) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
