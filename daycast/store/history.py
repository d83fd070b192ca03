"""The commit log that makes completed writes visible to readers."""

import uuid
from typing import Any

from daycast.folders import Folder


class VersionLog:
    """An append-only log of records numbered from 1. The last record is the current version."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def __len__(self) -> int:
        return self.folder.count("[0-9]*.json")

    def read(self, version: int | None = None) -> dict[str, Any]:
        """Read the record for a version (default: latest)."""
        record = self.folder.read_record(
            f"{len(self) if version is None else version:08d}"
        )
        if record is None:
            entry_label = "entry" if version is None else f"entry {version}"
            raise LookupError(f"{self.folder.path} has no {entry_label}")
        return record

    def append(self, record: dict[str, Any], after: int | None = None) -> int:
        """Append a record and return its version. If ``after`` is given, fail if it is no longer the latest."""
        version = (len(self) if after is None else after) + 1
        self.folder.write_record(f"{version:08d}", record)
        return version


def generate_data_dir_name() -> str:
    """Generate a unique data directory name to avoid collisions with earlier write attempts."""
    return f"data-{uuid.uuid4().hex}"
