"""Versioned directory layout and commit log for an updatable table.

Every write goes to a new directory, which becomes visible only once a numbered commit file lists it:

    trades/version=00000001-rows-5f0c/trade_date=2025-03-31/    partitioned rows
    trades/version=00000002-changes-a41e/                       pending changes, not yet compacted by a rewrite
    trades/_commits/2.json

As a result, a job can stop at any point without losing or duplicating rows, readers are isolated from writes, data is
never overwritten, and the cost of opening a table does not grow with its history. Paths are relative to the table root.
"""

import json
import uuid
from collections.abc import Mapping
from contextlib import suppress

from py4j.protocol import Py4JJavaError

from spyhop.folders import Folder

_VERSION_HINT_FILE = "newest"


class TableVersions:
    """A snapshot of a table's metadata, taken when this object is created.

    `partitions` maps each partition to its directories, `changes` lists the pending change directories, and
    `progress` records the last committed offset of each change source.
    """

    def __init__(self, table: Folder):
        self._table = table
        self._commits = table / "_commits"
        self.number = self._newest_number()
        manifest = (
            json.loads(self._commits.read(f"{self.number}.json")) if self.number else {}
        )
        self.partitions: dict[str, list[str]] = manifest.get("partitions", {})
        self.changes: list[str] = manifest.get("changes", [])
        self.progress: dict[str, int] = manifest.get("progress", {})

    def begin(self, kind: str) -> str:
        """Return a unique directory name for the next write."""
        return f"version={self.number + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}"

    def commit(
        self,
        partitions: Mapping[str, list[str]],
        changes: list[str],
        progress: Mapping[str, int],
    ) -> None:
        """Commit these directories as the next table version. Fails if a concurrent writer committed first."""
        manifest = {"partitions": partitions, "changes": changes, "progress": progress}
        self._commits.create_whole(
            f"{self.number + 1}.json", json.dumps(manifest).encode()
        )
        self._commits.write(_VERSION_HINT_FILE, str(self.number + 1).encode())

    def obsolete(self) -> list[str]:
        """List superseded directories and commit files, and orphaned output from failed writes."""
        live_partitions = {
            folder for folders in self.partitions.values() for folder in folders
        }
        live_versions = {
            folder.split("/")[0] for folder in (*live_partitions, *self.changes)
        }
        stale_versions = [
            version
            for (version,) in self._table.find("version=*")
            if version not in live_versions
        ]
        stale_partitions = {
            "/".join(path)
            for path in self._table.find("version=*-rows-*/*=*")
            if path[0] in live_versions
        } - live_partitions
        stale_commits = [
            f"_commits/{name}"
            for (name,) in self._commits.find("*.json")
            if name != f"{self.number}.json"
        ]
        return stale_versions + sorted(stale_partitions) + stale_commits

    def _newest_number(self) -> int:
        """Find the latest version. The hint file avoids a directory listing, but may be stale or partially written."""
        version = 0
        if not self._commits.exists():
            return version
        with suppress(Py4JJavaError, ValueError):
            version = int(self._commits.read(_VERSION_HINT_FILE))
        if not (self._commits / f"{version}.json").exists():
            return max(
                (
                    int(name.removesuffix(".json"))
                    for (name,) in self._commits.find("*.json")
                ),
                default=0,
            )
        while (self._commits / f"{version + 1}.json").exists():
            version += 1
        return version


def parse_version_number(folder: str) -> int:
    return int(folder.removeprefix("version=").partition("-")[0])
