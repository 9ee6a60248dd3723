"""A lightweight commit log that persists progress across application restarts."""

import json
from typing import Any

from pyspark.sql import SparkSession

from restock.storage.files import Folder


class Journal:
    """A directory of JSON entries versioned from 1, where the latest entry holds the current state.

    Appending an entry is a job's single atomic commit point. Assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._number = 0
        self._entry: dict[str, Any] = {}

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict before the first commit."""
        latest_version = self._find_newest()
        if latest_version != self._number:
            self._number, self._entry = latest_version, json.loads(
                self._folder.read(_file_name(latest_version))
            )
        return self._entry

    def commit(self, **changes: Any) -> None:
        """Merge ``changes`` into the latest state and append the result as a new entry."""
        entry = {**self.latest(), **changes}
        self._folder.add(_file_name(self._number + 1), json.dumps(entry).encode())
        self._number, self._entry = self._number + 1, entry

    def _find_newest(self) -> int:
        """Find the latest version by exponential search, since streams write too many entries to list."""
        version, step = self._number, 1
        while step:
            if self._folder.has(_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
