"""A document store test spy that records commits and supports fault injection."""

import json
import time
from dataclasses import dataclass
from pathlib import Path

from restock.storage.documents import FolderStore


@dataclass
class SpyStore:
    folder: Path
    unreachable: str | None = None
    fail_once_after_commit: bool = False

    def read(self, spark, collection):
        return self._store().read(spark, collection)

    def committer(self, spark, collection):
        commit = self._store().committer(spark, collection)

        def commit_and_record(operations):
            if collection == self.unreachable:
                raise ConnectionError(f"{collection} is unreachable")
            is_first_commit = not any(self.folder.glob("*.commit"))
            commit(operations)
            (self.folder / f"{time.time_ns()}.commit").write_text(
                json.dumps([collection, operations])
            )
            if is_first_commit and self.fail_once_after_commit:
                raise ConnectionError("the answer to a commit was lost")

        return commit_and_record

    def tidy(self, spark, collection):
        self._store().tidy(spark, collection)

    def commits(self):
        """Return the collection and operations of each recorded commit, oldest first."""
        return [
            json.loads(path.read_text())
            for path in sorted(self.folder.glob("*.commit"))
        ]

    def _store(self):
        return FolderStore(f"file:{self.folder}/my documents")
