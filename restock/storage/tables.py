"""Parquet tables with atomic loads.

Each write goes to a new subdirectory, then a journal entry records which subdirectories make up the
table. A job that fails midway therefore leaves the previous version readable. Files are never deleted;
``unused_folders`` lists the directories that a retention policy may remove.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from restock.operators.changes import anti_join
from restock.session import run_concurrently
from restock.storage.files import Folder
from restock.storage.journal import Journal

log = logging.getLogger(__name__)

LOAD_MODES = ("replace", "append", "fail")

# Tombstone column: marks a change row as a delete of its key.
DELETED = "deleted"

# Once a keyed table has this many change sets in a generation, they are compacted into one of the next generation.
MAX_CHANGE_SETS = 10


@dataclass(frozen=True)
class LoadReport:
    """Row counts and outcome of a single load. A missing table counts as 0 rows."""

    rows_before: int
    rows_offered: int
    rows_after: int
    refused: bool


@dataclass(frozen=True)
class _TableVersion:
    """The table manifest recorded in one journal entry."""

    holds_seed: bool = True
    parts: Sequence[str] = ()
    changes: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


class StoredTable:
    """A table that supports full overwrites and appends.

    Args:
        seed: Initial data, included until the first overwrite. It is read in place, never copied.
        partition_by: Partition column names mapped to the expressions that derive them.
        required: Whether reading a missing table raises an error instead of returning an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        seed: DataFrame | None = None,
        partition_by: Mapping[str, Column] | None = None,
        required: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._seed = seed
        self._required = required
        self._partition_by = dict(partition_by or {})
        self._journal = Journal(spark, f"{path}/_journal")

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed atomically with the data, such as the last applied batch ID."""
        return self._version().notes

    def exists(self) -> bool:
        return self._seed is not None or bool(self._journal.latest())

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame.

        ``where`` is a predicate on the ``partition_by`` columns, used for partition pruning.
        """
        if self._required and not self.exists():
            raise FileNotFoundError(
                f"{self.path} has no input table and has not been loaded yet"
            )
        return self._rows(self._version(), where)

    def read_added(self) -> DataFrame:
        """Read the rows written by jobs, excluding the seed data."""
        return self._rows(replace(self._version(), holds_seed=False), "true")

    def replace(self, df: DataFrame, **notes: Any) -> None:
        self._commit_replace(self._write(df), notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        self._commit_append(self._write(df), notes)

    def note(self, **notes: Any) -> None:
        """Commit metadata without changing the data."""
        self._commit(notes)

    def compact(self) -> None:
        """Rewrite the table as a single part with well-sized files, typically after many small writes."""
        df = self.read()
        self.replace(df if self._partition_by else df.hint("rebalance"))

    def load(
        self,
        df: DataFrame,
        mode: str = "replace",
        refuse_empty: bool = False,
        **notes: Any,
    ) -> LoadReport:
        """Overwrite or append, and report the row counts. Mode ``fail`` writes only if the table does not exist.

        ``refuse_empty`` guards against an upstream outage that looks like an empty extract.
        """
        if mode not in LOAD_MODES:
            raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
        if mode == "fail" and self.exists():
            existing_count, input_count = run_concurrently(
                self.spark, [self._count, df.count]
            )
            return self._logged(
                mode,
                LoadReport(existing_count, input_count, existing_count, refused=True),
            )
        existing_count, part = run_concurrently(
            self.spark, [self._count, lambda: self._write(df)]
        )
        written_count = self._scan([part]).count()
        if refuse_empty and not written_count:
            return self._logged(
                mode, LoadReport(existing_count, 0, existing_count, refused=True)
            )
        notes |= {
            "last_load": {
                "mode": mode,
                "rows_before": existing_count,
                "rows_loaded": written_count,
            }
        }
        if mode == "append":
            self._commit_append(part, notes)
            return self._logged(
                mode,
                LoadReport(existing_count, written_count, self._count(), refused=False),
            )
        self._commit_replace(part, notes)
        return self._logged(
            mode,
            LoadReport(existing_count, written_count, written_count, refused=False),
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites or failed writes, safe to delete once no job is using the table."""
        version = self._version()
        names = Folder(self.spark, self.path).names()
        parts = {
            name.removeprefix("part=") for name in names if name.startswith("part=")
        }
        return [
            self._folder(part)
            for part in sorted(parts - {*version.parts, *version.changes})
        ]

    def _version(self) -> _TableVersion:
        return _TableVersion(**self._journal.latest())

    def _count(self) -> int:
        return self.read().count() if self.exists() else 0

    def _folder(self, part: str) -> str:
        return f"{self.path}/part={part}"

    def _rows(self, version: _TableVersion, where: Column | str) -> DataFrame:
        seed = self._seed if version.holds_seed else None
        if not version.parts:
            return self._no_rows() if seed is None else seed
        df = self._scan(version.parts).drop("part")
        return (df if seed is None else self._laid_out(seed).unionByName(df)).filter(
            where
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: expr
                for name, expr in self._partition_by.items()
                if name not in df.columns
            }
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _typed_columns(self) -> list[str]:
        return [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in self.schema
        ]

    def _scan(self, parts: Sequence[str], **extra_columns: str) -> DataFrame:
        schema = StructType(list(self.schema))
        for name, data_type in (extra_columns | {"part": "string"}).items():
            schema.add(name, data_type)
        for name, expr in self._partition_by.items():
            schema.add(name, self._no_rows().select(expr).schema[0].dataType)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, parts))
        )

    def _write(
        self, df: DataFrame, part: str | None = None, *extra_columns: str
    ) -> str:
        part = part or f"rows-{uuid.uuid4().hex}"
        df = df.selectExpr(*self._typed_columns(), *extra_columns)
        if self._partition_by:
            df = self._laid_out(df).hint("rebalance", *self._partition_by)
        df.write.parquet(
            self._folder(part), partitionBy=list(self._partition_by) or None
        )
        return part

    def _commit_replace(self, part: str, notes: Mapping[str, Any]) -> None:
        self._commit(notes, parts=[part], changes=[], holds_seed=False)

    def _commit_append(self, part: str, notes: Mapping[str, Any]) -> None:
        version = self._version()
        self._commit(
            notes,
            parts=[*version.parts, part],
            holds_seed=version.holds_seed and self._seed is not None,
        )

    def _commit(self, notes: Mapping[str, Any], **manifest_updates: Any) -> None:
        self._journal.commit(notes={**self.notes, **notes}, **manifest_updates)

    def _logged(self, mode: str, report: LoadReport) -> LoadReport:
        log.log(
            logging.WARNING if report.refused else logging.INFO,
            "%s, mode %s: %s",
            self.path,
            mode,
            report,
        )
        return report


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes. Key matching is null-safe.

    A merge writes only the changed rows and readers apply them to the base data, so merge cost is
    independent of table size. Change sets are automatically compacted only with each other; ``compact``
    merges them into the base data. ``partition_by`` expressions may reference only key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        seed: DataFrame | None = None,
        partition_by: Mapping[str, Column] | None = None,
        required: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, seed, partition_by, required)
        self.keys = list(keys)

    def merge(
        self, changes: DataFrame, deleted: Column | None = None, **notes: Any
    ) -> None:
        """Upsert one row per key, and delete the keys of rows where ``deleted`` is true.

        The rows hold final values rather than increments, so the merge is idempotent.
        """
        changes = changes.withColumn(
            DELETED, lit(False) if deleted is None else deleted.eqNullSafe(True)
        )
        if not self.exists():
            self.replace(changes.filter(~col(DELETED)), **notes)
            return
        change_sets = self._with_new_change_set()
        self._write(changes, change_sets[-1], DELETED)
        self._commit(notes, changes=change_sets)

    def open_changes(self) -> str:
        """Commit a new, empty change set and return its directory URI. Files added to it are visible immediately."""
        change_sets = self._with_new_change_set()
        folder = Folder(self.spark, self._folder(change_sets[-1]))
        folder.create()
        self._commit({}, changes=change_sets)
        return folder.uri

    def change_files(self) -> int:
        """Return the number of change files that each read must merge with the base data."""
        change_sets = self._version().changes
        return len(self._scan(change_sets).inputFiles()) if change_sets else 0

    def _rows(self, version: _TableVersion, where: Column | str) -> DataFrame:
        base_df = super()._rows(version, where).drop(*self._partition_by)
        if not version.changes:
            return base_df
        changes = self._scan(version.changes, **{DELETED: "boolean"}).filter(where)
        upserts_df = self._newest(changes).filter(f"NOT {DELETED}").drop(DELETED)
        return anti_join(base_df, changes, self.keys).unionByName(upserts_df)

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            f"`{name}`"
            for name in [*self.schema.names, DELETED]
            if name not in self.keys
        )
        latest_df = changes.groupBy(*self.keys).agg(
            F.expr(f"max_by(struct({value_columns}), part) AS newest")
        )
        return latest_df.select(*self.keys, "newest.*")

    def _with_new_change_set(self) -> list[str]:
        """Compact any full generations, then return the active change sets plus a new name that sorts last."""

        def make_part_name(index: int, generation: int) -> str:
            return f"changes-{index:04d}-g{generation}-{uuid.uuid4().hex}"

        active_sets, generation = list(self._version().changes), 0
        while (
            len(
                generation_sets := [
                    part for part in active_sets if f"-g{generation}-" in part
                ]
            )
            >= MAX_CHANGE_SETS
        ):
            active_sets, generation = (
                active_sets[: -len(generation_sets)],
                generation + 1,
            )
            compacted_df = self._newest(
                self._scan(generation_sets, **{DELETED: "boolean"})
            )
            active_sets.append(
                self._write(
                    compacted_df, make_part_name(len(active_sets), generation), DELETED
                )
            )
        return [*active_sets, make_part_name(len(active_sets), 0)]

    def _commit_append(self, part: str, notes: Mapping[str, Any]) -> None:
        raise TypeError(
            "appending could repeat a key: merge into a keyed table instead"
        )
