"""Parquet table store with atomic multi-table commits.

Plain Parquet supports neither MERGE nor multi-table transactions, so jobs only write to new folders and
then create a numbered JSON commit file that lists the folders of every table::

    <location>/tables/<table>/<random name>/part=<partition>/part-*.parquet
    <location>/commits/000000000007.json

Readers use the latest commit file, so a job that stops before committing leaves no visible changes.
Deleting rows rewrites only the affected partitions (copy-on-write). Reads are plain scans.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larderwatch.execution import run_concurrently, new_scratch_path
from larderwatch.operators.groups import count_by
from larderwatch.sources import files
from larderwatch.sources.partitions import TablePart, TableMetadata

log = logging.getLogger(__name__)

# Key of the marker that records the version in which each table was last dropped.
_DELETED_TABLES_KEY = "deleted_tables"
_HISTORY_SCHEMA = (
    "version bigint, job string, committed_at timestamp,"
    " row_counts array<struct<table_name: string, rows_before: bigint, rows_after: bigint>>"
)


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first. Nothing was changed, so the job can be retried."""


class TableNotFoundError(LookupError):
    """Raised when the requested table doesn't exist in the store."""


@dataclass(frozen=True)
class Write:
    """A table write. If given, the SQL expression ``partition_by`` becomes the table's partition expression."""

    table: str
    rows: DataFrame
    partition_by: str | None = field(default=None, kw_only=True)


class Append(Write):
    """Append the rows to the table."""


class Overwrite(Write):
    """Replace the table's contents with the rows."""


@dataclass(frozen=True)
class Upsert(Write):
    """Delete existing rows whose ``key`` appears in ``replacing`` (default: ``rows``), and insert ``rows``.

    Only the partitions that the rows of ``replacing`` map to are searched for matches.
    """

    key: Sequence[str]
    replacing: DataFrame | None = None


class Store:
    """A set of versioned tables stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.own_folders = files.OutputFolderTracker(spark)

    def commit_file(self, version: int) -> str:
        """Return the path of the commit file for a version."""
        return files.join(self.location, "commits", f"{version:012d}.json")

    def new_folder(self, table: str) -> str:
        """Return a unique folder path for a table. The path is relative so that the store can be moved."""
        return (
            self.own_folders.new(files.join(self.location, "tables", table))
            .removeprefix(self.location)
            .lstrip("/")
        )

    def resolve(self, folder: str) -> str:
        """Return the fully qualified path of a part's folder. Linked folders are already qualified."""
        return folder if ":/" in folder else files.join(self.location, folder)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version (default: latest), excluding tables dropped since then."""
        latest = self._as_committed(self._newest_version())
        if version in (None, latest.version):
            return latest
        historical = self._as_committed(version)
        drop_versions = latest.marks.get(_DELETED_TABLES_KEY, {})
        return replace(
            historical,
            tables={
                name: table
                for name, table in historical.tables.items()
                if drop_versions.get(name, 0) <= version
            },
        )

    def history(self) -> DataFrame:
        """Return the audit log of commits and their recorded row counts, one row per commit and audited table."""
        folder = files.join(self.location, "commits")
        folders = (
            [files.escape_glob(folder)] if files.exists(self.spark, folder) else []
        )
        commits_df = self.spark.read.schema(_HISTORY_SCHEMA).json(
            folders, pathGlobFilter="*.json"
        )
        counts_df = commits_df.select(
            "version", "job", "committed_at", F.inline_outer("row_counts")
        )
        return counts_df.withColumn(
            "rows_added", F.zeroifnull("rows_after") - F.zeroifnull("rows_before")
        )

    def compact(self) -> Snapshot:
        """Compact tables that appends have fragmented into many small folders."""
        snapshot = self.snapshot()
        fragmented_tables = [
            name for name, table in snapshot.tables.items() if table.is_scattered()
        ]
        if not fragmented_tables:
            return snapshot
        return snapshot.write(
            *(Overwrite(name, snapshot.read(name)) for name in fragmented_tables)
        ).commit("compact")

    def unused_folders(self) -> list[str]:
        """List folders the latest commit doesn't reference: those from older versions and from aborted or running jobs."""
        referenced = self.snapshot().folders()
        list_subfolders = partial(files.subfolders, self.spark)
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        data_folders = [
            folder
            for table_folder in list_subfolders(files.join(self.location, "tables"))
            for folder in list_subfolders(table_folder)
        ]
        candidates = [
            part
            for folder in data_folders
            for part in (
                list_subfolders(folder) if folder in referenced_parents else [folder]
            )
        ]
        return [folder for folder in candidates if folder not in referenced]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which scales to long commit logs. Versions have no gaps."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _as_committed(self, version: int) -> Snapshot:
        if not version:
            return Snapshot(self)
        record = json.loads(files.read_text(self.spark, self.commit_file(version)))
        tables = [
            TableMetadata(
                **table | {"parts": [TablePart(**part) for part in table["parts"]]}
            )
            for table in record["tables"]
        ]
        return Snapshot(
            self,
            version,
            record["job"],
            {table.name: table for table in tables},
            record["marks"],
        )


def open_store(spark: SparkSession, location: str | None = None) -> Store:
    """Open the store at ``location`` or, if omitted, a scratch store that lasts until the application exits."""
    return Store(spark, location or new_scratch_path(spark, "store"))


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of a store. Each change returns a new snapshot, visible to other readers once committed.

    ``marks`` are small progress markers, such as a stream's last batch, that are committed with the data.
    """

    store: Store
    version: int = 0
    job: str | None = None
    tables: Mapping[str, TableMetadata] = field(default_factory=dict)
    marks: Mapping[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the store."""
        return self.store.spark

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``. Rows not yet partitioned are always included."""
        table = self._table(name)
        return table.scan(self.store, table.split(partitions)[0])

    def read_named(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, with each row's partition name as the last column."""
        table = self._table(name)
        return table.scan_named(self.store, table.split(partitions)[0])

    def last_written(self, name: str) -> DataFrame:
        """Return the rows added by the latest write to a table."""
        return self._table(name).scan(self.store, self.tables[name].parts[-1:])

    def last_kept(self, name: str) -> DataFrame:
        """Return the pre-existing rows retained by the latest write to a table."""
        return self._table(name).scan(self.store, self.tables[name].parts[:-1])

    def count(self, name: str) -> int | None:
        """Return a table's row count, or None if the table doesn't exist."""
        return self.tables[name].row_count if name in self else None

    def folders(self) -> set[str]:
        """Return all folders referenced by this snapshot's tables."""
        return {
            self.store.resolve(part.folder)
            for table in self.tables.values()
            for part in table.parts
        }

    def create(self, schemas: Mapping[str, StructType]) -> Snapshot:
        """Create empty tables with the given schemas, skipping any that already exist."""
        return self._with(
            TableMetadata.empty(name, schema)
            for name, schema in schemas.items()
            if name not in self
        )

    def link(self, folders: Mapping[str, str]) -> Snapshot:
        """Append external Parquet data to existing tables without moving it. The store never modifies that data."""
        parts = {
            name: TablePart(files.qualify_path(self.spark, folder))
            for name, folder in folders.items()
        }
        counts = count_by(
            [],
            {name: self._table(name).scan(self.store, [parts[name]]) for name in parts},
        ).first()
        return self._with(
            self.tables[name].plus(part, counts[name]) for name, part in parts.items()
        )

    def truncate(self, names: Iterable[str]) -> Snapshot:
        """Truncate the named tables if they exist."""
        return self._with(
            replace(self.tables[name], parts=[], row_count=0)
            for name in names
            if name in self
        )

    def drop(self, names: Sequence[str]) -> Snapshot:
        """Drop the named tables if they exist. Once committed, they are also hidden from older versions."""
        updated = replace(
            self,
            tables={
                name: table for name, table in self.tables.items() if name not in names
            },
        )
        drop_versions = {name: self.version + 1 for name in names if name in self}
        return (
            updated.mark(
                _DELETED_TABLES_KEY,
                self.marks.get(_DELETED_TABLES_KEY, {}) | drop_versions,
            )
            if drop_versions
            else self
        )

    def mark(self, name: str, value: object) -> Snapshot:
        """Set a progress marker to a JSON-serializable value."""
        return replace(self, marks={**self.marks, name: value})

    def unmark(self, *names: str) -> Snapshot:
        """Remove the named progress markers."""
        return replace(
            self,
            marks={
                name: value for name, value in self.marks.items() if name not in names
            },
        )

    def write(self, *writes: Write | Callable[[], Write]) -> Snapshot:
        """Run writes to different tables concurrently. Missing tables are created with the schema of their rows.

        A write that is slow to prepare can be passed as a callable so that it doesn't block the others.
        """

        def run_write(write_or_factory: Write | Callable[[], Write]) -> TableMetadata:
            return self._apply(
                write_or_factory() if callable(write_or_factory) else write_or_factory
            )

        updated_tables = run_concurrently(
            self.spark, [partial(run_write, write) for write in writes]
        )
        if len({table.name for table in updated_tables}) < len(writes):
            raise ValueError(
                "writes to the same table must be made one after the other"
            )
        return self._with(updated_tables)

    def commit(self, job: str, audit: Sequence[str] = ()) -> Snapshot:
        """Atomically commit this snapshot as the store's latest version.

        Before and after row counts of the ``audit`` tables are recorded for :meth:`Store.history`.
        """
        base_snapshot = self.store.snapshot(self.version)
        record = {
            "version": self.version + 1,
            "job": job,
            "committed_at": datetime.now(timezone.utc).isoformat(),
            "row_counts": [
                {
                    "table_name": name,
                    "rows_before": base_snapshot.count(name),
                    "rows_after": self.count(name),
                }
                for name in audit
            ],
            "marks": dict(self.marks),
            "tables": list(map(asdict, self.tables.values())),
        }
        try:
            files.write_text_atomic(
                self.spark,
                self.store.commit_file(record["version"]),
                json.dumps(record),
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.store.location} changed while '{job}' was running"
            ) from exc
        log.info(
            "committed '%s' as version %d of %s",
            job,
            record["version"],
            self.store.location,
        )
        return replace(self, version=record["version"], job=job)

    def _with(self, tables: Iterable[TableMetadata]) -> Snapshot:
        return replace(
            self, tables={**self.tables, **{table.name: table for table in tables}}
        )

    def _table(self, name: str) -> TableMetadata:
        if name not in self:
            raise TableNotFoundError(f"{self.store.location} has no table '{name}'")
        return self.tables[name]

    def _apply(self, write: Write) -> TableMetadata:
        """Execute a single write and return the updated table metadata."""
        empty_table = TableMetadata.empty(write.table, write.rows.schema)
        table = self.tables.get(write.table, empty_table).partitioned(
            write.partition_by
        )
        if isinstance(write, Overwrite):
            table = empty_table.partitioned(table.partition_by)
        save_rows = partial(table.save, self.store, write.rows)
        if not isinstance(write, Upsert):
            return table.plus(*save_rows())
        delete_matching = partial(table.without, self.store, write.key)
        if write.replacing is None:
            new_part, row_count = save_rows()
            return (
                delete_matching(table.scan(self.store, [new_part]))
                if row_count
                else table
            ).plus(new_part, row_count)
        table_after_delete, save_result = run_concurrently(
            self.spark, [partial(delete_matching, write.replacing), save_rows]
        )
        return table_after_delete.plus(*save_result)
