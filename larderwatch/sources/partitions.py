"""Table metadata for the store: tracks Parquet folders and rewrites only the partitions affected by a change."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larderwatch.execution import create_small_dataframe, write_counted
from larderwatch.operators.groups import union_all
from larderwatch.operators.joins import skew_safe_join
from larderwatch.sources import files

if TYPE_CHECKING:
    from larderwatch.sources.store import Store

# A reference is a year and a serial number, such as 2019.00298. Dropping the serial's last six characters gives one
# partition per year or, for longer serials, per million consecutive alerts, so loading recent alerts affects few
# partitions. References in any other format share a single partition.
REFERENCE_PARTITION_EXPR = (
    "regexp_extract(reference, '^([0-9]{4}[.][0-9A-Z]{0,8}?)[0-9A-Z]{1,6}$', 1)"
)

PARTITION_COLUMN = "part"


def build_partition_name(partition_by: str) -> Column:
    """Sanitize the value of a partition expression into a folder name that is valid on any file system."""
    # This runs for every new row; extracting the valid characters is faster than replacing the invalid ones.
    name = F.array_join(
        F.regexp_extract_all(
            F.expr(partition_by).cast("string"), F.lit("[0-9A-Za-z]+"), 0
        ),
        "",
    )
    return F.coalesce(F.nullif(name, F.lit("")), F.lit("other")).alias(PARTITION_COLUMN)


def collect_partition_names(rows: DataFrame, partition_by: str) -> set[str]:
    """Collect the distinct partition names for the given rows."""
    return {
        name
        for (name,) in rows.select(build_partition_name(partition_by))
        .distinct()
        .collect()
    }


@dataclass(frozen=True)
class TablePart:
    """A data folder and the partitions it contains. ``partitions`` is None if its rows may belong to any partition."""

    folder: str
    partitions: Sequence[str] | None = None

    def only(self, names: Sequence[str]) -> list[TablePart]:
        """Return parts covering only the named partitions."""
        if len(names) == len(self.partitions) > 0:
            return [self]
        return [
            TablePart(files.join(self.folder, f"{PARTITION_COLUMN}={name}"), [name])
            for name in names
        ]


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema as JSON, parts (oldest first), row count and partition expression."""

    name: str
    schema: dict
    parts: Sequence[TablePart] = ()
    row_count: int = 0
    partition_by: str | None = None

    @classmethod
    def empty(cls, name: str, schema: StructType) -> TableMetadata:
        """Create metadata for an empty table."""
        return cls(name, schema.toNullable().jsonValue(), [])

    def partitioned(self, partition_by: str | None) -> TableMetadata:
        """Return metadata with the given partition expression, if any. Existing rows are repartitioned when next rewritten."""
        if partition_by in (None, self.partition_by):
            return self
        return replace(
            self,
            parts=[TablePart(part.folder) for part in self.parts],
            partition_by=partition_by,
        )

    def plus(self, part: TablePart, row_count: int) -> TableMetadata:
        """Return metadata with the part appended and earlier empty parts removed."""
        existing_parts = [
            existing for existing in self.parts if existing.partitions != []
        ]
        part = part if row_count else TablePart(part.folder, [])
        return replace(
            self, parts=[*existing_parts, part], row_count=self.row_count + row_count
        )

    def partition_names(self) -> set[str]:
        """Return the names of the table's known partitions."""
        return {name for part in self.parts for name in part.partitions or ()}

    def is_scattered(self) -> bool:
        """Return whether the table is fragmented beyond the two folders per partition that upserts leave."""
        return sum(len(part.partitions or [None]) for part in self.parts) > 2 * max(
            len(self.partition_names()), 1
        )

    def split(
        self, partitions: Collection[str] | None
    ) -> tuple[list[TablePart], list[TablePart]]:
        """Split parts into those that may contain rows from the given partitions (all if None) and the rest."""
        matching_parts, other_parts = [], []
        for part in self.parts:
            if partitions is None or part.partitions is None:
                matching_parts.append(part)
            else:
                matching_parts += part.only(
                    [name for name in part.partitions if name in partitions]
                )
                other_parts += part.only(
                    [name for name in part.partitions if name not in partitions]
                )
        return matching_parts, other_parts

    def scan(self, store: Store, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given parts."""
        schema = StructType.fromJson(self.schema)
        if not (
            folders := [
                files.escape_glob(store.resolve(part.folder))
                for part in parts
                if part.partitions != []
            ]
        ):
            return create_small_dataframe(store.spark, [], schema)
        return store.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def scan_named(self, store: Store, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given parts, adding the partition column if the table is partitioned.

        Computing a partition name costs more than reading the row, so it is taken from the file path where possible.
        """
        partitioned_parts = [part for part in parts if part.partitions]
        unpartitioned_parts = [part for part in parts if part.partitions is None]
        partition_from_path = F.substring_index(
            F.substring_index("_metadata.file_path", "=", -1), "/", 1
        )
        dfs = (
            [
                self.scan(store, partitioned_parts).select(
                    "*", partition_from_path.alias(PARTITION_COLUMN)
                )
            ]
            if partitioned_parts
            else []
        )
        if unpartitioned_parts or not partitioned_parts:
            dfs.append(self._named(self.scan(store, unpartitioned_parts)))
        return union_all(dfs)

    def save(self, store: Store, rows: DataFrame) -> tuple[TablePart, int]:
        """Write rows to a new folder and return the part and its row count, without adding it to the table."""
        return self._save_named(
            store, self._named(rows.to(StructType.fromJson(self.schema)))
        )

    def _named(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.partition_by is None
            else rows.select("*", build_partition_name(self.partition_by))
        )

    def _save_named(self, store: Store, rows: DataFrame) -> tuple[TablePart, int]:
        folder = store.new_folder(self.name)
        if self.partition_by is None:
            return TablePart(folder), write_counted(rows, store.resolve(folder))
        # Rebalance to produce well-sized files in each partition and split partitions skewed by a hot key.
        row_count = write_counted(
            rows.hint("rebalance", PARTITION_COLUMN),
            store.resolve(folder),
            [PARTITION_COLUMN],
        )
        partition_folders = files.subfolders(store.spark, store.resolve(folder))
        return (
            TablePart(
                folder, [location.rpartition("=")[2] for location in partition_folders]
            ),
            row_count,
        )

    def without(
        self, store: Store, key: Sequence[str], deletes_df: DataFrame
    ) -> TableMetadata:
        """Rewrite the partitions of ``deletes_df`` without the rows matching its keys, and return the updated metadata."""
        affected_parts, unaffected_parts = self.split(
            collect_partition_names(deletes_df, self.partition_by)
            if self.partition_names()
            else None
        )
        if not affected_parts or not self.row_count:
            return self
        existing_df = self.scan_named(store, affected_parts)
        retained_df = skew_safe_join(
            existing_df, deletes_df.select(*key), on=key, how="left_anti"
        ).select(*existing_df.columns)
        base_table = replace(
            self,
            parts=unaffected_parts,
            row_count=self.row_count - existing_df.count() if unaffected_parts else 0,
        )
        return base_table.plus(*self._save_named(store, retained_df))
