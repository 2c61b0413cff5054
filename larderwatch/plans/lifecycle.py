"""Create, import, truncate and drop the three staging and three published tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larderwatch.execution import create_small_dataframe
from larderwatch.operators.groups import union_all
from larderwatch.schemas import (
    ALERT_TABLES,
    BIGINT,
    PUBLISHED_TABLES,
    SCHEMAS,
    STAGED_TABLES,
    TEXT,
    Alerts,
    schema,
)
from larderwatch.sources import files
from larderwatch.sources.partitions import REFERENCE_PARTITION_EXPR
from larderwatch.sources.store import Append, Overwrite, Snapshot, Store, open_store
from larderwatch.sources.tables import get_table_path

log = logging.getLogger(__name__)

CLEAR_ACTIONS = ("truncate", "delete", "all")
METADATA_COLUMNS = ("stage_id", "batch_id", "fetch_id")

# State tables that track what jobs have loaded into the alert tables. Clearing the alert tables truncates these too.
BACKFILLED_WINDOWS = "backfilled_windows"
CURRENT_DOCUMENTS = "documents_in_force"
# Snapshot marks holding the last version that published anything, and the last version that changed the alert
# tables without a publish log entry.
LAST_PUBLISH = "last_publish"
LAST_RESET = "last_reset"
# Snapshot marks cached to avoid table scans: the maximum staging ids, the staged batches already published, and the
# maximum id in each partition of the child tables. Importing or clearing rows invalidates them.
STAGING_IDS = "staging_ids"
PUBLISHED_BATCHES = "published_batches"
ID_HIGH_WATER_MARKS = "top_ids"

# In a store, each staged row also carries the fetch_id of its source download.
STORE_SCHEMAS = {
    **{
        table: StructType([*SCHEMAS[table], *schema(fetch_id=BIGINT)])
        for table in STAGED_TABLES
    },
    **{table: SCHEMAS[table] for table in PUBLISHED_TABLES},
}


def published(snapshot: Snapshot, partitions: Collection[str] | None = None) -> Alerts:
    """Read the three published tables from one snapshot. The result covers at least ``partitions``, if given."""
    return Alerts(*(snapshot.read(table, partitions) for table in PUBLISHED_TABLES))


def read_staged(snapshot: Snapshot, batch_ids: Sequence[int] | None = None) -> Alerts:
    """Read the three staging tables from one snapshot, optionally filtered to ``batch_ids``."""
    batch_filter = (
        F.lit(True) if batch_ids is None else F.col("batch_id").isin(list(batch_ids))
    )
    return Alerts(
        *(snapshot.read(table).filter(batch_filter) for table in STAGED_TABLES)
    )


def collect_batch_ids(staged: Alerts) -> list[int]:
    """Return the distinct batch ids of the staged rows in ascending order."""
    return sorted(
        row.batch_id
        for row in union_all(df.select("batch_id") for df in staged)
        .distinct()
        .collect()
    )


def get_max_staging_ids(snapshot: Snapshot) -> dict:
    """Return the maximum ``batch_id`` and ``stage_id`` ever used. Staging is scanned only if populated externally."""
    max_ids = {"batch_id": 0, "stage_id": 0, "known": False} | snapshot.marks.get(
        STAGING_IDS, {}
    )
    if not max_ids["known"] and any(map(snapshot.count, STAGED_TABLES)):
        staged_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            read_staged(snapshot),
        )
        max_row = staged_df.agg(
            *(
                F.zeroifnull(F.max(name)).alias(name)
                for name in ("batch_id", "stage_id")
            )
        ).first()
        max_ids |= {
            name: max(max_ids[name], value) for name, value in max_row.asDict().items()
        }
    return max_ids | {"known": True}


def reset(snapshot: Snapshot, tables: Sequence[str] = ALERT_TABLES) -> Snapshot:
    """Record a bulk import or clear of the given tables and invalidate their cached metadata."""
    snapshot = snapshot.unmark(ID_HIGH_WATER_MARKS).mark(
        LAST_RESET, snapshot.version + 1
    )
    if set(tables).isdisjoint(STAGED_TABLES):
        return snapshot
    return snapshot.unmark(PUBLISHED_BATCHES).mark(
        STAGING_IDS, snapshot.marks.get(STAGING_IDS, {}) | {"known": False}
    )


def create_tables(store: Store) -> Snapshot:
    """Create any missing alert tables. Nothing is committed if all six already exist."""
    before = store.snapshot()
    if all(table in before for table in ALERT_TABLES):
        return before
    return before.create(STORE_SCHEMAS).commit("create tables", audit=ALERT_TABLES)


def import_tables(
    store: Store,
    data_dir: str,
    tables: Sequence[str] = ALERT_TABLES,
    link: bool = False,
) -> Snapshot:
    """Import tables from a data folder into a store. The target tables must be missing or empty.

    With ``link`` the copy is shallow: the store reads the source files in place until a job first deletes rows
    from a table, so those files must not be moved. The source files are never modified in either mode.
    """
    before = store.snapshot().create({table: STORE_SCHEMAS[table] for table in tables})
    if non_empty_tables := [table for table in tables if before.count(table)]:
        raise ValueError(
            f"{store.location} already has rows in {', '.join(non_empty_tables)}"
        )
    paths = {table: get_table_path(data_dir, table) for table in tables}

    def build_append(table: str) -> Append:
        df = store.spark.read.schema(STORE_SCHEMAS[table]).parquet(
            files.escape_glob(paths[table])
        )
        return Append(
            table,
            df,
            partition_by=(
                REFERENCE_PARTITION_EXPR if table in PUBLISHED_TABLES else None
            ),
        )

    after = before.link(paths) if link else before.write(*map(build_append, tables))
    return reset(after, tables).commit("import tables", audit=tables)


def create_scratch_store(
    spark: SparkSession, data_dir: str, tables: Sequence[str], link: bool = True
) -> Store:
    """Create a scratch store with copies (shallow by default) of the given tables from a data folder."""
    store = open_store(spark)
    import_tables(store, data_dir, tables, link)
    return store


def clear_tables(store: Store, action: str = "all") -> Snapshot:
    """Truncate the alert tables ("truncate"), drop them ("delete") or do both ("all"). Missing tables are ignored.

    All six change in one commit, so no reader sees child rows without their notifications. A dropped table can't
    be read through older versions of the store either.
    """
    if action not in CLEAR_ACTIONS:
        raise ValueError(
            f"action must be one of {', '.join(CLEAR_ACTIONS)}, not {action!r}"
        )
    before = after = store.snapshot()
    if action in ("truncate", "all"):
        after = after.truncate(ALERT_TABLES)
    if action in ("delete", "all"):
        after = after.drop(ALERT_TABLES)
    if after == before:
        return before
    after = reset(after.truncate([BACKFILLED_WINDOWS, CURRENT_DOCUMENTS]))
    after = after.commit(f"clear tables: {action}", audit=ALERT_TABLES)
    remove_unreferenced_folders(before, after)
    return after


def prune_staging(store: Store) -> Snapshot:
    """Delete published batches from all three staging tables in one commit, so they are not merged again.

    Every publish records the batches that it covered. If none of those is still staged, nothing is committed.
    """
    before = store.snapshot()
    if not (batch_ids := before.marks.get(PUBLISHED_BATCHES)):
        return before
    unpublished = (
        df.filter(~F.col("batch_id").isin(batch_ids)) for df in read_staged(before)
    )
    after = before.mark(STAGING_IDS, get_max_staging_ids(before)).write(
        *map(Overwrite, STAGED_TABLES, unpublished)
    )
    return after.unmark(PUBLISHED_BATCHES).commit("prune staging", audit=ALERT_TABLES)


def remove_unreferenced_folders(before: Snapshot, after: Snapshot) -> None:
    """Delete folders written by this run that only ``before`` references. Older ones are kept and their count logged."""
    retained = [
        folder
        for folder in before.folders() - after.folders()
        if not after.store.own_folders.remove(folder)
    ]
    if retained:
        log.info(
            "%d folders from earlier runs are no longer used; see Store.unused_folders()",
            len(retained),
        )


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """List the non-metadata columns of each existing alert table, with their types and the table's row count."""
    records = []
    for table in (name for name in ALERT_TABLES if name in snapshot):
        row_count = snapshot.count(table)
        records += [
            {
                "table_name": table,
                "column_name": name,
                "data_type": data_type,
                "table_rows": row_count,
            }
            for name, data_type in snapshot.read(table).dtypes
            if name not in METADATA_COLUMNS
        ]
    result_schema = schema(
        table_name=TEXT, column_name=TEXT, data_type=TEXT, table_rows=BIGINT
    )
    return create_small_dataframe(snapshot.spark, records, result_schema)
