"""Job execution utilities: shared scratch storage, materialized intermediate results and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larderwatch.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")

_scratch_roots: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[files.OutputFolderTracker | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larderwatch-"))
    return spark.sparkContext.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is created on first use and deleted on exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        root = files.join(checkpoint_dir, f"larderwatch-{uuid.uuid4().hex}")
        files.make_temporary_folder(spark, root)
        _scratch_roots[cache_key] = root
    return _scratch_roots[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` for temporary data that need not outlive the application."""
    tracker = _scoped_folders.get() or files.OutputFolderTracker(spark)
    return tracker.new(files.join(_get_scratch_root(spark), label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in a long-running job."""
    tracker = files.OutputFolderTracker(spark)
    token = _scoped_folders.set(tracker)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        tracker.remove_all()


def write_counted(
    rows: DataFrame, folder: str, partition_by: Sequence[str] | None = None
) -> int:
    """Write Parquet to a new directory and return the row count, collected in the same pass."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(
        folder, partitionBy=partition_by
    )
    return observation.get["rows"]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream reads also get column
    pruning and accurate size statistics, which Spark uses to choose broadcast joins.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    path = new_scratch_path(rows.sparkSession, label)
    row_count = write_counted(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if at least half of the cores would be idle."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions()
    if (
        num_cores < 2 * num_splits <= 4 * num_cores
        and 0 < 2 * len(rows.inputFiles()) <= num_cores
    ):
        # Spark divides a few small files into one split per core, but splits without a row group are empty.
        num_splits = rows.select(F.spark_partition_id()).distinct().count()
    return rows if num_cores < 2 * num_splits else rows.repartition(num_cores)


def repartition_by_key(
    rows: DataFrame, key: str, source_bytes_per_task: int
) -> DataFrame:
    """Repartition by ``key`` based on input file size, if that yields more partitions than there are cores.

    Spark sizes tasks by shuffle read bytes, which underestimates the work when rows fan out downstream.
    """
    spark = rows.sparkSession
    if not (
        source_paths := [files.escape_glob(unquote(uri)) for uri in rows.inputFiles()]
    ):
        return rows
    source_bytes = (
        spark.read.load(source_paths, "binaryFile")
        .agg(F.zeroifnull(F.sum("length")))
        .first()[0]
    )
    num_partitions = math.ceil(source_bytes / source_bytes_per_task)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > spark.sparkContext.defaultParallelism
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as coefficients. Reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
