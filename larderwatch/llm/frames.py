"""Spark helpers shared by the operators: Arrow UDFs over text, column utilities, document keys and checkpointing."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.execution import materialize, new_scratch_path
from larderwatch.llm.arrays import batch_slices
from larderwatch.sources import files

# Texts are processed in batches of this size to bound worker memory and keep arrays in the CPU cache.
BATCH_BYTES = 1 << 19
# Per-row overhead added to the text size, since even an empty text produces output.
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DOC_KEY_COLUMNS = ("doc", "variant")
_NULL_ID_SENTINEL = -(1 << 63)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the session's Python workers so they can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark, 'package')}.zip"
    files.write_bytes_atomic(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split an Arrow batch into slices of about ``max_bytes`` bytes, without splitting individual texts."""
    return batch_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes)


def map_column(
    column: Column, func: Callable[[pa.Array], Iterator[pa.Array]], return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. It may yield each batch's results in any number of arrays."""
    ship_package(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    # Mark the UDF non-deterministic, or a filter on its result makes Spark evaluate it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, name: str = "text"
) -> Column:
    """Apply ``func`` to a text column. It receives an array of non-null texts and must return one result per text."""

    def process_slices(texts: pa.Array) -> Iterator[pa.Array]:
        return (func(texts[batch_slice]) for batch_slice in text_batch_slices(texts))

    return map_column(text_or_empty(name), process_slices, return_type)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after distributing this package to the workers."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def doc_key_columns() -> list[Column]:
    """Build the ``DOC_KEY_COLUMNS``. The key sorts by id and distinguishes documents even with null or duplicate ids."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return [doc.alias("doc"), F.xxhash64(text_or_empty()).alias("variant")]


def doc_id_from_key(doc: Column | str) -> Column:
    """Recover the nullable ``doc_id`` from a document key's ``doc`` column."""
    return F.nullif(doc, F.lit(_NULL_ID_SENTINEL))


def join_on_doc_key(
    docs_df: DataFrame, results_df: DataFrame, column: str
) -> DataFrame:
    """Left join ``column`` from ``results_df`` on the document key.

    ``results_df`` must have at most one row per key. Unmatched documents get null.
    """
    join_keys = [temp_column_name() for _ in DOC_KEY_COLUMNS]
    keyed_df = docs_df.withColumns(dict(zip(join_keys, doc_key_columns()))).drop(column)
    return keyed_df.join(
        results_df.select(*DOC_KEY_COLUMNS, column).toDF(*join_keys, column),
        join_keys,
        "left",
    ).drop(*join_keys)


class _ShuffleCleanup:
    """Context manager that enables shuffle file cleanup on query completion while any thread is inside it."""

    def __init__(self, spark: SparkSession):
        self._settings = spark.conf
        self._lock = threading.Lock()
        self._users = 0

    def __enter__(self) -> None:
        with self._lock:
            if not self._users:
                self._before = self._settings.get(_SHUFFLE_CLEANUP_KEY)
                self._settings.set(_SHUFFLE_CLEANUP_KEY, "true")
            self._users += 1

    def __exit__(self, *exc_info: object) -> None:
        with self._lock:
            self._users -= 1
            if not self._users:
                self._settings.set(_SHUFFLE_CLEANUP_KEY, self._before)


_cleanups: dict[SparkSession, _ShuffleCleanup] = {}


def checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, deleting the shuffle files used to compute it.

    Spark would otherwise keep them until a later garbage collection, so a job would need enough disk space for
    all of its steps at once.
    """
    with _cleanups.setdefault(rows.sparkSession, _ShuffleCleanup(rows.sparkSession)):
        return materialize(rows, purpose)
