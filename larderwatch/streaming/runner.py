"""Write a stream to a store, with one commit per micro-batch."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larderwatch.execution import scratch_scope
from larderwatch.sources import files
from larderwatch.sources.store import ConcurrentCommitError, Snapshot, Store, Write

log = logging.getLogger(__name__)

# Maximum number of times a batch is retried after a commit conflict with another job.
MAX_COMMIT_RETRIES = 4

# Starting a stream temporarily changes the session config, so streams must start one at a time.
_stream_start_lock = threading.Lock()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set streaming defaults for any unset config keys. A query copies the config when it starts."""
    defaults = {
        # State has one row per alert, so keep it on disk rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Stateful shuffle partitions are never coalesced at runtime, so match the cluster's parallelism.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the logic that writes its micro-batches to a store.

    The last applied micro-batch number is committed together with that batch's data, so a batch that Spark replays
    after a restart is detected and skipped. None of the jobs sets a watermark, so late rows are never dropped.

    Attributes:
        name: the key under which the store tracks the job's progress.
        stream: the streaming DataFrame. For aggregations, each batch contains the groups that changed.
        apply_batch: applies a batch's writes to a snapshot.
        tables: the schemas of the tables that the job needs. Missing tables are created empty.
        first_writes: initial writes, applied once before the first batch.
        audit: the tables whose row counts are recorded with every batch.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[Snapshot, DataFrame], Snapshot]
    tables: Mapping[str, StructType] = field(default_factory=dict)
    first_writes: Sequence[Write] = ()
    audit: Sequence[str] = ()

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Trigger every ``interval`` (e.g. "1 minute") if given, otherwise use ``availableNow``."""
        snapshot = store.snapshot()
        if self.name not in snapshot.marks:
            progress = {"checkpoint": uuid.uuid4().hex, "batch_no": -1}
            initialized = (
                snapshot.create(self.tables)
                .write(*self.first_writes)
                .mark(self.name, progress)
            )
            snapshot = initialized.commit(f"{self.name}: set up")
        checkpoint_path = files.join(
            store.location, "streams", snapshot.marks[self.name]["checkpoint"]
        )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").trigger(**trigger)
        with _stream_start_lock, _apply_stream_defaults(store.spark):
            return writer.foreachBatch(partial(self._take_batch, store)).start(
                checkpointLocation=checkpoint_path
            )

    def catch_up(self, store: Store) -> Snapshot:
        """Process all available data and return the resulting store snapshot."""
        query = self.start(store)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return store.snapshot()

    def _take_batch(self, store: Store, batch: DataFrame, batch_no: int) -> None:
        for _ in range(MAX_COMMIT_RETRIES):
            try:
                return self._commit_batch(store.snapshot(), batch, batch_no)
            except ConcurrentCommitError as conflict:
                log.info("%s; applying the batch again", conflict)
        return self._commit_batch(store.snapshot(), batch, batch_no)

    def _commit_batch(self, before: Snapshot, batch: DataFrame, batch_no: int) -> None:
        progress = before.marks[self.name]
        if batch_no <= progress["batch_no"]:
            # Force evaluation: Spark only saves a batch's aggregation state if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(before.spark):
            after = self.apply_batch(before.create(self.tables), batch)
        after.mark(self.name, progress | {"batch_no": batch_no}).commit(
            f"{self.name}: batch {batch_no}", self.audit
        )
