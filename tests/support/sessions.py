"""Context managers that temporarily change the behaviour of the shared Spark session."""

import uuid
from contextlib import contextmanager
from threading import Event, Thread
from unittest.mock import patch

from larderwatch.operators import joins


@contextmanager
def settings(spark, values):
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the skew threshold to a few rows."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), patch.object(
        joins, "MIN_SLICE_ROWS", 4
    ):
        yield


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    records_per_stage = []
    context.addJobTag(tag)
    try:
        yield records_per_stage
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    records_per_stage.extend(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output():
        # Back off exponentially so the job can finish even on a slow machine.
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.1

    fault_thread = Thread(target=drop_shuffle_output)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
