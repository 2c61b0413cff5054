"""Tests for scratch paths, cleanup of intermediate results and repartitioning of scans."""

from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larderwatch import execution
from larderwatch.sources import files
from tests.support.sessions import settings


def make_fake_cluster_session(checkpoint_dir):
    """Return a mock SparkSession on a YARN cluster. Its paths are fictitious."""
    session = Mock()
    session.conf.get = {execution.CHECKPOINT_DIR_KEY: checkpoint_dir}.get
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(files, "make_temporary_folder", Mock())
    assert execution.new_scratch_path(
        make_fake_cluster_session("hdfs:///shared"), "rows"
    ).startswith("hdfs:///shared/larderwatch-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=execution.CHECKPOINT_DIR_KEY):
        execution.new_scratch_path(make_fake_cluster_session(None), "rows")


def test_scratch_scope_cleans_up_files_materialized_by_any_thread(spark):
    def materialize_file():
        return execution.materialize(
            spark.range(1, numPartitions=1), "rows"
        ).inputFiles()[0]

    file_before = materialize_file()
    with execution.scratch_scope(spark):
        scoped_files = execution.run_concurrently(
            spark, [materialize_file, materialize_file]
        )
    file_after = materialize_file()

    assert list(
        map(partial(files.exists, spark), [file_before, *scoped_files, file_after])
    ) == [True, False, False, True]


@pytest.mark.parametrize(("row_groups", "is_spread"), [(1, True), (40, False)])
def test_scan_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, row_groups, is_spread
):
    pq.write_table(
        pa.table({"number": range(40_000)}),
        tmp_path / "rows.parquet",
        row_group_size=40_000 // row_groups,
    )

    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        df = spark.read.parquet(str(tmp_path / "rows.parquet"))
        assert (execution.ensure_parallelism(df) is not df) == is_spread
