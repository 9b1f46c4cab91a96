"""Tests for task retries and the shared checkpoint directory used for recovery."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from kilnwatch import schemas
from kilnwatch.jobs import repair
from kilnwatch.operators import band
from kilnwatch.plans import detector_sql, tables_sql
from kilnwatch.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from kilnwatch.sources.dataset import read_input
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.workspace import (
    CHECKPOINT_DIR,
    create_scratch_dir,
    scratch_scope,
    shared_root,
)
from tests.compare import assert_same_rows, run_sql


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def path_exists(uri: str) -> bool:
    return Path(urlparse(uri).path).exists()


def test_band_detection_on_split_series_is_correct_after_task_retries(
    spark, odd_dir, configure
):
    configure(MAX_GROUP_ROWS, 100)
    configure(MAX_BROADCAST_ROWS, 10)
    result_df = band.detect_whole_series(
        fail_first_task_attempt(read_input(spark, odd_dir, "readings"))
    )
    assert_same_rows(result_df, run_sql(detector_sql.BAND_WHOLE_SERIES, odd_dir))


def test_task_retries_do_not_write_duplicates(spark, odd_dir, tmp_path):
    table = TableStore(spark, str(tmp_path)).table(schemas.DOWNSAMPLED)
    table.write(
        fail_first_task_attempt(read_input(spark, odd_dir, "downsampled_history")),
        "error",
    )
    repair.backfill_seconds(
        fail_first_task_attempt(read_input(spark, odd_dir, "readings")), table
    )
    assert_same_rows(
        table.read(), run_sql(tables_sql.UPSERT_DOWNSAMPLED, odd_dir).drop("outcome")
    )


def test_scratch_scope_removes_only_its_own_dirs_on_failure(spark):
    outer_dir = create_scratch_dir(spark, "test")
    with pytest.raises(OSError, match="power cut"), scratch_scope(spark):
        scoped_dir = create_scratch_dir(spark, "test")
        assert path_exists(scoped_dir)
        raise OSError("power cut")
    assert [
        path_exists(uri)
        for uri in (outer_dir, scoped_dir, create_scratch_dir(spark, "test"))
    ] == [True, False, True]


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    settings = {}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_root(spark)
    settings[CHECKPOINT_DIR] = "hdfs:///shared/"
    assert shared_root(spark) == "hdfs:///shared"
