from datetime import timedelta

import pytest

from kilnwatch.jobs.retention import expire_seconds, read_retained_history
from kilnwatch.schemas import DOWNSAMPLED
from kilnwatch.sources.folder_table import PartitionedTable
from kilnwatch.sources.store import TableStore
from tests.builders import at, collect_sorted_rows
from tests.test_tables import DAY, list_parquet_files, seconds

SUMMARY_COLUMNS = ("grain", "start_ts", "n_points", "downsample_avg")


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), slice_minutes=10)
    rows = [
        (1, 0, 1.0),
        (1, 0, 1.0),
        (1, 59, 4.0),
        (None, 0, 9.0),
        (1, 1, None),
        (1, 3_600, 7.0),
        (1, DAY, 5.0),
    ]
    store.table(DOWNSAMPLED).write(seconds(spark, *rows), "error")
    return store


def test_day_partition_expires_when_its_end_reaches_retention_cutoff(store, tmp_path):
    retained_files = list_parquet_files(
        tmp_path / DOWNSAMPLED.name / "utc_day=2024-03-11"
    )
    expire_seconds(store, at(DAY + 3_599), timedelta(hours=1))
    assert set(collect_sorted_rows(read_retained_history(store), "grain")) == {
        ("second",)
    }
    for _ in range(2):
        expire_seconds(store, at(DAY + 3_600), timedelta(hours=1))
        expected = [
            ("minute", at(0), 3, 2.0),
            ("minute", at(3_600), 1, 7.0),
            ("second", at(DAY), 1, 5.0),
        ]
        assert (
            collect_sorted_rows(read_retained_history(store), *SUMMARY_COLUMNS)
            == expected
        )
    assert retained_files <= list_parquet_files(tmp_path)


def test_late_rows_for_expired_day_merge_into_minute_rollups(spark, store):
    expire_seconds(store, at(2 * DAY))
    store.table(DOWNSAMPLED).revise(seconds(spark, (1, 30, 10.0)))
    expire_seconds(store, at(2 * DAY))
    assert collect_sorted_rows(
        read_retained_history(store), *SUMMARY_COLUMNS, "max_val"
    )[0] == ("minute", at(0), 4, 4.0, 10.0)


@pytest.mark.parametrize(
    "step",
    ["append_batch", "_empty"],
    ids=["after_the_summaries", "during_the_removal"],
)
def test_interrupted_expiry_completes_on_next_run(store, monkeypatch, step):
    original = getattr(PartitionedTable, step)

    def run_then_fail(self, *args):
        original(self, *(args if step == "append_batch" else [sorted(args[0])[:1]]))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(PartitionedTable, step, run_then_fail)
        expire_seconds(store, at(2 * DAY))
    expire_seconds(store, at(3 * DAY))
    expected = [
        ("minute", at(0), 3, 2.0),
        ("minute", at(3_600), 1, 7.0),
        ("minute", at(DAY), 1, 5.0),
    ]
    assert (
        collect_sorted_rows(read_retained_history(store), *SUMMARY_COLUMNS) == expected
    )
