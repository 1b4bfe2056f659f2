"""Tests for session finalization at the end of the input."""

import pytest
from pyspark.errors import StreamingQueryException

from clickflow.streaming.sessions import SessionsTable, read_sessions, sessionize
from tests.support import MINUTE, StreamHarness, event, collect_sorted_rows


def test_final_batch_closes_sessions_without_storing_state_and_writes_one_file_per_bucket(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path).deliver(
        [event(user_id=f"user {i}") for i in range(100)]
    )
    (query,) = harness.run(sessionize, final=True).queries

    operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert {op.numRowsUpdated for op in operators if op.operatorName != "dedupe"} == {0}
    table = SessionsTable(spark, harness.target)
    assert table.current().count() == 100
    assert len(table.current().inputFiles()) == len(table.snapshot().folders)


def test_failures_before_and_during_final_batch_do_not_split_or_duplicate_sessions(
    spark, tmp_path, monkeypatch
):
    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("planned outage")

    harness = StreamHarness(spark.newSession(), tmp_path)
    original_commit = SessionsTable.commit
    harness.spark.conf.set("spark.sql.shuffle.partitions", "2")
    with monkeypatch.context() as patch:
        patch.setattr(SessionsTable, "commit", commit_then_fail)
        for offset_ms, is_final in [(0, False), (MINUTE, True)]:
            with pytest.raises(StreamingQueryException, match="planned outage"):
                harness.deliver([event(offset_ms)]).run(sessionize, final=is_final)
    harness.run(sessionize, final=True)

    published_df = spark.read.parquet(
        f"{harness.target}/finished_sessions", recursiveFileLookup=True
    )
    assert (
        collect_sorted_rows(published_df, "event_count")
        == collect_sorted_rows(read_sessions(spark, harness.target), "event_count")
        == [(2,)]
    )
