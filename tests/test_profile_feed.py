"""Test the output and processing overhead of the profile change feed. All writes are synthetic."""

import pytest
from pyspark.sql import GroupedData

from clickflow.schemas import PROFILE_WRITE_SCHEMA
from clickflow.streaming.profile_feed import feed_profile_changes, read_profile_changes
from tests.support import HOUR, MINUTE, START, StreamHarness, collect_sorted_rows

PROFILE = {"user_id": "ann"}
EXPIRY_MS = 2 * HOUR + MINUTE


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path, PROFILE_WRITE_SCHEMA)


def write(write_id, store_key, offset_ms=0, hash_fields=PROFILE):
    return {
        "write_id": write_id,
        "store_key": store_key,
        "written_ms": START + offset_ms,
        "hash_fields": hash_fields,
    }


def read_published_changes(feed):
    changes_df = read_profile_changes(feed.spark, feed.target)
    return collect_sorted_rows(
        changes_df, "store_key", changes_df.sync_ms - START, "change_type", "write_id"
    )


def test_final_batch_publishes_changes_without_updating_state(feed):
    (query,) = (
        feed.deliver([write(1, "a")]).run(feed_profile_changes, final=True).queries
    )

    assert {
        op.numRowsUpdated
        for progress in query.recentProgress
        for op in progress.stateOperators
    } == {0}
    assert read_published_changes(feed) == [
        ("a", 0, "insert", 1),
        ("a", EXPIRY_MS, "expire", 1),
    ]


def test_pandas_input_has_three_columns_and_no_timestamp_type(feed, monkeypatch):
    def spy_apply_with_state(grouped_data, *args):
        column_types.extend(data_type for _, data_type in grouped_data._df.dtypes)
        return apply_with_state(grouped_data, *args)

    column_types = []
    apply_with_state = GroupedData.applyInPandasWithState
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", spy_apply_with_state)
    feed.run(feed_profile_changes)
    assert len(column_types) == 3 and "timestamp" not in column_types


def test_highest_write_id_breaks_timestamp_ties(feed):
    feed.deliver(
        [write(2**62 + i, "a") for i in (1, 3, 2)]
        + [write(None, "b", 0, {}), write(1, "b", 0, {})]
    )
    feed.run(feed_profile_changes, final=True, until_ms=START)
    assert read_published_changes(feed) == [("a", 0, "insert", 2**62 + 3)]


def test_final_batch_processes_buffered_and_late_writes_once(feed):
    feed.deliver([write(1, "a"), write(2, "a", 10 * MINUTE + 1), write(3, "idle")]).run(
        feed_profile_changes
    )
    assert read_published_changes(feed) == [
        ("a", 0, "insert", 1),
        ("idle", 0, "insert", 3),
    ]

    feed.deliver([write(1, "a"), write(4, "a", HOUR, {}), write(5, "late", MINUTE)])
    feed.run(feed_profile_changes, final=True)
    assert read_published_changes(feed) == [
        ("a", 0, "insert", 1),
        ("a", 11 * MINUTE, "update", 2),
        ("a", HOUR, "delete", 4),
        ("idle", 0, "insert", 3),
        ("idle", EXPIRY_MS, "expire", 3),
        ("late", 11 * MINUTE, "insert", 5),
        ("late", MINUTE + EXPIRY_MS, "expire", 5),
    ]


def test_handles_nulls_duplicates_and_invalid_timestamps(feed):
    edge_case_profile = {"": None, "note": 'a "b"\\ é'}
    null_key_writes = [write(2**62 + 1, None, 0, edge_case_profile)] * 2 + [
        write(2, None, MINUTE, None)
    ]
    invalid_ts_writes = [
        write(3, "far", 10**18),
        write(4, "no time") | {"written_ms": None},
    ]
    feed.deliver([]).run(feed_profile_changes)
    feed.deliver(
        [
            *null_key_writes,
            *invalid_ts_writes,
            write(5, "", 0, {}),
            *[write(None, "no id")] * 2,
        ]
    )
    feed.run(feed_profile_changes, final=True)

    assert read_published_changes(feed) == [
        ("no id", 0, "insert", None),
        ("no id", EXPIRY_MS, "expire", None),
        (None, 0, "insert", 2**62 + 1),
        (None, MINUTE, "delete", 2),
    ]
    inserted_df = feed.spark.read.parquet(feed.target).where(
        "store_key IS NULL AND change_type = 'insert'"
    )
    assert inserted_df.first().hash_fields == edge_case_profile
