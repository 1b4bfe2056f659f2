"""Tests for loading, compacting, merging into and replaying the archive."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickflow.plans import archive
from clickflow.plans.products import product_counts, product_counts_table
from clickflow.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from clickflow.serving.operations import archive_audit, archive_history
from clickflow.sinks.snapshots import SnapshotTable
from clickflow.sources.tables import table_path
from clickflow.streaming.archive import archive_messages
from tests.support import (
    DAY,
    MINUTE,
    START,
    StreamHarness,
    event,
    frame,
    make_message,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

MARCH_3, MARCH_4, MARCH_5 = (date(2025, 3, day) for day in (3, 4, 5))


def read_rows_as_json(table, version=None):
    return collect_sorted_rows(table.read(version).select(F.to_json(F.struct("*"))))


@pytest.fixture
def fragmented(spark, tmp_path):
    """Build an archive from three appends, each with rows for two dates, a null-date row and the same duplicate row."""
    table = archive.archive_table(spark, str(tmp_path / "archive"))
    duplicate_event = event(payload=None)
    for _ in range(3):
        rows = [
            duplicate_event,
            event(sku="a"),
            event(DAY, user_agent="ExampleBot"),
            event(client_timestamp=-1),
        ]
        table.append(archive.with_event_date(frame(spark, rows).coalesce(1)))
    return table


def test_compaction_writes_one_file_per_partition_and_preserves_rows(spark, fragmented):
    rows_before = read_rows_as_json(fragmented)
    report_df = archive.compact_archive(spark, fragmented.path)
    assert collect_sorted_rows(report_df) == [
        (MARCH_4, 3, 1),
        (MARCH_5, 3, 1),
        (None, 3, 1),
    ]
    assert len(fragmented.read().inputFiles()) == 3
    assert (
        read_rows_as_json(fragmented)
        == read_rows_as_json(fragmented, version=3)
        == rows_before
    )


def test_compaction_never_increases_file_count_and_skips_out_of_range_dates(
    spark, fragmented
):
    out_of_range_files = fragmented.read_dates(MARCH_5, MARCH_5).inputFiles()
    report_rows = collect_sorted_rows(
        archive.compact_archive(spark, fragmented.path, MARCH_4, MARCH_4, file_bytes=1)
    )
    assert [event_date for event_date, *_ in report_rows] == [MARCH_4, None]
    assert all(
        1 <= files_after <= files_before for _, files_before, files_after in report_rows
    )
    assert sorted(fragmented.read_dates(MARCH_5, MARCH_5).inputFiles()) == sorted(
        out_of_range_files
    )


@pytest.mark.parametrize("files_per_date", [1, 3])
def test_compaction_uses_one_task_per_output_file_without_shuffle(
    spark, fragmented, monkeypatch, files_per_date
):
    def stage_spy(table, df):
        plans.append(get_physical_plan(df))
        tasks.extend(set(collect_sorted_rows(df, F.spark_partition_id(), "event_date")))
        return original_stage(table, df)

    plans = []
    tasks = []
    rows_before = read_rows_as_json(fragmented)
    original_stage = SnapshotTable.stage
    monkeypatch.setattr(SnapshotTable, "stage", stage_spy)
    report_df = archive.compact_archive(
        spark, fragmented.path, file_bytes=1 if files_per_date > 1 else 1 << 20
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert len(dict(tasks)) == len(tasks) == len(fragmented.read().inputFiles())
    assert all(
        min(files_per_date, 2) <= row.files_after <= files_per_date
        for row in report_df.collect()
    )
    assert read_rows_as_json(fragmented) == rows_before


def test_compaction_aborts_if_rows_would_change(spark, fragmented, monkeypatch):
    rows_before = read_rows_as_json(fragmented)
    original_stage = SnapshotTable.stage
    monkeypatch.setattr(
        SnapshotTable,
        "stage",
        lambda table, df: original_stage(table, df.fillna({"page_url": ""})),
    )
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        archive.compact_archive(spark, fragmented.path)
    assert read_rows_as_json(fragmented) == rows_before


def test_audit_prunes_partitions_outside_date_range(spark, fragmented):
    for path in Path(fragmented.path).glob("event_date=2025-03-04/*/*.parquet"):
        path.write_bytes(b"made unreadable for the test")
    assert collect_sorted_rows(
        archive_audit(spark, fragmented.path, MARCH_5, MARCH_5)
    ) == [(MARCH_5, "page_view", 3, 3, 1, 1)]
    assert collect_sorted_rows(
        archive_audit(spark, fragmented.path, MARCH_5, MARCH_5, snapshot=1), "row_count"
    ) == [(1,)]


def test_daily_load_is_idempotent_and_preserves_earlier_snapshots(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    first_day_events = [event(), event(-1, delay=2)]
    for name, events in [
        ("one", first_day_events),
        ("two", [*first_day_events, event(delay=DAY), event(DAY)]),
    ]:
        source_path = table_path(
            write_tables(tmp_path / name, shop_events=events), "shop_events"
        )
        archive.load_archive(spark, source_path, archive_path)
        archive.load_archive(spark, source_path, archive_path)
    assert collect_sorted_rows(archive_history(spark, archive_path)) == [
        (1, MARCH_3, START, 1, 1),
        (1, MARCH_4, START, 1, 1),
        (2, MARCH_3, START + DAY, 1, 0),
        (2, MARCH_4, START + DAY, 2, 1),
        (2, MARCH_5, START + DAY, 1, 1),
    ]


def test_late_events_for_loaded_date_are_appended_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    first_event = event(0)
    late_event = event(MINUTE)
    for batch in ([first_event], [late_event], []):
        archive.load_archive(spark, harness.deliver(batch).source, harness.target)
    table = archive.archive_table(spark, harness.target)
    assert collect_sorted_rows(table.read(), "event_id") == [
        (first_event["event_id"],),
        (late_event["event_id"],),
    ]
    assert table.snapshot().version == 2 and table.read(version=1).count() == 1


def test_merge_is_idempotent(spark, tmp_path):
    archived_event = event()
    new_event = event(user_id="first copy")
    records = [
        {**archived_event, "client_timestamp": START + 9 * DAY},
        new_event,
        {**new_event, "user_id": "second copy"},
        {},
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        topic_messages=[make_message(json.dumps(record)) for record in records],
    )
    table = archive.create_archive(spark, frame(spark, [archived_event]))
    quarantine_path = str(tmp_path / "unusable")
    for _ in range(2):
        archive.merge_into_archive(
            spark, table_path(data_dir, "topic_messages"), table.path, quarantine_path
        )
        archived_rows = (
            table.read().select(*EVENT_SCHEMA.names).orderBy("event_id").collect()
        )
        assert [row.asDict() for row in archived_rows] == [archived_event, new_event]
        assert collect_sorted_rows(
            SnapshotTable(spark, quarantine_path).read(), "message_value"
        ) == [("{}",)]


def test_replay_is_idempotent_and_overwrites_only_requested_dates(spark, tmp_path):
    bot_events = [
        event(offset_ms, user_agent="ExampleBot", sku="a")
        for offset_ms in (-1, 0, MINUTE, DAY, 2 * DAY)
    ]
    events_df = frame(spark, [*bot_events, event(1, sku="a")])
    counts_table = product_counts_table(spark, str(tmp_path))
    archive_path = archive.create_archive(spark, events_df).path
    counts_table.upsert(product_counts(events_df))
    out_of_range_files = counts_table.read_dates(MARCH_3, MARCH_3).inputFiles()

    for _ in range(2):
        archive.replay_product_counts(
            spark, archive_path, str(tmp_path), MARCH_4, MARCH_5
        )
        view_counts = collect_sorted_rows(
            counts_table.current(), "window_start", "page_views_count"
        )
        assert view_counts == [(START - MINUTE, 1), (START, 1), (START + 2 * DAY, 1)]
    assert counts_table.read_dates(MARCH_3, MARCH_3).inputFiles() == out_of_range_files


def test_stream_writes_late_message_to_event_date_partition_and_preserves_fields(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)
    late_event = event(-1, sku="a")
    harness.deliver([make_message(json.dumps(event()))]).run(archive_messages)
    harness.deliver([make_message(json.dumps(late_event))]).run(archive_messages)
    archived_df = archive.archive_table(spark, harness.target).read_dates(
        MARCH_3, MARCH_3
    )
    assert [
        row.asDict() for row in archived_df.select(*EVENT_SCHEMA.names).collect()
    ] == [late_event]


def test_stream_fails_before_reading_if_target_is_not_writable(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA).deliver(
        [make_message("{}")]
    )
    Path(harness.target).write_text("a file where the folder should be")
    with pytest.raises(OSError, match="cannot write"):
        harness.run(archive_messages)
    assert not Path(harness.checkpoint).exists()
