"""Test that writes to sink tables are idempotent and atomic, and rewrite only the affected buckets."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickflow.plans.archive import expire_dates
from clickflow.sinks import keyed
from clickflow.sinks.keyed import (
    KEY_BUCKETS_SETTING,
    PERIOD_MINUTES_SETTING,
    KeyedTable,
    TimeRange,
    AggregateTable,
)
from clickflow.sinks.snapshots import SnapshotTable, IdempotencyToken
from clickflow.sources.tables import create_local_df
from tests.support import DAY, HOUR, START, collect_sorted_rows


def values(spark, *rows):
    return create_local_df(spark, rows, "key string, value long")


def make_timestamped_df(spark, *rows):
    return create_local_df(spark, rows, "key string, at long, value long")


def make_totals_table(spark, path):
    return AggregateTable(
        spark, path, ["key", "at"], {"value": F.sum}, "at", looked_up_by="key"
    )


def test_write_with_committed_token_is_skipped_across_runs(spark, tmp_path):
    for token, key in [
        (IdempotencyToken("job", 0), "a"),
        (IdempotencyToken("job", 1), "b"),
        (IdempotencyToken("job", 0), "c"),
        (IdempotencyToken("other"), "d"),
    ]:
        SnapshotTable(spark, tmp_path).append(values(spark, (key, 1)), token)
    assert collect_sorted_rows(SnapshotTable(spark, tmp_path).read(), "key") == [
        ("a",),
        ("b",),
        ("d",),
    ]


def test_staged_rows_are_invisible_until_commit(spark, tmp_path):
    writer = SnapshotTable(spark, tmp_path)
    reader = SnapshotTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        reader.read()
    writer.append(values(spark, ("a", 1)))
    new_df = values(spark, ("b", 2))
    staged = writer.stage(new_df)
    assert collect_sorted_rows(reader.read()) == [("a", 1)]
    writer.commit(new_df.schema, staged)
    assert collect_sorted_rows(reader.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(reader.read(version=1)) == [("a", 1)]


def test_conflicting_commit_replacing_same_folders_raises(spark, tmp_path):
    first_writer = SnapshotTable(spark, tmp_path)
    second_writer = SnapshotTable(spark, tmp_path)
    df = values(spark, ("a", 1))
    first_writer.append(df)
    folders = first_writer.snapshot().folders
    first_writer.commit(df.schema, first_writer.stage(df), folders)
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.commit(df.schema, second_writer.stage(df), folders)
    assert second_writer.read().count() == 1


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    table.append(values(spark, ("a", 1)))
    table.append(values(spark, ("b", 2)).withColumn("note", F.lit("new")))
    with pytest.raises(ValueError, match="cannot change its type"):
        table.append(values(spark, ("c", 3)).withColumn("value", F.lit("text")))
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", 2, "new")]


def test_current_files_contain_one_aggregated_row_per_key(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            make_timestamped_df(
                spark, (None, START, 1), (f"k{batch_id % 2}", -1, batch_id)
            ),
            IdempotencyToken("job", batch_id),
        )
    raw_df = spark.read.parquet(*table.current().inputFiles())
    assert collect_sorted_rows(raw_df) == [
        ("k0", -1, 2),
        ("k1", -1, 4),
        (None, START, 4),
    ]


def test_single_key_upsert_and_lookup_access_only_one_bucket(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    table.upsert(
        make_timestamped_df(
            spark,
            *(
                (f"k{i}", START + hour * HOUR, 1)
                for i in range(20)
                for hour in (0, 7, 30)
            ),
        )
    )
    folders_before = set(table.snapshot().folders)
    changed_rows = []
    table.upsert(
        make_timestamped_df(spark, ("k3", START, 5)),
        notify=lambda df: changed_rows.extend(df.collect()),
    )

    assert (
        len(folders_before) == 3 * 4
        and len(folders_before - set(table.snapshot().folders)) == 1
    )
    assert changed_rows == [("k3", START, 6)]
    result_df = table.current(TimeRange(START, START + HOUR), ["k3"])
    assert (
        collect_sorted_rows(result_df) == changed_rows
        and len(result_df.inputFiles()) == 1
    )
    assert table.current(among=[]).isEmpty()


def test_table_keeps_partition_layout_from_first_write(spark, tmp_path):
    fine_grained_session = spark.newSession()
    fine_grained_session.conf.set(PERIOD_MINUTES_SETTING, "10")
    fine_grained_session.conf.set(KEY_BUCKETS_SETTING, "7")
    for session in (fine_grained_session, spark):
        make_totals_table(session, tmp_path).upsert(
            make_timestamped_df(session, ("a", START, 1), ("a", START + HOUR, 1))
        )
    table = make_totals_table(spark, tmp_path)
    assert (
        collect_sorted_rows(table.current(among=["a"]), "value") == [(2,), (2,)]
        and len(table.snapshot().folders) == 2
    )


def test_upsert_updates_deletes_and_moves_rows_between_partitions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], "at")
    table.upsert(
        make_timestamped_df(
            spark,
            ("kept", START, 1),
            ("replaced", START, 1),
            ("gone", START, 1),
            ("moved", START, 1),
        )
    )
    changes_df = make_timestamped_df(
        spark,
        ("replaced", START, 2),
        ("gone", START, 0),
        ("moved", START, 0),
        ("moved", START + DAY, 2),
    )
    table.upsert(changes_df.withColumn("is_deleted", F.col("value") == 0))
    assert collect_sorted_rows(table.current()) == [
        ("kept", START, 1),
        ("moved", START + DAY, 2),
        ("replaced", START, 2),
    ]


def test_run_deletes_only_its_own_superseded_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "GRACE_SECONDS", 0)
    previous_run = make_totals_table(spark, tmp_path)
    current_run = make_totals_table(spark, tmp_path)
    for table in (previous_run, current_run, current_run):
        table.upsert(make_timestamped_df(spark, ("a", START, 1)))
    assert current_run.unused_folders() == current_run.snapshot(1).folders
    assert collect_sorted_rows(previous_run.current(), "value") == [(3,)]


def test_idle_writer_finds_latest_snapshot_after_old_snapshots_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "GRACE_SECONDS", 0)
    idle_writer = make_totals_table(spark, tmp_path)
    active_writer = make_totals_table(spark, tmp_path)
    for table in (idle_writer, active_writer, active_writer, active_writer):
        table.upsert(make_timestamped_df(spark, ("a", START, 1)))
    assert sorted(path.name for path in (tmp_path / "_snapshots").glob("*.json")) == [
        "1.json",
        "4.json",
    ]
    idle_writer.upsert(make_timestamped_df(spark, ("a", START, 1)))
    assert collect_sorted_rows(
        make_totals_table(spark, tmp_path).current(), "value"
    ) == [(5,)]


def test_time_range_read_prunes_date_partitions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], "value")
    table.upsert(
        values(
            spark,
            ("before", START - 1),
            ("first", START),
            ("last", START + 5),
            ("after", START + DAY),
        )
    )
    in_range_df = table.current(TimeRange(START, START + 5))
    assert collect_sorted_rows(in_range_df, "key") == [("first",), ("last",)]
    assert all("event_date=2025-03-04" in path for path in in_range_df.inputFiles())


def test_expire_dates_hides_old_partitions_and_lists_unused_folders_without_deleting(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], "value")
    table.upsert(values(spark, ("old", START - 1), ("new", START), ("undated", -1)))
    table.upsert(values(spark, ("new", START + 1)))
    unused_folders = [
        Path(row.folder)
        for row in expire_dates(spark, str(tmp_path), date(2025, 3, 4)).collect()
    ]
    assert collect_sorted_rows(table.read(), "key") == [("new",), ("undated",)]
    assert [path.parent.name for path in unused_folders] == [
        "event_date=2025-03-03",
        "event_date=2025-03-04",
    ]
    assert all(path.is_dir() for path in unused_folders)
