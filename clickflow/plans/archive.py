"""The event archive: date-partitioned Parquet, with loads, merges, compaction, audits and backfills."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, query
from clickflow.functions.agents import is_bot_user_agent
from clickflow.functions.clock import floor_to_day, utc_date
from clickflow.functions.fields import sku
from clickflow.operators.events import exclude_bots, deduplicate_events
from clickflow.operators.messages import decode, has_fields
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.sizing import prepare_lookup_table, repartition_small_input
from clickflow.plans.products import product_counts, product_counts_table
from clickflow.schemas import REQUIRED_FIELDS, EVENT_SCHEMA, MESSAGE_SCHEMA
from clickflow.session import truncate_lineage, using_settings, new_work_dir
from clickflow.sinks.keyed import TimeRange, AggregateTable
from clickflow.sinks.snapshots import (
    NULL_DATE_PARTITION,
    PartitionFolder,
    SnapshotTable,
    IdempotencyToken,
)
from clickflow.sources.tables import create_local_df, read_events, read_rows, read_table

TARGET_FILE_BYTES = 128 * 1024 * 1024
DEFAULT_FIRST_DATE = date(2025, 3, 4)
DEFAULT_LAST_DATE = date(2025, 3, 5)

_DAILY_LOAD_WRITER_PREFIX = "load of day "
_LOG_POSITION_COLUMNS = ["topic_partition", "message_offset"]

_DATES_PER_WRITE = 128
_SPLITS_PER_FILE = 8
_MIN_SPLIT_BYTES = 1024
_COMPACTION_CONF = {
    # Input splits are assigned to output files by count, so they must be similar in size.
    "spark.sql.files.openCostInBytes": "0",
    # Spark would otherwise run a union of single partitions as one task.
    "spark.sql.unionOutputPartitioning": "false",
}


def archive_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, dated_by=F.col("event_date"))


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("client_timestamp"))


def load_daily(events: DataFrame, archive: SnapshotTable) -> None:
    """Load each new arrival day as a separate snapshot, in ascending order.

    Events are written in one pass regardless of how many days they span; only the commits are per day. Late
    events for days that are already loaded are committed first, in one additional snapshot.
    """
    arrival_day = floor_to_day("server_timestamp")
    loaded_days = _get_loaded_days(archive)
    new_events = with_event_date(events.filter(~arrival_day.isin(loaded_days)))
    if not (
        loaded_day_events := events.filter(arrival_day.isin(loaded_days))
    ).isEmpty():
        archived = archive.read().filter(
            F.col("server_timestamp").between(
                *TimeRange.of(loaded_day_events, "server_timestamp")
            )
        )
        if late_folders := archive.stage(
            with_event_date(loaded_day_events.join(archived, "event_id", "left_anti"))
        ):
            archive.commit(new_events.schema, late_folders)
    folders_by_day: dict[int, list[PartitionFolder]] = {}
    for folder in archive.stage(new_events, part=arrival_day):
        folders_by_day.setdefault(folder.part, []).append(folder)
    for day in sorted(folders_by_day):
        archive.commit(
            new_events.schema,
            folders_by_day[day],
            token=IdempotencyToken(f"{_DAILY_LOAD_WRITER_PREFIX}{day}"),
        )
    if not archive.snapshot().version:
        archive.commit(new_events.schema, [])


def _get_loaded_days(archive: SnapshotTable, version: int | None = None) -> list[int]:
    writers = archive.snapshot(version).applied
    return [
        int(writer.removeprefix(_DAILY_LOAD_WRITER_PREFIX))
        for writer in writers
        if writer.startswith(_DAILY_LOAD_WRITER_PREFIX)
    ]


def get_snapshot_history(archive: SnapshotTable) -> DataFrame:
    """Return row counts per snapshot and date. Snapshots share folders, so each folder is counted only once."""
    folder_entries, previous_folders, all_folders = [], set(), set()
    for version in range(1, archive.snapshot().version + 1):
        current_folders = set(archive.snapshot(version).folders)
        last_day = max(_get_loaded_days(archive, version), default=None)
        folder_entries += [
            (
                version,
                last_day,
                folder.name,
                folder in current_folders,
                folder in previous_folders,
            )
            for folder in current_folders | previous_folders
        ]
        previous_folders, all_folders = current_folders, all_folders | current_folders
    ddl = (
        "snapshot_no int, loaded_day long, folder string, is_in boolean, was_in boolean"
    )
    folder_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -3), "/", 2
    )
    archived = archive.read_folders(sorted(all_folders))
    row_counts = archived.groupBy(
        (folder_name if all_folders else F.lit("")).alias("folder"), "event_date"
    ).count()

    def count_rows_if(flag_column: str) -> Column:
        return F.sum(F.when(F.col(flag_column), F.col("count")).otherwise(0))

    return (
        row_counts.join(create_local_df(archive.spark, folder_entries, ddl), "folder")
        .groupBy("snapshot_no", "event_date", "loaded_day")
        .agg(
            count_rows_if("is_in").alias("row_count"),
            (count_rows_if("is_in") - count_rows_if("was_in")).alias("added_rows"),
        )
    )


def compact(
    archive: SnapshotTable,
    folders: Sequence[PartitionFolder],
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact ``folders`` into a few large files per date and return each date's file count before and after.

    The new files replace the old ones in a single commit, and only after verifying that each date's row count and
    checksum are unchanged. Earlier snapshots still reference the old files.
    """
    if not folders:
        return create_local_df(
            archive.spark, [], "event_date date, files_before long, files_after long"
        )
    archived = archive.read_folders(folders)
    stats_before = prepare_lookup_table(
        _compute_partition_stats(archived).toDF(
            "day", "bytes", "files_before", "content_before"
        )
    )
    file_count = F.least("files_before", F.ceil(F.col("bytes") / file_bytes))
    partition_value = F.coalesce(
        F.col("day").cast("string"), F.lit(NULL_DATE_PARTITION)
    )
    staged_folders = _rewrite_partitions(
        archive,
        folders,
        dict(stats_before.select(partition_value, file_count).collect()),
        file_bytes,
    )

    stats_after = _compute_partition_stats(archive.read_folders(staged_folders)).toDF(
        "event_date", "new_bytes", "files_after", "content_after"
    )
    report = truncate_lineage(
        stats_after.join(stats_before, F.col("event_date").eqNullSafe(F.col("day")))
    )
    if (
        report.filter(F.col("content_before") == F.col("content_after")).count()
        != stats_before.count()
    ):
        raise RuntimeError(
            f"compaction would change the rows of {archive.path}; nothing was replaced"
        )
    archive.commit(archived.schema, staged_folders, replaced=folders)
    return report.select("event_date", "files_before", "files_after")


def _rewrite_partitions(
    archive: SnapshotTable,
    folders: Sequence[PartitionFolder],
    file_counts: Mapping[str, int],
    file_bytes: int,
) -> list[PartitionFolder]:
    """Stage each date with its target file count, without a shuffle. Each task reads only its output file's rows."""
    folders_by_date: dict[str, list[PartitionFolder]] = {}
    for folder in folders:
        folders_by_date.setdefault(folder.date, []).append(folder)
    days, staged_folders = sorted(file_counts), []
    split_bytes = max(file_bytes // _SPLITS_PER_FILE, _MIN_SPLIT_BYTES)
    with using_settings(
        archive.spark,
        {**_COMPACTION_CONF, "spark.sql.files.maxPartitionBytes": str(split_bytes)},
    ):
        for start in range(0, len(days), _DATES_PER_WRITE):
            batch_days = days[start : start + _DATES_PER_WRITE]
            coalesced_dfs = (
                archive.read_folders(folders_by_date[day]).coalesce(file_counts[day])
                for day in batch_days
            )
            staged_folders += archive.stage(reduce(DataFrame.union, coalesced_dfs))
    return staged_folders


def _compute_partition_stats(df: DataFrame) -> DataFrame:
    """Return each date's size in bytes, file count and order-independent fingerprint (row count and checksum)."""
    columns = [
        F.map_entries(name) if dtype.startswith("map") else F.col(name)
        for name, dtype in df.dtypes
    ]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    file_stats = df.groupBy(
        "event_date", "_metadata.file_path", "_metadata.file_size"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    )
    fingerprint = F.struct(
        F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum")
    )
    return file_stats.groupBy("event_date").agg(
        F.sum("file_size"), F.count("*"), fingerprint
    )


def merge_messages(
    messages: DataFrame, archive: SnapshotTable, unusable: SnapshotTable
) -> None:
    """Insert new events from ``messages`` into the archive and quarantine invalid messages in ``unusable``.

    The merge is idempotent for both tables. Event IDs are checked against the whole archive, because a replayed
    event may have a different date than its archived duplicate; this check reads only the ID column.
    """
    decoded = decode(messages)
    is_valid = has_fields(REQUIRED_FIELDS)
    new_events = decoded.filter(is_valid).join(archive.read(), "event_id", "left_anti")
    deduplicated = top_n_per_group(
        new_events, ["event_id"], ["broker_time", *_LOG_POSITION_COLUMNS], 1
    )
    archive.append(
        with_event_date(
            deduplicated.select(*EVENT_SCHEMA.names, F.lit("topic").alias("origin"))
        )
    )

    invalid_messages = decoded.filter(~is_valid).select(*MESSAGE_SCHEMA.names)
    if unusable.snapshot().version:
        invalid_messages = invalid_messages.join(
            unusable.read(), _LOG_POSITION_COLUMNS, "left_anti"
        )
    unusable.append(invalid_messages)


def audit_dates(archived: DataFrame) -> DataFrame:
    """Count rows, bot rows, distinct users and distinct IP addresses per date and event type."""
    visitor_counts = archived.groupBy(
        "event_date", "event_type", "user_id", "ip_address"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_bot_user_agent()).alias("bot_rows"),
    )
    return visitor_counts.groupBy("event_date", "event_type").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("bot_rows").alias("bot_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ip_address").alias("addresses"),
    )


def backfill_product_counts(
    archive: SnapshotTable, counts_table: AggregateTable, first: date, last: date
) -> None:
    """Recompute product counts for the given dates from the archive, excluding bots, and overwrite only those dates.

    The backfill includes late events, so dead letters for these dates must be reconciled before it runs, not after.
    """
    events = exclude_bots(archive.read_dates(first, last)).filter(
        utc_date("client_timestamp").between(first, last)
    )
    counts_table.replace_dates(
        product_counts(events, salted="salt_bucket" in counts_table.key), first, last
    )


@batch_job
def load_archive(spark: SparkSession, events: str, archive: str) -> None:
    """Load each new arrival day of ``events`` as a snapshot. A day is loaded once, so it must be complete."""
    load_daily(read_rows(spark, events, EVENT_SCHEMA), archive_table(spark, archive))


@batch_job
def compact_archive(
    spark: SparkSession,
    archive: str,
    first: date = date.min,
    last: date = date.max,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files in a date range and in the null-date partition."""
    table = archive_table(spark, archive)
    folders = [
        folder
        for folder in table.snapshot().folders
        if folder.date == NULL_DATE_PARTITION or folder.lies_in(first, last)
    ]
    return compact(table, folders, file_bytes)


@batch_job
def merge_into_archive(
    spark: SparkSession, messages: str, archive: str, unusable: str
) -> None:
    """Merge messages replayed from the raw topic into the archive, inserting only missing events."""
    merge_messages(
        read_rows(spark, messages, MESSAGE_SCHEMA),
        archive_table(spark, archive),
        SnapshotTable(spark, unusable),
    )


@batch_job
def replay_product_counts(
    spark: SparkSession,
    archive: str,
    target: str,
    first: date,
    last: date,
    salted: bool = False,
) -> None:
    """Backfill product counts for a date range, e.g. after a bot filter fix, overwriting only those dates."""
    backfill_product_counts(
        archive_table(spark, archive),
        product_counts_table(spark, target, salted),
        first,
        last,
    )


@batch_job
def expire_dates(spark: SparkSession, table: str, before: date) -> DataFrame:
    """Expire date partitions earlier than ``before`` from any table maintained by a job.

    Returns all unreferenced folders, including replaced ones, for the owner to delete while no job is writing.
    """
    snapshot_table = SnapshotTable(spark, table)
    snapshot_table.expire(before)
    return create_local_df(
        spark,
        [
            [snapshot_table.folder_path(folder)]
            for folder in snapshot_table.unused_folders()
        ],
        "folder string",
    )


def create_archive(spark: SparkSession, events: DataFrame) -> SnapshotTable:
    """Create an archive of ``events`` in the shared work directory."""
    archive = archive_table(spark, new_work_dir(spark, "archive"))
    archive.append(with_event_date(events))
    return archive


@query
def archive_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = DEFAULT_FIRST_DATE,
    last: date = DEFAULT_LAST_DATE,
) -> DataFrame:
    """Audit a range of archived dates, including bot traffic."""
    return audit_dates(
        create_archive(spark, read_events(spark, data_dir)).read_dates(first, last)
    )


@query
def archive_merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events after merging in messages replayed from the raw topic."""
    archive = create_archive(spark, deduplicate_events(read_events(spark, data_dir)))
    quarantine_table = SnapshotTable(spark, new_work_dir(spark, "unusable_messages"))
    merge_messages(
        repartition_small_input(read_table(spark, data_dir, "topic_messages")),
        archive,
        quarantine_table,
    )
    origin = F.coalesce("origin", F.lit("archive")).alias("origin")
    return archive.read().select(
        "event_id",
        origin,
        "user_id",
        "event_type",
        "client_timestamp",
        sku().alias("sku"),
    )


@query
def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each archived date after every daily load."""
    archive = archive_table(spark, new_work_dir(spark, "archive"))
    load_daily(read_events(spark, data_dir), archive)
    return get_snapshot_history(archive)
