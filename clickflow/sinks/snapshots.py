"""Parquet tables with atomic writes, backed by versioned snapshots that list the active data folders.

::

    <table>/event_date=2025-03-04/write=<id>/part-*.parquet
    <table>/_snapshots/7.json

Spark writes and reads all the data. A change becomes visible when its snapshot file is created; a job that
fails before then leaves only orphaned folders that no snapshot references.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.session import using_settings
from clickflow.sinks.files import HadoopFileSystem

NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Above 32 folders, Spark lists files in a separate job, by default with one task per folder.
_FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "16"}

# File-open overhead dominates when writing many small files, so spread even small writes across all cores.
# Stateful streaming disables adaptive query execution (AQE), without which Spark ignores the rebalance hint.
_WRITE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
}


class IdempotencyToken(NamedTuple):
    """Identifies a write so that retrying it is a no-op. Sequence numbers must increase for each writer."""

    writer: str
    sequence: int = 0


class PartitionFolder(NamedTuple):
    """The folder holding one write's files within a date partition."""

    date: str
    write: str

    @property
    def name(self) -> str:
        return f"event_date={self.date}/write={self.write}"

    @property
    def part(self) -> int:
        """The sub-partition value. Only defined if the write was staged with ``part``."""
        return int(self.write.partition(".")[2])

    def lies_in(self, start_date: date, end_date: date) -> bool:
        return (
            self.date != NULL_DATE_PARTITION
            and start_date.isoformat() <= self.date <= end_date.isoformat()
        )


@dataclass(frozen=True)
class Snapshot:
    """Table state after a commit. ``applied`` maps each writer to its last committed sequence number."""

    version: int = 0
    schema: dict | None = None
    folders: Sequence[PartitionFolder] = ()
    applied: dict[str, int] = field(default_factory=dict)


class SnapshotTable:
    """A versioned table, optionally partitioned by the date expression ``dated_by``.

    Concurrent writers are safe on file systems where a rename cannot overwrite an existing file, such as HDFS.
    Other file systems support only one writer at a time. Readers never block.
    """

    def __init__(self, spark: SparkSession, path: str, dated_by: Column | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.dated_by = dated_by
        self._files = HadoopFileSystem(spark, self.path)
        self._head = Snapshot()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        if version is not None:
            metadata = json.loads(self._files.read_text(self._snapshot_path(version)))
            return Snapshot(
                version,
                metadata["schema"],
                [PartitionFolder(*entry) for entry in metadata["folders"]],
                metadata["applied"],
            )
        latest_version = self._newest_version()
        if latest_version != self._head.version:
            self._head = self.snapshot(latest_version)
        return self._head

    def has_applied(self, token: IdempotencyToken | None) -> bool:
        return (
            token is not None
            and self.snapshot().applied.get(token.writer, -1) >= token.sequence
        )

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_folders(self.snapshot(version).folders)

    def read_dates(
        self, start_date: date, end_date: date, version: int | None = None
    ) -> DataFrame:
        """Read an inclusive date range. Other partitions are pruned before any files are listed."""
        return self.read_folders(
            [
                folder
                for folder in self.snapshot(version).folders
                if folder.lies_in(start_date, end_date)
            ]
        )

    def read_folders(self, folders: Sequence[PartitionFolder]) -> DataFrame:
        stored_schema = self.snapshot().schema
        if stored_schema is None:
            raise FileNotFoundError(
                f"nothing has been written to the table {self.path} yet"
            )
        schema = StructType.fromJson(stored_schema)
        if not folders:
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        with using_settings(self.spark, _FILE_LISTING_CONF):
            return self.spark.read.schema(schema).parquet(
                *map(self.folder_path, folders), recursiveFileLookup=True
            )

    def append(self, df: DataFrame, token: IdempotencyToken | None = None) -> None:
        if not self.has_applied(token):
            self.commit(df.schema, self.stage(df), token=token)

    def replace_dates(
        self,
        df: DataFrame,
        start_date: date,
        end_date: date,
        part: Column | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions in an inclusive date range with ``df``, leaving other partitions untouched."""
        replaced = [
            folder
            for folder in self.snapshot().folders
            if folder.lies_in(start_date, end_date)
        ]
        added = self.stage(df, part, sorted_by)
        if not all(folder.lies_in(start_date, end_date) for folder in added):
            raise ValueError(
                f"some rows lie outside the dates {start_date} to {end_date}"
            )
        self.commit(df.schema, added, replaced)

    def expire(self, cutoff_date: date) -> list[PartitionFolder]:
        """Logically delete partitions before ``cutoff_date`` and return their folders. No files are deleted."""
        head = self.snapshot()
        expired = [
            folder
            for folder in head.folders
            if folder.lies_in(date.min, cutoff_date - timedelta(days=1))
        ]
        if expired:
            self.commit(StructType.fromJson(head.schema), [], expired)
        return expired

    def unused_folders(self) -> list[PartitionFolder]:
        """Return the folders that the latest snapshot does not reference."""
        referenced = set(self.snapshot().folders)
        dir_pairs = (
            (date_dir, write_dir)
            for date_dir in self._files.names(self.path)
            for write_dir in self._files.names(f"{self.path}/{date_dir}")
        )
        return sorted(
            {
                PartitionFolder(*(name.partition("=")[2] for name in pair))
                for pair in dir_pairs
            }
            - referenced
        )

    def stage(
        self, df: DataFrame, part: Column | None = None, sorted_by: Sequence[str] = ()
    ) -> list[PartitionFolder]:
        """Write ``df`` without committing it, optionally sub-partitioned by the integer expression ``part``.

        With ``sorted_by``, each folder's rows are rebalanced into as few files as their size allows and sorted per file.
        """
        write_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_staging/{write_id}"
        partition_date = F.coalesce(
            F.lit(self.dated_by).cast("string"), F.lit(NULL_DATE_PARTITION)
        )
        df = df.withColumn(
            "folder",
            F.concat_ws(
                ".", partition_date, F.lit(write_id), F.lit(part).cast("string")
            ),
        )
        with using_settings(df.sparkSession, _WRITE_CONF if sorted_by else {}):
            if sorted_by:
                df = df.hint("rebalance", "folder").sortWithinPartitions(
                    "folder", *sorted_by
                )
            df.write.partitionBy("folder").parquet(staging_path)
        folders = []
        for staged_dir in self._files.names(staging_path):
            folders.append(
                PartitionFolder(*staged_dir.removeprefix("folder=").split(".", 1))
            )
            self._files.move(
                f"{staging_path}/{staged_dir}", self.folder_path(folders[-1])
            )
        self._files.remove_own(staging_path)
        return sorted(folders)

    def commit(
        self,
        schema: StructType,
        added: Sequence[PartitionFolder],
        replaced: Iterable[PartitionFolder] = (),
        token: IdempotencyToken | None = None,
    ) -> int | None:
        """Atomically commit a snapshot that includes the staged ``added`` folders and drops the ``replaced`` ones.

        Returns the new version, or None if the write identified by ``token`` was already applied.
        """
        replaced = set(replaced)
        while not self.has_applied(token):
            head = self.snapshot()
            if not replaced <= set(head.folders):
                raise RuntimeError(
                    f"another writer has replaced the same folders of {self.path}"
                )
            applied = dict(head.applied)
            if token:
                applied[token.writer] = token.sequence
            folders = [
                folder for folder in head.folders if folder not in replaced
            ] + list(added)
            next_snapshot = Snapshot(
                head.version + 1, _evolve_schema(head.schema, schema), folders, applied
            )
            if self._files.create_text(
                self._snapshot_path(next_snapshot.version),
                json.dumps(vars(next_snapshot)),
            ):
                self._head = next_snapshot
                return next_snapshot.version

    def folder_path(self, folder: PartitionFolder) -> str:
        return f"{self.path}/{folder.name}"

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/_snapshots/{version}.json"

    def _newest_version(self) -> int:
        """Return the latest version. Lists the snapshot folder once, then only probes for newer versions."""
        file_names = (
            [] if self._head.version else self._files.names(f"{self.path}/_snapshots")
        )
        version = max(
            (int(name.removesuffix(".json")) for name in file_names),
            default=self._head.version,
        )
        while self._files.exists(self._snapshot_path(version + 1)):
            version += 1
        return version


def _evolve_schema(stored_schema: dict | None, incoming_schema: StructType) -> dict:
    """Merge the incoming schema into the table's. New columns are allowed and read as null in files that lack them."""
    fields = (
        {column.name: column for column in StructType.fromJson(stored_schema)}
        if stored_schema
        else {}
    )
    for column in incoming_schema.toNullable():
        if (
            fields.setdefault(column.name, column).dataType.simpleString()
            != column.dataType.simpleString()
        ):
            raise ValueError(
                f"the column {column.name} cannot change its type to {column.dataType.simpleString()}"
            )
    return StructType(list(fields.values())).jsonValue()
