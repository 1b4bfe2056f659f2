"""Parquet tables with one row per key. An upsert rewrites only the partitions that contain its keys.

Tables are partitioned by date, period of the day and, if there is a lookup column, a hash bucket of that column. The
period length and bucket count are read from the session config on the first write and stay fixed for that table.
"""

from __future__ import annotations

import json
import time
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.clock import (
    MAX_TIMESTAMP_MS,
    clamped_utc_date,
    utc_date,
    integer_divide,
)
from clickflow.operators.ranking import top_n_per_group
from clickflow.rules import DAY_MS, MINUTE_MS
from clickflow.session import cached
from clickflow.sinks.snapshots import (
    NULL_DATE_PARTITION,
    PartitionFolder,
    Snapshot,
    SnapshotTable,
    IdempotencyToken,
)

PERIOD_MINUTES_SETTING = "spark.clickflow.tables.periodMinutes"
KEY_BUCKETS_SETTING = "spark.clickflow.tables.keyBuckets"

# Superseded partitions and snapshots are retained this long so that in-flight reads can finish.
GRACE_SECONDS = 3600

IS_DELETED_COL = "is_deleted"
IS_CHANGED_COL = "_is_changed"

ColumnAggregations = Mapping[str, Callable[[str], Column]]

_LONG_MAX = 2**63 - 1


class TimeRange(NamedTuple):
    """An inclusive range of epoch milliseconds from ``first`` to ``last``."""

    first: int = -_LONG_MAX - 1
    last: int = _LONG_MAX

    @classmethod
    def of(cls, rows: DataFrame, first: str, last: str | None = None) -> TimeRange:
        """Return the range covered by the given timestamp columns, or an empty range if there are no rows."""
        min_ms, max_ms = rows.agg(F.min(first), F.max(last or first)).first()
        return cls(_LONG_MAX, -_LONG_MAX) if min_ms is None else cls(min_ms, max_ms)

    def widened(self, margin_ms: int) -> TimeRange:
        return TimeRange(
            max(self.first - margin_ms, -_LONG_MAX - 1),
            min(self.last + margin_ms, _LONG_MAX),
        )


class PartitionLayout(NamedTuple):
    period_ms: int
    key_buckets: int


class KeyedTable(SnapshotTable):
    """A table with one row per ``key``, partitioned by ``time_column`` and hash-bucketed by ``looked_up_by``.

    These columns hold epoch milliseconds and strings, respectively. Set ``daily`` to partition by whole days if the
    table gains only a few rows per minute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        time_column: str,
        looked_up_by: str | None = None,
        daily: bool = False,
    ):
        super().__init__(spark, path, utc_date(time_column))
        self.key = list(key)
        self.time_column = time_column
        self.looked_up_by = looked_up_by
        self.daily = daily
        self._written_here: set[PartitionFolder] = set()
        self._committed_here: int | None = None
        self._replaced: deque[tuple[float, str]] = deque()
        self._looked_at = time.monotonic()

    def current(
        self, time_range: TimeRange | None = None, among: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the rows in ``time_range`` whose ``looked_up_by`` value is in ``among``, pruning other partitions."""
        layout = self._layout()
        buckets = (
            None
            if among is None
            else {self._bucket_no(value, layout) for value in among}
        )
        rows = self.read_folders(
            self._folders(layout, time_range or TimeRange(), buckets)
        )
        rows = (
            rows
            if time_range is None
            else rows.filter(F.col(self.time_column).between(*time_range))
        )
        return (
            rows
            if among is None
            else rows.filter(F.col(self.looked_up_by).isin(*among))
        )

    def widening_spans(self) -> list[TimeRange]:
        """Return time ranges covering the latest 1, 4, 16, ... dates with data, followed by an unbounded range."""
        dates = sorted(
            {partition.date for partition in self.snapshot().folders}
            - {NULL_DATE_PARTITION},
            reverse=True,
        )
        start_dates = (
            date.fromisoformat(dates[4**step - 1])
            for step in range((len(dates).bit_length() + 1) // 2)
        )
        return [
            *(
                TimeRange(first=(start - clamped_utc_date(0)).days * DAY_MS)
                for start in start_dates
            ),
            TimeRange(),
        ]

    def upsert(
        self,
        changes: DataFrame,
        token: IdempotencyToken | None = None,
        notify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert ``changes``, which must be unique by key. ``notify`` receives the changed rows as they will be stored.

        A row with ``is_deleted`` set to true is a tombstone: it deletes its key and must have the stored row's
        timestamp. To change a key's timestamp, pass a tombstone together with the new row.
        """
        if self.has_applied(token):
            return
        layout = self._layout(fix=True)
        has_rows = bool(self.snapshot().folders)
        with cached(changes) if has_rows or notify else nullcontext():
            affected_partitions = self._touched(changes, layout) if has_rows else []
            rows = changes.withColumn(IS_CHANGED_COL, F.lit(True))
            if affected_partitions:
                existing_rows = self.read_folders(affected_partitions).withColumn(
                    IS_CHANGED_COL, F.lit(False)
                )
                rows = self._combine(
                    existing_rows.unionByName(rows, allowMissingColumns=True)
                )
            if notify:
                notify(rows.filter(IS_CHANGED_COL).drop(IS_CHANGED_COL))
            rows = (
                rows.filter(~F.col(IS_DELETED_COL).eqNullSafe(True))
                if IS_DELETED_COL in rows.columns
                else rows
            )
            rows = rows.drop(IS_CHANGED_COL, IS_DELETED_COL)
            staged_partitions = self.stage(rows, self._part(layout), sorted_by=self.key)
        if version := self.commit(
            rows.schema, staged_partitions, affected_partitions, token
        ):
            self._remove_outlived(version, staged_partitions, affected_partitions)

    def replace_dates(self, rows: DataFrame, first: date, last: date) -> None:
        super().replace_dates(
            rows, first, last, self._part(self._layout(fix=True)), self.key
        )

    def _remove_outlived(
        self,
        version: int,
        written: list[PartitionFolder],
        replaced: list[PartitionFolder],
    ) -> None:
        """Delete superseded partitions and snapshots once their grace period has elapsed.

        A run deletes only what it wrote itself. ``expire_dates`` lists the other partitions.
        """
        stale_paths = [
            self.folder_path(partition)
            for partition in self._written_here.intersection(replaced)
        ]
        if self._committed_here:
            stale_paths.append(self._snapshot_path(self._committed_here))
        self._replaced.extend((time.monotonic(), path) for path in stale_paths)
        self._written_here, self._committed_here = (
            self._written_here.difference(replaced).union(written),
            version,
        )
        while (
            self._replaced and time.monotonic() - self._replaced[0][0] >= GRACE_SECONDS
        ):
            self._files.remove_own(self._replaced.popleft()[1])

    def _newest_version(self) -> int:
        """Return the latest snapshot version.

        Re-lists the directory after a long idle period, as the snapshots after the cached one may have been deleted.
        """
        if time.monotonic() - self._looked_at >= GRACE_SECONDS / 2:
            self._head = Snapshot()
        self._looked_at = time.monotonic()
        return super()._newest_version()

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, preferring changes over existing rows, then upserts over tombstones."""
        order_by = [
            F.desc(IS_CHANGED_COL),
            *([IS_DELETED_COL] if IS_DELETED_COL in rows.columns else []),
        ]
        return top_n_per_group(rows, self.key, order_by, 1, "_place").drop("_place")

    def _touched(
        self, changes: DataFrame, layout: PartitionLayout
    ) -> list[PartitionFolder]:
        partition_date = F.coalesce(
            self.dated_by.cast("string"), F.lit(NULL_DATE_PARTITION)
        )
        partition_keys = set(
            map(
                tuple,
                changes.select(partition_date, self._part(layout)).distinct().collect(),
            )
        )
        return [
            partition
            for partition in self.snapshot().folders
            if (partition.date, partition.part) in partition_keys
        ]

    def _key_buckets(self, changes: DataFrame, layout: PartitionLayout) -> set[int]:
        return {
            bucket
            for (bucket,) in changes.select(self._bucket(layout)).distinct().collect()
        }

    def _folders(
        self, layout: PartitionLayout, time_range: TimeRange, buckets: set[int] | None
    ) -> list[PartitionFolder]:
        bounds = (min(max(ts, 0), MAX_TIMESTAMP_MS) for ts in time_range)
        first, last = (
            (clamped_utc_date(ts).isoformat(), ts % DAY_MS // layout.period_ms)
            for ts in bounds
        )
        matching_partitions = []
        for partition in self.snapshot().folders:
            period, bucket = divmod(partition.part, layout.key_buckets)
            is_in_range = (
                partition.date == NULL_DATE_PARTITION
                or first <= (partition.date, period) <= last
            )
            if is_in_range and (buckets is None or bucket in buckets):
                matching_partitions.append(partition)
        return matching_partitions

    def _part(self, layout: PartitionLayout) -> Column:
        period = integer_divide(
            F.pmod(F.zeroifnull(self.time_column), F.lit(DAY_MS)), layout.period_ms
        )
        return period * layout.key_buckets + self._bucket(layout)

    def _bucket(self, layout: PartitionLayout) -> Column:
        return (
            F.zeroifnull(F.crc32(self.looked_up_by)) % layout.key_buckets
            if self.looked_up_by
            else F.lit(0)
        )

    def _bucket_no(self, value: str, layout: PartitionLayout) -> int:
        return zlib.crc32(value.encode()) % layout.key_buckets

    def _new_layout(self) -> PartitionLayout:
        period_ms = (
            DAY_MS
            if self.daily
            else int(self.spark.conf.get(PERIOD_MINUTES_SETTING, "360")) * MINUTE_MS
        )
        return PartitionLayout(
            period_ms,
            (
                int(self.spark.conf.get(KEY_BUCKETS_SETTING, "4"))
                if self.looked_up_by
                else 1
            ),
        )

    def _layout(self, fix: bool = False) -> PartitionLayout:
        path = f"{self.path}/_layout.json"
        if not self._files.exists(path):
            if not fix:
                return self._new_layout()
            self._files.create_text(path, json.dumps(self._new_layout()._asdict()))
        return PartitionLayout(**json.loads(self._files.read_text(path)))


class AggregateTable(KeyedTable):
    """A keyed table that merges upserts into the stored row, using each column's associative aggregate in ``totals``.

    Merging is order-independent, so late-arriving rows are always counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        totals: ColumnAggregations,
        time_column: str,
        **filing,
    ):
        super().__init__(spark, path, key, time_column, **filing)
        self.totals = totals

    def _combine(self, rows: DataFrame) -> DataFrame:
        aggregations = {**self.totals, IS_CHANGED_COL: F.max}
        return rows.groupBy(*self.key).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    def _touched(
        self, changes: DataFrame, layout: PartitionLayout
    ) -> list[PartitionFolder]:
        if self.time_column in self.key:
            return super()._touched(changes, layout)
        return self._folders(layout, TimeRange(), self._key_buckets(changes, layout))
