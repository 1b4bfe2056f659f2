"""Running aggregates over each key's ordered rows, without sending a hot key to a single task.

Regular keys use a standard window function. A hot key is split into chunks of consecutive rows, which are
scanned in parallel; one summary row per chunk then carries the running value from chunk to chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickflow.operators.hot_keys import find_hot_keys

_CHUNK_COL = "_chunk"


@dataclass(frozen=True)
class _ScanAggregator:
    """An associative operation for a chunked scan: its window function, chunk aggregate and carry merge."""

    over_frame: Callable[[Column], Column]
    over_chunk: Callable[[Column, Column, bool], Column]
    with_carry: Callable[[Column, Column], Column]


def _nearest_non_null_in_chunk(value: Column, place: Column, backward: bool) -> Column:
    return (F.min_by if backward else F.max_by)(value, F.when(value.isNotNull(), place))


_SUM = _ScanAggregator(
    F.sum,
    lambda value, *_: F.sum(value),
    lambda local, carry: F.coalesce(local + carry, local, carry),
)
_MAX = _ScanAggregator(F.max, lambda value, *_: F.max(value), F.greatest)
_MIN = _ScanAggregator(F.min, lambda value, *_: F.min(value), F.least)
_NEAREST_NON_NULL = _ScanAggregator(
    lambda value: F.last(value, ignorenulls=True),
    _nearest_non_null_in_chunk,
    F.coalesce,
)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate up to each row. Nulls are ignored; the result is null if there are no non-null values."""

    value: Column
    fold: _ScanAggregator
    inclusive: bool
    backward: bool = False

    def frame(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if self.inclusive else -1
        )

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        return self.fold.over_frame(self.value).over(
            self.frame(partition_cols, order_cols)
        )


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, _SUM, inclusive)


def running_count(condition: Column) -> RunningAggregate:
    """Count the rows that match ``condition``, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_row_number() -> RunningAggregate:
    """Number the rows within each key, starting at 1."""
    return running_sum(F.lit(1))


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, _MAX, inclusive)


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, _MIN, inclusive)


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(value, _NEAREST_NON_NULL, inclusive=True)


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value strictly before the current row."""
    return RunningAggregate(value, _NEAREST_NON_NULL, inclusive=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return the first non-null value strictly after the current row."""
    return RunningAggregate(value, _NEAREST_NON_NULL, inclusive=False, backward=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``, which must be unique within each key."""

    key: Sequence[str]
    order: Sequence[str]
    _ordinary: DataFrame | None
    _chunked: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        drop_copies: bool = False,
    ) -> Timeline:
        """Build a timeline from ``df``, splitting any hot keys into chunks.

        ``drop_copies`` removes duplicate rows; for regular keys this reuses the shuffle that the window needs anyway.
        """
        split_plan = find_hot_keys(df, key_cols, order_cols)
        unchunked, chunked = df, None
        if split_plan:
            unchunked = df.filter(~split_plan.holds_row)
            chunked = df.filter(split_plan.holds_row)
            chunked = (chunked.distinct() if drop_copies else chunked).withColumn(
                _CHUNK_COL, split_plan.chunk
            )
        return cls(
            key_cols,
            order_cols,
            unchunked.repartition(*key_cols).distinct() if drop_copies else unchunked,
            chunked,
        )

    @classmethod
    def cut_by(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        chunk: Column,
    ) -> Timeline:
        """Build a timeline from chunks that are known to be small, such as the days of a per-minute series."""
        return cls(key_cols, order_cols, None, df.withColumn(_CHUNK_COL, chunk))

    def add(
        self, within: Sequence[str] = (), **aggregates: RunningAggregate
    ) -> Timeline:
        """Add running aggregate columns, partitioned by the key and any ``within`` columns."""
        partition_cols = [*self.key, *within]
        window_exprs = {
            name: agg.over(partition_cols, self.order)
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            _ordinary=(
                None
                if self._ordinary is None
                else self._ordinary.withColumns(window_exprs)
            ),
            _chunked=(
                None
                if self._chunked is None
                else self._scan_chunks(partition_cols, aggregates)
            ),
        )

    def rows(self) -> DataFrame:
        if self._chunked is None:
            return self._ordinary
        chunked = self._chunked.drop(_CHUNK_COL)
        return (
            chunked if self._ordinary is None else self._ordinary.unionByName(chunked)
        )

    def _scan_chunks(
        self, partition_cols: Sequence[str], aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        chunk_cols = [*partition_cols, _CHUNK_COL]
        sort_key = F.struct(*self.order)
        summaries = self._chunked.groupBy(*chunk_cols).agg(
            *(
                agg.fold.over_chunk(agg.value, sort_key, agg.backward).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_exprs = (
            replace(agg, value=F.col(name), inclusive=False)
            .over(partition_cols, [_CHUNK_COL])
            .alias(name)
            for name, agg in aggregates.items()
        )
        carries = summaries.select(
            F.struct(*chunk_cols).alias("_of_chunk"),
            F.struct(*carry_exprs).alias("_carry"),
        )
        # Using the same struct as join key and window partition key takes a single shuffle and is null-safe.
        running_exprs = {
            name: agg.fold.with_carry(
                agg.over(["_of_chunk"], self.order), F.col("_carry")[name]
            )
            for name, agg in aggregates.items()
        }
        joined = self._chunked.withColumn("_of_chunk", F.struct(*chunk_cols)).join(
            carries, "_of_chunk", "left"
        )
        return joined.withColumns(running_exprs).drop("_of_chunk", "_carry")
