"""Gap-based sessionization: split each key's events into runs of activity with mergeable aggregates."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.clock import floor_to_window
from clickflow.operators.joins import look_up


class Measure(NamedTuple):
    """A per-event value and the associative aggregate function that combines those values over a run."""

    value: Column
    combine: Callable[[Column | str], Column]


@dataclass(frozen=True)
class RunRule:
    """An inactivity gap of ``gap_ms`` or more between the events of one ``key`` starts a new run.

    A run is a row with the key, ``first_ts``, ``last_ts`` and the measures. With ``split_by`` it has one row
    per value of those columns, each with the time bounds of the whole run.
    """

    key: str
    gap_ms: int
    measures: Mapping[str, Measure]
    split_by: Sequence[str] = ()

    def runs(self, events: DataFrame) -> DataFrame:
        return self.merge(self.pieces(events))

    def totals(self) -> list[Column]:
        """Return the aggregate expressions that compute a run's time bounds and measures from its events."""
        return [
            F.min("client_timestamp").alias("first_ts"),
            F.max("client_timestamp").alias("last_ts"),
            *(
                measure.combine(measure.value).alias(name)
                for name, measure in self.measures.items()
            ),
        ]

    def pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into partial runs by key and ``gap_ms`` time bucket. A bucket cannot span two runs.

        This is a regular aggregation with map-side combining, and reduces even the hottest key to one row
        per time bucket.
        """
        time_bucket = floor_to_window("client_timestamp", self.gap_ms).alias("_slice")
        return (
            events.groupBy(self.key, time_bucket, *self.split_by)
            .agg(*self.totals())
            .drop("_slice")
        )

    def merge(self, partial_runs: DataFrame) -> DataFrame:
        """Merge partial or complete runs that overlap or are less than ``gap_ms`` apart."""
        window = Window.partitionBy(self.key).orderBy("first_ts", "last_ts")
        previous_max_ts = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_run = F.coalesce(
            F.try_subtract("first_ts", previous_max_ts) < self.gap_ms, F.lit(False)
        )
        with_run_starts = partial_runs.withColumn(
            "_opens_at", F.when(~continues_run, F.col("first_ts"))
        )
        with_run_bounds = with_run_starts.withColumn(
            "first_ts", F.max("_opens_at").over(window)
        )
        if self.split_by:
            with_run_bounds = with_run_bounds.withColumn(
                "last_ts",
                F.max("last_ts").over(Window.partitionBy(self.key, "first_ts")),
            )
        return with_run_bounds.groupBy(self.key, *self.split_by, "first_ts").agg(
            F.max("last_ts").alias("last_ts"),
            *(
                measure.combine(name).alias(name)
                for name, measure in self.measures.items()
            ),
        )

    def events_of(self, runs: DataFrame, events: DataFrame) -> DataFrame:
        """Return the events that fall within one of ``runs``, joined with the columns of that run.

        A time bucket overlaps at most one run per key, so joining on key and bucket causes no fan-out.
        """
        time_buckets = F.sequence(
            floor_to_window("first_ts", self.gap_ms),
            F.col("last_ts"),
            F.lit(self.gap_ms).cast("long"),
        )
        events = events.withColumn(
            "_slice", floor_to_window("client_timestamp", self.gap_ms)
        )
        joined = look_up(
            events,
            runs.withColumn("_slice", F.explode(time_buckets)),
            [self.key, "_slice"],
            "event_id",
        )
        return joined.filter(
            F.col("client_timestamp").between(F.col("first_ts"), F.col("last_ts"))
        ).drop("_slice")
