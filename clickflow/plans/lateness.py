"""Impact analysis for watermark delays and lateness thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import arrival_delay, floor_to_day, floor_to_minute
from clickflow.functions.fields import sku, total
from clickflow.operators.events import exclude_bots, select_distinct_events
from clickflow.operators.sizing import prepare_lookup_table
from clickflow.operators.timeline import Timeline, running_max
from clickflow.rules import ALLOWED_LATENESS_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events

CANDIDATE_LIMITS_MS = (
    10 * SECOND_MS,
    MINUTE_MS,
    5 * MINUTE_MS,
    15 * MINUTE_MS,
    HOUR_MS,
)


def simulate_watermarks(
    events: DataFrame, delay_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Count the rows behind the standard and capped watermarks, treating each arrival minute as a micro-batch.

    The capped watermark, used by the streaming jobs, caps each client timestamp at its server timestamp to
    guard against clock skew.
    """
    batch_start = floor_to_minute("server_timestamp").alias("batch_start")
    batches = events.groupBy(batch_start).agg(
        F.max("client_timestamp").alias("reached"),
        F.max(F.least("client_timestamp", "server_timestamp")).alias("capped_reached"),
    )
    watermarks = Timeline.cut_by(
        batches, [], ["batch_start"], floor_to_day("batch_start")
    ).add(
        watermark=running_max(F.col("reached") - delay_ms, inclusive=False),
        capped_watermark=running_max(
            F.col("capped_reached") - delay_ms, inclusive=False
        ),
    )
    return (
        events.select(batch_start, "client_timestamp")
        .join(
            prepare_lookup_table(watermarks.rows().drop("reached", "capped_reached")),
            "batch_start",
        )
        .groupBy("batch_start")
        .agg(
            F.count("*").alias("row_count"),
            F.max("watermark").alias("watermark"),
            F.count_if(F.col("client_timestamp") < F.col("watermark")).alias(
                "behind_rows"
            ),
            F.max("capped_watermark").alias("capped_watermark"),
            F.count_if(F.col("client_timestamp") < F.col("capped_watermark")).alias(
                "capped_behind_rows"
            ),
        )
    )


def evaluate_lateness_limits(
    events: DataFrame, limits_ms: Sequence[int] = CANDIDATE_LIMITS_MS
) -> DataFrame:
    """For each lateness limit, count the late events and the sessions and product-minute windows they affect.

    A single scan keeps the delayed events and collapses all others into one row. A session or window is
    affected if its maximum delay exceeds the limit, so the same aggregation can be reused for every limit.
    """
    group_keys = F.struct(
        "session_id",
        sku().alias("sku"),
        floor_to_minute("client_timestamp").alias("minute"),
    )
    delayed = F.when(
        arrival_delay() > min(limits_ms), group_keys.withField("delay", arrival_delay())
    ).alias("delayed")
    delay_counts = truncate_lineage(
        select_distinct_events(events, delayed)
        .groupBy("delayed")
        .count()
        .select("delayed.*", "count")
    )

    def count_late_per_limit(counts: DataFrame) -> Column:
        late_counts = (
            total(F.when(F.col("delay") > limit, F.col("count"))) for limit in limits_ms
        )
        return counts.agg(F.array(*late_counts)).scalar()

    def get_max_delay_by(*key_cols: str) -> DataFrame:
        return delay_counts.groupBy(*key_cols).agg(
            F.max("delay").alias("delay"), F.lit(1).alias("count")
        )

    metrics = {
        "threshold_ms": F.lit(list(limits_ms)).cast("array<long>"),
        "late_events": count_late_per_limit(delay_counts),
        "sessions_hit": count_late_per_limit(get_max_delay_by("session_id")),
        "windows_hit": count_late_per_limit(get_max_delay_by("sku", "minute")),
    }
    summary = delay_counts.agg(F.sum("count").alias("all_events")).withColumns(metrics)
    return summary.select("all_events", F.inline(F.arrays_zip(*metrics))).select(
        "threshold_ms",
        "late_events",
        F.try_divide("late_events", "all_events").alias("late_share"),
        "sessions_hit",
        "windows_hit",
    )


@query
def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of a five-minute watermark and the number of non-bot events behind it."""
    return simulate_watermarks(exclude_bots(read_events(spark, data_dir)))


@query
def late_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five lateness limits by the number of events, sessions and windows affected."""
    return evaluate_lateness_limits(exclude_bots(read_events(spark, data_dir)))
