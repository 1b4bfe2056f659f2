"""Delivery metrics for the topic that feeds the streaming jobs: stalls and redelivery delays.

A delivery is an event plus ``delivered_ms``, the time it reached the jobs. An event's earliest delivery is its
first delivery. All others are redeliveries, even if they have the same timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import floor_to_minute
from clickflow.functions.fields import is_type
from clickflow.operators.joins import look_up
from clickflow.rules import CHECKOUT, HOUR_MS, MINUTE_MS
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_table

CANDIDATE_HORIZONS_MS = (MINUTE_MS, 5 * MINUTE_MS, 30 * MINUTE_MS, HOUR_MS, 2 * HOUR_MS)


def summarize_deliveries_per_minute(
    deliveries: DataFrame, stall_threshold_ms: int = MINUTE_MS
) -> DataFrame:
    """Summarize deliveries, redeliveries and first-delivery latency per minute of delivery time.

    Latency runs from arrival at the collector to first delivery. An event is stalled if its latency exceeds
    ``stall_threshold_ms``. ``max_held_ms`` is null for minutes that contain only redeliveries.
    """
    minute = floor_to_minute("delivered_ms").alias("window_start")
    latency_ms = F.try_subtract("delivered_ms", "arrived_ms")
    first_deliveries = deliveries.groupBy("event_id").agg(
        F.min("delivered_ms").alias("delivered_ms"),
        F.min("server_timestamp").alias("arrived_ms"),
    )
    first_delivery_stats = first_deliveries.groupBy(minute).agg(
        F.count("*").alias("new_events"),
        F.count_if(latency_ms > stall_threshold_ms).alias("stalled_events"),
        F.max(latency_ms).alias("max_held_ms"),
    )
    delivery_counts = deliveries.groupBy(minute).agg(F.count("*").alias("deliveries"))
    return delivery_counts.join(first_delivery_stats, "window_start", "left").select(
        "window_start",
        "deliveries",
        (F.col("deliveries") - F.zeroifnull("new_events")).alias("redeliveries"),
        F.zeroifnull("stalled_events").alias("stalled_events"),
        "max_held_ms",
    )


def evaluate_dedup_horizons(
    deliveries: DataFrame, horizons_ms: Sequence[int] = CANDIDATE_HORIZONS_MS
) -> DataFrame:
    """Count redeliveries that lag the first delivery by more than each horizon, and how many are checkouts.

    Only duplicated events are joined back. The result is empty if there are none.
    """
    event_stats = deliveries.groupBy("event_id").agg(
        F.min("delivered_ms").alias("first_ms"), F.count("*").alias("copies")
    )
    duplicated_events = truncate_lineage(event_stats.filter(F.col("copies") > 1))
    total_redeliveries = duplicated_events.agg(F.sum(F.col("copies") - 1)).scalar()
    projected = deliveries.select(
        "event_id",
        "delivery_id",
        "delivered_ms",
        is_type(CHECKOUT).alias("is_checkout"),
    )
    matched_deliveries = look_up(
        projected, duplicated_events.drop("copies"), ["event_id"], "delivery_id"
    )
    is_missed = F.try_subtract("delivered_ms", "first_ms") > F.col("horizon_ms")
    return (
        matched_deliveries.withColumn(
            "horizon_ms", F.explode(F.lit(sorted(set(horizons_ms))).cast("array<long>"))
        )
        .groupBy("horizon_ms")
        .agg(
            F.count_if(is_missed).alias("missed_copies"),
            F.count_if(is_missed & F.col("is_checkout")).alias("missed_checkouts"),
        )
        .withColumn("missed_share", F.col("missed_copies") / total_redeliveries)
    )


@query
def delivery_health_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stalls and redeliveries per minute, including bots, to show what streaming jobs must tolerate."""
    return summarize_deliveries_per_minute(
        read_table(spark, data_dir, "event_deliveries")
    )


@query
def dedup_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five deduplication horizons by missed duplicates, to show how long consumers must retain event IDs."""
    return evaluate_dedup_horizons(read_table(spark, data_dir, "event_deliveries"))
