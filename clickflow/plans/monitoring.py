"""Pipeline monitoring: alerts, throughput, latency and consumer lag."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import (
    arrival_delay,
    floor_to_window,
    floor_to_hour,
    floor_to_minute,
)
from clickflow.functions.fields import is_finite, total
from clickflow.operators.events import exclude_bots, select_distinct_events
from clickflow.operators.quantiles import compute_histogram_quantiles
from clickflow.operators.ranking import most_frequent
from clickflow.operators.timeline import Timeline, latest, previous
from clickflow.rules import FRESHNESS_TARGET_MS, LATENCY_QUANTILES, MINUTE_MS, SECOND_MS
from clickflow.sources.tables import read_events, read_table

CONSUMER_LAG = "kafka_consumergroup_lag"
BATCH_DURATION = "spark_batch_duration_seconds"
EVENTS_RECEIVED = "collector_events_received_total"

# An alert condition cannot be assumed to hold between samples further apart than this.
STALE_AFTER_MS = 5 * MINUTE_MS

_SECONDS_PER_MINUTE = MINUTE_MS // SECOND_MS
_SERIES_KEY = ("metric_name", "job_name", "instance_name")


class AlertRule(NamedTuple):
    """An alert rule that fires when a metric stays strictly above ``limit`` for ``duration_ms``."""

    alert_name: str
    severity: str
    metric_name: str
    limit: float
    duration_ms: int


# The pipeline's alert rules.
ALERT_RULES = (
    AlertRule("HighConsumerLag", "critical", CONSUMER_LAG, 100_000.0, 2 * MINUTE_MS),
    AlertRule("SparkBatchDelay", "warning", BATCH_DURATION, 30.0, 5 * MINUTE_MS),
)


def _filter_valid_samples(samples: DataFrame, *metric_names: str) -> DataFrame:
    return samples.filter(
        F.col("metric_name").isin(*metric_names) & is_finite("sample_value")
    )


def evaluate_alert_rules(
    samples: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return one row per continuous threshold breach that lasted long enough to fire an alert."""
    rules_array = F.array(
        *(
            F.struct(
                *(F.lit(value).alias(name) for name, value in rule._asdict().items())
            )
            for rule in rules
        )
    )
    samples_with_rules = (
        _filter_valid_samples(samples, *(rule.metric_name for rule in rules))
        .withColumn("rule", F.explode(rules_array))
        .filter(F.col("rule.metric_name") == F.col("metric_name"))
    )
    series_key = ["rule", "job_name", "instance_name"]
    scraped_ms = F.col("scraped_ms")
    is_breaching = F.col("sample_value") > F.col("rule.limit")
    continues_breach = F.col("before.is_high") & (
        scraped_ms - F.col("before.scraped_ms") <= STALE_AFTER_MS
    )
    evaluated_samples = (
        Timeline.of(samples_with_rules, series_key, ["scraped_ms"], drop_copies=True)
        .add(before=previous(F.struct(scraped_ms, is_breaching.alias("is_high"))))
        .add(started_ms=latest(F.when(continues_breach, None).otherwise(scraped_ms)))
        .rows()
    )
    breaches = (
        evaluated_samples.filter(is_breaching)
        .groupBy(*series_key, "started_ms")
        .agg(
            F.min(
                F.when(
                    scraped_ms - F.col("started_ms") >= F.col("rule.duration_ms"),
                    scraped_ms,
                )
            ).alias("fired_ms"),
            F.max(scraped_ms).alias("ended_ms"),
            F.count("*").alias("samples"),
            F.max("sample_value").alias("peak"),
        )
    )
    return breaches.filter(F.col("fired_ms").isNotNull()).select(
        "rule.alert_name",
        *series_key[1:],
        "started_ms",
        "rule.severity",
        "fired_ms",
        "ended_ms",
        "samples",
        "peak",
    )


def compute_counter_rate(
    samples: DataFrame, metric_name: str = EVENTS_RECEIVED
) -> DataFrame:
    """Compute a cumulative counter's per-minute increase across all series. A decrease is treated as a reset to zero."""
    value = F.col("sample_value")
    timeline = Timeline.of(
        _filter_valid_samples(samples, metric_name),
        _SERIES_KEY,
        ["scraped_ms"],
        drop_copies=True,
    )
    sample_pairs = (
        timeline.add(before=previous(value)).rows().filter(F.col("before").isNotNull())
    )
    is_reset = value < F.col("before")
    increase = F.sum(F.when(is_reset, value).otherwise(value - F.col("before")))
    return sample_pairs.groupBy(
        floor_to_minute("scraped_ms").alias("window_start")
    ).agg(
        increase.alias("received"),
        (increase / _SECONDS_PER_MINUTE).alias("per_second"),
        F.count_if(is_reset).alias("restarts"),
        F.count_distinct(*_SERIES_KEY).alias("series_count"),
    )


def compute_consumer_lag(samples: DataFrame) -> DataFrame:
    """Compute consumer lag per job and minute, using each instance's latest sample in that minute."""
    instance_lag = (
        _filter_valid_samples(samples, CONSUMER_LAG)
        .groupBy(
            "job_name",
            floor_to_minute("scraped_ms").alias("window_start"),
            "instance_name",
        )
        .agg(F.max_by("sample_value", "scraped_ms").alias("lag"))
    )
    job_lag = instance_lag.groupBy("job_name", "window_start").agg(
        F.count("*").alias("instances"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        most_frequent("instance_name", "lag").alias("worst_instance"),
    )
    previous_minute = (
        Window.partitionBy("job_name")
        .orderBy("window_start")
        .rangeBetween(-MINUTE_MS, -MINUTE_MS)
    )
    return job_lag.withColumn(
        "lag_change", F.col("total_lag") - F.max("total_lag").over(previous_minute)
    )


def compute_arrival_latency(events: DataFrame) -> DataFrame:
    """Compute exact client-to-collector latency percentiles per arrival hour."""
    delays = select_distinct_events(
        events,
        floor_to_hour("server_timestamp").alias("window_start"),
        arrival_delay().alias("delay"),
    )
    histogram = delays.groupBy("window_start", "delay").agg(
        F.count("*").alias("event_count")
    )
    return compute_histogram_quantiles(
        histogram,
        ["window_start"],
        "delay",
        "event_count",
        LATENCY_QUANTILES,
        total(
            F.when(F.col("delay") >= FRESHNESS_TARGET_MS, F.col("event_count"))
        ).alias("over_target"),
        total(F.when(F.col("delay") < 0, F.col("event_count"))).alias("clock_ahead"),
    )


def compute_throughput_per_minute(events: DataFrame) -> DataFrame:
    """Compute the mean and peak rows per second for each arrival minute."""
    counts_per_second = events.groupBy(
        floor_to_window("server_timestamp", SECOND_MS).alias("second")
    ).count()
    return counts_per_second.groupBy(
        floor_to_minute("second").alias("window_start")
    ).agg(
        F.sum("count").alias("row_count"),
        (F.sum("count") / _SECONDS_PER_MINUTE).alias("mean_per_second"),
        F.max("count").alias("peak_per_second"),
        most_frequent("second", "count").alias("peak_second"),
        F.count("*").cast("int").alias("active_seconds"),
    )


@query
def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag and batch duration alerts that fired."""
    return evaluate_alert_rules(read_table(spark, data_dir, "metric_samples"))


@query
def collector_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events received by the collectors per minute, accounting for counter resets."""
    return compute_counter_rate(read_table(spark, data_dir, "metric_samples"))


@query
def consumer_lag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each streaming job's consumer lag, highest-lag instance and change in lag per minute."""
    return compute_consumer_lag(read_table(spark, data_dir, "metric_samples"))


@query
def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly client-to-collector latency against the 2.5-second target."""
    return compute_arrival_latency(exclude_bots(read_events(spark, data_dir)))


@query
def throughput_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and peak events per second for each minute."""
    return compute_throughput_per_minute(read_events(spark, data_dir))
