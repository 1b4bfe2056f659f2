"""Lookups for dashboard panels, stream health and archive audits."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import lookup
from clickflow.plans.archive import archive_table, audit_dates, get_snapshot_history
from clickflow.plans.monitoring import evaluate_alert_rules
from clickflow.plans.visitors import audience_table, reach
from clickflow.streaming import dashboards
from clickflow.streaming.products import ranking_table
from clickflow.streaming.progress import (
    progress_to_metric_samples,
    read_freshness,
    read_progress,
)

_PANELS = {
    "conversion": dashboards.read_conversion,
    "countries": dashboards.read_country_traffic,
    "gmv": dashboards.read_gmv,
    "lookup_latency": dashboards.read_lookup_latency,
    "quality": dashboards.read_quality,
    "ranking": lambda spark, target: ranking_table(spark, target).current(),
    "visitors": dashboards.read_visitors,
}
PanelName = Literal[
    "conversion", "countries", "gmv", "lookup_latency", "quality", "ranking", "visitors"
]


@lookup
def dashboard_panel(
    spark: SparkSession, target: str, panel: PanelName, since_ms: int = 0
) -> DataFrame:
    """Return a panel's metric windows that start at or after ``since_ms``, newest first."""
    return (
        _PANELS[panel](spark, target)
        .filter(F.col("window_start") >= since_ms)
        .orderBy(F.desc("window_start"))
    )


@lookup
def category_reach(spark: SparkSession, target: str) -> DataFrame:
    """Estimate the daily and cumulative audience of each category from the stored HLL sketches."""
    return reach(audience_table(spark, target).current())


@lookup
def stream_batches(spark: SparkSession, progress_log: str) -> DataFrame:
    """Return the watermark, row counts and duration of each logged micro-batch, newest first."""
    return read_progress(spark, progress_log).orderBy(F.desc("started_ms"))


@lookup
def stream_alerts(spark: SparkSession, progress_log: str) -> DataFrame:
    """Return the alerts triggered by the durations and backlogs of logged micro-batches."""
    return evaluate_alert_rules(
        progress_to_metric_samples(read_progress(spark, progress_log))
    )


@lookup
def count_freshness(spark: SparkSession, target: str) -> DataFrame:
    """Return the latency from event to updated product count for each micro-batch, newest first."""
    return read_freshness(spark, target).orderBy(F.desc("batch_id"))


@lookup
def archive_audit(
    spark: SparkSession,
    archive: str,
    first: date,
    last: date,
    snapshot: int | None = None,
) -> DataFrame:
    """Summarize archived traffic for a date range, including bots, as of the latest or a given snapshot."""
    return audit_dates(archive_table(spark, archive).read_dates(first, last, snapshot))


@lookup
def archive_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return the row count per date in each snapshot of an archive."""
    return get_snapshot_history(archive_table(spark, archive))
