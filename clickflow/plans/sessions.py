"""Sessionization: split each user's events into sessions at inactivity gaps of 30 minutes or more."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import floor_to_day, floor_to_minute, integer_divide
from clickflow.functions.fields import is_type, with_event_order
from clickflow.operators.events import (
    exclude_bots,
    select_distinct_events,
    build_timeline,
)
from clickflow.operators.quantiles import compute_histogram_quantiles
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.runs import Measure, RunRule
from clickflow.operators.timeline import latest, previous, running_count, next_non_null
from clickflow.rules import CHECKOUT, DAY_MS, MINUTE_MS, SECOND_MS, SESSION_GAP_MS
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events

FAST_GAP_MS = 500


def activity_measures() -> dict[str, Measure]:
    return {
        "event_count": Measure(F.lit(1), F.sum),
        "is_purchased": Measure(is_type(CHECKOUT), F.max),
    }


def first_session_id() -> Measure:
    return Measure(with_event_order(F.col("session_id")), F.min)


def session_columns() -> list[Column]:
    """Return the output columns for sessions aggregated with ``activity_measures`` and an ``opening`` measure."""
    return [
        F.col("first_ts").alias("session_start_ts"),
        F.col("opening.value").alias("session_id"),
        integer_divide(F.col("last_ts") - F.col("first_ts"), SECOND_MS)
        .cast("int")
        .alias("session_duration_sec"),
        F.col("event_count").cast("int"),
        F.col("is_purchased"),
    ]


def build_user_sessions(events: DataFrame) -> DataFrame:
    rule = RunRule(
        "user_id",
        SESSION_GAP_MS,
        {**activity_measures(), "opening": first_session_id()},
    )
    sessions = rule.runs(
        select_distinct_events(
            events, "user_id", "client_timestamp", "event_type", "session_id"
        )
    )
    return sessions.select("user_id", *session_columns())


def get_recent_sessions(sessions: DataFrame, max_per_user: int = 5) -> DataFrame:
    """Return each user's latest sessions, ranked newest first.

    Accepts the output of ``build_user_sessions`` or the streaming job's session table.
    """
    return top_n_per_group(
        sessions, ["user_id"], [F.desc("session_start_ts")], max_per_user, "recency"
    ).select(
        "user_id",
        "recency",
        "session_id",
        "session_start_ts",
        "session_duration_sec",
        "event_count",
        "is_purchased",
    )


def build_page_history(events: DataFrame) -> DataFrame:
    """Return one row per page visit, with its session, step number within the session and dwell time."""
    event_ts = F.col("client_timestamp")
    has_page = F.col("page_url").isNotNull()
    is_session_start = F.coalesce(
        event_ts - F.col("previous_ts") >= SESSION_GAP_MS, F.lit(True)
    )
    session_start = F.struct(
        event_ts.alias("ts"),
        (F.col("pages_so_far") - has_page.cast("int")).alias("pages_before"),
    )
    sessionized_events = (
        build_timeline(events, ["user_id"], "page_url")
        .add(previous_ts=previous(event_ts), pages_so_far=running_count(has_page))
        .add(
            session=latest(F.when(is_session_start, session_start)),
            next_session_ts=next_non_null(F.when(is_session_start, event_ts)),
            next_page_ts=next_non_null(F.when(has_page, event_ts)),
        )
        .rows()
    )
    in_same_session = F.coalesce(
        F.col("next_page_ts") < F.col("next_session_ts"), F.lit(True)
    )
    return sessionized_events.filter(has_page).select(
        "event_id",
        "user_id",
        F.col("session.ts").alias("session_start_ts"),
        (F.col("pages_so_far") - F.col("session.pages_before")).alias("step_no"),
        "page_url",
        F.when(in_same_session, F.col("next_page_ts") - event_ts).alias("dwell_ms"),
    )


def compute_event_gap_stats(events: DataFrame) -> DataFrame:
    """Compute statistics on the gaps between each user's consecutive events.

    The exact median holds a user's distinct gap values in memory. Their sum cannot exceed the time range of
    the data, so there are fewer than two million even over fifty years.
    """
    event_ts = F.col("client_timestamp")
    gap_ms = event_ts - F.col("previous_ts")
    timeline_rows = (
        build_timeline(events, ["user_id"]).add(previous_ts=previous(event_ts)).rows()
    )
    return timeline_rows.groupBy("user_id").agg(
        F.count(gap_ms).alias("gaps"),
        F.min(gap_ms).alias("min_gap_ms"),
        F.median(gap_ms).alias("median_gap_ms"),
        F.max(gap_ms).alias("max_gap_ms"),
        F.count_if(gap_ms < FAST_GAP_MS).alias("fast_gaps"),
        F.count_if(gap_ms >= SESSION_GAP_MS).alias("session_breaks"),
    )


def compute_daily_session_kpis(events: DataFrame) -> DataFrame:
    """Compute session count, bounces, conversion rate and median duration, grouped by session start day."""
    rule = RunRule("user_id", SESSION_GAP_MS, activity_measures())
    raw_sessions = rule.runs(
        select_distinct_events(events, "user_id", "client_timestamp", "event_type")
    )
    sessions = truncate_lineage(
        raw_sessions.withColumns(
            {
                "day_start": floor_to_day("first_ts"),
                "duration_ms": F.col("last_ts") - F.col("first_ts"),
            }
        )
    )
    histogram = sessions.groupBy("day_start", "duration_ms").agg(
        F.count("*").alias("sessions")
    )
    medians = compute_histogram_quantiles(
        histogram, ["day_start"], "duration_ms", "sessions", {"median_duration_ms": 0.5}
    )
    daily_counts = sessions.groupBy("day_start").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_count") == 1).alias("bounces"),
        F.count_if("is_purchased").alias("purchased"),
    )
    conversion_rate = (F.col("purchased") / F.col("sessions")).alias("conversion_rate")
    return daily_counts.join(medians, "day_start").select(
        "day_start",
        "sessions",
        "users",
        "bounces",
        "purchased",
        conversion_rate,
        "median_duration_ms",
    )


def open_sessions(events: DataFrame) -> DataFrame:
    """Count the sessions a streaming job would hold in state each minute, from session start until timeout.

    For every day it spans, a session emits +1 at its first minute and -1 after its last. This allows the
    running sum of the deltas to be partitioned by day and computed in parallel.
    """
    intervals = RunRule("user_id", SESSION_GAP_MS, {}).runs(events)
    intervals = intervals.select(
        floor_to_minute("first_ts").alias("opens"),
        floor_to_minute(F.col("last_ts") + (SESSION_GAP_MS - 1)).alias("closes"),
    )
    days = F.sequence(
        floor_to_day("opens"), F.col("closes"), F.lit(DAY_MS).cast("long")
    )
    first_minute = F.greatest("opens", "day")
    last_minute = F.least("closes", F.col("day") + (DAY_MS - MINUTE_MS))
    deltas = F.stack(
        F.lit(3),
        *(first_minute, F.lit(1), first_minute == F.col("opens"), F.lit(False)),
        *(last_minute, F.lit(0), F.lit(False), last_minute == F.col("closes")),
        *(last_minute + MINUTE_MS, F.lit(-1), F.lit(False), F.lit(False)),
    )
    day_window = Window.partitionBy("day").orderBy("minute")
    running_totals = (
        intervals.withColumn("day", F.explode(days))
        .select("day", deltas.alias("minute", "change", "opened", "closed"))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            *(F.count_if(name).alias(name) for name in ("opened", "closed")),
        )
        .withColumns(
            {
                "open_sessions": F.sum("change").over(day_window),
                "until": F.lead("minute").over(day_window),
            }
        )
    )
    minutes = F.sequence(
        "minute", F.col("until") - MINUTE_MS, F.lit(MINUTE_MS).cast("long")
    )
    is_change_point = F.col("window_start") == F.col("minute")
    return (
        running_totals.filter(F.col("open_sessions") > 0)
        .withColumn("window_start", F.explode(minutes))
        .select(
            "window_start",
            "open_sessions",
            *(
                F.when(is_change_point, F.col(name)).otherwise(0).alias(name)
                for name in ("opened", "closed")
            ),
        )
    )


@query
def inactivity_sessions(
    spark: SparkSession, data_dir: str, include_bots: bool = False
) -> DataFrame:
    """Sessionize the full event history, including late events."""
    events = read_events(spark, data_dir)
    return build_user_sessions(events if include_bots else exclude_bots(events))


@query
def user_recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five latest sessions, ranked newest first, excluding bots."""
    return get_recent_sessions(
        build_user_sessions(exclude_bots(read_events(spark, data_dir)))
    )


@query
def session_page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page sequence of each non-bot session, with the dwell time on each page."""
    return build_page_history(exclude_bots(read_events(spark, data_dir)))


@query
def inter_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inter-event gap statistics per user, including bots."""
    return compute_event_gap_stats(read_events(spark, data_dir))


@query
def session_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily session count, bounces, conversion rate and median duration, excluding bots."""
    return compute_daily_session_kpis(exclude_bots(read_events(spark, data_dir)))


@query
def open_sessions_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions per minute, excluding bots."""
    return open_sessions(exclude_bots(read_events(spark, data_dir)))
