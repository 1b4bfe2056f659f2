"""Streaming jobs that publish running and closing session totals, and aggregate that feed into per-user totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query, stream_job
from clickflow.functions.fields import EVENT_ORDER, with_event_order
from clickflow.operators.events import last_arrival
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.runs import Measure, RunRule
from clickflow.operators.sizing import limit_shuffle_partitions
from clickflow.plans.sessions import activity_measures
from clickflow.rules import SESSION_GAP_MS
from clickflow.schemas import REQUIRED_FIELDS, SESSION_UPDATE_SCHEMA, USER_TOTALS_SCHEMA
from clickflow.sources.tables import read_events, read_rows
from clickflow.streaming.event_time import read_on_time_events, with_timeout_watermark
from clickflow.streaming.runtime import StreamRun, create_stream_run, run_job_on_events
from clickflow.streaming.state import (
    COUNT_WEIGHT_COL,
    array_sum,
    sessionize_stream,
    with_count_weights,
)


@stream_job
def follow_sessions(run: StreamRun) -> None:
    """Publish running totals for each active session, and a closing row after 30 minutes of event-time inactivity.

    Sessions only grow, so an update supersedes all earlier updates for the same user within its time range. This also
    holds when an event arrives after the closing row and extends or merges closed sessions.
    """
    last_page = Measure(with_event_order(F.col("page_url")), F.max)
    event_count = Measure(F.col(COUNT_WEIGHT_COL), F.sum)
    rule = RunRule(
        "user_id",
        SESSION_GAP_MS,
        {**activity_measures(), "event_count": event_count, "page": last_page},
    )
    events = read_on_time_events(run).select(*REQUIRED_FIELDS, "page_url")
    weighted_events = with_count_weights(
        with_timeout_watermark(run, events),
        counted=events.select("user_id", *EVENT_ORDER),
    )
    changed_sessions = sessionize_stream(weighted_events, rule).select(
        "user_id", F.inline(F.array_except("after", "before"))
    )
    updates = changed_sessions.select(
        "user_id",
        "first_ts",
        "last_ts",
        "event_count",
        "is_purchased",
        "page.value",
        "is_closed",
    )
    run.publish("follow_sessions", updates.toDF(*SESSION_UPDATE_SCHEMA.names))


@stream_job
def total_users(run: StreamRun) -> None:
    """Consume ``follow_sessions`` updates and publish each user's totals across all sessions whenever they change.

    Overlapping updates are merged into one session using their maximum count, so out-of-order and duplicate updates
    are safe. ``published_ms``, the micro-batch start time, identifies a user's latest totals.
    """
    measures = {
        name: Measure(F.col(name), F.max) for name in ("event_count", "is_purchased")
    }
    updates = run.rows(SESSION_UPDATE_SCHEMA).selectExpr(
        "*", "last_activity_ts AS client_timestamp", "'' AS event_id"
    )
    changes = sessionize_stream(
        updates, RunRule("user_id", SESSION_GAP_MS, measures), since="session_start_ts"
    )
    session_count = F.size("after").cast("long")
    sessions_since_purchase = (
        F.nullif(F.array_position(F.reverse("after.is_purchased"), True), F.lit(0)) - 1
    )
    totals = changes.select(
        "user_id",
        session_count,
        array_sum(F.col("after.is_purchased").cast("array<long>")),
        array_sum(F.col("after.event_count")),
        array_sum(
            F.transform(
                "after", lambda session: session["last_ts"] - session["first_ts"]
            )
        ),
        F.array_max("after.first_ts"),
        F.coalesce(sessions_since_purchase, session_count),
        F.unix_millis(F.current_timestamp()),
    )
    run.publish("total_users", totals.toDF(*USER_TOTALS_SCHEMA.names))


def read_latest_sessions(
    spark: SparkSession, target: str, now_ms: Column | int
) -> DataFrame:
    """Read the last published state of each user's latest session, and flag whether it is still open at ``now_ms``."""
    newest_first = [F.desc("last_activity_ts"), F.desc("event_count")]
    latest_sessions = top_n_per_group(
        read_rows(spark, target, SESSION_UPDATE_SCHEMA), ["user_id"], newest_first, 1
    )
    is_open = F.col("last_activity_ts") > F.lit(now_ms) - SESSION_GAP_MS
    return latest_sessions.drop("place", "is_closed").withColumn("is_open", is_open)


def read_user_totals(spark: SparkSession, target: str) -> DataFrame:
    totals = read_rows(spark, target, USER_TOTALS_SCHEMA)
    return top_n_per_group(totals, ["user_id"], [F.desc("published_ms")], 1).drop(
        "place", "published_ms"
    )


@query
def live_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published state of each user's latest session."""
    target = run_job_on_events(follow_sessions, spark, data_dir)
    return read_latest_sessions(
        spark, target, last_arrival(read_events(spark, data_dir))
    )


@query
def session_feed_to_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user totals computed by a downstream job that consumes only the session updates."""
    feed_path = run_job_on_events(follow_sessions, spark, data_dir, final=True)
    with limit_shuffle_partitions(read_events(spark, data_dir)):
        return read_user_totals(
            spark, create_stream_run(spark, feed_path).execute(total_users).target
        )
