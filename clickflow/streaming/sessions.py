"""Streaming sessionization, and a batch job that merges late events into the stored sessions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, query, stream_job
from clickflow.functions.clock import floor_to_day, is_late
from clickflow.functions.fields import EVENT_ORDER, with_event_order
from clickflow.operators.events import exclude_bots, late, on_time, build_timeline
from clickflow.operators.runs import Measure, RunRule
from clickflow.operators.timeline import running_row_number
from clickflow.plans.sessions import (
    activity_measures,
    first_session_id,
    session_columns,
)
from clickflow.rules import DAY_MS, SESSION_GAP_MS
from clickflow.schemas import REQUIRED_FIELDS
from clickflow.session import cached, new_work_dir
from clickflow.sinks.batches import forward
from clickflow.sinks.files import HadoopFileSystem
from clickflow.sinks.keyed import IS_CHANGED_COL, KeyedTable, PartitionLayout, TimeRange
from clickflow.sinks.snapshots import PartitionFolder, IdempotencyToken
from clickflow.sources.streams import ROUTE_COL
from clickflow.sources.tables import create_local_df, read_events, table_path
from clickflow.streaming.event_time import read_on_time_events, with_timeout_watermark
from clickflow.streaming.runtime import StreamRun, run_job_on_events
from clickflow.streaming.state import deduplicate_stream, sessionize_stream

_SESSION_FIELDS = (*REQUIRED_FIELDS, "page_url")
_PAGE_COLUMNS = (
    "user_id string, client_timestamp long, event_id string, page_url string"
)


def _build_session_rule() -> RunRule:
    measures = {
        **activity_measures(),
        "opening": first_session_id(),
        "page_count": Measure(F.col("page_url").isNotNull().cast("int"), F.sum),
        "exit": Measure(with_event_order(F.col("page_url")), F.max),
        "late_events": Measure(is_late().cast("int"), F.sum),
        "stored_sessions": Measure(F.lit(0), F.sum),
    }
    return RunRule("user_id", SESSION_GAP_MS, measures)


class SessionsTable(KeyedTable):
    """Sessions keyed by user and start time. Upserts merge sessions separated by less than the inactivity gap."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(
            spark,
            f"{target}/sessions",
            ["user_id", "first_ts"],
            "last_ts",
            looked_up_by="user_id",
        )

    def _combine(self, sessions: DataFrame) -> DataFrame:
        rule = _build_session_rule()
        return replace(
            rule,
            measures={**rule.measures, IS_CHANGED_COL: Measure(F.lit(True), F.max)},
        ).merge(sessions)

    def _touched(
        self, changes: DataFrame, layout: PartitionLayout
    ) -> list[PartitionFolder]:
        earliest_ts = TimeRange.of(changes, "first_ts").widened(SESSION_GAP_MS).first
        return self._folders(
            layout, TimeRange(first=earliest_ts), self._key_buckets(changes, layout)
        )


@stream_job
def sessionize(
    run: StreamRun, forward_to: str | None = None, pages_to: str | None = None
) -> None:
    """Close each user's session after 30 idle minutes of event time, publish it, and store it with its page views.

    Closed sessions are written to ``forward_to``, which defaults to ``finished_sessions`` under the target. If
    ``pages_to`` is set, their numbered page views are written there. An event delivered after its session has closed
    is merged into the stored sessions, and the merged session is published to supersede those it covers.
    """
    table = SessionsTable(run.spark, run.target)

    def write_batch(batch: DataFrame, token: IdempotencyToken) -> None:
        def publish_sessions(closed_sessions: DataFrame) -> None:
            if pages_to:
                forward(
                    read_session_pages(run.target, closed_sessions), pages_to, token
                )
            forward(
                _select_serving_columns(closed_sessions),
                forward_to or f"{run.target}/finished_sessions",
                token,
            )

        with cached(batch):
            page_count, session_count = batch.agg(
                F.count("page"), F.count("session")
            ).first()
            if page_count:
                page_views = batch.filter(F.col("page").isNotNull()).select("page.*")
                forward(
                    page_views.withColumn(ROUTE_COL, floor_to_day("client_timestamp")),
                    f"{run.target}/pages",
                    token,
                )
            closed_sessions = _to_on_time_sessions(
                batch.filter(F.col("session").isNotNull()).select("session.*")
            )
            if session_count:
                table.upsert(closed_sessions, token, publish_sessions)
            elif not table.snapshot().version:
                table.commit(closed_sessions.schema, [])

    events = read_on_time_events(run).select(*_SESSION_FIELDS)
    unique_events = deduplicate_stream(with_timeout_watermark(run, events))
    session_changes = sessionize_stream(
        unique_events,
        _build_session_rule(),
        forgets_closed=True,
        last_batch_id=run.last_batch_id("sessionize"),
    )
    pages = events.dropna(subset="page_url").select(
        F.struct("user_id", *EVENT_ORDER, "page_url").alias("page")
    )
    sessions = session_changes.select("user_id", F.inline("after")).select(
        F.struct("*").alias("session")
    )
    run.each_batch(
        "sessionize", sessions.unionByName(pages, allowMissingColumns=True), write_batch
    )


def _to_on_time_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.drop("is_closed").withColumn(
        "stored_sessions", F.lit(1).cast("long")
    )


def read_session_pages(target: str, sessions: DataFrame) -> DataFrame:
    """Return the page views of stored ``sessions``, numbered by ``step_no``.

    Only the daily partitions that the sessions span are read.
    """
    spark = sessions.sparkSession
    pages_dir = f"{target}/pages"
    time_range = TimeRange.of(sessions, "first_ts", "last_ts")
    paths_by_day = {
        int(name.partition("=")[2]): f"{pages_dir}/{name}"
        for name in HadoopFileSystem(spark, pages_dir).names(pages_dir)
    }
    paths = [
        path
        for day, path in paths_by_day.items()
        if time_range.first - DAY_MS < day <= time_range.last
    ]
    reader = spark.read.schema(_PAGE_COLUMNS).option("recursiveFileLookup", True)
    pages = (
        reader.parquet(*paths) if paths else create_local_df(spark, [], _PAGE_COLUMNS)
    )
    pages = pages.filter(F.col("client_timestamp").between(*time_range))
    session_pages = _build_session_rule().events_of(
        sessions.select("user_id", "first_ts", "last_ts"), pages
    )
    key_cols = ["user_id", "session_start_ts"]
    return (
        build_timeline(
            session_pages.withColumnRenamed("first_ts", key_cols[1]),
            key_cols,
            "page_url",
        )
        .add(step_no=running_row_number())
        .rows()
    )


@batch_job
def repair_sessions(spark: SparkSession, dead_letters: str, target: str) -> None:
    """Merge unprocessed late events from ``dead_letters`` into the table, extending, bridging or creating sessions.

    The checkpoint is stored next to the sessions, so a rerun cannot add an event twice. This job and ``sessionize``
    rewrite the same buckets, so they must not run concurrently.
    """

    def merge_late_events(run: StreamRun) -> None:
        late_events = deduplicate_stream(
            late(exclude_bots(run.events())).select(*_SESSION_FIELDS)
        )
        run.keep(
            "repair_sessions",
            late_events,
            SessionsTable(spark, target),
            _build_session_rule().runs,
        )

    StreamRun(
        spark, dead_letters, target, checkpoint=f"{target}/merged_late_events"
    ).execute(merge_late_events)


def read_sessions(
    spark: SparkSession, target: str, user_ids: list[str] | None = None
) -> DataFrame:
    return _select_serving_columns(SessionsTable(spark, target).current(among=user_ids))


def _select_serving_columns(sessions: DataFrame) -> DataFrame:
    page_cols = F.col("page_count").cast("int"), F.col("exit.value").alias("exit_page")
    return sessions.select("user_id", *session_columns(), *page_cols)


def read_repairs(spark: SparkSession, target: str) -> DataFrame:
    """Return the stored sessions with the number of late events and on-time sessions merged into each."""
    return (
        SessionsTable(spark, target)
        .current()
        .select(
            "user_id",
            "first_ts",
            "last_ts",
            "event_count",
            "is_purchased",
            "late_events",
            "stored_sessions",
        )
        .withColumnsRenamed(
            {"first_ts": "session_start_ts", "last_ts": "session_end_ts"}
        )
    )


@query
def sessionization_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the entire event stream and return the stored sessions."""
    return read_sessions(
        spark, run_job_on_events(sessionize, spark, data_dir, final=True)
    )


@query
def session_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the on-time sessions, merge in the late events, and return the repaired sessions."""
    target = new_work_dir(spark, "repair")
    events = (
        on_time(exclude_bots(read_events(spark, data_dir)))
        .select(*_SESSION_FIELDS)
        .distinct()
    )
    SessionsTable(spark, target).upsert(
        _to_on_time_sessions(_build_session_rule().runs(events))
    )
    repair_sessions(spark, table_path(data_dir, "shop_events"), target)
    return read_repairs(spark, target)
