"""Session lookups by ID or user, and paginated listings. Unknown or expired sessions return no rows.

``now_ms`` is the timestamp at which expiry is evaluated. It defaults to the current time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import lookup
from clickflow.functions.clock import timestamp_or_now
from clickflow.plans.keying import read_user_log, shard_of
from clickflow.plans.profiles import (
    KEY_PREFIX,
    PAGE_SIZE,
    get_session_page,
    parse_profiles,
)
from clickflow.plans.sessions import get_recent_sessions
from clickflow.rules import PROFILE_TTL_MS
from clickflow.sinks.keyed import TimeRange
from clickflow.streaming.profiles import features_table, profile_store, profiles_table
from clickflow.streaming.sessions import (
    SessionsTable,
    read_session_pages,
    read_sessions,
)


@lookup
def session_profiles(
    spark: SparkSession,
    target: str,
    session_ids: Sequence[str],
    now_ms: int | None = None,
) -> DataFrame:
    """Return the user, activity, purchase flag and category affinity of the given active sessions."""
    return profiles_table(spark, target).current(
        TimeRange(first=timestamp_or_now(now_ms)), session_ids
    )


@lookup
def session_features(
    spark: SparkSession,
    target: str,
    session_ids: Sequence[str],
    now_ms: int | None = None,
) -> DataFrame:
    """Return the search intent and cart status of the given active sessions."""
    return features_table(spark, target).current(
        TimeRange(first=timestamp_or_now(now_ms)), session_ids
    )


@lookup
def stored_profiles(
    spark: SparkSession,
    target: str,
    session_ids: Sequence[str] = (),
    now_ms: int | None = None,
) -> DataFrame:
    """Parse stored string-valued profiles into typed rows, for the given sessions or all unexpired ones."""
    now_ms = timestamp_or_now(now_ms)
    store_keys = [KEY_PREFIX + session_id for session_id in session_ids]
    writes = profile_store(spark, target).current(
        TimeRange(first=now_ms - PROFILE_TTL_MS), store_keys or None
    )
    return parse_profiles(writes, now_ms).drop("is_active")


@lookup
def active_sessions(
    spark: SparkSession,
    target: str,
    after_activity_ts: int | None = None,
    after_session_id: str = "",
    page_size: int = PAGE_SIZE,
    now_ms: int | None = None,
) -> DataFrame:
    """Return a page of active sessions, most recently active first. Its last row is the cursor for the next page."""
    cursor = (
        None if after_activity_ts is None else (after_activity_ts, after_session_id)
    )
    return get_session_page(
        profiles_table(spark, target).current(
            TimeRange(first=timestamp_or_now(now_ms))
        ),
        cursor,
        page_size,
    )


@lookup
def sessions_of_user(
    spark: SparkSession, target: str, user_id: str, count: int = 5
) -> DataFrame:
    """Return a user's latest closed sessions, newest first."""
    return get_recent_sessions(read_sessions(spark, target, [user_id]), count).orderBy(
        "recency"
    )


@lookup
def pages_of_session(
    spark: SparkSession, target: str, user_id: str, session_start_ts: int
) -> DataFrame:
    """Return the pages of a closed session in visit order."""
    sessions = SessionsTable(spark, target).current(
        TimeRange(first=session_start_ts), [user_id]
    )
    return read_session_pages(
        target, sessions.filter(F.col("first_ts") == session_start_ts)
    ).orderBy("step_no")


@lookup
def events_of_user(spark: SparkSession, target: str, user_id: str) -> DataFrame:
    """Return a user's events in arrival order, reading only that user's shard of the keyed log."""
    shard_events = read_user_log(spark, target).filter(
        F.col("shard_no") == shard_of(F.lit(user_id))
    )
    return shard_events.filter(F.col("user_id") == user_id).orderBy("user_seq")
