"""Event filtering, deduplication and ordering steps shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.agents import is_bot_user_agent, lowercase_user_agent
from clickflow.functions.clock import is_late
from clickflow.functions.fields import EVENT_ORDER
from clickflow.operators.reuse import with_materialized_column
from clickflow.operators.timeline import Timeline

USER_AGENT_COL = "_agent"


def with_normalized_user_agent(events: DataFrame) -> DataFrame:
    """Add the lowercased user agent as ``USER_AGENT_COL``. Lowercasing it per keyword would triple the scan cost."""
    return with_materialized_column(events, USER_AGENT_COL, lowercase_user_agent())


def exclude_bots(events: DataFrame) -> DataFrame:
    """Filter out bot events by user agent. The ``is_bot`` flag takes precedence where enrichment has set it."""
    is_bot = is_bot_user_agent(F.col(USER_AGENT_COL))
    if "is_bot" in events.columns:
        is_bot = F.coalesce(F.col("is_bot") != "false", is_bot)
    return with_normalized_user_agent(events).filter(~is_bot).drop(USER_AGENT_COL)


def on_time(events: DataFrame) -> DataFrame:
    return events.filter(~is_late())


def late(events: DataFrame) -> DataFrame:
    return events.filter(is_late())


def select_distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with its id and ``columns``.

    Redelivered rows are exact duplicates, so they are deduplicated map-side and only the selected columns are shuffled.
    """
    return events.select("event_id", *columns).distinct()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on all non-map columns. Maps cannot be compared, but are identical across duplicates."""
    return events.dropDuplicates(
        [name for name, data_type in events.dtypes if "map<" not in data_type]
    )


def build_timeline(
    events: DataFrame, key_cols: Sequence[str], *columns: Column | str
) -> Timeline:
    """Build a timeline of each key's deduplicated events in chronological order, with ``columns``."""
    return Timeline.of(
        events.select(*key_cols, *EVENT_ORDER, *columns),
        key_cols,
        EVENT_ORDER,
        drop_copies=True,
    )


def build_session_timeline(events: DataFrame, *columns: Column | str) -> Timeline:
    return build_timeline(events, ["session_id"], *columns)


def last_arrival(events: DataFrame) -> Column:
    """Return the latest server timestamp in ``events``, which serves as the current time when replaying history."""
    return events.agg(F.max("server_timestamp")).scalar()
