"""Identity resolution for signed-out events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.fields import is_shared_user
from clickflow.operators.events import exclude_bots, build_session_timeline
from clickflow.operators.timeline import previous, next_non_null
from clickflow.sources.tables import read_events

_RESOLUTION_SOURCES = ("own", "next", "previous")


def resolve_users(events: DataFrame) -> DataFrame:
    """Resolve each event to its own user, falling back to its client session's next, then previous, signed-in user."""
    timeline = build_session_timeline(
        events, F.when(~is_shared_user(), F.col("user_id")).alias("own")
    )
    session_events = timeline.add(
        next=next_non_null(F.col("own")), previous=previous(F.col("own"))
    ).rows()
    resolution_source = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in _RESOLUTION_SOURCES),
        F.lit("none")
    )
    return session_events.select(
        "event_id",
        "session_id",
        F.coalesce(*_RESOLUTION_SOURCES).alias("resolved_user_id"),
        resolution_source.alias("basis"),
    )


@query
def guest_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the user of every non-bot event, so that personalization can use a shopper's full history."""
    return resolve_users(exclude_bots(read_events(spark, data_dir)))
