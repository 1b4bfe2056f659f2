"""Bot traffic filtering for the event stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import lookup, query, stream_job
from clickflow.functions.agents import is_bot_user_agent
from clickflow.functions.clock import floor_to_minute
from clickflow.functions.fields import is_shared_user
from clickflow.operators.events import USER_AGENT_COL, with_normalized_user_agent
from clickflow.operators.joins import look_up
from clickflow.rules import MAX_HUMAN_EVENTS_PER_MINUTE, MINUTE_MS
from clickflow.schemas import EVENT_SCHEMA
from clickflow.sinks.keyed import IS_DELETED_COL, KeyedTable, PartitionLayout, TimeRange
from clickflow.sources.streams import ROUTE_COL
from clickflow.streaming.runtime import StreamRun, run_job_on_events
from clickflow.streaming.state import deduplicate_stream

ROUTES = HUMAN, BY_AGENT, BY_RATE = "human", "agent", "rate"


class RoutedEventsTable(KeyedTable):
    """Events keyed by ID and bucketed by route, so the main and side outputs are committed atomically."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(
            spark,
            f"{target}/routed_events",
            ["event_id"],
            "server_timestamp",
            looked_up_by=ROUTE_COL,
        )

    def _new_layout(self) -> PartitionLayout:
        return super()._new_layout()._replace(key_buckets=len(ROUTES))

    def _bucket(self, layout: PartitionLayout) -> Column:
        return F.array_position(F.lit(list(ROUTES)), F.col(ROUTE_COL)) - 1

    def _bucket_no(self, value: str, layout: PartitionLayout) -> int:
        return ROUTES.index(value)


@stream_job
def split_bots(
    run: StreamRun, max_events_per_minute: int = MAX_HUMAN_EVENTS_PER_MINUTE
) -> None:
    """Assign each event to exactly one route: 'human', 'agent' or 'rate'.

    Bots can spoof client timestamps, so the rate is measured on server timestamps. Events are routed on arrival. If a
    user later exceeds the rate limit for a minute, however long the delay, their earlier events in that minute move
    from 'human' to 'rate' and are re-emitted to the run's ``changes_to`` output.
    """
    table = RoutedEventsTable(run.spark, run.target)
    minute = floor_to_minute("server_timestamp").alias("minute")

    def route_events(batch: DataFrame) -> DataFrame:
        rate_violations = batch.filter(F.col("fast").isNotNull()).select("fast.*")

        def join_rate_violations(events: DataFrame, join_type: str) -> DataFrame:
            return look_up(
                events.select("*", minute),
                rate_violations,
                ["user_id", "minute"],
                "event_id",
                join_type,
            )

        route = (
            F.when(is_bot_user_agent(F.col(USER_AGENT_COL)), BY_AGENT)
            .when(F.col("count").isNotNull(), BY_RATE)
            .otherwise(HUMAN)
        )
        new_events = join_rate_violations(
            with_normalized_user_agent(
                batch.filter(F.col("event").isNotNull()).select("event.*")
            ),
            "left",
        )
        changes = new_events.select(
            *EVENT_SCHEMA.names,
            route.alias(ROUTE_COL),
            F.lit(False).alias(IS_DELETED_COL),
        )
        if not table.snapshot().folders:
            return changes
        events_to_reroute = join_rate_violations(
            table.current(
                TimeRange.of(rate_violations, "minute").widened(MINUTE_MS), [HUMAN]
            ),
            "inner",
        )
        delete_and_insert = F.stack(
            F.lit(2), F.lit(HUMAN), F.lit(True), F.lit(BY_RATE), F.lit(False)
        ).alias(ROUTE_COL, IS_DELETED_COL)
        return changes.union(
            events_to_reroute.select(*EVENT_SCHEMA.names, delete_and_insert)
        )

    signed_in_events = deduplicate_stream(
        run.events().filter(~is_shared_user()).select("event_id", "user_id", minute)
    )
    over_limit_counts = (
        signed_in_events.groupBy("user_id", "minute")
        .count()
        .filter(F.col("count") > max_events_per_minute)
    )
    events = deduplicate_stream(run.events()).select(F.struct("*").alias("event"))
    combined = events.unionByName(
        over_limit_counts.select(F.struct("*").alias("fast")), allowMissingColumns=True
    )
    run.keep("split_bots", combined, table, route_events, "update")


@lookup
def events_of_route(spark: SparkSession, target: str, route: str = HUMAN) -> DataFrame:
    """Return the events that ``split_bots`` assigned to ``route``."""
    return RoutedEventsTable(spark, target).current(among=[route])


def read_routes(spark: SparkSession, target: str) -> DataFrame:
    return (
        RoutedEventsTable(spark, target)
        .current()
        .select("event_id", "user_id", ROUTE_COL)
    )


@query
def bot_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's route: human, bot by user agent, or bot by event rate."""
    return read_routes(spark, run_job_on_events(split_bots, spark, data_dir))
