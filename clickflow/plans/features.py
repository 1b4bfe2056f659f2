"""Client session features computed over the full history, for personalization and model training."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.fields import (
    EVENT_ORDER,
    MONEY,
    category,
    is_type,
    search_query,
    with_event_order,
    total,
)
from clickflow.operators.events import (
    exclude_bots,
    last_arrival,
    select_distinct_events,
)
from clickflow.operators.ranking import most_frequent
from clickflow.operators.runs import Measure, RunRule
from clickflow.plans.sessions import activity_measures
from clickflow.plans.stock import link_cart_events_to_checkouts
from clickflow.rules import PAGE_VIEW, PROFILE_TTL_MS, SEARCH
from clickflow.sources.tables import read_events

# An inactivity gap exactly equal to the TTL does not expire the profile.
PROFILE_EXPIRY_GAP_MS = PROFILE_TTL_MS + 1


def select_profile_events(events: DataFrame) -> DataFrame:
    """Select the event columns required by ``build_profile_rule``."""
    viewed_category = F.when(is_type(PAGE_VIEW), category()).alias("viewed_category")
    return events.select(
        "session_id", *EVENT_ORDER, "user_id", "event_type", viewed_category
    )


def build_profile_rule() -> RunRule:
    measures = {
        **activity_measures(),
        "last_user": Measure(with_event_order(F.col("user_id")), F.max),
    }
    return RunRule(
        "session_id", PROFILE_EXPIRY_GAP_MS, measures, split_by=["viewed_category"]
    )


def build_session_profiles(runs: DataFrame) -> DataFrame:
    """Build each session's profile from its latest run, as defined by ``build_profile_rule``."""
    sessions = get_latest_run(runs).groupBy("session_id")
    return sessions.agg(
        F.max("last_user")["value"].alias("user_id"),
        F.sum("event_count").alias("event_count"),
        F.max("is_purchased").alias("is_purchased"),
        F.max("last_ts").alias("last_activity_timestamp"),
        most_frequent("viewed_category", "event_count").alias("affinity_category"),
        profile_expiry_ms(F.max("last_ts")).alias("expires_at"),
    )


def get_latest_run(runs: DataFrame) -> DataFrame:
    recency_rank = F.rank().over(
        Window.partitionBy("session_id").orderBy(F.desc("first_ts"))
    )
    return (
        runs.withColumn("_recency", recency_rank)
        .filter(F.col("_recency") == 1)
        .drop("_recency")
    )


def profile_expiry_ms(last_activity: Column) -> Column:
    return F.try_add(last_activity, F.lit(PROFILE_TTL_MS))


def compute_category_affinity(events: DataFrame) -> DataFrame:
    """Return each session's most viewed category and its share of the session's category views."""
    distinct_events = select_distinct_events(
        events, "session_id", F.when(is_type(PAGE_VIEW), category()).alias("category")
    )
    view_counts = distinct_events.groupBy("session_id", "category").agg(
        F.count("category").alias("views")
    )
    return view_counts.groupBy("session_id").agg(
        F.sum("views").alias("category_views"),
        F.count("category").alias("categories"),
        most_frequent("category", "views").alias("affinity_category"),
        F.try_divide(F.max("views"), F.sum("views")).alias("affinity_share"),
    )


def compute_search_intent(events: DataFrame) -> DataFrame:
    """Return each session's search counts and its latest raw query."""
    searches = select_distinct_events(
        events.filter(is_type(SEARCH)),
        "session_id",
        "client_timestamp",
        search_query().alias("query"),
    )
    latest_search = F.max(with_event_order(F.col("query")))
    return searches.groupBy("session_id").agg(
        F.count("*").alias("searches"),
        F.count_distinct("query").alias("distinct_queries"),
        latest_search["value"].alias("last_query"),
        latest_search["client_timestamp"].alias("last_query_ts"),
    )


def compute_cart_status(events: DataFrame) -> DataFrame:
    """Summarize the items each session has added to its cart since its last checkout."""
    in_cart = F.col("is_line") & F.col("bought_by").isNull()
    sessions = link_cart_events_to_checkouts(events).groupBy("session_id")
    return sessions.agg(
        F.count_if(in_cart).alias("cart_lines"),
        F.count_distinct(F.when(in_cart, F.col("product_id"))).alias("products"),
        total(F.when(in_cart, F.col("units"))).alias("units"),
        total(F.when(in_cart, F.col("line_value"))).cast(MONEY).alias("cart_value"),
        F.count_if(in_cart & F.col("line_value").isNull()).alias("unpriced_lines"),
    )


@query
def active_session_profiles(
    spark: SparkSession, data_dir: str, now_ms: int | None = None
) -> DataFrame:
    """Rebuild the profiles active at ``now_ms`` (default: the latest arrival time) from the event history."""
    events = read_events(spark, data_dir)
    now = last_arrival(events) if now_ms is None else F.lit(now_ms)
    profile_events = select_profile_events(
        exclude_bots(events.filter(F.col("server_timestamp") <= now))
    ).distinct()
    return build_session_profiles(build_profile_rule().runs(profile_events)).filter(
        F.col("expires_at") >= now
    )


@query
def session_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed category for each client session."""
    return compute_category_affinity(exclude_bots(read_events(spark, data_dir)))


@query
def session_search_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest search query for each client session."""
    return compute_search_intent(exclude_bots(read_events(spark, data_dir)))


@query
def session_cart_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current cart of each client session."""
    return compute_cart_status(exclude_bots(read_events(spark, data_dir)))
