"""Bot reports for security audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.addresses import country_from_first_octet
from clickflow.functions.agents import bot_flag, is_bot_user_agent
from clickflow.functions.clock import floor_to_minute
from clickflow.functions.fields import is_shared_user
from clickflow.operators.components import component_roots
from clickflow.operators.events import select_distinct_events
from clickflow.operators.joins import look_up
from clickflow.rules import MAX_HUMAN_EVENTS_PER_MINUTE
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events

# An IP address with more users than this is treated as a gateway, which does not imply that its users are related.
MAX_USERS_PER_HOUSEHOLD = 20


def find_high_rate_users(
    events: DataFrame, max_events_per_minute: int = MAX_HUMAN_EVENTS_PER_MINUTE
) -> DataFrame:
    """Return users who exceed ``max_events_per_minute`` in at least one minute."""
    distinct_events = select_distinct_events(
        events.filter(~is_shared_user()),
        "user_id",
        floor_to_minute("client_timestamp").alias("minute"),
        is_bot_user_agent().alias("declared"),
    )
    minute_counts = distinct_events.groupBy("user_id", "minute").agg(
        F.count("*").alias("events"), F.count_if("declared").alias("declared")
    )
    exceeds_limit = F.col("events") > max_events_per_minute
    user_stats = minute_counts.groupBy("user_id").agg(
        F.count_if(exceeds_limit).alias("fast_minutes"),
        F.min(F.when(exceeds_limit, F.col("minute"))).alias("first_fast_minute"),
        F.max("events").alias("peak_events"),
        F.sum("events").alias("flagged_events"),
        F.sum("declared").alias("declared_events"),
    )
    return user_stats.filter(F.col("fast_minutes") > 0)


def summarize_traffic(events: DataFrame) -> DataFrame:
    """Count rows, users and sessions by bot flag and country."""
    session_counts = events.groupBy(
        bot_flag().alias("is_bot"),
        country_from_first_octet().alias("country_code"),
        "user_id",
        "session_id",
    ).count()
    summary = session_counts.groupBy("is_bot", "country_code").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return summary.withColumn(
        "share", F.col("row_count") / events.agg(F.count("*")).scalar()
    )


def find_account_rings(
    events: DataFrame, max_users_per_household: int = MAX_USERS_PER_HOUSEHOLD
) -> DataFrame:
    """Return each user's ring (connected component over shared IPs) with its size and count of self-declared bots.

    Users of an IP are linked only to its minimum user ID, which yields the same components as linking all pairs.
    """
    user_ips = truncate_lineage(
        events.filter(~is_shared_user())
        .groupBy("user_id", "ip_address")
        .agg(F.max(is_bot_user_agent()).alias("is_bot"))
    )
    known_user_ips = user_ips.filter(F.col("ip_address") != "")
    household_ips = (
        known_user_ips.groupBy("ip_address")
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter(F.col("users").between(2, max_users_per_household))
    )
    roots = component_roots(
        known_user_ips.join(household_ips, "ip_address").select("user_id", "first_user")
    )
    ring_members = truncate_lineage(
        user_ips.groupBy("user_id")
        .agg(F.max("is_bot").alias("is_bot"))
        .join(roots.toDF("user_id", "root"), "user_id", "left")
        .withColumn("ring_id", F.coalesce("root", "user_id"))
    )
    ring_stats = ring_members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count_if("is_bot").alias("ring_bots")
    )
    return look_up(ring_members, ring_stats, ["ring_id"], "user_id").select(
        "user_id", "ring_id", "ring_size", "ring_bots"
    )


@query
def bot_rate_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose event rate exceeds the human threshold, regardless of user agent."""
    return find_high_rate_users(read_events(spark, data_dir))


@query
def bot_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bot and human traffic by country."""
    return summarize_traffic(read_events(spark, data_dir))


@query
def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared IP addresses to find the bot farms behind self-declared bots."""
    return find_account_rings(read_events(spark, data_dir))
