"""Visitor analytics: devices, IP addresses, countries, and reach per category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, query
from clickflow.functions.addresses import OCTET_COUNTRIES, address_class, ip_number
from clickflow.functions.agents import classify_user_agent
from clickflow.functions.clock import floor_to_day
from clickflow.functions.fields import category, is_type
from clickflow.functions.sketches import distinct_sketch
from clickflow.operators.events import (
    USER_AGENT_COL,
    exclude_bots,
    select_distinct_events,
    with_normalized_user_agent,
)
from clickflow.operators.geo import (
    build_country_segments,
    with_country,
    with_country_by_first_octet,
)
from clickflow.rules import PAGE_VIEW
from clickflow.schemas import EVENT_SCHEMA
from clickflow.session import new_work_dir
from clickflow.sinks.keyed import AggregateTable
from clickflow.sources.tables import read_events, read_rows, read_table


def classify_event_devices(events: DataFrame) -> DataFrame:
    """Classify each event's device, OS and browser. Only these short labels are shuffled, not the user agent."""
    device_columns = classify_user_agent(F.col(USER_AGENT_COL))
    return select_distinct_events(
        with_normalized_user_agent(events).withColumns(device_columns), *device_columns
    )


def summarize_ip_addresses(events: DataFrame) -> DataFrame:
    """Count events and users per raw IP address, then parse and classify each address once."""
    ip_stats = (
        select_distinct_events(events, "ip_address", "user_id")
        .groupBy("ip_address")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("ip_number", ip_number())
    )
    ip_class = address_class(F.col("ip_number")).alias("address_class")
    return ip_stats.select("ip_address", "ip_number", ip_class, "event_count", "users")


def geolocate_events(events: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    return with_country(
        select_distinct_events(events, "ip_address"), build_country_segments(geo_blocks)
    ).drop("ip_address")


def audience_table(spark: SparkSession, target: str) -> AggregateTable:
    """Return the audience table, which stores one HyperLogLog (HLL) sketch of at most 16 KB per category and day."""
    key_columns = ["category_id", "day_start"]
    aggregations = {"audience": F.hll_union_agg}
    return AggregateTable(
        spark, f"{target}/audiences", key_columns, aggregations, "day_start", daily=True
    )


def store_audiences(events: DataFrame, table: AggregateTable) -> None:
    """Merge viewers into the sketch for each category and arrival day. Replaying the same events is idempotent."""
    views = events.filter(is_type(PAGE_VIEW) & category().isNotNull())
    by_category_day = views.groupBy(
        category().alias("category_id"),
        floor_to_day("server_timestamp").alias("day_start"),
    )
    table.upsert(by_category_day.agg(distinct_sketch("user_id").alias("audience")))


@batch_job
def summarize_audiences(spark: SparkSession, events: str, target: str) -> None:
    """Merge the viewers in ``events`` into each category's daily audience sketches, excluding bots."""
    store_audiences(
        exclude_bots(read_rows(spark, events, EVENT_SCHEMA)),
        audience_table(spark, target),
    )


def reach(audiences: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per category, using only the stored sketches."""
    cumulative_sketch = F.hll_union_agg("audience").over(
        Window.partitionBy("category_id").orderBy("day_start")
    )
    return audiences.select(
        "category_id",
        "day_start",
        F.hll_sketch_estimate("audience").alias("daily_users"),
        F.hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


@query
def user_agent_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's user agent into device, operating system and browser."""
    return classify_event_devices(read_events(spark, data_dir))


@query
def address_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client IP address as missing, unparsed, private or public."""
    return summarize_ip_addresses(read_events(spark, data_dir))


@query
def country_by_ip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's country from the narrowest IP range that contains its address."""
    return geolocate_events(
        read_events(spark, data_dir), read_table(spark, data_dir, "geo_blocks")
    )


@query
def country_by_first_octet(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = OCTET_COUNTRIES
) -> DataFrame:
    """Assign each event a placeholder country, for test environments without an IP range table."""
    return select_distinct_events(
        with_country_by_first_octet(read_events(spark, data_dir), countries),
        "country_code",
    )


@query
def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative audience of each category, excluding bots."""
    table = audience_table(spark, new_work_dir(spark, "reach"))
    store_audiences(exclude_bots(read_events(spark, data_dir)), table)
    return reach(table.current())
