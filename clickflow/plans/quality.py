"""Schema evolution and data quality checks for incoming messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, query
from clickflow.functions.agents import is_bot_user_agent
from clickflow.functions.clock import is_late, floor_to_minute
from clickflow.functions.fields import map_size, payload_or_empty, sku
from clickflow.functions.json_text import json_type
from clickflow.operators import avro
from clickflow.operators.events import deduplicate_events
from clickflow.operators.messages import (
    ALLOW_DUPLICATE_KEYS_CONF,
    decode,
    has_fields,
    with_parsed_json,
)
from clickflow.operators.sizing import repartition_small_input
from clickflow.operators.timeline import Timeline, running_min
from clickflow.schemas import EVENT_SCHEMA, LEGACY_EVENT_SCHEMA, extend_schema
from clickflow.session import truncate_lineage, using_settings, new_work_dir
from clickflow.sources.tables import read_events, read_rows, read_table, table_path


def decode_avro_events(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode Avro messages of any registered version into the current event schema, with a ``status`` column."""
    events = avro.decode_avro(messages, registry, EVENT_SCHEMA)
    return events.withColumn(
        "payload", F.when(F.col("status") == avro.OK, payload_or_empty())
    )


def unify_versions(events: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Union and deduplicate current and legacy events, preferring the current version of each event.

    The result uses the current schema, and ``field_count`` identifies each row's source version.
    """
    current = events.withColumn("field_count", F.lit(len(EVENT_SCHEMA)))
    legacy_only = legacy_events.join(events, "event_id", "left_anti").withColumn(
        "field_count", F.lit(len(LEGACY_EVENT_SCHEMA))
    )
    combined = current.unionByName(legacy_only, allowMissingColumns=True)
    return deduplicate_events(combined).withColumn("payload", payload_or_empty())


@batch_job
def write_unified_events(
    spark: SparkSession, events: str, legacy_events: str, target: str
) -> None:
    """Write current (ten-field) and legacy (eight-field) events to one new table with the current schema."""
    unify_versions(
        read_rows(spark, events, EVENT_SCHEMA),
        read_rows(spark, legacy_events, LEGACY_EVENT_SCHEMA),
    ).write.parquet(target)


def summarize_field_usage(messages: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen times of each top-level field and JSON type pair."""
    with using_settings(messages.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        field_counts = truncate_lineage(_count_fields(messages))
    return field_counts.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "messages",
        (F.col("messages") / field_counts.agg(F.sum("objects")).scalar()).alias(
            "share"
        ),
        F.col("field_name").isin(EVENT_SCHEMA.names).alias("is_known"),
        "first_seen",
        "last_seen",
    )


def _count_fields(messages: DataFrame) -> DataFrame:
    json_objects = with_parsed_json(messages, "message_value").filter(
        F.col("members").isNotNull()
    )
    fields = json_objects.select(
        F.unix_millis("broker_time").alias("seen"),
        "message_value",
        F.posexplode_outer("members").alias("place", "field_name", "member"),
    )
    field_type = json_type(F.col("member"), F.col("field_name"), F.col("message_value"))
    # Count each object once, at its first field, to get the total without parsing the messages again.
    return fields.groupBy("field_name", field_type.alias("json_type")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("objects"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )


def quality_counts(messages: DataFrame) -> DataFrame:
    """Count malformed, incomplete and valid messages per minute of broker time.

    The late and bot counts include only valid messages.
    """
    is_complete = has_fields(LEGACY_EVENT_SCHEMA.names)
    messages_by_minute = decode(messages, LEGACY_EVENT_SCHEMA).groupBy(
        floor_to_minute(F.unix_millis("broker_time")).alias("window_start")
    )
    return messages_by_minute.agg(
        F.count("*").alias("messages"),
        F.count_if(~F.col("is_object")).alias("malformed"),
        F.count_if(F.col("is_object") & ~is_complete).alias("incomplete"),
        F.count_if(is_complete).alias("valid"),
        F.count_if(is_complete & is_late()).alias("late"),
        F.count_if(is_complete & is_bot_user_agent()).alias("bots"),
    )


def find_client_retries(events: DataFrame) -> DataFrame:
    """Find events that duplicate an earlier event's client-supplied fields under a different event ID.

    Events are compared by a SHA-256 content hash to avoid shuffling long URLs and payloads.
    """
    payload_entries = F.array_sort(F.map_entries(payload_or_empty())).alias("payload")
    content_json = F.to_json(
        F.struct(
            "user_id",
            "session_id",
            "event_type",
            "client_timestamp",
            "page_url",
            payload_entries,
        )
    )
    hashed_events = events.select(
        F.unhex(F.sha2(content_json, 256)).alias("action"),
        "server_timestamp",
        "event_id",
        "user_id",
    )
    arrival_order = ("server_timestamp", "event_id")
    timeline = Timeline.of(hashed_events, ["action"], arrival_order, drop_copies=True)
    hashed_events = timeline.add(
        original=running_min(F.struct(*arrival_order), inclusive=False)
    ).rows()
    return hashed_events.filter(F.col("original").isNotNull()).select(
        "event_id",
        "user_id",
        F.col("original.event_id").alias("original_event_id"),
        (F.col("server_timestamp") - F.col("original.server_timestamp")).alias(
            "delay_ms"
        ),
    )


@query
def decode_avro_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro messages of all schema versions into the current event schema."""
    messages = read_table(spark, data_dir, "avro_messages")
    messages = messages.select(
        "topic_partition", "message_offset", "schema_id", "message_value"
    )
    events = decode_avro_events(
        messages, read_table(spark, data_dir, "schema_versions")
    )
    payload_size = F.when(F.col("status") == avro.OK, map_size("payload"))
    return events.withColumns({"payload_size": payload_size, "sku": sku()}).drop(
        "payload"
    )


@query
def schema_evolution_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight-field and ten-field events to one table with the current schema, then read it back."""
    target = new_work_dir(spark, "unified_events")
    write_unified_events(
        spark,
        table_path(data_dir, "shop_events"),
        table_path(data_dir, "legacy_events"),
        target,
    )
    unified_events = read_rows(
        spark, target, extend_schema(EVENT_SCHEMA, field_count="integer")
    )
    passthrough_cols = [
        name for name in EVENT_SCHEMA.names if name not in ("event_id", "payload")
    ]
    return unified_events.select(
        "event_id",
        "field_count",
        *passthrough_cols,
        map_size("payload").alias("payload_size"),
        sku().alias("sku")
    )


@query
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in producer messages."""
    return summarize_field_usage(
        repartition_small_input(read_table(spark, data_dir, "topic_messages"))
    )


@query
def quality_counts_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed, incomplete, late and bot messages per minute."""
    return quality_counts(
        repartition_small_input(read_table(spark, data_dir, "topic_messages"))
    )


@query
def client_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate events caused by client retries, each with its original event ID."""
    return find_client_retries(read_events(spark, data_dir))
