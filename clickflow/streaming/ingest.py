"""Ingest request bodies and raw messages into clean event streams. Malformed input never fails these jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.catalog import query, stream_job
from clickflow.functions.addresses import country_from_first_octet
from clickflow.functions.agents import classify_user_agent, bot_flag
from clickflow.functions.avro_binary import EVENT_SCHEMA_JSON, encode_avro_event
from clickflow.functions.clock import arrival_delay, is_late, floor_to_minute
from clickflow.functions.fields import map_size, sku
from clickflow.operators import avro
from clickflow.operators.events import (
    USER_AGENT_COL,
    exclude_bots,
    with_normalized_user_agent,
)
from clickflow.operators.geo import build_country_segments, with_country
from clickflow.operators.messages import (
    EVENT_RULES,
    POST_RULES,
    decode,
    encode,
    validate,
)
from clickflow.operators.reuse import with_materialized_column
from clickflow.plans.quality import decode_avro_events
from clickflow.schemas import (
    COLLECTOR_REQUEST_SCHEMA,
    ENRICHED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    GEO_BLOCK_SCHEMA,
    MESSAGE_SCHEMA,
    REGISTRY_ENTRY_SCHEMA,
    extend_schema,
)
from clickflow.session import new_work_dir
from clickflow.sinks.files import HadoopFileSystem
from clickflow.sources.streams import ROUTE_COL
from clickflow.sources.tables import create_local_df, read_rows, table_path
from clickflow.streaming.runtime import StreamRun, run_job_on_table, run_job_on_events
from clickflow.streaming.state import deduplicate_stream

ACCEPTED, REJECTED = "accepted", "rejected"
VALID, QUARANTINE = "valid", "quarantine"
ON_TIME, DEAD_LETTER = "on_time", "dead_letter"


@stream_job
def collect_posts(run: StreamRun) -> None:
    """Validate posted events, publish accepted ones keyed by user, and route the rest to the rejected output."""
    run.publish(
        "collect_posts", requests_to_messages(run.rows(COLLECTOR_REQUEST_SCHEMA))
    )


def requests_to_messages(requests: DataFrame) -> DataFrame:
    """Build one message per request: the ten-field event with a new ID and server timestamp, or the rejected body."""
    events = validate(requests, "body", POST_RULES).withColumns(
        {"event_id": _request_uuid(), "server_timestamp": F.unix_millis("received_at")}
    )
    is_accepted = F.col("problems").isNull()
    return events.select(
        "request_id",
        F.col("received_at").alias("broker_time"),
        F.nullif("user_id", F.lit("")).alias("message_key"),
        F.when(is_accepted, encode(EVENT_SCHEMA.names))
        .otherwise(F.col("body"))
        .alias("message_value"),
        "problems",
        F.when(is_accepted, ACCEPTED).otherwise(REJECTED).alias(ROUTE_COL),
    )


def _request_uuid() -> Column:
    """Build a deterministic version 4 UUID from a hash of the request, so retries produce the same ID."""
    digest = F.sha2(
        F.concat_ws("@", F.col("request_id"), F.unix_micros("received_at")), 256
    )
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    groups = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("4"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
    return F.concat_ws("-", *groups)


@stream_job
def enrich_messages(
    run: StreamRun, geo_blocks: str | None = None, classify_agents: bool = False
) -> None:
    """Decode the raw topic, add the bot flag, country and ingestion time, and publish the events keyed by user.

    Countries are looked up in the IP range table at ``geo_blocks``, or derived by a placeholder rule if none is given.
    ``classify_agents`` adds the device, operating system and browser.
    """
    country_segments = (
        build_country_segments(read_rows(run.spark, geo_blocks, GEO_BLOCK_SCHEMA))
        if geo_blocks
        else None
    )
    run.publish(
        "enrich_messages", enriched(run.messages(), country_segments, classify_agents)
    )


def enriched(
    messages: DataFrame,
    country_segments: DataFrame | None = None,
    classify_agents: bool = False,
) -> DataFrame:
    """Return one enriched message per raw message, preserving its partition and offset."""
    events = with_normalized_user_agent(decode(messages))
    events = (
        events.withColumn("country_code", country_from_first_octet())
        if country_segments is None
        else with_country(events, country_segments)
    )
    enrichment_columns = {
        "is_bot": bot_flag(F.col(USER_AGENT_COL)),
        "country_code": F.col("country_code"),
        "ingestion_timestamp": F.current_timestamp(),
        **(classify_user_agent(F.col(USER_AGENT_COL)) if classify_agents else {}),
    }
    message_columns = {
        "message_key": F.col("user_id"),
        "message_value": encode([*EVENT_SCHEMA.names, *enrichment_columns]),
    }
    return (
        events.withColumns(enrichment_columns)
        .withColumns(message_columns)
        .select(*MESSAGE_SCHEMA.names)
    )


def read_visitor_classes(spark: SparkSession, target: str) -> DataFrame:
    """Read the enrichment fields of each message published with ``classify_agents`` enabled."""
    output_fields = dict.fromkeys(
        ("event_id", "is_bot", "country_code", "device", "os", "browser"), "string"
    )
    events = decode(
        read_rows(spark, target, MESSAGE_SCHEMA),
        extend_schema(StructType(), **output_fields),
    )
    return events.select("topic_partition", "message_offset", *output_fields)


@stream_job
def convert_avro_messages(run: StreamRun, registry: str) -> None:
    """Convert Avro messages to the raw topic's JSON format so that downstream jobs can read them.

    Writer schemas are read from the table at ``registry``. Undecodable messages are quarantined as Base64.
    """
    schemas = read_rows(run.spark, registry, REGISTRY_ENTRY_SCHEMA)
    run.publish("convert_avro_messages", converted(run.avro_messages(), schemas))


def converted(messages: DataFrame, registry: DataFrame) -> DataFrame:
    original_columns = {
        "writer_schema_id": F.col("schema_id"),
        "original": F.col("message_value"),
    }
    is_decoded = F.col("status") == avro.OK
    return decode_avro_events(messages.withColumns(original_columns), registry).select(
        "message_offset",
        "topic_partition",
        "broker_time",
        F.col("user_id").alias("message_key"),
        F.when(is_decoded, encode(EVENT_SCHEMA.names))
        .otherwise(F.base64("original"))
        .alias("message_value"),
        "writer_schema_id",
        F.when(~is_decoded, F.col("status")).alias("problems"),
        F.when(is_decoded, VALID).otherwise(QUARANTINE).alias(ROUTE_COL),
    )


@stream_job
def publish_avro_messages(run: StreamRun, registry: str) -> None:
    """Publish deduplicated events as Avro messages keyed by user, rejecting those that do not conform to the schema.

    The writer schema is registered in the table at the ``registry`` directory, and every Avro message carries its ID.
    Rejected events are serialized as JSON with all their fields.
    """
    schema_id = F.lit(
        _get_or_register_schema(run.spark, registry, EVENT_SCHEMA_JSON)
    ).cast("long")
    events = with_materialized_column(
        deduplicate_stream(run.events()), "record", encode_avro_event()
    )
    is_encoded = F.col("record").isNotNull()
    messages = events.select(
        "event_id",
        F.when(is_encoded, schema_id).alias("schema_id"),
        F.nullif("user_id", F.lit("")).alias("message_key"),
        F.coalesce("record", encode(EVENT_SCHEMA.names).cast("binary")).alias(
            "message_value"
        ),
        F.when(is_encoded, ACCEPTED).otherwise(REJECTED).alias(ROUTE_COL),
    )
    run.publish("publish_avro_messages", messages)


def _get_or_register_schema(
    spark: SparkSession, registry: str, schema_json: str
) -> int:
    """Return the schema's ID, registering the schema as the next version if it is not in the registry yet."""
    HadoopFileSystem(spark, registry).make_folder(registry)
    existing_id_expr = F.min(
        F.when(F.col("schema_json") == schema_json, F.col("schema_id"))
    )
    next_value_exprs = (
        F.zeroifnull(F.max(name)) + 1 for name in ("schema_id", "version_no")
    )
    schema_id, next_id, next_version = (
        read_rows(spark, registry, REGISTRY_ENTRY_SCHEMA)
        .agg(existing_id_expr, *next_value_exprs)
        .first()
    )
    if schema_id is None:
        entry = create_local_df(
            spark, [(next_id, next_version, schema_json)], REGISTRY_ENTRY_SCHEMA.toDDL()
        )
        entry.write.parquet(registry, mode="append")
    return next_id if schema_id is None else schema_id


@stream_job
def screen_messages(run: StreamRun) -> None:
    """Validate raw messages against the event schema, publish valid ones as typed events, and quarantine the rest."""
    run.publish("screen_messages", validate_messages(run.messages()))


def validate_messages(messages: DataFrame) -> DataFrame:
    is_invalid = F.col("problems").isNotNull()
    return validate(messages, "message_value", EVENT_RULES).select(
        "topic_partition",
        "message_offset",
        *EVENT_SCHEMA.names,
        "problems",
        F.when(is_invalid, F.col("message_value")).alias("message_value"),
        F.when(is_invalid, QUARANTINE).otherwise(VALID).alias(ROUTE_COL),
    )


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    routed = read_rows(
        spark, target, extend_schema(MESSAGE_SCHEMA, problems="string", route="string")
    )
    quarantined = routed.filter(F.col(ROUTE_COL) == QUARANTINE)
    return quarantined.select(
        "topic_partition", "message_offset", "problems", "message_value"
    )


@stream_job
def route_late_events(run: StreamRun) -> None:
    """Route non-bot events delayed by over five minutes to a dead-letter output, and the rest to the on-time output."""
    route = F.when(is_late(), DEAD_LETTER).otherwise(ON_TIME)
    run.publish(
        "route_late_events", exclude_bots(run.events()).withColumn(ROUTE_COL, route)
    )


def read_dead_letters(spark: SparkSession, target: str) -> DataFrame:
    routed = read_rows(spark, target, extend_schema(EVENT_SCHEMA, route="string"))
    return routed.filter(F.col(ROUTE_COL) == DEAD_LETTER).select(
        "event_id",
        "user_id",
        "event_type",
        "client_timestamp",
        sku().alias("product_id"),
        arrival_delay().alias("delay_ms"),
        floor_to_minute("client_timestamp").alias("window_start"),
    )


@stream_job
def drop_redeliveries(run: StreamRun) -> None:
    """Deduplicate events and publish the first occurrence of each, however far apart the duplicates arrive."""
    run.publish("drop_redeliveries", deduplicate_stream(run.events()))


def read_unique_events(spark: SparkSession, target: str) -> DataFrame:
    events = read_rows(spark, target, EVENT_SCHEMA)
    return events.withColumn("sku", sku()).drop("ip_address", "user_agent", "payload")


@query
def collector_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published event or the validation errors for each collector request."""
    target = run_job_on_table(collect_posts, spark, data_dir, "collector_requests")
    published = read_rows(
        spark,
        target,
        extend_schema(
            MESSAGE_SCHEMA, request_id="long", problems="string", route="string"
        ),
    )
    is_accepted = F.col(ROUTE_COL) == ACCEPTED
    return decode(
        published.withColumn(
            "message_value", F.when(is_accepted, F.col("message_value"))
        )
    ).select(
        "request_id",
        is_accepted.alias("accepted"),
        "problems",
        "message_key",
        "session_id",
        "event_type",
        "client_timestamp",
        F.when(is_accepted, map_size("payload")).alias("payload_size"),
        "server_timestamp",
        "event_id",
    )


@query
def enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded messages of the enriched topic."""
    target = run_job_on_table(enrich_messages, spark, data_dir, "topic_messages")
    schema = extend_schema(ENRICHED_EVENT_SCHEMA, ingestion_timestamp="string")
    return decode(read_rows(spark, target, MESSAGE_SCHEMA), schema).select(
        "topic_partition",
        "message_offset",
        F.col("message_key").alias("out_key"),
        "event_id",
        "event_type",
        "client_timestamp",
        sku().alias("sku"),
        "is_bot",
        "country_code",
        F.col("ingestion_timestamp").cast("timestamp"),
    )


@query
def full_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched topic with countries from the IP range lookup, plus device, operating system and browser."""
    geo_blocks = table_path(data_dir, "geo_blocks")
    target = run_job_on_table(
        enrich_messages,
        spark,
        data_dir,
        "topic_messages",
        geo_blocks=geo_blocks,
        classify_agents=True,
    )
    return read_visitor_classes(spark, target)


@query
def encode_avro_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's encoding status and, unless it was rejected, its hex-encoded Avro message."""
    target = run_job_on_events(
        publish_avro_messages, spark, data_dir, registry=new_work_dir(spark, "registry")
    )
    schema = extend_schema(
        StructType(),
        event_id="string",
        message_key="string",
        message_value="binary",
        route="string",
    )
    is_accepted = F.col(ROUTE_COL) == ACCEPTED
    status = F.when(is_accepted, avro.OK).otherwise(REJECTED)
    value_hex = F.when(is_accepted, F.hex("message_value"))
    published = read_rows(spark, target, schema)
    return published.select(
        "event_id", status.alias("status"), "message_key", value_hex.alias("value_hex")
    )


@query
def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages that fail event schema validation, with their invalid fields."""
    return read_quarantine(
        spark, run_job_on_table(screen_messages, spark, data_dir, "topic_messages")
    )


@query
def late_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-lettered events, each with its arrival delay and the one-minute window it missed."""
    return read_dead_letters(
        spark, run_job_on_events(route_late_events, spark, data_dir)
    )


@query
def dedup_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events written by the stream."""
    return read_unique_events(
        spark, run_job_on_events(drop_redeliveries, spark, data_dir)
    )
