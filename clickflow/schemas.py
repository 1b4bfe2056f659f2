"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_LONG = LongType()
_STRING_MAP = MapType(_STRING, _STRING)


def _fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


def extend_schema(schema: StructType, **field_types: str) -> StructType:
    """Return a copy of ``schema`` with extra fields, each specified by the name of a primitive type."""
    extended = StructType(list(schema))
    for name, type_name in field_types.items():
        extended.add(name, type_name)
    return extended


LEGACY_EVENT_SCHEMA = StructType(
    _fields(
        event_id=_STRING,
        user_id=_STRING,
        session_id=_STRING,
        event_type=_STRING,
        client_timestamp=_LONG,
        server_timestamp=_LONG,
        ip_address=_STRING,
        user_agent=_STRING,
    )
)
EVENT_SCHEMA = StructType(
    LEGACY_EVENT_SCHEMA.fields + _fields(page_url=_STRING, payload=_STRING_MAP)
)
ENRICHED_EVENT_SCHEMA = StructType(
    EVENT_SCHEMA.fields + _fields(is_bot=_STRING, country_code=_STRING)
)

# Fields required to identify, key and timestamp an event.
REQUIRED_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "client_timestamp",
    "server_timestamp",
)

_LOG_POSITION_FIELDS = _fields(
    message_offset=_LONG, topic_partition=IntegerType(), broker_time=TimestampType()
)
MESSAGE_SCHEMA = StructType(
    _LOG_POSITION_FIELDS + _fields(message_key=_STRING, message_value=_STRING)
)
AVRO_MESSAGE_SCHEMA = StructType(
    _LOG_POSITION_FIELDS + _fields(schema_id=_LONG, message_value=BinaryType())
)

REGISTRY_ENTRY_SCHEMA = StructType(
    _fields(schema_id=_LONG, version_no=IntegerType(), schema_json=_STRING)
)
COLLECTOR_REQUEST_SCHEMA = StructType(
    _fields(request_id=_LONG, received_at=TimestampType(), body=_STRING)
)
GEO_BLOCK_SCHEMA = StructType(
    _fields(block_id=_LONG, ip_lo=_LONG, ip_hi=_LONG, country_code=_STRING)
)
PRODUCT_SCHEMA = StructType(
    _fields(sku=_STRING, category_id=_STRING, opening_stock=IntegerType())
)
PROFILE_WRITE_SCHEMA = StructType(
    _fields(
        write_id=_LONG, store_key=_STRING, written_ms=_LONG, hash_fields=_STRING_MAP
    )
)
LOOKUP_REQUEST_SCHEMA = StructType(
    _fields(
        request_id=_LONG,
        requested_ms=_LONG,
        session_ids=ArrayType(_STRING),
        response_ms=DoubleType(),
    )
)
METRIC_SAMPLE_SCHEMA = StructType(
    _fields(
        metric_name=_STRING,
        job_name=_STRING,
        instance_name=_STRING,
        scraped_ms=_LONG,
        sample_value=DoubleType(),
    )
)

# Schemas of job outputs consumed by downstream jobs.
SESSION_UPDATE_SCHEMA = StructType(
    _fields(
        user_id=_STRING,
        session_start_ts=_LONG,
        last_activity_ts=_LONG,
        event_count=_LONG,
    )
    + _fields(is_purchased=BooleanType(), current_page=_STRING, is_closed=BooleanType())
)
USER_TOTALS_SCHEMA = StructType(
    _fields(
        user_id=_STRING,
        sessions=_LONG,
        purchased_sessions=_LONG,
        event_count=_LONG,
        total_duration_ms=_LONG,
    )
    + _fields(
        last_session_start_ts=_LONG, sessions_since_purchase=_LONG, published_ms=_LONG
    )
)
CART_SIGNAL_SCHEMA = StructType(
    _fields(
        event_id=_STRING,
        session_id=_STRING,
        user_id=_STRING,
        last_sku=_STRING,
        cart_lines=_LONG,
        due_ms=_LONG,
    )
    + _fields(revision=_LONG, is_withdrawn=BooleanType())
)
PROFILE_CHANGE_SCHEMA = StructType(
    _fields(
        sync_ms=_LONG,
        store_key=_STRING,
        change_type=_STRING,
        write_id=_LONG,
        hash_fields=_STRING_MAP,
        expires_at=_LONG,
    )
)

TABLE_SCHEMAS = {
    "shop_events": EVENT_SCHEMA,
    "event_deliveries": StructType(
        _fields(delivery_id=_LONG, delivered_ms=_LONG) + EVENT_SCHEMA.fields
    ),
    "legacy_events": LEGACY_EVENT_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "avro_messages": AVRO_MESSAGE_SCHEMA,
    "schema_versions": REGISTRY_ENTRY_SCHEMA,
    "collector_requests": COLLECTOR_REQUEST_SCHEMA,
    "geo_blocks": GEO_BLOCK_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "profile_writes": PROFILE_WRITE_SCHEMA,
    "lookup_requests": LOOKUP_REQUEST_SCHEMA,
    "metric_samples": METRIC_SAMPLE_SCHEMA,
}

# Tables whose rows contain raw, unparsed JSON.
JSON_TABLES = ("topic_messages", "collector_requests")
