"""Conversion between JSON messages and typed events: lenient decoding, strict validation and encoding."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.functions import json_text
from clickflow.functions.fields import payload_or_empty
from clickflow.operators.reuse import with_materialized_column
from clickflow.schemas import EVENT_SCHEMA

FieldRules = Mapping[str, Callable[[Column], Column]]

# By default Spark rejects objects with duplicate keys; most JSON parsers keep the last value.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Validation rules from the registered event schema for messages on the raw topic.
EVENT_RULES: FieldRules = {
    "event_id": json_text.is_string,
    "user_id": json_text.is_string,
    "session_id": json_text.is_string,
    "event_type": json_text.is_string,
    "client_timestamp": json_text.is_long,
    "server_timestamp": json_text.is_long,
    "ip_address": json_text.is_string,
    "user_agent": json_text.is_string,
    "page_url": json_text.is_optional_string,
    "payload": json_text.is_absent_or_string_map,
}

# A POST to the collector has no event id or server timestamp yet, and may send its timestamp as a string.
POST_RULES: FieldRules = {
    **{
        name: rule
        for name, rule in EVENT_RULES.items()
        if name not in ("event_id", "server_timestamp")
    },
    "client_timestamp": json_text.is_long_or_digits,
}


def decode(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse the fields of ``message_value`` into columns and add ``is_object``. Unparseable values become null."""
    parsed = with_materialized_column(
        messages, "_parsed", json_text.parse_records(F.col("message_value"), schema)
    )
    records = parsed.withColumn(
        "_record", json_text.extract_single_record(F.col("_parsed"))
    )
    fields = (F.col("_record")[name].alias(name) for name in schema.names)
    return records.select(
        *messages.columns, F.col("_record").isNotNull().alias("is_object"), *fields
    )


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into ``members``, a map of variants that is null unless the value is a JSON object.

    The query must run with ``ALLOW_DUPLICATE_KEYS_CONF`` set, as all streams do.
    """
    parsed = with_materialized_column(
        df, "_parsed", json_text.parse_objects(F.col(json_col))
    )
    return with_materialized_column(
        parsed, "members", json_text.extract_single_object(F.col("_parsed"))
    ).drop("_parsed")


def validate(df: DataFrame, json_col: str, rules: FieldRules) -> DataFrame:
    """Validate ``json_col``, adding ``problems`` and, for valid rows, the validated fields as typed columns.

    ``problems`` is null for valid rows, 'malformed' for anything but a JSON object, or else lists the failed fields.
    """
    members = F.col("members")
    failed_fields = (
        F.when(rule(members[name]), None).otherwise(name)
        for name, rule in rules.items()
    )
    errors = F.when(members.isNull(), "malformed").otherwise(
        F.concat_ws(",", *failed_fields)
    )
    is_valid = F.col("_problems") == ""
    validated = with_materialized_column(
        with_parsed_json(df, json_col), "_problems", errors
    ).select(
        *df.columns,
        F.when(~is_valid, F.col("_problems")).alias("problems"),
        *(
            F.when(is_valid, members[name].try_cast(EVENT_SCHEMA[name].dataType)).alias(
                name
            )
            for name in rules
        ),
    )
    return validated.withColumn(
        "payload", F.when(F.col("problems").isNull(), payload_or_empty())
    )


def has_fields(columns: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def encode(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as one JSON object. Null fields are included, so every message has the same schema."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def to_json_messages(df: DataFrame, key: Column) -> DataFrame:
    """Serialize each row as a JSON message with the given key."""
    return df.select(
        key.alias("message_key"), encode(df.columns).alias("message_value")
    )
