"""Test conversion of rows to and from Kafka records. No broker is required."""

import json

from pyspark.sql import functions as F

from clickflow.schemas import AVRO_MESSAGE_SCHEMA, MESSAGE_SCHEMA
from clickflow.sinks.topics import to_kafka_records, producer_options
from clickflow.sources.streams import (
    Topic,
    kafka_records_to_avro_messages,
    kafka_records_to_messages,
    route_location,
)
from clickflow.sources.tables import create_local_df
from tests.support import event, frame, collect_sorted_rows

TOPIC = Topic.at("kafka://one:9092,two:9092/clicks?kafka.linger.ms=5")


def records(spark, values):
    rows = [(b"ann", value, 3, offset) for offset, value in enumerate(values)]
    records_df = create_local_df(
        spark, rows, "key binary, value binary, partition int, offset long"
    )
    return records_df.withColumn("timestamp", F.timestamp_millis("offset"))


def test_parses_brokers_topic_and_options_from_kafka_uri():
    assert TOPIC == (
        "clicks",
        {"kafka.bootstrap.servers": "one:9092,two:9092", "kafka.linger.ms": "5"},
    )
    assert (
        producer_options(TOPIC).items()
        >= {"kafka.acks": "all", "kafka.linger.ms": "5"}.items()
    )
    assert Topic.at("hdfs://host/clicks") is None
    assert (
        route_location("kafka://one:9092/clicks?a=b", "late")
        == "kafka://one:9092/clicks.late?a=b"
    )


def test_events_are_keyed_by_user_and_each_route_maps_to_a_topic(spark):
    click = event(sku="a")
    record = to_kafka_records(
        frame(spark, [click]).withColumn("route", F.lit("late")), TOPIC
    ).first()
    assert (record.topic, record.key, json.loads(record.value), record.headers) == (
        "clicks.late",
        "ann",
        click,
        [],
    )


def test_message_value_is_preserved_and_extra_columns_become_headers(spark):
    rejected_df = create_local_df(
        spark,
        [(None, "{", 7)],
        "message_key string, message_value string, request_id long",
    )
    assert to_kafka_records(rejected_df, TOPIC).first() == (
        "clicks",
        None,
        "{",
        [("request_id", b"7")],
    )


def test_consumed_records_are_converted_to_message_schema(spark):
    messages_df = kafka_records_to_messages(records(spark, ["é".encode(), None]))
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_sorted_rows(messages_df.drop("broker_time")) == [
        (0, 3, "ann", "é"),
        (1, 3, "ann", None),
    ]


def test_schema_registry_header_is_split_from_avro_payload(spark):
    values = [
        b"\x00\x00\x00\x01\x02body",
        b"\x00\x00\x00\x00\x07",
        b"\x01\x00\x00\x00\x07body",
        b"\x00\x00",
        None,
    ]
    messages_df = kafka_records_to_avro_messages(records(spark, values))
    assert messages_df.schema.simpleString() == AVRO_MESSAGE_SCHEMA.simpleString()
    parsed_rows = [
        row[1:]
        for row in collect_sorted_rows(
            messages_df, "message_offset", "schema_id", "message_value"
        )
    ]
    assert parsed_rows == [
        (258, b"body"),
        (7, b""),
        *((None, value) for value in values[2:]),
    ]
