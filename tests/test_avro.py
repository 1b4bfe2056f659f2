"""Round-trip tests for the Avro decoder, using the Java Avro library bundled with Spark as the reference writer.

The corrupt messages are synthetic.
"""

import base64
import json

import pytest

from clickflow.operators.messages import decode
from clickflow.plans.quality import decode_avro_events, decode_avro_messages
from clickflow.plans.schema_versions import (
    check_backward_compatibility,
    schema_version_audit,
)
from clickflow.schemas import (
    AVRO_MESSAGE_SCHEMA,
    EVENT_SCHEMA,
    LEGACY_EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    REGISTRY_ENTRY_SCHEMA,
)
from clickflow.sources.streams import route_location
from clickflow.sources.tables import read_rows, table_path
from clickflow.streaming.ingest import (
    convert_avro_messages,
    encode_avro_messages,
    publish_avro_messages,
)
from tests.support import (
    START,
    StreamHarness,
    event,
    frame,
    make_message,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)

OLDER_FIELDS = {
    name: "long" if name.endswith("timestamp") else "string"
    for name in LEGACY_EVENT_SCHEMA.names
}
NEWER_FIELDS = {
    "page_url": ["null", "string"],
    "payload": {"type": "map", "values": "string"},
}


def record(fields, name="Click"):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field_name, "type": field_type}
            for field_name, field_type in fields.items()
        ],
    }


UNKNOWN_FIELDS = {
    "flag": ("boolean", True),
    "ratio": ("float", 0.5),
    "weight": (["null", "double"], {"double": -1e300}),
    "blob": ("bytes", "\x00\xff"),
    "digest": ({"type": "fixed", "name": "Digest", "size": 3}, "abc"),
    "second_digest": ("Digest", "def"),
    "size": ({"type": "enum", "name": "Size", "symbols": ["S", "L"]}, "L"),
    "lines": (
        {"type": "array", "items": record({"units": "int"}, "Line")},
        [{"units": -7}, {"units": 2**31 - 1}],
    ),
    "blanks": ({"type": "array", "items": "null"}, [None, None]),
}
SCHEMAS = {
    1: record(OLDER_FIELDS),
    2: record(OLDER_FIELDS | NEWER_FIELDS),
    3: record(
        NEWER_FIELDS
        | {name: spec[0] for name, spec in UNKNOWN_FIELDS.items()}
        | OLDER_FIELDS
    ),
}
REGISTRY = [
    {"schema_id": schema_id, "version_no": schema_id, "schema_json": schema_json}
    for schema_id, schema_json in [
        *((version, json.dumps(schema)) for version, schema in SCHEMAS.items()),
        (4, '"string"'),
        (5, "{broken"),
    ]
]


@pytest.fixture(scope="module")
def java_avro(spark):
    return spark._jvm.org.apache.avro


@pytest.fixture(scope="module")
def encode(spark, java_avro):
    def encode_event(row, schema_id):
        schema = java_avro.Schema.Parser().parse(json.dumps(SCHEMAS[schema_id]))
        url = None if row["page_url"] is None else {"string": row["page_url"]}
        values = {
            **row,
            "page_url": url,
            **{name: spec[1] for name, spec in UNKNOWN_FIELDS.items()},
        }
        record_json = json.dumps(
            {
                field["name"]: values[field["name"]]
                for field in SCHEMAS[schema_id]["fields"]
            }
        )
        decoder = java_avro.io.DecoderFactory.get().jsonDecoder(schema, record_json)
        datum = java_avro.generic.GenericDatumReader(schema).read(None, decoder)
        output = spark._jvm.java.io.ByteArrayOutputStream()
        encoder = java_avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
        java_avro.generic.GenericDatumWriter(schema).write(datum, encoder)
        return bytes(output.toByteArray())

    return encode_event


def decode_values(spark, values):
    """Decode ``(schema_id, value)`` pairs and return the rows as dicts in input order."""
    messages = [
        make_message(value, offset, schema_id=schema_id)
        for offset, (schema_id, value) in enumerate(values)
    ]
    decoded_df = decode_avro_events(
        frame(spark, messages, AVRO_MESSAGE_SCHEMA),
        frame(spark, REGISTRY, REGISTRY_ENTRY_SCHEMA),
    )
    return [
        row.asDict()
        for row in decoded_df.orderBy("message_offset")
        .select("status", *EVENT_SCHEMA.names)
        .collect()
    ]


def test_all_schema_versions_decode_to_current_event_schema(spark, encode):
    events = [
        event(page_url="/a", sku="a", category="toys"),
        event(
            user_id="",
            page_url="",
            client_timestamp=-(2**63),
            server_timestamp=2**63 - 1,
        ),
        event(
            user_agent="é\U0001f600" * 3000, payload={f"key{i}": "" for i in range(200)}
        ),
    ]
    values = [
        (schema_id, encode(row, schema_id)) for schema_id in (1, 2, 3) for row in events
    ]
    expected = (
        [{**row, "page_url": None, "payload": {}} for row in events] + events + events
    )
    assert decode_values(spark, values) == [{"status": "ok", **row} for row in expected]


def test_decodes_map_with_size_prefixed_blocks(spark, encode):
    without_payload = encode(event(), 2)[:-1]
    map_blocks = b"\x01\x08\x02a\x02x" + b"\x02\x02b\x02y" + b"\x00"
    assert decode_values(spark, [(2, without_payload + map_blocks)])[0]["payload"] == {
        "a": "x",
        "b": "y",
    }


def test_malformed_messages_are_marked_corrupt(spark, encode):
    valid_bytes = encode(event(page_url="/a", sku="a"), 3)
    corrupt_values = [valid_bytes[:length] for length in range(len(valid_bytes))]
    corrupt_values += [
        None,
        valid_bytes + b"\x00",
        valid_bytes * 2,
        b"\x04" + valid_bytes[1:],
        valid_bytes.replace(b"/a", b"/\xff"),
        b"\xff" * 40,
    ]
    rows = decode_values(
        spark, [(3, value) for value in [valid_bytes, *corrupt_values, valid_bytes]]
    )
    assert rows[0]["status"] == rows[-1]["status"] == "ok"
    assert rows[1:-1] == [
        {"status": "corrupt", **dict.fromkeys(EVENT_SCHEMA.names)}
    ] * len(corrupt_values)


def test_missing_or_invalid_schema_is_marked_unknown(spark, encode):
    values = [
        (schema_id, value)
        for schema_id in (None, 4, 5, 99)
        for value in (encode(event(), 1), None)
    ]
    assert decode_values(spark, values) == [
        {"status": "unknown_schema", **dict.fromkeys(EVENT_SCHEMA.names)}
    ] * len(values)


def test_decoded_sample_messages_match_java_avro(spark, java_avro, data_root):
    data_dir = data_root / "sf0.001"
    schemas = {
        row["schema_id"]: row["schema_json"]
        for row in read_table_rows(data_dir, "schema_versions")
    }
    source_messages = {
        (row["topic_partition"], row["message_offset"]): row
        for row in read_table_rows(data_dir, "avro_messages")
    }
    rows = decode_avro_messages(spark, str(data_dir)).collect()
    valid_rows = [row for row in rows if row.status == "ok"]
    assert len(rows) == len(source_messages) and len(valid_rows) > 0.9 * len(
        source_messages
    )

    for row in valid_rows:
        message = source_messages[row.topic_partition, row.message_offset]
        reader = java_avro.generic.GenericDatumReader(
            java_avro.Schema.Parser().parse(schemas[message["schema_id"]])
        )
        decoder = java_avro.io.DecoderFactory.get().binaryDecoder(
            message["message_value"], None
        )
        fields = json.loads(reader.read(None, decoder).toString())
        payload = fields.get("payload", {})
        assert row[3:] == (
            *(fields.get(name) for name in EVENT_SCHEMA.names[:-1]),
            len(payload),
            payload.get("sku"),
        )


def test_converter_publishes_json_and_quarantines_undecodable_bytes(
    spark, encode, tmp_path
):
    click_event = event(sku="a")
    truncated_bytes = encode(click_event, 2)[:-3]
    registry_path = table_path(
        write_tables(tmp_path / "tables", schema_versions=REGISTRY), "schema_versions"
    )
    harness = StreamHarness(spark, tmp_path, AVRO_MESSAGE_SCHEMA)
    harness.deliver(
        [
            make_message(encode(click_event, 2), schema_id=2),
            make_message(truncated_bytes, schema_id=2),
        ]
    )
    harness.run(convert_avro_messages, registry=registry_path)

    valid_df, quarantine_df = (
        read_rows(spark, route_location(harness.target, route), MESSAGE_SCHEMA)
        for route in ("valid", "quarantine")
    )
    assert [
        row.asDict() for row in decode(valid_df).select(*EVENT_SCHEMA.names).collect()
    ] == [click_event]
    assert collect_sorted_rows(valid_df, "message_key") == [("ann",)]
    assert [
        base64.b64decode(value)
        for (value,) in collect_sorted_rows(quarantine_df, "message_value")
    ] == [truncated_bytes]


def test_backward_compatibility_check_matches_java_avro(spark, java_avro):
    versions = [
        [{"name": "id", "type": "int"}],
        [
            {"name": "id", "type": "long"},
            {"name": "url", "type": ["null", "string"], "default": None},
        ],
        [
            {"name": "id", "type": ["null", "double"]},
            {"name": "url", "type": "string"},
            {"name": "ip", "type": "int"},
        ],
        [
            {"name": "url", "type": "bytes"},
            {"name": "tags", "type": NEWER_FIELDS["payload"], "default": {}},
        ],
        [{"name": "tags", "type": NEWER_FIELDS["payload"]}],
        [{"name": "tags", "type": {"type": "map", "values": "long"}}],
    ]
    schema_strings = [
        json.dumps({"type": "record", "name": "Click", "fields": fields})
        for fields in versions
    ]
    registry = [
        {"schema_id": -version, "version_no": version, "schema_json": schema_json}
        for version, schema_json in enumerate(schema_strings)
    ]
    report_df = check_backward_compatibility(
        frame(spark, registry, REGISTRY_ENTRY_SCHEMA)
    )
    breaking_fields = [
        fields
        for _, fields in collect_sorted_rows(report_df, "version_no", "breaking_fields")
    ]
    assert breaking_fields == [None, None, "url,ip", None, None, "tags"]

    schemas = [
        java_avro.Schema.Parser().parse(schema_json) for schema_json in schema_strings
    ]
    java_results = map(
        java_avro.SchemaCompatibility.checkReaderWriterCompatibility,
        schemas[1:],
        schemas,
    )
    assert [result.getType().name() == "COMPATIBLE" for result in java_results] == [
        fields is None for fields in breaking_fields[1:]
    ]


def test_version_audit_includes_unused_and_unregistered_schemas(
    spark, encode, tmp_path
):
    values = [(1, encode(event(), 1)), (1, b""), (99, b""), (None, None)]
    messages = [make_message(value, schema_id=schema_id) for schema_id, value in values]
    data_dir = write_tables(
        tmp_path, avro_messages=messages, schema_versions=REGISTRY[:2]
    )
    assert collect_sorted_rows(schema_version_audit(spark, data_dir)) == [
        (1, 1, None, 2, 1, START, START),
        (2, 2, "page_url,payload", 0, 0, None, None),
        (99, None, None, 1, 1, START, START),
        (None, None, None, 1, 1, START, START),
    ]


def test_deeply_recursive_records_decode_only_if_they_terminate(spark):
    linked_list_schema = record({"next": ["null", "Link"]}, "Link")
    non_terminating_schema = record({"inner": "Loop"}, "Loop")
    schemas = [
        json.dumps(record({"event_id": "string", "more": nested_schema}))
        for nested_schema in (linked_list_schema, non_terminating_schema)
    ]
    registry = [
        {"schema_id": schema_id, "version_no": schema_id, "schema_json": schema_json}
        for schema_id, schema_json in enumerate(schemas)
    ]
    nested_bytes = b"\x02e" + b"\x02" * 3000 + b"\x00"
    messages = [
        make_message(nested_bytes, 0, schema_id=0),
        make_message(nested_bytes[:-1], 1, schema_id=0),
        make_message(nested_bytes, 2, schema_id=1),
    ]
    decoded_df = decode_avro_events(
        frame(spark, messages, AVRO_MESSAGE_SCHEMA),
        frame(spark, registry, REGISTRY_ENTRY_SCHEMA),
    )
    assert collect_sorted_rows(decoded_df, "message_offset", "status") == [
        (0, "ok"),
        (1, "corrupt"),
        (2, "corrupt"),
    ]


def test_encoder_uses_minimal_encoding_and_sorts_payload_keys(spark, tmp_path):
    string_fields = {
        "event_id": "e",
        "user_id": "",
        "session_id": "é",
        "ip_address": "",
        "user_agent": "u" * 64,
    }
    valid_event = event(
        0,
        "",
        **string_fields,
        client_timestamp=-(2**63),
        server_timestamp=64,
        page_url="",
        b="2",
        a="",
    )
    invalid_events = [event(ip_address=None), event(sku=None)]
    encoded_df = encode_avro_messages(
        spark,
        write_tables(tmp_path, shop_events=[valid_event, valid_event, *invalid_events]),
    )
    hex_fields = [
        "0265",
        "00",
        "04C3A9",
        "00",
        "FF" * 9 + "01",
        "8001",
        "00",
        "8001" + "75" * 64,
        "0200",
    ]
    expected = [
        ("e", "ok", None, "".join([*hex_fields, "04", "026100", "02620232", "00"]))
    ]
    assert collect_sorted_rows(encoded_df) == expected + [
        (row["event_id"], "rejected", "ann", None) for row in invalid_events
    ]


def test_published_messages_round_trip_with_registered_schema(
    spark, odd_tables, tmp_path
):
    registry_path = str(tmp_path / "registry")
    events_by_id = {row["event_id"]: row for row in odd_tables["shop_events"]}
    harness = StreamHarness(spark, tmp_path)
    for _ in range(2):
        harness.deliver(odd_tables["shop_events"]).run(
            publish_avro_messages, registry=registry_path
        )

    published_df = spark.read.parquet(harness.target)
    registry_df = read_rows(spark, registry_path, REGISTRY_ENTRY_SCHEMA)
    decoded_df = decode_avro_events(
        published_df.filter("route = 'accepted'").select("schema_id", "message_value"),
        registry_df,
    )
    decoded_events = [
        row.asDict() for row in decoded_df.select(*EVENT_SCHEMA.names).collect()
    ]
    rejected_events = [
        json.loads(row.message_value)
        for row in published_df.filter("route = 'rejected'").collect()
    ]
    assert (
        registry_df.count() == 1
        and decoded_events
        and rejected_events
        and len(decoded_events + rejected_events) == len(events_by_id)
    )
    assert all(
        row
        == (source_event := events_by_id[row["event_id"]])
        | {"payload": source_event["payload"] or {}}
        for row in decoded_events
    )
    assert all(row == events_by_id[row["event_id"]] for row in rejected_events)
