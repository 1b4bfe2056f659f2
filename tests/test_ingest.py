"""Tests for ingestion, from POST requests and raw messages to enriched events. The malformed bodies are synthetic."""

import json
import re
from datetime import datetime, timezone
from uuid import UUID

from pyspark.sql import functions as F

from clickflow.operators.messages import decode
from clickflow.plans.products import product_counts_table
from clickflow.plans.quality import summarize_field_usage
from clickflow.schemas import COLLECTOR_REQUEST_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA
from clickflow.sources.streams import route_location
from clickflow.streaming.ingest import (
    collect_posts,
    collector_ingest,
    enrich_messages,
    route_late_events,
)
from clickflow.streaming.products import count_products
from clickflow.streaming.runtime import StreamRun
from tests.support import (
    HOUR,
    MINUTE,
    START,
    StreamHarness,
    assert_same_rows,
    event,
    frame,
    make_message,
    collect_sorted_rows,
)


def judged_post(request):
    """Return the expected collector output for a request, excluding the generated event ID."""
    try:
        body = json.loads(request["body"] or "")
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return request["request_id"], False, "malformed", *[None] * 6

    client_ts = body.get("client_timestamp")
    payload = body.get("payload", {})
    client_ts = (
        int(client_ts)
        if isinstance(client_ts, str) and re.fullmatch("-?[0-9]+", client_ts)
        else client_ts
    )
    checks = {
        **{
            name: isinstance(body.get(name), str)
            for name in ("user_id", "session_id", "event_type")
        },
        "client_timestamp": type(client_ts) is int and -(2**63) <= client_ts < 2**63,
        **{
            name: isinstance(body.get(name), str)
            for name in ("ip_address", "user_agent")
        },
        "page_url": isinstance(body.get("page_url"), str | None),
        "payload": isinstance(payload, dict)
        and all(isinstance(value, str) for value in payload.values()),
    }
    if invalid_fields := ",".join(
        name for name, is_valid in checks.items() if not is_valid
    ):
        return request["request_id"], False, invalid_fields, *[None] * 6
    published = (
        body["user_id"] or None,
        body["session_id"],
        body["event_type"],
        client_ts,
        len(payload),
    )
    return request["request_id"], True, None, *published, request["received_at"] // 1000


def make_post_request(request_id, row):
    body = {
        name: value
        for name, value in row.items()
        if name not in ("event_id", "server_timestamp")
    }
    return {
        "request_id": request_id,
        "received_at": row["server_timestamp"] * 1000,
        "body": json.dumps(body),
    }


def test_collector_matches_reference_validator_on_edge_case_requests(
    spark, odd_tables, odd_dir
):
    rows = collector_ingest(spark, odd_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], map(judged_post, odd_tables["collector_requests"])
    )

    event_ids = [row.event_id for row in rows if row.accepted]
    assert len(set(event_ids)) == len(event_ids) > 50
    assert all(
        UUID(event_id).version == 4 and str(UUID(event_id)) == event_id
        for event_id in event_ids
    )
    assert all(row.event_id is None for row in rows if not row.accepted)


def test_collector_restart_publishes_no_duplicates_and_preserves_event_ids(
    spark, tmp_path
):
    click = event(sku="a")
    requests = [
        make_post_request(1, click),
        make_post_request(2, click),
        {**make_post_request(3, click), "body": "{"},
    ]
    resumed, single_run = (
        StreamHarness(spark, tmp_path / name, COLLECTOR_REQUEST_SCHEMA)
        for name in ("resumed", "at_once")
    )
    resumed.deliver(requests[:1]).run(collect_posts)
    resumed.deliver(requests[1:]).run(collect_posts)
    single_run.deliver(requests).run(collect_posts)

    published = collect_sorted_rows(
        spark.read.parquet(resumed.target), "request_id", "route", "message_value"
    )
    assert published == collect_sorted_rows(
        spark.read.parquet(single_run.target), "request_id", "route", "message_value"
    )
    assert [route for _, route, _ in published] == ["accepted", "accepted", "rejected"]
    assert {**json.loads(published[0][2]), "event_id": click["event_id"]} == click
    assert published[2][2] == "{"


def test_invalid_field_does_not_affect_other_fields(spark):
    raw_json = '{"client_timestamp":"17","payload":[{"a":1}],"user_id":42,"server_timestamp":{"x":1},"event_type":true}'
    row = (
        decode(frame(spark, [make_message(raw_json)], MESSAGE_SCHEMA))
        .select(*EVENT_SCHEMA.names)
        .first()
    )
    assert row.asDict() == {
        **dict.fromkeys(EVENT_SCHEMA.names),
        "user_id": "42",
        "event_type": "true",
    }


def test_field_usage_keeps_last_duplicate_key_and_preserves_numeric_literal_types(
    spark,
):
    raw_json = '{"a":1,"a":"x","whole":1.0,"huge":123456789012345678901234567890,"power":1e2,"minus":-0}'
    usage_df = summarize_field_usage(
        frame(
            spark,
            [make_message(raw_json), make_message("{}"), make_message("[1]")],
            MESSAGE_SCHEMA,
        )
    )
    expected_types = {
        "a": "string",
        "huge": "integer",
        "minus": "integer",
        "power": "float",
        "whole": "float",
    }
    assert collect_sorted_rows(usage_df, "field_name", "json_type", "share") == [
        (*item, 0.5) for item in expected_types.items()
    ]


def test_enrichment_keeps_schema_fields_and_adds_derived_fields(spark, tmp_path):
    click = event(user_agent="ExampleBot", ip_address="8.1.1.1", sku="a")
    started_at = datetime.now(timezone.utc)
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA).deliver(
        [make_message(json.dumps({**click, "extra": 1}))]
    )
    harness.run(enrich_messages)

    ((key, value),) = collect_sorted_rows(
        spark.read.parquet(harness.target), "message_key", "message_value"
    )
    fields = json.loads(value)
    assert (
        started_at
        <= datetime.fromisoformat(fields.pop("ingestion_timestamp"))
        <= datetime.now(timezone.utc)
    )
    assert (key, fields) == ("ann", {**click, "is_bot": "true", "country_code": "DE"})


def test_chained_collector_enrichment_and_count_jobs_resume_independently(
    spark, tmp_path
):
    collector = StreamHarness(spark, tmp_path / "collect", COLLECTOR_REQUEST_SCHEMA)
    raw_path = route_location(collector.target, "accepted")
    enriched_path = str(tmp_path / "enriched")
    counts_path = str(tmp_path / "counts")
    dead_letter_path = str(tmp_path / "dead_letters")

    def run_enrichment():
        StreamRun(spark, raw_path, enriched_path, str(tmp_path / "enrich")).execute(
            enrich_messages
        )

    def run_product_counts():
        run = StreamRun(
            spark,
            enriched_path,
            counts_path,
            str(tmp_path / "count"),
            source_format="messages",
        )
        run.execute(count_products, dead_letters=dead_letter_path)

    collector.deliver(
        [
            make_post_request(1, event(sku="a")),
            make_post_request(2, event(sku="a", user_agent="a spider")),
        ]
    ).run(collect_posts)
    run_enrichment()
    collector.deliver(
        [
            make_post_request(3, event(1, "add_to_cart", sku="a")),
            make_post_request(4, event(2, delay=HOUR)),
        ]
    ).run(collect_posts)
    run_product_counts()
    run_enrichment()
    run_product_counts()

    assert collect_sorted_rows(product_counts_table(spark, counts_path).current()) == [
        ("a", START, 1, 1, 0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(dead_letter_path), "client_timestamp"
    ) == [(START + 2,)]


def test_reads_json_lines_source(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    (tmp_path / "in" / "clicks.jsonl").write_text(
        f"{json.dumps(event(sku='a'))}\nnot json\n{json.dumps(event())}\n"
    )
    harness.run(count_products, source_format="lines")
    assert collect_sorted_rows(
        product_counts_table(spark, harness.target).current(), "product_id"
    ) == [("a",), (None,)]


def test_each_human_event_is_routed_once_with_all_fields(spark, tmp_path):
    routes = {5 * MINUTE: "on_time", 5 * MINUTE + 1: "dead_letter", -HOUR: "on_time"}
    events = [event(delay=delay, sku="a") for delay in routes]
    harness = StreamHarness(spark, tmp_path).deliver(
        [*events, event(user_agent="ExampleBot")]
    )
    harness.run(route_late_events)
    routed_rows = (
        spark.read.parquet(harness.target).orderBy(F.col("event_id")).collect()
    )
    assert [row.asDict() for row in routed_rows] == [
        {**row, "route": route} for row, route in zip(events, routes.values())
    ]
