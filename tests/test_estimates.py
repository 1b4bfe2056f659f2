"""Tests for the approximate, bounded-memory reports against exact results."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.plans.keying import approx_hot_keys, find_heavy_hitters
from clickflow.plans.visitors import approx_reach_rollup, summarize_audiences
from clickflow.schemas import LOOKUP_REQUEST_SCHEMA
from clickflow.serving.operations import category_reach
from clickflow.streaming import dashboards
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    START,
    StreamHarness,
    event,
    is_bot,
    collect_sorted_rows,
    get_sku,
)


def approx_count(count):
    return pytest.approx(count, rel=0.03)


def test_finds_all_hot_keys_in_edge_case_data(spark, odd_tables, odd_dir):
    events = odd_tables["shop_events"]
    keys = (
        (
            ("user", row["user_id"]),
            ("address", row["ip_address"]),
            ("product", get_sku(row)),
        )
        for row in events
    )
    counts = Counter(
        key for event_keys in keys for key in event_keys if key[1] is not None
    )
    hot_keys = {
        row[:2]: row[2:] for row in collect_sorted_rows(approx_hot_keys(spark, odd_dir))
    }

    assert ("user", "") in hot_keys
    assert hot_keys == {
        key: (counts[key], len(events))
        for key in counts
        if counts[key] >= 0.0075 * len(events)
    }


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_count, bucket = 400_000, F.col("id") % 1000
    key = (
        F.when(bucket < 333, "third")
        .when(bucket < 343, "percent")
        .when(bucket < 347, "light")
    )
    key = key.otherwise(F.col("id").cast("string"))
    events_df = spark.range(row_count, numPartitions=70).select(
        key.alias("user_id"),
        F.lit(None).cast("string").alias("ip_address"),
        F.create_map(key, key).alias("payload"),
    )
    assert collect_sorted_rows(find_heavy_hitters(events_df)) == [
        ("user", "percent", pytest.approx(4000, abs=400), row_count),
        ("user", "third", pytest.approx(133_200, abs=400), row_count),
    ]


def test_estimates_hourly_visitors_on_edge_case_data(spark, odd_tables, odd_dir):
    events_by_hour = defaultdict(list)
    for row in odd_tables["shop_events"]:
        if (
            not is_bot(row)
            and row["server_timestamp"] - row["client_timestamp"] <= 5 * MINUTE
        ):
            events_by_hour[row["client_timestamp"] // HOUR * HOUR].append(row)
    assert collect_sorted_rows(dashboards.approx_visitors_stream(spark, odd_dir)) == [
        (
            hour,
            len(rows),
            *(
                approx_count(len({row[name] for row in rows}))
                for name in ("user_id", "session_id")
            ),
        )
        for hour, rows in sorted(events_by_hour.items())
    ]


def test_returning_visitors_are_counted_once_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    for visitor_ids in (range(30_000), range(20_000, 50_000)):
        harness.deliver(
            event(user_id=f"u{i}", session_id=f"s{i // 2}") for i in visitor_ids
        )
        harness.run(dashboards.track_visitors)
    assert collect_sorted_rows(dashboards.read_visitors(spark, harness.target)) == [
        (START, 60_000, approx_count(50_000), approx_count(25_000))
    ]


def test_reach_counts_returning_users_once_on_edge_case_data(
    spark, odd_tables, odd_dir
):
    viewers = defaultdict(set)
    for row in odd_tables["shop_events"]:
        category = (row["payload"] or {}).get("category")
        if (
            not is_bot(row)
            and row["event_type"] == "page_view"
            and category is not None
        ):
            viewers[category, row["server_timestamp"] // DAY * DAY].add(row["user_id"])

    def get_cumulative_viewers(category, day):
        return set().union(
            *(
                users
                for key, users in viewers.items()
                if key[0] == category and key[1] <= day
            )
        )

    expected = [
        (
            *key,
            approx_count(len(viewers[key])),
            approx_count(len(get_cumulative_viewers(*key))),
        )
        for key in sorted(viewers)
    ]
    assert collect_sorted_rows(approx_reach_rollup(spark, odd_dir)) == expected


def test_summarize_audiences_is_idempotent(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    for day, user_ids in enumerate([range(300), range(200, 600)]):
        harness.deliver(
            event(day * DAY, user_id=f"u{i}", category="toys") for i in user_ids
        )
        summarize_audiences(spark, harness.source, harness.target)
    expected = [
        ("toys", START, approx_count(300), approx_count(300)),
        ("toys", START + DAY, approx_count(400), approx_count(600)),
    ]
    assert collect_sorted_rows(category_reach(spark, harness.target)) == expected


def assert_percentiles_within_tolerance(result_df, requests):
    latencies_by_hour = defaultdict(list)
    for row in requests:
        if row["response_ms"] is not None and math.isfinite(row["response_ms"]):
            latencies_by_hour[row["requested_ms"] // HOUR * HOUR].append(
                row["response_ms"]
            )
    rows = collect_sorted_rows(result_df)
    counts = [
        (hour, len(latencies), sum(ms >= 10 for ms in latencies))
        for hour, latencies in sorted(latencies_by_hour.items())
    ]
    assert [row[:3] for row in rows] == counts
    for hour, count, _, *estimates in rows:
        latencies = np.array(latencies_by_hour[hour])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in latencies
            assert (latencies < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (latencies <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_lookup_percentiles_skip_null_and_non_finite_latencies(
    spark, odd_tables, odd_dir
):
    assert_percentiles_within_tolerance(
        dashboards.approx_lookup_latency_stream(spark, odd_dir),
        odd_tables["lookup_requests"],
    )


def test_lookup_percentiles_merge_across_batches(spark, tmp_path):
    rng = Random(8)
    harness = StreamHarness(spark, tmp_path, LOOKUP_REQUEST_SCHEMA)
    latencies = sorted(rng.lognormvariate(1, 1) for _ in range(90_000))
    requests = [
        {"request_id": i, "requested_ms": START, "response_ms": ms}
        for i, ms in enumerate(latencies)
    ]
    harness.deliver(requests[:60_000]).deliver(requests[60_000:]).run(
        dashboards.track_lookup_latency, batch_limit=1
    )
    assert_percentiles_within_tolerance(
        dashboards.read_lookup_latency(spark, harness.target), requests
    )
