"""Test the reusable operators against plain Python references, using random rows with key skew."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.operators import timeline
from clickflow.operators.components import component_roots
from clickflow.operators.cooccurrence import find_top_cooccurring_items
from clickflow.operators.geo import build_country_segments, with_country
from clickflow.operators.hot_keys import CHUNK_ROWS_SETTING, find_hot_keys
from clickflow.operators.quantiles import compute_histogram_quantiles
from clickflow.operators.runs import Measure, RunRule
from clickflow.operators.sizing import (
    BROADCAST_BYTES_SETTING,
    choose_join_hint,
    limit_shuffle_partitions,
)
from clickflow.session import using_settings
from clickflow.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows


def make_keyed_rows(count=400):
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "c"]
    rows = [
        (rng.choice(keys), i, rng.choice([None, rng.randrange(-50, 50)]))
        for i in range(count)
    ]
    return rows + [("alone", 0, 1), ("only nulls", 0, None)]


@pytest.mark.parametrize("split", [False, True])
def test_running_values_match_sequential_scan(spark, at_scale, split):
    rows, value = make_keyed_rows(), F.col("value")
    duplicated_df = create_local_df(
        at_scale() if split else spark,
        rows + rows[:50],
        "key string, at long, value long",
    )
    result = timeline.Timeline.of(duplicated_df, ["key"], ["at"], drop_copies=True).add(
        position=timeline.running_row_number(),
        total=timeline.running_sum(value),
        greatest_before=timeline.running_max(value, inclusive=False),
        least=timeline.running_min(value),
        latest=timeline.latest(value),
        previous=timeline.previous(value),
        upcoming=timeline.next_non_null(value),
    )

    def compute_expected_row(key, ts, current_value):
        before = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < ts and row[2] is not None
        ]
        after = [
            row[2]
            for row in rows
            if row[0] == key and row[1] > ts and row[2] is not None
        ]
        prefix = before + ([] if current_value is None else [current_value])
        position = sum(row[0] == key and row[1] <= ts for row in rows)
        extremes = max(before, default=None), min(prefix, default=None)
        neighbours = [None, *prefix][-1], [None, *before][-1], [*after, None][0]
        return (
            key,
            ts,
            current_value,
            position,
            sum(prefix) if prefix else None,
            *extremes,
            *neighbours,
        )

    assert_same_rows(
        result.rows().collect(), [compute_expected_row(*row) for row in rows]
    )


def test_hot_key_is_split_into_small_chunks_even_with_equal_timestamps(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(300_000).select(key.alias("key"), F.lit(0).alias("moment"), "id")
    with using_settings(spark, {CHUNK_ROWS_SETTING: "2000"}):
        hot_keys = find_hot_keys(df, ["key"], ["moment", "id"])
        assert find_hot_keys(df.filter("key >= 0"), ["key"], ["moment", "id"]) is None

    chunks = collect_sorted_rows(
        df.filter(hot_keys.holds_row)
        .groupBy(hot_keys.chunk)
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert sum(size for *_, size in chunks) == 100_000
    assert max(size for *_, size in chunks) < 300_000 / 16
    assert all(
        chunk[2] < next_chunk[1] for chunk, next_chunk in zip(chunks, chunks[1:])
    )


def test_join_hint_is_broadcast_only_below_size_threshold(spark):
    with using_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert choose_join_hint(spark.range(10)) == "broadcast"
        assert choose_join_hint(spark.range(1000)) == "merge"
        assert (
            choose_join_hint(spark.range(1).select(F.repeat(F.lit("x"), 2000)))
            == "merge"
        )


def test_shuffle_partitions_are_reduced_for_small_input_and_restored_on_exit(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, "5000")
    for row_count, expected in [
        (10, session.sparkContext.defaultParallelism),
        (10**12, 5000),
    ]:
        with limit_shuffle_partitions(session.range(row_count)):
            assert int(session.conf.get(conf_key)) == expected
        assert session.conf.get(conf_key) == "5000"


def test_histogram_quantiles_match_raw_value_quantiles(at_scale):
    values_by_key = defaultdict(list)
    for key, _, value in make_keyed_rows():
        if key is not None and value is not None:
            values_by_key[key].append(value)
    counts = [
        (key, *entry)
        for key in values_by_key
        for entry in Counter(values_by_key[key]).items()
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}

    histogram_df = create_local_df(
        at_scale(), counts, "key string, value long, size long"
    )
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        compute_histogram_quantiles(
            histogram_df, ["key"], "value", "size", quantiles
        ).collect(),
        expected,
    )


def test_merging_partial_sessions_matches_single_pass_sessionization(spark):
    rng, gap = Random(5), 10
    events = [
        (rng.choice("aab"), rng.randrange(-600, 600), rng.randrange(3))
        for _ in range(300)
    ]
    expected = []
    for key, ts, _ in sorted(events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] < gap:
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([key, ts, ts, 1])

    rule = RunRule("key", gap, {"events": Measure(F.lit(1), F.sum)})
    events_df = create_local_df(
        spark, events, "key string, client_timestamp long, part int"
    )
    partial_sessions_df = rule.runs(events_df.filter("part = 0")).unionByName(
        rule.pieces(events_df.filter("part > 0"))
    )
    assert_same_rows(rule.runs(events_df).collect(), expected)
    assert_same_rows(rule.merge(partial_sessions_df).collect(), expected)
    assert rule.events_of(rule.runs(events_df), events_df).count() == len(events)


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = Random(2)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(2000, leaf) for leaf in range(1000, 1200)]
    edges += [(5000, 5000), (6000, 6001), (6001, 6000), (6001, 6002), (6002, 6000)]

    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
    roots_df = component_roots(create_local_df(spark, edges, "one long, other long"))
    assert collect_sorted_rows(roots_df) == sorted(
        (expected | {6001: 6000, 6002: 6000}).items()
    )


@pytest.mark.parametrize(
    ("min_shared", "giant_from"), [(2, 1024), (2, 100), (1, 100), (2, 3)]
)
def test_top_cooccurring_items_are_exact_for_any_large_group_threshold(
    spark, side_by_side, min_shared, giant_from
):
    rng = Random(4)
    sizes = [rng.randrange(1, 9) for _ in range(150)] + [140, 200, 260, 300]
    groups = [rng.sample(range(300 if size > 8 else 60), size) for size in sizes]
    memberships = [
        (group_id, item)
        for group_id, items in enumerate(groups)
        for item in items + items[:1]
    ]

    def collect_top_items(min_shared, giant_from):
        members_df = create_local_df(
            spark.newSession(), memberships, "group long, item long"
        )
        return collect_sorted_rows(
            find_top_cooccurring_items(members_df, 3, min_shared, giant_from),
            "item",
            "place",
            "partner",
            "shared",
        )

    candidates = defaultdict(list)
    for (item, partner), pair_count in Counter(
        pair for items in groups for pair in permutations(items, 2)
    ).items():
        if pair_count >= min_shared:
            candidates[item].append((-pair_count, partner))
    expected = [
        (item, rank, partner, -negated_count)
        for item in sorted(candidates)
        for rank, (negated_count, partner) in enumerate(sorted(candidates[item])[:3], 1)
    ]
    assert side_by_side(collect_top_items) == expected


def test_country_lookup_uses_narrowest_overlapping_ip_range(spark):
    rng, base_ip = Random(6), 50 << 24
    starts = [base_ip + rng.randrange(1 << 19) for _ in range(80)]
    blocks = [
        (i, low, low + rng.choice([-1, 0, 255, 255, 70_000]), f"c{i}")
        for i, low in enumerate(starts)
    ]
    ips = {
        bound + offset
        for _, low, high, _ in blocks
        for bound in (low, high)
        for offset in (-1, 0, 1)
    }
    dotted_ips = {ip: ".".join(map(str, ip.to_bytes(4, "big"))) for ip in ips}

    def lookup_country(ip):
        matches = [
            (high - low, block_id, code)
            for block_id, low, high, code in blocks
            if low <= ip <= high
        ]
        return min(matches)[-1] if matches else "Unknown"

    segments = build_country_segments(
        create_local_df(
            spark, blocks, "block_id long, ip_lo long, ip_hi long, country_code string"
        )
    )
    result_df = with_country(
        create_local_df(
            spark, [[address] for address in dotted_ips.values()], "ip_address string"
        ),
        segments,
    )
    assert collect_sorted_rows(result_df, "ip_address", "country_code") == sorted(
        (dotted_ips[ip], lookup_country(ip)) for ip in ips
    )
