"""Test that streaming jobs match a single run when input arrives in out-of-order chunks with crashes in between."""

from collections.abc import Callable
from pathlib import Path
from random import Random
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from clickflow.catalog import load_expected_sql, listed
from clickflow.plans.products import product_counts_table, with_window_end
from clickflow.schemas import TABLE_SCHEMAS
from clickflow.sinks.files import HadoopFileSystem
from clickflow.sources.tables import read_table, table_path
from clickflow.streaming import (
    archive,
    attribution,
    bots,
    carts,
    dashboards,
    ingest,
    live_sessions,
    products,
    profile_feed,
    profiles,
    sessions,
)
from clickflow.streaming.runtime import StreamRun
from tests.support import StreamHarness, assert_matches_sql, is_bot

NUM_CHUNKS = 3


class RestartCase(NamedTuple):
    """A streaming job and its output reader. ``read`` takes the SparkSession and the job's target path."""

    job: Callable
    read: Callable
    table: str = "shop_events"
    closes_windows: bool = False
    options: dict = {}


def current(table_factory):
    return lambda spark, target: table_factory(spark, target).current()


def build_restart_cases(data_dir="", now_ms=0):
    """Return restart cases keyed by the name of the query whose SQL defines the expected result."""

    def make_counts_reader(salted):
        return lambda spark, target: with_window_end(
            product_counts_table(spark, target, salted).current()
        )

    def read_stock_burn(spark, target):
        return dashboards.read_stock_burn(
            spark, target, read_table(spark, data_dir, "product_catalog")
        )

    def bind_now_ms(read):
        return lambda spark, target: read(spark, target, now_ms)

    window_kwargs = {"closes_windows": True}
    geo_options = {"geo_blocks": table_path(data_dir, "geo_blocks")}
    return {
        "sessionization_stream": RestartCase(
            sessions.sessionize, sessions.read_sessions, **window_kwargs
        ),
        "live_sessions_stream": RestartCase(
            live_sessions.follow_sessions,
            bind_now_ms(live_sessions.read_latest_sessions),
            **window_kwargs,
        ),
        "abandoned_cart_stream": RestartCase(
            carts.signal_abandoned_carts, carts.read_cart_signals, **window_kwargs
        ),
        "bot_split_stream": RestartCase(bots.split_bots, bots.read_routes),
        "session_profile_stream": RestartCase(
            profiles.keep_session_profiles, bind_now_ms(profiles.read_profiles)
        ),
        "session_features_stream": RestartCase(
            profiles.keep_session_features, current(profiles.features_table)
        ),
        "profile_store_upsert": RestartCase(
            profiles.apply_profile_writes, profiles.read_store_status, "profile_writes"
        ),
        "category_hourly_stream": RestartCase(
            attribution.count_categories, attribution.read_category_counts
        ),
        "view_to_cart_stream": RestartCase(
            attribution.match_views_to_carts, attribution.read_cart_matches
        ),
        "product_aggregation_stream": RestartCase(
            products.count_products, make_counts_reader(False)
        ),
        "salted_product_store": RestartCase(
            products.count_products, make_counts_reader(True), options={"salted": True}
        ),
        "trending_stream": RestartCase(
            products.rank_products, current(products.ranking_table)
        ),
        "conversion_sliding_stream": RestartCase(
            dashboards.track_conversion, dashboards.read_conversion
        ),
        "gmv_stream": RestartCase(dashboards.track_gmv, dashboards.read_gmv),
        "inventory_burn_stream": RestartCase(dashboards.track_stock, read_stock_burn),
        "country_traffic_stream": RestartCase(
            dashboards.track_countries,
            dashboards.read_country_traffic,
            options=geo_options,
        ),
        "quality_counts_1m": RestartCase(
            dashboards.track_quality, dashboards.read_quality, "topic_messages"
        ),
        "archive_stream": RestartCase(
            archive.archive_messages, archive.read_archived_messages, "topic_messages"
        ),
        "dedup_events_stream": RestartCase(
            ingest.drop_redeliveries, ingest.read_unique_events
        ),
        "late_dead_letter_stream": RestartCase(
            ingest.route_late_events, ingest.read_dead_letters
        ),
        "message_quarantine": RestartCase(
            ingest.screen_messages, ingest.read_quarantine, "topic_messages"
        ),
        "full_enrichment_stream": RestartCase(
            ingest.enrich_messages,
            ingest.read_visitor_classes,
            "topic_messages",
            options={**geo_options, "classify_agents": True},
        ),
    }


@pytest.fixture(scope="module")
def unreliable_targets():
    """Yield a mutable set of directories in which every commit fails on its first attempt."""
    targets = set()
    failed_paths = set()
    original_create_text = HadoopFileSystem.create_text

    def fail_once(fs, path, text):
        if path.startswith(tuple(targets.copy())) and path not in failed_paths:
            failed_paths.add(path)
            raise OSError("planned outage")
        return original_create_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "create_text", fail_once)
        yield targets


def run_with_retries(feed, case):
    while True:
        try:
            return feed.run(case.job, **case.options)
        except StreamingQueryException as exc:
            if "planned outage" not in str(exc):
                raise


def delete_last_commit(checkpoint_dir):
    """Simulate a crash after the last batch wrote its output but before Spark recorded it in the commit log."""
    for commits_dir in Path(checkpoint_dir).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def shuffle_into_chunks(rows):
    shuffled = Random(2).sample(rows, len(rows))
    return [shuffled[i::NUM_CHUNKS] for i in range(NUM_CHUNKS)]


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path)


def test_user_totals_are_correct_across_restarts_of_both_jobs(
    feed, odd_tables, odd_dir, tmp_path
):
    totals_dir = str(tmp_path / "totals")
    for i, chunk in enumerate(shuffle_into_chunks(odd_tables["shop_events"]), 1):
        feed.deliver(chunk).run(live_sessions.follow_sessions, final=i == NUM_CHUNKS)
        StreamRun(
            feed.spark, feed.target, totals_dir, str(tmp_path / "second")
        ).execute(live_sessions.total_users)
    expected_sql = load_expected_sql(live_sessions.session_feed_to_user_totals)
    assert (
        assert_matches_sql(
            live_sessions.read_user_totals(feed.spark, totals_dir),
            expected_sql,
            odd_dir,
        )
        > 0
    )


def test_cart_recoveries_are_correct_across_restarts_of_both_jobs(
    feed, odd_tables, odd_dir, tmp_path
):
    outcomes_dir = str(tmp_path / "outcomes")
    for i, chunk in enumerate(shuffle_into_chunks(odd_tables["shop_events"]), 1):
        feed.deliver(chunk).run(carts.signal_abandoned_carts, final=i == NUM_CHUNKS)
        downstream_run = StreamRun(
            feed.spark, feed.source, outcomes_dir, str(tmp_path / "second")
        )
        downstream_run.execute(carts.follow_cart_recoveries, signals=feed.target)
    expected_sql = load_expected_sql(carts.cart_recovery_stream)
    assert (
        assert_matches_sql(
            carts.read_cart_recoveries(feed.spark, outcomes_dir), expected_sql, odd_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (products.follow_product_minutes, current(products.open_minutes_table)),
        (products.publish_product_minutes, products.read_closed_minutes),
    ],
)
def test_windowed_jobs_count_or_dead_letter_every_page_view(
    feed, odd_tables, job, read
):
    events = list({row["event_id"]: row for row in odd_tables["shop_events"]}.values())
    for chunk in shuffle_into_chunks(events):
        feed.deliver(chunk)
    feed.run(job, final=True, batch_limit=1)

    eligible_events = [
        row
        for row in events
        if not is_bot(row)
        and row["server_timestamp"] - row["client_timestamp"] <= 300_000
    ]
    view_count = sum(
        row.page_views_count for row in read(feed.spark, feed.target).collect()
    )
    dead_letter_count = (
        feed.spark.read.parquet(f"{feed.target}/dead_letters/*")
        .filter("event_type = 'page_view'")
        .count()
    )
    assert view_count > 0 and dead_letter_count > 0
    assert view_count + dead_letter_count == sum(
        row["event_type"] == "page_view" for row in eligible_events
    )


def test_profile_feed_emits_changes_exactly_once_across_restarts(
    feed, odd_tables, odd_dir, tmp_path
):
    writes = sorted(odd_tables["profile_writes"], key=lambda row: row["written_ms"])
    feed = StreamHarness(
        feed.spark, tmp_path / "writes", TABLE_SCHEMAS["profile_writes"]
    )
    output_dir, feed.target = feed.target, f"sink://parquet?path={feed.target}"
    for i in range(NUM_CHUNKS):
        feed.deliver(
            writes[len(writes) * i // NUM_CHUNKS : len(writes) * (i + 1) // NUM_CHUNKS]
        )
        feed.run(
            profile_feed.feed_profile_changes,
            final=i == NUM_CHUNKS - 1,
            until_ms=writes[-1]["written_ms"],
        )
        delete_last_commit(feed.checkpoint)
    expected_sql = load_expected_sql(profile_feed.profile_change_feed)
    assert (
        assert_matches_sql(
            profile_feed.read_profile_changes(feed.spark, output_dir),
            expected_sql,
            odd_dir,
        )
        > 0
    )
