"""Test serving lookups against the tables maintained by the jobs."""

import pytest

from clickflow.plans.keying import read_user_log, write_user_log
from clickflow.plans.profiles import (
    build_page_index,
    get_last_session_activity,
    get_session_page,
)
from clickflow.plans.trending import store_credited_counts
from clickflow.schemas import PROFILE_WRITE_SCHEMA
from clickflow.serving import products, sessions
from clickflow.serving.operations import dashboard_panel
from clickflow.sources.tables import table_path
from clickflow.streaming.attribution import count_categories
from clickflow.streaming.dashboards import track_gmv, track_stock
from clickflow.streaming.products import count_products
from clickflow.streaming.profiles import (
    apply_profile_writes,
    keep_session_features,
    keep_session_profiles,
)
from clickflow.streaming.sessions import sessionize
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    START,
    StreamHarness,
    event,
    frame,
    collect_sorted_rows,
    write_tables,
)

LAST_ACTIVITY = START + HOUR + 2 * MINUTE


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a target directory populated by several concurrent jobs from two micro-batches."""

    def start_all_jobs(run):
        count_products(run, salted=True)
        for job in (
            keep_session_profiles,
            keep_session_features,
            count_categories,
            track_gmv,
            track_stock,
            sessionize,
        ):
            job(run)

    burst_events = [
        event(
            i, user_id=f"u{i}", session_id=f"rush{i % 5}", sku="lamp", category="home"
        )
        for i in range(40)
    ]
    feed = StreamHarness(spark, tmp_path_factory.mktemp("shop"))
    feed.deliver(
        [
            event(-3 * DAY, session_id="long ago"),
            event(0, "search", search_query="kite"),
            *burst_events,
        ]
    )
    feed.deliver(
        [
            event(MINUTE, "checkout", cart_value="19.90"),
            event(HOUR, sku="lamp", category="home"),
            event(HOUR + 2 * MINUTE, "add_to_cart", sku="kite", quantity="3"),
        ]
    )
    return feed.run(start_all_jobs, final=True, batch_limit=1).target


@pytest.fixture(scope="module")
def catalog(tmp_path_factory):
    catalog_rows = [{"sku": "kite", "category_id": "toys", "opening_stock": 10}]
    return table_path(
        write_tables(tmp_path_factory.mktemp("catalog"), product_catalog=catalog_rows),
        "product_catalog",
    )


def test_profile_expires_two_hours_after_last_activity(spark, shop):
    expires_at = LAST_ACTIVITY + 2 * HOUR
    session_ids = ["s1", "rush0", "long ago", "unknown"]
    profiles_df = sessions.session_profiles(spark, shop, session_ids, expires_at)
    assert collect_sorted_rows(profiles_df) == [
        ("s1", "ann", 4, True, LAST_ACTIVITY, "home", expires_at)
    ]
    assert all("event_date=2025-03-04" in path for path in profiles_df.inputFiles())
    assert sessions.session_profiles(spark, shop, session_ids, expires_at + 1).isEmpty()
    assert sessions.session_profiles(spark, shop, session_ids).isEmpty()


def test_session_features_include_search_intent_and_post_checkout_cart(spark, shop):
    features_df = sessions.session_features(spark, shop, ["s1"], LAST_ACTIVITY)
    assert collect_sorted_rows(features_df.drop("expires_at")) == [
        ("s1", 1, "kite", "kite", 1)
    ]


def test_active_sessions_support_cursor_pagination(spark, shop):
    first_page = sessions.active_sessions(
        spark, shop, page_size=4, now_ms=LAST_ACTIVITY
    ).collect()
    cursor = first_page[-1].last_activity_timestamp, first_page[-1].session_id
    second_page = sessions.active_sessions(
        spark, shop, *cursor, page_size=4, now_ms=LAST_ACTIVITY
    ).collect()
    assert [row.session_id for row in first_page + second_page] == [
        "s1",
        "rush4",
        "rush3",
        "rush2",
        "rush1",
        "rush0",
    ]


def test_each_page_index_cursor_returns_next_page(spark):
    activity_df = get_last_session_activity(
        frame(spark, [event(i % 2, session_id=f"s{i}") for i in range(8)])
    )
    pages, cursor = [], None
    for entry in build_page_index(activity_df, 3).orderBy("page_no").collect():
        pages.append(
            [
                row.session_id
                for row in get_session_page(activity_df, cursor, 3).collect()
            ]
        )
        cursor = entry.cursor_activity_ts, entry.cursor_session_id
    assert pages == [["s1", "s3", "s5"], ["s7", "s0", "s2"], ["s4", "s6"]]
    assert get_session_page(activity_df, cursor, 3).isEmpty()


def test_user_sessions_are_sorted_newest_first(spark, shop):
    latest_df = sessions.sessions_of_user(spark, shop, "ann", count=2)
    assert latest_df.select("session_start_ts", "is_purchased").collect() == [
        (START + HOUR, False),
        (START, True),
    ]


def test_product_minute_counts_are_summed_across_salt_buckets(spark, shop):
    latest_minute, burst_minute = products.minutes_of_product(
        spark, shop, "lamp", salted=True
    ).collect()
    assert (latest_minute.window_start, latest_minute.page_views_count) == (
        START + HOUR,
        1,
    )
    assert (burst_minute.window_start, burst_minute.page_views_count) == (
        START,
        40,
    ) and burst_minute.buckets > 8


def test_category_hourly_counts_are_sorted_newest_first(spark, shop):
    hourly_df = products.hours_of_category(spark, shop, "home")
    assert hourly_df.select("window_start", "page_views_count").collect() == [
        (START + HOUR, 1),
        (START, 40),
    ]


def test_trending_attributes_checkouts_and_reads_only_trailing_hour(
    spark, catalog, tmp_path
):
    view = event(MINUTE, session_id="s2", sku="lamp")
    unrelated_checkout = event(2 * MINUTE, "checkout", session_id="s3")
    kite_events = [
        event(-DAY, sku="kite"),
        event(0, "checkout"),
        event(HOUR - 1, "add_to_cart", sku="kite"),
    ]
    feed = StreamHarness(spark, tmp_path).deliver(
        [*kite_events, view, view, view, unrelated_checkout, event(HOUR, sku="lamp")]
    )
    store_credited_counts(spark, feed.source, feed.target)

    trending_df = products.trending_products(
        spark, feed.target, catalog, now_ms=START + HOUR
    )
    assert trending_df.collect() == [
        (1, "kite", 5 + 3, 100.0, "toys"),
        (2, "lamp", 3, 37.5, None),
    ]
    assert not any("event_date=2025-03-03" in path for path in trending_df.inputFiles())


def test_serves_stock_and_gmv(spark, shop, catalog):
    assert collect_sorted_rows(
        products.stock_of_product(spark, shop, catalog, "kite"), "units", "stock_left"
    ) == [(3, 7)]
    assert [str(row.gmv) for row in dashboard_panel(spark, shop, "gmv").collect()] == [
        "19.90"
    ]
    assert dashboard_panel(spark, shop, "gmv", since_ms=START + HOUR).isEmpty()


def test_profile_store_excludes_deleted_and_expired_profiles_and_ignores_stale_writes(
    spark, tmp_path
):
    def make_write(write_id, session_id, written_ms, **fields):
        return {
            "write_id": write_id,
            "store_key": f"session:{session_id}",
            "written_ms": written_ms,
            "hash_fields": fields,
        }

    feed = StreamHarness(spark, tmp_path, PROFILE_WRITE_SCHEMA)
    ttl_cutoff_ms = START - 2 * HOUR
    feed.deliver(
        [
            make_write(1, "kept", ttl_cutoff_ms, is_purchased="True"),
            make_write(2, "deleted", START),
        ]
    )
    feed.deliver(
        [
            make_write(3, "expired", ttl_cutoff_ms - 1, user_id="x"),
            make_write(4, "deleted", START - 1, user_id="x"),
        ]
    )
    feed.run(apply_profile_writes, batch_limit=1)

    expected = [("kept", "unknown", 0, True, 0, True)]
    assert (
        collect_sorted_rows(sessions.stored_profiles(spark, feed.target, now_ms=START))
        == expected
    )
    assert (
        collect_sorted_rows(
            sessions.stored_profiles(spark, feed.target, ["kept", "deleted"], START)
        )
        == expected
    )


def test_user_log_shards_users_evenly_and_returns_events_in_arrival_order(
    spark, tmp_path
):
    user_events = [event(5, delay=0), event(0, delay=10), event(20, delay=0)]
    feed = StreamHarness(spark, tmp_path).deliver(
        [*reversed(user_events), *(event(user_id=f"u{i}") for i in range(2000))]
    )
    write_user_log(spark, feed.source, feed.target)

    shard_counts = dict(
        read_user_log(spark, feed.target).groupBy("shard_no").count().collect()
    )
    assert (
        sorted(shard_counts) == list(range(16))
        and max(shard_counts.values()) < 2000 / 12
    )
    ordered_rows = (
        sessions.events_of_user(spark, feed.target, "ann")
        .select("event_id", "out_of_order")
        .collect()
    )
    assert ordered_rows == [
        (row["event_id"], row is user_events[1]) for row in user_events
    ]
