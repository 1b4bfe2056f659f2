"""Tests for what the streaming jobs emit in each micro-batch."""

from contextlib import contextmanager

import pytest
from pyspark.errors import SparkRuntimeException

from clickflow.plans.products import product_counts_table
from clickflow.serving.sessions import pages_of_session
from clickflow.sinks.keyed import PERIOD_MINUTES_SETTING
from clickflow.sinks.snapshots import SnapshotTable
from clickflow.sources.streams import route_location
from clickflow.streaming import (
    attribution,
    bots,
    carts,
    ingest,
    live_sessions,
    products,
    profiles,
    sessions,
)
from clickflow.streaming.runtime import StreamRun
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    START,
    StreamHarness,
    event,
    collect_sorted_rows,
)

# A window closes once collector time has passed its end by the allowed lateness plus the out-of-order tolerance.
GRACE_PERIOD_MS = 6 * MINUTE + 1


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path)


def make_watermark_event(offset_ms):
    """Build an event from an unrelated user to advance the watermark."""
    return event(offset_ms, "scroll", delay=0, user_id="other", session_id="other")


def read_forwarded_rows(feed, path):
    return feed.spark.read.parquet(str(path), recursiveFileLookup=True)


def test_session_closes_once_on_event_time_timeout_with_ordered_pages(feed):
    second_page = event(MINUTE, page_url="/b")
    timeout = 31 * MINUTE + GRACE_PERIOD_MS
    feed.deliver(
        [second_page, event(365 * DAY, delay=-365 * DAY, user_id="wrong clock")]
    )
    feed.deliver(
        [
            event(0, delay=2 * MINUTE, page_url="/a"),
            second_page,
            make_watermark_event(timeout - SECOND),
        ]
    )
    feed.run(sessions.sessionize, batch_limit=1)
    assert sessions.read_sessions(feed.spark, feed.target).isEmpty()

    feed.deliver([make_watermark_event(timeout)]).deliver([second_page]).run(
        sessions.sessionize, batch_limit=1
    )
    finished_df = read_forwarded_rows(feed, f"{feed.target}/finished_sessions")
    assert collect_sorted_rows(
        finished_df, "user_id", "session_start_ts", "event_count"
    ) == [("ann", START, 2)]
    pages_df = pages_of_session(feed.spark, feed.target, "ann", START)
    assert pages_df.select("step_no", "page_url").collect() == [(1, "/a"), (2, "/b")]


def test_finished_sessions_are_forwarded_with_their_pages(feed, tmp_path):
    feed.deliver([event(0, page_url="/a"), event(1500, "checkout")])
    feed.run(
        sessions.sessionize,
        final=True,
        forward_to=f"{tmp_path}/finished",
        pages_to=f"{tmp_path}/pages",
    )
    finished_df, pages_df = (
        read_forwarded_rows(feed, tmp_path / name) for name in ("finished", "pages")
    )
    assert collect_sorted_rows(finished_df) == [
        ("ann", START, "s1", 1, 2, True, 1, "/a")
    ]
    assert collect_sorted_rows(
        pages_df, "user_id", "session_start_ts", "step_no", "page_url"
    ) == [("ann", START, 1, "/a")]


def test_event_from_stalled_partition_merges_finished_sessions(feed):
    feed.deliver([event(0), event(40 * MINUTE), make_watermark_event(DAY)]).run(
        sessions.sessionize
    )
    assert sessions.read_sessions(feed.spark, feed.target, ["ann"]).count() == 2
    feed.deliver([event(20 * MINUTE)]).run(sessions.sessionize)
    sessions_df = sessions.read_sessions(feed.spark, feed.target, ["ann"])
    assert collect_sorted_rows(
        sessions_df, "session_start_ts", "session_duration_sec", "event_count"
    ) == [(START, 2400, 3)]


def test_repair_merges_late_events_into_stored_sessions_idempotently(feed):
    late_events = [
        event(20 * MINUTE, "checkout", delay=2 * HOUR),
        event(-5 * HOUR, delay=7 * HOUR),
    ]
    feed.deliver([event(0), event(40 * MINUTE)]).run(sessions.sessionize, final=True)
    for _ in range(2):
        sessions.repair_sessions(
            feed.spark, feed.deliver(late_events).source, feed.target
        )
        assert collect_sorted_rows(sessions.read_repairs(feed.spark, feed.target)) == [
            ("ann", START - 5 * HOUR, START - 5 * HOUR, 1, False, 1, 0),
            ("ann", START, START + 40 * MINUTE, 3, True, 1, 2),
        ]


def test_running_totals_precede_closing_row_and_timeout_is_monotonic(feed):
    def read_updates():
        updates_df = feed.spark.read.parquet(feed.target).filter("user_id = 'ann'")
        return collect_sorted_rows(
            updates_df, "event_count", "current_page", "is_closed"
        )

    timeout = 34 * MINUTE + GRACE_PERIOD_MS
    feed.deliver([event(4 * MINUTE, page_url="/later")]).deliver(
        [event(0, delay=5 * MINUTE, page_url="/earlier")]
    )
    feed.deliver([make_watermark_event(timeout - SECOND)]).run(
        live_sessions.follow_sessions, batch_limit=1
    )
    assert read_updates() == [(1, "/later", False), (2, "/later", False)]

    feed.deliver([make_watermark_event(timeout + 1)]).run(live_sessions.follow_sessions)
    assert read_updates()[2:] == [(2, "/later", True)]


def test_cart_is_flagged_abandoned_after_thirty_minutes_without_checkout(feed):
    cart_adds = [
        event(0, "add_to_cart", session_id=name, sku="a")
        for name in ("bought", "bought too late", "left")
    ]
    feed.deliver(cart_adds).run(carts.signal_abandoned_carts)
    assert carts.read_cart_signals(feed.spark, feed.target).isEmpty()

    timely_checkout = event(
        30 * MINUTE - 1, "checkout", delay=5 * MINUTE, session_id="bought"
    )
    overdue_checkout = event(30 * MINUTE, "checkout", session_id="bought too late")
    feed.deliver(
        [
            overdue_checkout,
            timely_checkout,
            make_watermark_event(30 * MINUTE + GRACE_PERIOD_MS),
        ]
    ).run(carts.signal_abandoned_carts)
    due_ms = START + 30 * MINUTE
    published_df = feed.spark.read.parquet(feed.target)
    assert collect_sorted_rows(published_df, "session_id", "due_ms") == [
        ("bought too late", due_ms),
        ("left", due_ms),
    ]

    feed.deliver([event(MINUTE, "checkout", session_id="left")]).run(
        carts.signal_abandoned_carts
    )
    assert collect_sorted_rows(
        carts.read_cart_signals(feed.spark, feed.target), "session_id"
    ) == [("bought too late",)]


def test_exceeding_rate_limit_moves_earlier_events_in_window_to_side_output(feed):
    burst = [event(i * SECOND, user_id="fast") for i in range(22)]
    feed.deliver([*burst[:20], event(), make_watermark_event(HOUR)]).run(
        bots.split_bots
    )
    assert bots.events_of_route(feed.spark, feed.target).count() == 22

    feed.deliver([burst[20]]).deliver([burst[21], burst[0]]).run(
        bots.split_bots, batch_limit=1
    )
    assert collect_sorted_rows(
        bots.events_of_route(feed.spark, feed.target), "user_id"
    ) == [("ann",), ("other",)]
    assert (
        collect_sorted_rows(
            bots.events_of_route(feed.spark, feed.target, "rate"), "user_id"
        )
        == [("fast",)] * 22
    )


def test_product_counts_run_downstream_of_deduplication_and_bot_filtering(
    feed, tmp_path
):
    split_path, counts_path = (str(tmp_path / name) for name in ("split", "counts"))
    view = event(sku="a")
    burst = [event(i, user_id="fast", sku="a") for i in range(21)]
    for expected_views, batch in enumerate(
        [[view, view, *burst], [view, event(sku="a")]], 1
    ):
        feed.deliver(batch).run(ingest.drop_redeliveries)
        StreamRun(
            feed.spark, feed.target, counts_path, feed.checkpoint, changes_to=split_path
        ).execute(bots.split_bots)
        StreamRun(
            feed.spark,
            route_location(split_path, "human"),
            counts_path,
            feed.checkpoint,
        ).execute(products.count_products)
        assert collect_sorted_rows(
            product_counts_table(feed.spark, counts_path).current()
        ) == [("a", START, expected_views, 0, 0)]


def test_changed_totals_are_written_to_configured_sink(feed, tmp_path):
    feed.deliver([event(sku="a"), event(sku="b")]).deliver([event(sku="a")])
    options = {"batch_limit": 1, "changes_to": f"sink://json?path={tmp_path}/changes"}
    StreamRun(feed.spark, feed.source, feed.target, feed.checkpoint, **options).execute(
        products.count_products
    )
    changes_df = feed.spark.read.json(f"{tmp_path}/changes")
    assert collect_sorted_rows(changes_df, "product_id", "page_views_count") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]


def test_work_per_batch_stays_bounded_with_ninety_minute_old_duplicates(
    feed, monkeypatch
):
    def make_batch(batch_index):
        offset_ms = batch_index * 10 * MINUTE
        event_types = ("page_view", "add_to_cart", "checkout")
        return [
            event(offset_ms, event_type, session_id=f"{batch_index}-{i}", sku="a")
            for i in range(5)
            for event_type in event_types
        ]

    def read_folders_spy(table, folders):
        df = original_read_folders(table, folders)
        stored_rows_read.append(df.count())
        return df

    def start_jobs(run):
        profiles.keep_session_profiles(run)
        attribution.match_views_to_carts(run)

    stored_rows_read = []
    original_read_folders = SnapshotTable.read_folders
    batches = list(map(make_batch, range(20)))
    monkeypatch.setattr(SnapshotTable, "read_folders", read_folders_spy)
    feed.spark.conf.set(PERIOD_MINUTES_SETTING, "20")
    for i, batch in enumerate(batches):
        feed.deliver(batch + batches[max(i - 9, 0)][:1])
    run = feed.run(start_jobs, batch_limit=1)

    assert 0 < max(stored_rows_read) <= 5
    for query in run.queries:
        rows_updated = [
            sum(op.numRowsUpdated for op in progress.stateOperators)
            for progress in query.recentProgress
        ]
        assert len(rows_updated) == 20 and max(rows_updated) <= rows_updated[0] + 2


def test_purchase_is_reattributed_to_view_arriving_after_checkout(feed):
    feed.deliver([event(-MINUTE, category="toys"), event(2 * MINUTE, "checkout")]).run(
        attribution.count_categories
    )
    feed.deliver([event(MINUTE, delay=3 * MINUTE, category="books")]).run(
        attribution.count_categories
    )
    counts_df = attribution.read_category_counts(feed.spark, feed.target).drop(
        "window_end"
    )
    assert collect_sorted_rows(counts_df) == [
        ("books", START, 1, 1),
        ("toys", START - HOUR, 1, 0),
    ]


def test_updates_emit_immediately_and_closed_windows_wait_for_watermark(feed):
    def run_and_read_view_counts():
        feed.run(products.follow_product_minutes)
        feed.run(products.publish_product_minutes)
        open_df = products.open_minutes_table(feed.spark, feed.target).current()
        closed_df = products.read_closed_minutes(feed.spark, feed.target)
        return [
            collect_sorted_rows(df.filter("product_id = 'a'"), "page_views_count")
            for df in (open_df, closed_df)
        ]

    feed.deliver(
        [
            event(sku="a"),
            event(365 * DAY, delay=-365 * DAY),
            make_watermark_event(4 * MINUTE),
        ]
    )
    assert run_and_read_view_counts() == [[(1,)], []]
    feed.deliver(
        [
            event(delay=5 * MINUTE, sku="a"),
            make_watermark_event(MINUTE + GRACE_PERIOD_MS),
        ]
    )
    assert run_and_read_view_counts() == [[(2,)], [(2,)]]


def measure_max_cached_rows(job, feed, monkeypatch):
    """Return the most rows ``job`` caches per batch, given 500 views of one product in one window and one late view."""

    @contextmanager
    def cached_spy(df):
        with original_cached(df):
            row_counts.append(df.count())
            yield df

    row_counts = []
    original_cached = products.cached
    late_event = event(-HOUR, sku="a")
    monkeypatch.setattr(products, "cached", cached_spy)
    feed.deliver([event(sku="a") for _ in range(500)]).run(job)
    feed.deliver([late_event]).run(job, final=True)
    assert collect_sorted_rows(
        read_forwarded_rows(feed, f"{feed.target}/dead_letters"), "event_id"
    ) == [(late_event["event_id"],)]
    return max(row_counts)


def test_closing_windows_caches_only_counts_and_dead_letters(feed, monkeypatch):
    assert (
        measure_max_cached_rows(products.publish_product_minutes, feed, monkeypatch)
        == 1
    )
    assert collect_sorted_rows(
        products.read_closed_minutes(feed.spark, feed.target), "page_views_count"
    ) == [(500,)]


def test_updating_windows_caches_only_counts_and_dead_letters(feed, monkeypatch):
    assert (
        measure_max_cached_rows(products.follow_product_minutes, feed, monkeypatch) == 1
    )
    assert collect_sorted_rows(
        products.open_minutes_table(feed.spark, feed.target).current(),
        "page_views_count",
    ) == [(500,)]


def test_audit_passes_only_after_dead_letters_are_reconciled(feed, tmp_path):
    dead_letter_path = str(tmp_path / "dead_letters")
    feed.deliver(
        [event(sku="a"), event(delay=HOUR, sku="a"), event(delay=HOUR, sku="b")]
    )
    feed.run(products.count_products, dead_letters=dead_letter_path)
    with pytest.raises(SparkRuntimeException, match="differ from a recount"):
        products.audited_product_counts(feed.spark, feed.target, feed.source).collect()

    for _ in range(2):
        products.reconcile_product_counts(feed.spark, dead_letter_path, feed.target)
        audited_df = products.audited_product_counts(
            feed.spark, feed.target, feed.source
        )
        assert collect_sorted_rows(audited_df, "page_views_count", "outcome") == [
            (1, "inserted"),
            (2, "updated"),
        ]


def test_running_job_processes_new_files(feed):
    run = StreamRun(
        feed.spark, feed.source, feed.target, feed.checkpoint, trigger_seconds=0
    )
    with run.running(products.count_products):
        for expected_views in (1, 2):
            feed.deliver([event(sku="a")])
            run.catch_up()
            assert collect_sorted_rows(
                product_counts_table(feed.spark, feed.target).current(),
                "page_views_count",
            ) == [(expected_views,)]
    assert not any(query.isActive for query in run.queries)


def test_checkpoint_cannot_be_reused_after_final_run(feed):
    feed.deliver([event()]).run(products.publish_product_minutes, final=True)
    with pytest.raises(ValueError, match="declared finished"):
        feed.run(products.publish_product_minutes)
