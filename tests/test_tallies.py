"""Test that streaming jobs deduplicate by event ID while shuffling only the columns needed for counts. All events are synthetic."""

import re

import pytest

from clickflow.streaming.live_sessions import (
    follow_sessions,
    read_user_totals,
    total_users,
)
from clickflow.streaming.profiles import features_table, keep_session_features
from clickflow.streaming.runtime import StreamRun
from tests.support import HOUR, MINUTE, START, StreamHarness, event, collect_sorted_rows


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path)


def get_columns_shuffled_by_id(run):
    (query,) = run.queries
    execution = query._jsq.streamingQuery().lastExecution()
    plan = run.spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    (columns,) = re.findall(r"\) StreamingDeduplicate\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"([\w-]+)#", columns))


def test_session_dedup_shuffle_excludes_page_url_and_event_type(feed):
    run = feed.deliver([event(page_url="/a")]).run(follow_sessions)
    assert get_columns_shuffled_by_id(run) == {
        "event_id",
        "user_id",
        "client_timestamp",
    }


def test_duplicates_in_any_batch_do_not_inflate_counts_or_republish_sessions(feed):
    session_events = [
        event(0, page_url="/b"),
        event(0, page_url="/a"),
        event(MINUTE, "checkout"),
    ]
    later_event = event(HOUR, user_id="other")
    feed.deliver(session_events * 2).deliver([session_events[0], later_event]).deliver(
        session_events
    ).run(follow_sessions, batch_limit=1)

    updates_df = feed.spark.read.parquet(feed.target).filter("user_id = 'ann'")
    assert collect_sorted_rows(updates_df) == [
        ("ann", START, START + MINUTE, 3, True, "/a", is_closed)
        for is_closed in (False, True)
    ]


def test_user_totals_distinguish_null_and_empty_user_ids_and_exclude_bots_and_late_events(
    feed, tmp_path
):
    null_user_events = [
        event(0, "checkout", user_id=None),
        event(HOUR, user_id=None, user_agent=None, payload=None),
    ]
    empty_user_events = [
        event(0, "", user_id="", event_id="", page_url=""),
        event(MINUTE, user_id=""),
    ]
    excluded_events = [event(user_agent="SomeBot"), event(delay=HOUR)]
    feed.deliver([]).run(follow_sessions)
    feed.deliver((null_user_events + empty_user_events + excluded_events) * 2).run(
        follow_sessions, final=True
    )

    totals_run = StreamRun(
        feed.spark, feed.target, f"{tmp_path}/totals", f"{tmp_path}/second"
    ).execute(total_users)
    assert collect_sorted_rows(read_user_totals(feed.spark, totals_run.target)) == [
        ("", 1, 0, 2, MINUTE, START, 1),
        (None, 2, 1, 2, 0, START + HOUR, 1),
    ]


def test_is_purchased_is_null_for_single_event_with_null_type(feed):
    feed.deliver([event(0, None)]).run(follow_sessions)
    assert collect_sorted_rows(
        feed.spark.read.parquet(feed.target), "event_count", "is_purchased"
    ) == [(1, None)]


def test_session_features_dedup_shuffle_and_state_include_only_searches(feed):
    session_events = [
        event(0, event_type)
        for event_type in ("page_view", "search", "add_to_cart", "checkout")
    ]
    run = feed.deliver(session_events).run(keep_session_features)

    assert get_columns_shuffled_by_id(run) == {
        "event_id",
        "session_id",
        "client_timestamp",
        "event_type",
    }
    operators = run.queries[0].lastProgress.stateOperators
    assert [op.numRowsUpdated for op in operators if op.operatorName == "dedupe"] == [1]


def test_duplicates_in_any_batch_do_not_inflate_counts_or_repeat_feature_upserts(
    feed, tmp_path
):
    search_events = [
        event(0, "search", search_query=query) for query in ("tent", "stove", None)
    ]
    cart_events = [
        event(MINUTE, "add_to_cart", sku="b"),
        event(MINUTE, "checkout"),
        event(MINUTE, "add_to_cart", sku="a"),
    ]
    session_events = [*search_events, *cart_events, event(2 * HOUR, "add_to_cart")]
    changes_path = f"{tmp_path}/changes"
    for files in [
        (session_events * 2, cart_events),
        (session_events[::-1], cart_events[2:]),
    ]:
        for rows in files:
            feed.deliver(rows)
        run = StreamRun(
            feed.spark,
            feed.source,
            feed.target,
            feed.checkpoint,
            changes_to=changes_path,
        )
        run.execute(keep_session_features)

    assert collect_sorted_rows(features_table(feed.spark, feed.target).current()) == [
        ("s1", 3, "stove", "a", 2, START + 4 * HOUR)
    ]
    assert feed.spark.read.parquet(changes_path, recursiveFileLookup=True).count() == 1


def test_session_features_handle_null_and_empty_values_and_exclude_bots_and_late_events(
    feed,
):
    null_session_events = [
        event(0, event_type, session_id=None, payload=None)
        for event_type in ("search", "add_to_cart")
    ]
    expired_event = event(-2 * HOUR - 1, "search", session_id="", search_query="tent")
    excluded_events = [
        event(0, "search", user_agent="SomeBot"),
        event(0, "search", delay=HOUR),
    ]
    feed.deliver([]).run(keep_session_features)
    feed.deliver(
        [
            *null_session_events,
            expired_event,
            event(0, "", session_id="", sku=""),
            *excluded_events,
        ]
        * 2
    ).run(keep_session_features)

    assert collect_sorted_rows(features_table(feed.spark, feed.target).current()) == [
        ("", 0, None, "", 0, START + 2 * HOUR),
        (None, 1, None, None, 1, START + 2 * HOUR),
    ]


def test_search_count_is_null_when_an_event_type_is_null(feed):
    feed.deliver([event(0, None), event(1, "search")]).run(keep_session_features)
    assert collect_sorted_rows(
        features_table(feed.spark, feed.target).current(), "searches"
    ) == [(None,)]
