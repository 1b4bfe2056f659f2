"""Tests for the ML models: accuracy on the held-out last day and feature leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickflow.models.demand import demand_forecast
from clickflow.models.recommendations import product_recommendations
from clickflow.models.segments import session_segments
from clickflow.models.session_scores import (
    behaviour_bot_classifier,
    build_bot_examples,
    purchase_propensity,
    score_bots,
    score_buyers,
)
from clickflow.rules import DEFAULT_CUTOFF_MS
from tests.support import (
    HOUR,
    SECOND,
    StreamHarness,
    event,
    frame,
    group_human_events_by_session,
    is_bot,
    collect_sorted_rows,
    get_sku,
    read_table_rows,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sample_events(sample_dir):
    return read_table_rows(sample_dir, "shop_events")


def area_under_curve(rows):
    positive, negative = (
        np.array([row.score for row in rows if row.label == label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_purchase_propensity_is_accurate_calibrated_and_uses_only_first_five_events(
    spark, sample_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    rows = purchase_propensity(spark, sample_dir, model_path=model_path).collect()
    assert area_under_curve(rows) >= 0.6
    assert abs(np.mean([row.score - row.label for row in rows])) <= 0.05

    prefix = ["page_view", "search", "page_view", "add_to_cart", "page_view"]
    sessions = {
        "buys": [*prefix, "add_to_cart", "checkout"],
        "leaves": prefix,
        "too short": prefix[:4],
    }
    events = [
        event(i * SECOND, event_type, session_id=name)
        for name in sessions
        for i, event_type in enumerate(sessions[name])
    ]
    buyer, non_buyer = collect_sorted_rows(
        score_buyers(
            spark, StreamHarness(spark, tmp_path).deliver(events).source, model_path
        )
    )
    assert (buyer, non_buyer) == (("buys", True, buyer[2]), ("leaves", False, buyer[2]))


def test_bot_classifier_detects_declared_and_undeclared_bots(
    spark, sample_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    rows = behaviour_bot_classifier(spark, sample_dir, model_path=model_path).collect()
    assert area_under_curve(rows) >= 0.8

    harness = StreamHarness(spark, tmp_path).deliver(
        event(i * 50, sku=f"p{i}") for i in range(40)
    )
    ((_, is_declared_bot, score),) = collect_sorted_rows(
        score_bots(spark, harness.source, model_path)
    )
    assert not is_declared_bot and score > np.quantile([row.score for row in rows], 0.9)


def test_bot_features_ignore_user_agent_ip_address_and_ids(spark):
    identities = [
        {"session_id": "a"},
        {"session_id": "b", "user_id": "", "user_agent": "bot", "ip_address": None},
    ]
    events = [
        event(offset_ms, **identity)
        for identity in identities
        for offset_ms in (0, 50, 900)
    ]
    human, bot = collect_sorted_rows(
        build_bot_examples(frame(spark, events)), "label", "values"
    )
    assert (human[0], bot[0], human[1]) == (False, True, bot[1])


@pytest.mark.parametrize("classify", [purchase_propensity, behaviour_bot_classifier])
def test_scores_are_valid_probabilities_on_edge_case_data(
    at_scale, odd_dir, side_by_side, classify
):
    rows = side_by_side(lambda classify: classify(at_scale(), odd_dir).collect())
    assert rows and all(0 <= row.score <= 1 for row in rows)
    assert len({row.session_id for row in rows}) == len(rows)


def run_and_check_recommendations(spark, data_dir, events):
    """Run and validate the recommender, then return the recommended, training and held-out products by user."""
    train = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for row in events:
        is_interaction = (
            row["event_type"] in ("page_view", "add_to_cart")
            and get_sku(row) is not None
        )
        if (
            is_interaction
            and not is_bot(row)
            and row["user_id"] not in ("usr_guest", "")
        ):
            (train if row["server_timestamp"] < DEFAULT_CUTOFF_MS else held_out)[
                row["user_id"]
            ].add(get_sku(row))
    for user_id, *entry in collect_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        recommendations[user_id].append(entry)

    products = set().union(*train.values())
    assert set(recommendations) == {
        user_id for user_id, seen in train.items() if products - seen
    }
    for user_id, entries in recommendations.items():
        ranks, recommended, scores = zip(*entries)
        unseen = products - train[user_id]
        assert list(ranks) == list(range(1, min(10, len(unseen)) + 1))
        assert len(unseen.intersection(recommended)) == len(recommended)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return (
        {
            user_id: [entry[1] for entry in entries]
            for user_id, entries in recommendations.items()
        },
        train,
        held_out,
    )


def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, sample_dir, sample_events
):
    recommendations, train, held_out = run_and_check_recommendations(
        spark, sample_dir, sample_events
    )
    user_counts = Counter(product for seen in train.values() for product in seen)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline = {
        user: [product for product in popular if product not in seen][:10]
        for user, seen in train.items()
    }

    def count_hits(products_by_user):
        return sum(
            bool(held_out[user].intersection(products))
            for user, products in products_by_user.items()
        )

    assert count_hits(recommendations) > count_hits(baseline)


def test_recommendation_lists_are_short_only_when_few_unseen_products_remain(
    at_scale, odd_dir, odd_tables
):
    assert run_and_check_recommendations(
        at_scale(), odd_dir, odd_tables["shop_events"]
    )[0]


def test_five_segments_explain_most_of_the_variance(spark, sample_dir):
    rows = session_segments(spark, sample_dir).collect()
    points = np.log1p([row[1:5] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    within_cluster_sse = sum(
        ((points[segments == i] - points[segments == i].mean(0)) ** 2).sum()
        for i in range(5)
    )
    assert within_cluster_sse <= 0.35 * ((points - points.mean(0)) ** 2).sum()


def test_edge_case_sessions_with_equal_counts_share_a_segment(
    spark, odd_dir, odd_tables
):
    rows = collect_sorted_rows(session_segments(spark, odd_dir))
    event_types = ("page_view", "search", "add_to_cart", "checkout")
    sessions = group_human_events_by_session(odd_tables["shop_events"])
    counts = {
        session_id: Counter(row["event_type"] for row in events)
        for session_id, events in sessions.items()
    }
    assert [row[:5] for row in rows] == sorted(
        (session_id, *(counts[session_id][event_type] for event_type in event_types))
        for session_id in counts
    )
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})


def run_and_check_forecast(spark, data_dir, events):
    """Run and validate the forecast, then return its rows and add-to-cart counts by category for the prior 72 hours."""
    category_by_sku = {
        row["sku"]: row["category_id"]
        for row in read_table_rows(data_dir, "product_catalog")
    }
    cart_adds = Counter(
        (
            category_by_sku.get(get_sku(row)),
            (row["server_timestamp"] - DEFAULT_CUTOFF_MS) // HOUR,
        )
        for row in {row["event_id"]: row for row in events}.values()
        if row["event_type"] == "add_to_cart" and not is_bot(row)
    )
    categories = sorted(set(category_by_sku.values()) - {None})
    rows = collect_sorted_rows(demand_forecast(spark, data_dir))
    expected = [
        (category, DEFAULT_CUTOFF_MS + hour * HOUR, cart_adds[category, hour])
        for category in categories
        for hour in range(24)
    ]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] < math.inf for row in rows)
    return rows, {
        category: sum(cart_adds[category, hour] for hour in range(-72, 0))
        for category in categories
    }


def test_forecast_beats_category_mean_baseline(spark, sample_dir, sample_events):
    rows, historical_counts = run_and_check_forecast(spark, sample_dir, sample_events)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error <= 0.8 * sum(
        abs(actual - historical_counts[category] / 72)
        for category, _, actual, _ in rows
    )


def test_forecast_covers_categories_without_events(spark, odd_dir, odd_tables):
    rows, _ = run_and_check_forecast(spark, odd_dir, odd_tables["shop_events"])
    assert {row[2:] for row in rows if row[0] == "garden"} == {(0, 0.0)}
