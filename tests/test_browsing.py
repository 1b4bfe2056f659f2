"""Tests comparing the iterative browsing reports against pure-Python reference implementations."""

from collections import defaultdict
from statistics import fmean

import pytest

from clickflow.plans.browsing import checkout_chance, product_rank
from tests.support import assert_same_rows, group_human_events_by_session, get_sku


@pytest.mark.parametrize("shuffled", [False, True])
def test_product_rank_matches_pagerank_after_20_iterations(
    spark, at_scale, odd_tables, odd_dir, side_by_side, shuffled
):
    out_links, products = defaultdict(list), set()
    for events in group_human_events_by_session(odd_tables["shop_events"]).values():
        viewed_skus = [
            get_sku(row)
            for row in events
            if row["event_type"] == "page_view" and get_sku(row) is not None
        ]
        products.update(viewed_skus)
        for source, target in zip(viewed_skus, viewed_skus[1:]):
            if source != target:
                out_links[source].append(target)
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        contributions = dict.fromkeys(products, 0.0)
        for source in products:
            targets = out_links[source] or products
            for target in targets:
                contributions[target] += scores[source] / len(targets)
        scores = {
            product: 0.15 / len(products) + 0.85 * contributions[product]
            for product in products
        }

    assert not all(
        out_links[product] for product in products
    ), "the input must hold a dead end"
    actual = side_by_side(
        lambda shuffled: product_rank(
            at_scale() if shuffled else spark, odd_dir
        ).collect()
    )
    assert_same_rows(actual, scores.items())


@pytest.mark.parametrize("shuffled", [False, True])
def test_checkout_chance_matches_markov_chain_after_15_iterations(
    spark, at_scale, odd_tables, odd_dir, side_by_side, shuffled
):
    transitions = defaultdict(list)
    for events in group_human_events_by_session(odd_tables["shop_events"]).values():
        states = [
            (
                "bought"
                if row["event_type"] == "checkout"
                else (row["event_type"], get_sku(row))
            )
            for row in events
        ]
        for state, next_state in zip(states, [*states[1:], "left"]):
            if state != "bought":
                transitions[state].append(next_state)
    probabilities = dict.fromkeys(transitions, 0.0)
    for _ in range(15):
        state_values = probabilities | {"bought": 1.0, "left": 0.0}
        probabilities = {
            state: fmean(state_values[successor] for successor in transitions[state])
            for state in transitions
        }

    actual = side_by_side(
        lambda shuffled: checkout_chance(
            at_scale() if shuffled else spark, odd_dir
        ).collect()
    )
    assert_same_rows(
        actual,
        [
            (*state, len(transitions[state]), probability)
            for state, probability in probabilities.items()
        ],
    )
