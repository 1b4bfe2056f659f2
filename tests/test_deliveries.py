"""Tests for the stall and redelivery reports against hand-computed values."""

import pytest

from clickflow.plans.deliveries import (
    summarize_deliveries_per_minute,
    evaluate_dedup_horizons,
)
from clickflow.schemas import TABLE_SCHEMAS
from tests.support import MINUTE, START, event, frame, collect_sorted_rows


@pytest.fixture
def deliveries(spark):
    view = event(delay=0)
    checkout = event(0, "checkout", delay=0)
    stalled = event(delay=0)
    schedule = [
        (view, 0),
        (view, 0),
        (checkout, MINUTE),
        (stalled, MINUTE + 1),
        (checkout, 3 * MINUTE),
    ]
    rows = [
        {**row, "delivery_id": i, "delivered_ms": START + offset_ms}
        for i, (row, offset_ms) in enumerate(schedule)
    ]
    return frame(spark, rows, TABLE_SCHEMAS["event_deliveries"])


def test_only_first_deliveries_count_as_stalled(deliveries):
    assert collect_sorted_rows(summarize_deliveries_per_minute(deliveries)) == [
        (START, 2, 1, 0, 0),
        (START + MINUTE, 2, 0, 1, MINUTE + 1),
        (START + 3 * MINUTE, 1, 1, 0, None),
    ]


def test_dedup_horizon_is_inclusive(deliveries):
    result_df = evaluate_dedup_horizons(deliveries, [2 * MINUTE - 1, 2 * MINUTE])
    assert collect_sorted_rows(result_df) == [
        (2 * MINUTE - 1, 1, 1, 0.5),
        (2 * MINUTE, 0, 0, 0.0),
    ]
