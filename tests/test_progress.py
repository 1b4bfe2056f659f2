"""Test micro-batch progress logging and freshness metrics."""

import json
from datetime import datetime, timezone

import pytest

from clickflow.functions.clock import wall_clock_ms
from clickflow.plans.products import product_counts_table
from clickflow.serving.operations import count_freshness, stream_alerts, stream_batches
from clickflow.streaming import progress
from clickflow.streaming.products import (
    count_products,
    follow_product_minutes,
    open_minutes_table,
    publish_product_minutes,
)
from clickflow.streaming.progress import (
    ProgressLog,
    count_products_timed,
    logging_progress,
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


def test_each_batch_logs_row_counts_and_watermark_unaffected_by_clock_skew(
    spark, tmp_path
):
    feed = StreamHarness(spark, tmp_path)
    log_dir = str(tmp_path / "log")
    feed.deliver([event(0, delay=0), event(365 * DAY, delay=HOUR - 365 * DAY)])
    feed.deliver([event(DAY)]).deliver([event(2 * DAY)])
    run = StreamRun(spark, feed.source, feed.target, feed.checkpoint, batch_limit=1)
    with logging_progress(run, log_dir):
        run.execute(count_products)

    batches = stream_batches(spark, log_dir).orderBy("batch_id").collect()
    watermark_delay_ms = 6 * MINUTE + 1
    assert [row.watermark for row in batches] == [
        None,
        START + HOUR - watermark_delay_ms,
        START + DAY - watermark_delay_ms,
    ]
    assert [(row.input_rows, row.dropped_rows) for row in batches] == [
        (2, 0),
        (1, 0),
        (1, 0),
    ]
    assert all(row.duration_ms > 0 for row in batches)


def test_redelivery_behind_watermark_is_dead_lettered_and_logged_with_warning(
    spark, tmp_path, caplog
):
    view = event(sku="a")
    feed = StreamHarness(spark, tmp_path)
    log_dir = str(tmp_path / "log")
    feed.deliver([view, view, event(HOUR)]).run(follow_product_minutes)
    run = StreamRun(spark, feed.deliver([view]).source, feed.target, feed.checkpoint)
    with logging_progress(run, log_dir):
        run.execute(follow_product_minutes)

    assert collect_sorted_rows(
        open_minutes_table(spark, feed.target).current(),
        "product_id",
        "page_views_count",
    )[0] == ("a", 2)
    assert collect_sorted_rows(
        stream_batches(spark, log_dir).filter("batch_id > 1"), "dropped_rows"
    ) == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{feed.target}/dead_letters/*"), "event_id"
    ) == [(view["event_id"],)]
    assert "1 rows fell behind the watermark" in caplog.text


@pytest.mark.parametrize("job", [follow_product_minutes, publish_product_minutes])
def test_windows_and_dead_letters_share_source_offsets(spark, tmp_path, job):
    feed = StreamHarness(spark, tmp_path).deliver([event(sku="a")])
    (query,) = (
        StreamRun(spark, feed.source, feed.target, feed.checkpoint).execute(job).queries
    )
    assert (
        sum(feed.source in source.description for source in query.lastProgress.sources)
        == 1
    )


def test_await_end_raises_on_listener_timeout(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(progress, "_LISTENER_WAIT_SECONDS", 0)
    with pytest.raises(TimeoutError, match="may lack the last batches"):
        ProgressLog(spark, str(tmp_path)).await_end("still running")


def test_sustained_batch_delay_and_consumer_lag_fire_alerts(spark, tmp_path):
    progress_log = ProgressLog(spark, str(tmp_path))
    for batch_id in range(7):
        for name, duration_ms, lag in [
            ("slow", 31 * SECOND, None),
            ("behind", 30 * SECOND, "100001"),
        ]:
            started_at = datetime.fromtimestamp(
                (START + batch_id * MINUTE) / SECOND, timezone.utc
            ).isoformat()
            report = {
                "id": name,
                "name": f"{name}@folder",
                "batchId": batch_id,
                "timestamp": started_at,
            }
            durations = {"addBatch": 1, "triggerExecution": duration_ms}
            sources = [{"numInputRows": 1, "metrics": {"maxOffsetsBehindLatest": lag}}]
            progress_log.record(
                json.dumps(
                    {
                        **report,
                        "durationMs": durations,
                        "sources": sources,
                        "stateOperators": [],
                    }
                )
            )
    assert collect_sorted_rows(
        stream_alerts(spark, str(tmp_path)), "alert_name", "job_name", "fired_ms"
    ) == [
        ("HighConsumerLag", "behind", START + 2 * MINUTE + 30 * SECOND),
        ("SparkBatchDelay", "slow", START + 5 * MINUTE + 31 * SECOND),
    ]


def test_timed_job_measures_end_to_end_latency(spark, tmp_path):
    event_time_ms = wall_clock_ms()
    feed = StreamHarness(spark, tmp_path).deliver(
        [event(event_time_ms - START, delay=0, sku="a")]
    )
    feed.run(count_products_timed)
    elapsed_ms = wall_clock_ms() - event_time_ms

    assert collect_sorted_rows(
        product_counts_table(spark, feed.target).current(),
        "product_id",
        "page_views_count",
    ) == [("a", 1)]
    assert 0 < count_freshness(spark, feed.target).first().p99_ms <= elapsed_ms
