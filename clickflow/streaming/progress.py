"""Stream monitoring: per-batch progress logging and end-to-end latency of the product counts."""

import json
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from clickflow.catalog import stream_job
from clickflow.functions.clock import arrival_delay, wall_clock_ms
from clickflow.functions.fields import total
from clickflow.operators.quantiles import compute_histogram_quantiles
from clickflow.plans.monitoring import BATCH_DURATION, CONSUMER_LAG
from clickflow.plans.products import product_counts, product_counts_table
from clickflow.rules import FRESHNESS_TARGET_MS, LATENCY_QUANTILES, SECOND_MS
from clickflow.sinks.batches import forward
from clickflow.sinks.files import HadoopFileSystem
from clickflow.sinks.snapshots import IdempotencyToken
from clickflow.streaming.event_time import read_on_time_events
from clickflow.streaming.runtime import StreamRun
from clickflow.streaming.state import array_sum

_logger = logging.getLogger(__name__)

_LISTENER_WAIT_SECONDS = 30
_ALL_BATCHES = -1

# The subset of Spark's StreamingQueryProgress fields that is read from the log.
_REPORT_SCHEMA = """
    id string, name string, batchId long, timestamp timestamp,
    durationMs struct<triggerExecution: long>,
    eventTime struct<watermark: timestamp>,
    sources array<struct<numInputRows: long, metrics: struct<maxOffsetsBehindLatest: string>>>,
    stateOperators array<struct<memoryUsedBytes: long, numRowsDroppedByWatermark: long>>
"""


class ProgressLog(StreamingQueryListener):
    """Listener that writes each micro-batch's progress report to its own JSON file in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._files.make_folder(folder)
        self._ended: dict[str, threading.Event] = {}

    def record(self, report_json: str) -> None:
        report = json.loads(report_json)
        if "addBatch" not in report["durationMs"]:
            return
        batch_id = report["batchId"]
        self._files.create_text(
            f"{self._folder}/{report['id']}-{batch_id}.json", report_json
        )
        dropped_rows = sum(
            operator["numRowsDroppedByWatermark"]
            for operator in report["stateOperators"]
        )
        if dropped_rows:
            _logger.warning(
                "%s, batch %d: %d rows fell behind the watermark",
                report["name"],
                batch_id,
                dropped_rows,
            )

    def await_end(self, run_id: str) -> None:
        """Wait for a query's termination event.

        Listener events are asynchronous but ordered, so termination follows all of the query's progress reports.
        """
        if not self._end_of(run_id).wait(_LISTENER_WAIT_SECONDS):
            raise TimeoutError(
                f"the log in {self._folder} may lack the last batches of run {run_id}"
            )

    def onQueryStarted(self, event) -> None:
        _logger.info("%s started", event.name)

    def onQueryProgress(self, event) -> None:
        self.record(event.progress.json)

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            _logger.error("query %s failed: %s", event.id, event.exception)
        self._end_of(str(event.runId)).set()

    def _end_of(self, run_id: str) -> threading.Event:
        return self._ended.setdefault(run_id, threading.Event())


@contextmanager
def logging_progress(run: StreamRun, folder: str) -> Iterator[None]:
    """Log the progress of all queries during a ``with`` block. The queries of ``run`` must start and stop inside it."""
    listener = ProgressLog(run.spark, folder)
    run.spark.streams.addListener(listener)
    try:
        yield
    finally:
        for query in run.queries:
            listener.await_end(query.runId)
        run.spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per logged query and batch. ``lag`` is the maximum offset lag across its Kafka partitions."""
    return spark.read.json(folder, _REPORT_SCHEMA).select(
        F.substring_index("name", "@", 1).alias("job_name"),
        F.col("id").alias("query_id"),
        F.col("batchId").alias("batch_id"),
        F.unix_millis("timestamp").alias("started_ms"),
        F.col("durationMs.triggerExecution").alias("duration_ms"),
        F.nullif(F.unix_millis("eventTime.watermark"), F.lit(0)).alias("watermark"),
        array_sum(F.col("sources.numInputRows")).alias("input_rows"),
        array_sum(F.col("stateOperators.numRowsDroppedByWatermark")).alias(
            "dropped_rows"
        ),
        array_sum(F.col("stateOperators.memoryUsedBytes")).alias("state_bytes"),
        F.array_max(
            F.col("sources.metrics.maxOffsetsBehindLatest").cast("array<long>")
        ).alias("lag"),
    )


def progress_to_metric_samples(progress: DataFrame) -> DataFrame:
    """Convert batch duration and consumer lag to the metric samples that the alert rules evaluate."""
    metrics = progress.select(
        "job_name",
        F.col("query_id").alias("instance_name"),
        (F.col("started_ms") + F.col("duration_ms")).alias("scraped_ms"),
        (F.col("duration_ms") / SECOND_MS).alias(BATCH_DURATION),
        F.col("lag").alias(CONSUMER_LAG),
    )
    return metrics.unpivot(
        ["job_name", "instance_name", "scraped_ms"], None, "metric_name", "sample_value"
    )


@stream_job
def count_products_timed(run: StreamRun) -> None:
    """Maintain the product counts and record the end-to-end latency of each batch's events."""
    count_and_track_freshness(run, lambda: F.col("server_timestamp"))


def count_and_track_freshness(
    run: StreamRun, get_ingest_time_ms: Callable[[], Column]
) -> None:
    """Upsert the product counts and write a histogram of event latencies for each batch.

    An event's latency is its delay in reaching the collector plus the time from ingestion to its batch's commit.
    """
    table = product_counts_table(run.spark, run.target)

    def upsert_and_record_latency(batch: DataFrame, token: IdempotencyToken) -> None:
        run.upsert(table, product_counts(batch), token)
        commit_time_ms = wall_clock_ms()
        # Add the commit time after aggregating. As a literal in the scan, it would force a recompile in every batch.
        offset_counts = batch.groupBy(
            (F.greatest(arrival_delay(), F.lit(0)) - get_ingest_time_ms()).alias(
                "offset_ms"
            )
        ).count()
        histogram = offset_counts.select(
            F.col("offset_ms") + commit_time_ms, "count"
        ).toDF("age_ms", "event_count")
        forward(
            histogram.withColumn("batch_id", F.lit(token.sequence).cast("long")),
            f"{run.target}/event_ages",
            token,
        )

    events = read_on_time_events(run).select(
        "event_type", "payload", "client_timestamp", "server_timestamp"
    )
    run.each_batch("count_products_timed", events, upsert_and_record_latency)


def read_freshness(spark: SparkSession, target: str) -> DataFrame:
    """Return exact end-to-end latency percentiles per batch, plus an overall row with a null ``batch_id``."""
    over_target = total(
        F.when(F.col("age_ms") >= FRESHNESS_TARGET_MS, F.col("event_count"))
    ).alias("over_target")
    latencies = spark.read.parquet(f"{target}/event_ages", recursiveFileLookup=True)
    with_rollup = latencies.withColumn(
        "batch_id", F.explode(F.array("batch_id", F.lit(_ALL_BATCHES)))
    )
    histogram = with_rollup.groupBy("batch_id", "age_ms").agg(
        F.sum("event_count").alias("event_count")
    )
    quantiles = compute_histogram_quantiles(
        histogram, ["batch_id"], "age_ms", "event_count", LATENCY_QUANTILES, over_target
    )
    meets_target = F.col("p99_ms") < FRESHNESS_TARGET_MS
    return quantiles.withColumns(
        {
            "batch_id": F.nullif("batch_id", F.lit(_ALL_BATCHES)),
            "meets_target": meets_target,
        }
    )
