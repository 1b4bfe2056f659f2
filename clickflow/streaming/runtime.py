"""Runtime for streaming jobs: sources, sinks, triggers and query lifecycle."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickflow.operators.messages import ALLOW_DUPLICATE_KEYS_CONF, decode, has_fields
from clickflow.operators.sizing import limit_shuffle_partitions, get_target_parallelism
from clickflow.rules import MINUTE_MS
from clickflow.schemas import (
    AVRO_MESSAGE_SCHEMA,
    REQUIRED_FIELDS,
    EVENT_SCHEMA,
    JSON_TABLES,
    MESSAGE_SCHEMA,
)
from clickflow.session import cached, using_settings, new_work_dir
from clickflow.sinks.batches import CONSOLE, Sink, forward
from clickflow.sinks.files import HadoopFileSystem
from clickflow.sinks.keyed import KeyedTable
from clickflow.sinks.snapshots import IdempotencyToken
from clickflow.sinks.topics import to_kafka_records, producer_options
from clickflow.sources import streams
from clickflow.sources.streams import ROUTE_COL, Topic
from clickflow.sources.tables import read_table, table_path

Job = Callable[..., None]
BatchHandler = Callable[[DataFrame, IdempotencyToken], None]

# Applied only to keys that are not already set on the Spark session.
_DEFAULT_STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Sessions are pre-aggregated per Arrow batch, so larger batches leave fewer rows to shuffle.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50000",
    **ALLOW_DUPLICATE_KEYS_CONF,
}

_POLL_SECONDS = 0.01


@dataclass
class StreamRun:
    """Locations and options for one run of a streaming job. A job is a function that starts its queries through it.

    source: a file, a directory, or a topic as kafka://host:port/name?option=value.
    target: a directory. Jobs that only publish rows also accept a topic, 'console', or sink://format?option=value.
    checkpoint: the checkpoint directory from which the job resumes after a restart.
    trigger_seconds: the trigger interval; None processes the available data and stops.
    batch_limit: the maximum number of files or Kafka messages per batch.
    parse_tasks: repartition each batch to this many tasks, for JSON that lands in too few files to use all cores.
    source_format: the file format: Parquet of typed 'rows', Parquet of JSON 'messages', or JSON 'lines'.
    expected_disorder_ms: how long windows stay open for rows delivered out of arrival order. Rows beyond this
        tolerance are not lost: they correct the published results, or become dead letters.
    changes_to: a directory, topic or sink://format?option=value that receives the table rows changed by each batch.
    final: no more input will ever arrive, so all open windows are closed at the end of the run.
    """

    spark: SparkSession
    source: str
    target: str
    checkpoint: str
    trigger_seconds: float | None = None
    batch_limit: int | None = None
    parse_tasks: int | None = None
    source_format: Literal["rows", "messages", "lines"] = "rows"
    expected_disorder_ms: int = MINUTE_MS
    changes_to: str | None = None
    final: bool = False
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def messages(self) -> DataFrame:
        if topic := Topic.at(self.source):
            return streams.kafka_records_to_messages(
                streams.read_topic_stream(self.spark, topic, self.batch_limit)
            )
        if self.source_format == "lines":
            return self._spread(
                streams.read_line_stream(self.spark, self.source, self.batch_limit)
            )
        return self._parquet(MESSAGE_SCHEMA)

    def avro_messages(self) -> DataFrame:
        if topic := Topic.at(self.source):
            return streams.kafka_records_to_avro_messages(
                streams.read_topic_stream(self.spark, topic, self.batch_limit)
            )
        return self._parquet(AVRO_MESSAGE_SCHEMA)

    def rows(self, schema: StructType) -> DataFrame:
        if self._is_json:
            return (
                decode(self.messages().select("message_value"), schema)
                .filter("is_object")
                .select(*schema.names)
            )
        return self._parquet(schema)

    def events(self) -> DataFrame:
        """Read events from the source. JSON messages missing a required field are left to the quarantine job."""
        events = self.rows(EVENT_SCHEMA)
        return events.filter(has_fields(REQUIRED_FIELDS)) if self._is_json else events

    def reading(self, source: str) -> StreamRun:
        """Return a copy of this run that reads another job's output as a secondary input."""
        return replace(self, source=source, source_format="rows", parse_tasks=None)

    def late_before_ms(self, query_name: str, token: IdempotencyToken) -> int:
        """Return the watermark that a batch uses to drop late rows, read from the previous batch's offset log."""
        if not token.sequence:
            return 0
        offset_log = HadoopFileSystem(self.spark, self.checkpoint).read_text(
            f"{self.checkpoint}/{query_name}/offsets/{token.sequence - 1}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]

    def last_batch_id(self, query_name: str) -> int | None:
        """Return the id of the batch that reads the query's remaining input, or None if the run is not final.

        Call this before starting the query. The id is that of the first batch not yet in the offset log. It is
        persisted so that a replay after a restart gets the same value.
        """
        if not self.final:
            return None
        fs = HadoopFileSystem(self.spark, self.checkpoint)
        batch_id_path = f"{self.checkpoint}/last_batches/{query_name}"
        planned_ids = (
            int(name)
            for name in fs.names(f"{self.checkpoint}/{query_name}/offsets")
            if name.isdigit()
        )
        fs.create_text(batch_id_path, str(max(planned_ids, default=-1) + 1))
        return int(fs.read_text(batch_id_path))

    def end_marks(self) -> DataFrame:
        """Return a stream that emits a single end-of-input marker once a final run has read all input."""
        HadoopFileSystem(self.spark, self.checkpoint).make_folder(self._end_folder)
        return self.spark.readStream.text(self._end_folder)

    def each_batch(
        self,
        query_name: str,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Start a query that calls ``handler`` on each batch, with an idempotency token that is stable on replay."""

        def handle_with_token(batch: DataFrame, batch_id: int) -> None:
            handler(
                batch,
                IdempotencyToken(
                    self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        self._start(
            query_name,
            stream.writeStream.outputMode(output_mode).foreachBatch(handle_with_token),
        )

    def keep(
        self,
        query_name: str,
        stream: DataFrame,
        table: KeyedTable,
        compute_changes: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        output_mode: str = "append",
        has_state: bool = True,
    ) -> None:
        """Start a query that upserts each batch's changes into ``table``."""

        def upsert(batch: DataFrame, token: IdempotencyToken) -> None:
            self.upsert(table, compute_changes(batch), token)

        self.each_batch(
            query_name,
            stream,
            with_materialized_batch(upsert) if has_state else upsert,
            output_mode,
        )

    def upsert(
        self, table: KeyedTable, changes: DataFrame, token: IdempotencyToken
    ) -> None:
        table.upsert(
            changes,
            token,
            self.changes_to and partial(forward, location=self.changes_to, token=token),
        )

    def publish(
        self,
        query_name: str,
        stream: DataFrame,
        location: str | None = None,
        output_mode: str = "append",
    ) -> None:
        """Start a query that writes ``stream`` to ``location``, which defaults to the target.

        A ``route`` column splits the output into subdirectories or topics in a single pass. File output is
        exactly-once, and all routes of a batch are committed atomically; Kafka output is at-least-once.
        """
        location = location or self.target
        if topic := Topic.at(location):
            writer = (
                to_kafka_records(stream, topic)
                .writeStream.format("kafka")
                .options(**producer_options(topic))
            )
        elif sink := Sink.at(location):
            writer = stream.writeStream.format(sink.format).options(**sink.options)
        elif location == CONSOLE:
            writer = stream.writeStream.format("console").option("truncate", False)
        else:
            writer = stream.writeStream.format("parquet").option("path", location)
            writer = (
                writer.partitionBy(ROUTE_COL) if ROUTE_COL in stream.columns else writer
            )
        self._start(query_name, writer.outputMode(output_mode))

    def execute(self, job: Job, **job_options) -> StreamRun:
        """Start ``job`` and block until it terminates."""
        if self.final and self.trigger_seconds is not None:
            raise ValueError(
                "a final run stops at the end of its input and takes no trigger"
            )
        fs = HadoopFileSystem(self.spark, self.checkpoint)
        end_marker_path = f"{self._end_folder}/end"
        if fs.exists(end_marker_path):
            if not self.final:
                raise ValueError(
                    f"the input of {self.checkpoint} was declared finished; use a new checkpoint"
                )
        elif self.final:
            if self.batch_limit:
                replace(self, final=False).execute(job, **job_options)
            fs.create_text(end_marker_path, "end of input")
        with self.running(partial(job, **job_options)):
            self._wait()
        return self

    @contextmanager
    def running(self, *jobs: Job) -> Iterator[None]:
        """Start ``jobs`` and stop their queries when the ``with`` block exits."""
        try:
            for job in jobs:
                job(self)
            yield
        finally:
            for query in self.queries:
                query.stop()

    def catch_up(self) -> None:
        """Block until the running queries have processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    @property
    def _is_json(self) -> bool:
        return self.source_format != "rows" or Topic.at(self.source) is not None

    @property
    def _end_folder(self) -> str:
        return f"{self.checkpoint}/end_of_input"

    def _parquet(self, schema: StructType) -> DataFrame:
        return self._spread(
            streams.read_file_stream(self.spark, self.source, schema, self.batch_limit)
        )

    def _spread(self, stream: DataFrame) -> DataFrame:
        return stream.repartition(self.parse_tasks) if self.parse_tasks else stream

    def _start(self, query_name: str, writer: DataStreamWriter) -> None:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.trigger_seconds * 1000)} milliseconds"
            )
        defaults = {
            key: value
            for key, value in _DEFAULT_STREAM_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        checkpoint = f"{self.checkpoint}/{query_name}"
        with using_settings(self.spark, defaults):
            self.queries.append(
                writer.queryName(f"{query_name}@{checkpoint}").start(
                    checkpointLocation=checkpoint
                )
            )

    def _wait(self) -> None:
        """Block until all queries have terminated, or raise as soon as one fails."""
        pending = list(self.queries)
        while len(pending) > 1:
            for terminated_query in [query for query in pending if not query.isActive]:
                terminated_query.awaitTermination()
                pending.remove(terminated_query)
            time.sleep(_POLL_SECONDS)
        for query in pending:
            query.awaitTermination()


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so that each batch is cached and fully materialized first.

    Stateful queries must evaluate every batch in full, including a replayed batch whose write is skipped.
    """

    def materialize_and_handle(batch: DataFrame, token: IdempotencyToken) -> None:
        with cached(batch):
            batch.count()
            handler(batch, token)

    return materialize_and_handle


def create_stream_run(spark: SparkSession, source: str, **options) -> StreamRun:
    """Create a run with new target and checkpoint locations in the shared work directory."""
    work_dir = new_work_dir(spark, "run")
    return StreamRun(
        spark, source, f"{work_dir}/target", f"{work_dir}/checkpoint", **options
    )


def run_job_on_table(
    job: Job,
    spark: SparkSession,
    data_dir: str,
    table: str,
    final: bool = False,
    **job_options,
) -> str:
    """Run a job over an entire input table and return the job's target path."""
    input_df = read_table(spark, data_dir, table)
    parse_tasks = get_target_parallelism(input_df) if table in JSON_TABLES else None
    run = create_stream_run(
        spark, table_path(data_dir, table), parse_tasks=parse_tasks, final=final
    )
    with limit_shuffle_partitions(input_df):
        return run.execute(job, **job_options).target


def run_job_on_events(job: Job, spark: SparkSession, data_dir: str, **options) -> str:
    return run_job_on_table(job, spark, data_dir, "shop_events", **options)
