"""Archiving the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query, stream_job
from clickflow.functions.clock import utc_date
from clickflow.operators.messages import decode
from clickflow.plans.archive import archive_table
from clickflow.sinks.files import HadoopFileSystem
from clickflow.streaming.runtime import StreamRun, run_job_on_table


@stream_job
def archive_messages(run: StreamRun) -> None:
    """Archive all raw messages with their decoded fields, partitioned by date, including bot and malformed messages."""
    HadoopFileSystem(run.spark, run.target).check_writable(run.target)
    run.each_batch(
        "archive_messages",
        with_message_date(run.messages()),
        archive_table(run.spark, run.target).append,
    )


def with_message_date(messages: DataFrame) -> DataFrame:
    """Decode messages and derive ``event_date`` from the client timestamp, falling back to the broker timestamp."""
    client_date = utc_date("client_timestamp")
    date_cols = {
        "event_date": F.coalesce(client_date, utc_date("broker_ms")),
        "dated_by": F.when(client_date.isNotNull(), "client").otherwise("broker"),
    }
    events = decode(messages).withColumn("broker_ms", F.unix_millis("broker_time"))
    return events.withColumns(date_cols).drop("broker_ms", "is_object")


def read_archived_messages(spark: SparkSession, target: str) -> DataFrame:
    archived = archive_table(spark, target).read()
    return archived.select(
        "topic_partition",
        "message_offset",
        "event_date",
        "dated_by",
        "message_key",
        "message_value",
    )


@query
def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw message as read back from the archive."""
    return read_archived_messages(
        spark, run_job_on_table(archive_messages, spark, data_dir, "topic_messages")
    )
