"""Streaming sources. A location is a file, a folder, or ``kafka://host:port/topic?option=value``."""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clickflow.schemas import MESSAGE_SCHEMA, extend_schema
from clickflow.sinks.files import HadoopFileSystem

ROUTE_COL = "route"

_AVRO_HEADER_BYTES = 5


class Topic(NamedTuple):
    """A Kafka topic with the options for Spark's Kafka connector."""

    name: str
    options: dict[str, str]

    @classmethod
    def at(cls, location: str) -> Topic | None:
        """Parse a ``kafka://`` location into a topic. Returns None for file locations."""
        url = urlsplit(location)
        if url.scheme != "kafka":
            return None
        return cls(
            url.path.strip("/"),
            {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))},
        )


def route_location(target: str, route: str) -> str:
    """Return the topic URL or partition path for one route of a job's output."""
    if Topic.at(target):
        url = urlsplit(target)
        return url._replace(path=f"{url.path}.{route}").geturl()
    return f"{target.rstrip('/')}/{ROUTE_COL}={route}"


def read_topic_stream(
    spark: SparkSession, topic: Topic, max_messages: int | None = None
) -> DataFrame:
    """Stream records from Kafka. Hot partitions are split into offset ranges to avoid task skew."""
    options = {
        "startingOffsets": "latest",
        "minPartitions": spark.sparkContext.defaultParallelism,
        **topic.options,
    }
    if max_messages:
        options["maxOffsetsPerTrigger"] = max_messages
    return (
        spark.readStream.format("kafka").options(subscribe=topic.name, **options).load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the JSON message schema used by file sources."""
    string_cols = (
        F.col(name).cast("string").alias(f"message_{name}") for name in ("key", "value")
    )
    return records.select(*_log_position_columns(), *string_cols)


def kafka_records_to_avro_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the Avro message schema used by file sources.

    The Schema Registry wire format prefixes each record with a zero magic byte and a four-byte schema ID. Values
    without that header pass through unchanged with a null schema ID.
    """
    value = F.col("value")
    has_header = (F.length(value) >= _AVRO_HEADER_BYTES) & (
        F.hex(value.substr(1, 1)) == "00"
    )
    return records.select(
        *_log_position_columns(),
        F.when(
            has_header, F.conv(F.hex(value.substr(2, 4)), 16, 10).cast("long")
        ).alias("schema_id"),
        F.when(has_header, F.substr(value, F.lit(_AVRO_HEADER_BYTES + 1)))
        .otherwise(value)
        .alias("message_value"),
    )


def _log_position_columns() -> list[Column]:
    aliases = {
        "offset": "message_offset",
        "partition": "topic_partition",
        "timestamp": "broker_time",
    }
    return [F.col(name).alias(alias) for name, alias in aliases.items()]


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, oldest first."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if name.startswith(f"{ROUTE_COL}=") and HadoopFileSystem(spark, path).exists(
        f"{parent}/_spark_metadata"
    ):
        # Read an upstream job's route through its commit log to exclude files from failed attempts.
        routed_df = read_file_stream(
            spark, parent, extend_schema(schema, route="string"), max_files
        )
        return routed_df.filter(F.col(ROUTE_COL) == name.partition("=")[2]).drop(
            ROUTE_COL
        )
    reader = _build_file_reader(spark, max_files).schema(schema)
    return reader.parquet(
        _to_glob_pattern(spark, path), recursiveFileLookup=ROUTE_COL not in schema.names
    )


def read_line_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream JSON Lines files as messages. Key and offset are null; broker time is the file modification time."""
    lines = _build_file_reader(spark, max_files).text(_to_glob_pattern(spark, path))
    available_cols = {
        "broker_time": F.col("_metadata.file_modification_time"),
        "message_value": F.col("value"),
    }
    return lines.select(
        *(
            available_cols.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in MESSAGE_SCHEMA
        )
    )


def _build_file_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, since Spark streams only folders and globs."""
    return (
        f"{path[:-1]}[{path[-1]}]"
        if HadoopFileSystem(spark, path).is_file(path)
        else path
    )
