"""Publish micro-batches in a form that downstream jobs can read as a stream."""

from __future__ import annotations

import uuid
from typing import NamedTuple
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame

from clickflow.sinks.files import HadoopFileSystem
from clickflow.sinks.snapshots import IdempotencyToken
from clickflow.sinks.topics import to_kafka_records, producer_options
from clickflow.sources.streams import ROUTE_COL, Topic

CONSOLE = "console"


class Sink(NamedTuple):
    """A generic Spark sink, specified by a ``sink://format?option=value`` URL."""

    format: str
    options: dict[str, str]

    @classmethod
    def at(cls, location: str) -> Sink | None:
        url = urlsplit(location)
        return (
            cls(url.netloc, dict(parse_qsl(url.query)))
            if url.scheme == "sink"
            else None
        )


def is_folder(location: str) -> bool:
    return location != CONSOLE and not Topic.at(location) and not Sink.at(location)


def forward(rows: DataFrame, location: str, token: IdempotencyToken) -> None:
    """Write ``rows`` to a directory exactly once, or to a topic or sink at least once, split by ``route`` if present."""
    if topic := Topic.at(location):
        to_kafka_records(rows, topic).write.format("kafka").options(
            **producer_options(topic)
        ).save()
    elif sink := Sink.at(location):
        rows.write.format(sink.format).options(**sink.options).mode("append").save()
    elif location == CONSOLE:
        rows.show(truncate=False)
    else:
        _append_batch_to_folder(rows, location, token)


def _append_batch_to_folder(
    rows: DataFrame, location: str, token: IdempotencyToken
) -> None:
    """Stage a batch and commit it as a subdirectory by atomic rename. Replays leave committed output unchanged."""
    fs = HadoopFileSystem(rows.sparkSession, location)
    staging_dir = f"{location}/_staging/{uuid.uuid4().hex}"
    is_routed = ROUTE_COL in rows.columns
    rows.write.parquet(staging_dir, partitionBy=ROUTE_COL if is_routed else None)
    for route_suffix in (
        [f"/{name}" for name in fs.names(staging_dir)] if is_routed else [""]
    ):
        batch_dir = f"{location}{route_suffix}/batch={token.sequence}-{token.writer}"
        if not fs.exists(batch_dir):
            fs.move(f"{staging_dir}{route_suffix}", batch_dir)
    fs.remove_own(staging_dir)
