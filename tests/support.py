"""Helpers for building test data and comparing results against SQL or pure-Python reference implementations."""

import itertools
import math
import os
from collections import defaultdict
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickflow.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from clickflow.streaming.runtime import StreamRun

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

# 2025-03-04 00:00 UTC.
START = 1_741_046_400_000

_id_counter = itertools.count(1)


def event(offset_ms=0, event_type="page_view", delay=100, **fields):
    """Build an event at ``START + offset_ms``. Extra fields not in ``EVENT_SCHEMA`` are added to its payload."""
    row = {
        "event_id": f"e{next(_id_counter):07}",
        "user_id": "ann",
        "session_id": "s1",
        "event_type": event_type,
        "client_timestamp": START + offset_ms,
        "server_timestamp": START + offset_ms + delay,
        "ip_address": "203.0.113.7",
        "user_agent": "Mozilla/5.0",
        "page_url": None,
        "payload": {
            name: value
            for name, value in fields.items()
            if name not in EVENT_SCHEMA.names
        },
    }
    return row | {
        name: value for name, value in fields.items() if name in EVENT_SCHEMA.names
    }


def make_message(value, offset=None, **fields):
    position = {
        "message_offset": next(_id_counter) if offset is None else offset,
        "topic_partition": 0,
    }
    return {**position, "broker_time": START * 1000, "message_value": value, **fields}


def make_arrow_table(rows, schema=EVENT_SCHEMA):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema=EVENT_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet and return the path. Unspecified tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist(
        maps_as_pydicts="lossy"
    )


def is_bot(row):
    return any(
        keyword in (row["user_agent"] or "").lower()
        for keyword in ("bot", "crawler", "spider", "scrape", "headless")
    )


def get_sku(row):
    return (row["payload"] or {}).get("sku")


def group_human_events_by_session(events):
    """Group deduplicated non-bot events by session, ordered by client timestamp and event ID."""
    sessions = defaultdict(list)
    deduplicated_events = {
        row["event_id"]: row for row in events if not is_bot(row)
    }.values()
    for row in sorted(
        deduplicated_events, key=lambda e: (e["client_timestamp"], e["event_id"])
    ):
        sessions[row["session_id"]].append(row)
    return sessions


class StreamHarness:
    """Write input files to a landing directory and run streaming jobs on it with fixed output and checkpoint paths."""

    def __init__(self, spark, base_dir, schema=EVENT_SCHEMA):
        self.spark, self.schema = spark, schema
        self.source, self.target, self.checkpoint = (
            str(base_dir / name) for name in ("in", "out", "checkpoint")
        )
        os.makedirs(self.source)

    def deliver(self, rows):
        file_id = next(_id_counter)
        path = f"{self.source}/{file_id}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), path)
        os.utime(path, ns=(START * 10**6 + file_id * 10**6,) * 2)
        return self

    def run(
        self, job, final=False, batch_limit=None, source_format="rows", **job_options
    ):
        options = {
            "final": final,
            "batch_limit": batch_limit,
            "source_format": source_format,
        }
        return StreamRun(
            self.spark, self.source, self.target, self.checkpoint, **options
        ).execute(job, **job_options)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), (
        set(actual) - set(expected),
        set(expected) - set(actual),
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB, and return the row count."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)


def _sort_rows(rows):
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
