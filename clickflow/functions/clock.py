"""Time arithmetic on epoch milliseconds.

All arithmetic uses integers, so results do not depend on the session time zone and extreme client
clock skew cannot overflow a timestamp.
"""

import time
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.rules import ALLOWED_LATENESS_MS, DAY_MS, HOUR_MS, MINUTE_MS

_EPOCH = date(1970, 1, 1)
MAX_TIMESTAMP_MS = ((date.max - _EPOCH).days + 1) * DAY_MS - 1


def floor_to_window(timestamp_ms: Column | str, width_ms: int) -> Column:
    """Return the start of the tumbling window of ``width_ms`` that contains ``timestamp_ms``."""
    return F.try_subtract(timestamp_ms, F.pmod(timestamp_ms, F.lit(width_ms)))


def floor_to_minute(timestamp_ms: Column | str) -> Column:
    return floor_to_window(timestamp_ms, MINUTE_MS)


def floor_to_hour(timestamp_ms: Column | str) -> Column:
    return floor_to_window(timestamp_ms, HOUR_MS)


def floor_to_day(timestamp_ms: Column | str) -> Column:
    return floor_to_window(timestamp_ms, DAY_MS)


def window_end(width_ms: int) -> Column:
    """Return the exclusive end of the window that starts at the ``window_start`` column."""
    return F.try_add("window_start", F.lit(width_ms)).alias("window_end")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for any 64-bit value."""
    return F.call_function("div", dividend, F.lit(divisor))


def utc_date(timestamp_col: str) -> Column:
    """Convert an epoch-millisecond column to a UTC date, or null outside the years 1970 to 9999."""
    days = integer_divide(F.col(timestamp_col), DAY_MS).cast("int")
    return F.when(
        F.col(timestamp_col).between(0, MAX_TIMESTAMP_MS), F.date_from_unix_date(days)
    )


def clamped_utc_date(timestamp_ms: int) -> date:
    """Convert a timestamp to a UTC date, clamped to the years 1970 to 9999."""
    return _EPOCH + timedelta(
        days=min(max(timestamp_ms, 0), MAX_TIMESTAMP_MS) // DAY_MS
    )


def wall_clock_ms() -> int:
    return time.time_ns() // 1_000_000


def timestamp_or_now(timestamp_ms: int | None) -> int:
    return wall_clock_ms() if timestamp_ms is None else timestamp_ms


def arrival_delay() -> Column:
    """Return the client-to-collector delay in milliseconds, which can be negative if the client clock is ahead."""
    return F.try_subtract("server_timestamp", "client_timestamp")


def is_late(allowed_lateness_ms: int = ALLOWED_LATENESS_MS) -> Column:
    """Check whether an event's arrival delay exceeds the allowed lateness. An unknown delay counts as on time."""
    cutoff_ms = F.try_subtract("server_timestamp", F.lit(allowed_lateness_ms))
    return F.coalesce(F.col("client_timestamp") < cutoff_ms, F.lit(False))
