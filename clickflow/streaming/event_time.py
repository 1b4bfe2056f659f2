"""Event-time watermarking for the streaming jobs.

With a watermark based on client time, a single skewed device clock could advance it by a year and close all other
users' windows. The watermark instead follows the earlier of the client and server timestamps, minus the allowed
lateness and the run's expected out-of-order delay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.events import exclude_bots, on_time
from clickflow.rules import ALLOWED_LATENESS_MS
from clickflow.streaming.runtime import StreamRun
from clickflow.streaming.session_state import MAX_EVENT_TIME_MS

EVENT_TIME_COL = "event_time"
WATERMARK_COL = "_clock"

END_OF_INPUT_MS = MAX_EVENT_TIME_MS + 10**14


def as_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp for closing windows, clamping values outside the supported range."""
    return F.timestamp_millis(
        F.greatest(
            F.least(epoch_ms, F.lit(MAX_EVENT_TIME_MS)), F.lit(-MAX_EVENT_TIME_MS)
        )
    )


def read_on_time_events(run: StreamRun) -> DataFrame:
    """Read the non-bot events that reached the collector within the allowed lateness."""
    return on_time(exclude_bots(run.events()))


def with_timeout_watermark(
    run: StreamRun,
    df: DataFrame,
    kept: Column | bool = True,
    clock: Column | None = None,
) -> DataFrame:
    """Add a watermark that triggers state timeouts without dropping late rows.

    Each row is exploded into a heartbeat that advances the watermark and a data row with a null timestamp, which is
    never late. Rows that fail the ``kept`` predicate only advance the watermark. ``clock`` overrides the default
    watermark time, including its delay.
    """
    heartbeat_ts = _capped_event_time(run) if clock is None else as_timestamp(clock)
    watermarked = _apply_watermark(
        run,
        df.withColumn(WATERMARK_COL, F.explode(F.array(heartbeat_ts, F.lit(None)))),
        ends=True,
    )
    # The filter must reference the watermark column, or Spark would push it down below the watermark.
    return watermarked.filter(
        F.coalesce(
            WATERMARK_COL, F.when(~F.lit(kept), F.timestamp_millis(F.lit(0)))
        ).isNull()
    )


def with_event_time(run: StreamRun, events: DataFrame, ends: bool = False) -> DataFrame:
    """Add the client timestamp as ``event_time`` for Spark's built-in window aggregations.

    Spark's watermark metadata is copied from the watermark column to ``event_time``. If ``ends`` is set, a final run
    closes all windows.
    """
    watermarked = _apply_watermark(
        run, events.withColumn(WATERMARK_COL, _capped_event_time(run)), ends
    )
    event_time = as_timestamp("client_timestamp").alias(
        EVENT_TIME_COL, metadata=watermarked.schema[WATERMARK_COL].metadata
    )
    return watermarked.filter(
        F.col(WATERMARK_COL) < F.timestamp_millis(F.lit(END_OF_INPUT_MS))
    ).select(*events.columns, event_time)


def _capped_event_time(run: StreamRun) -> Column:
    delay = F.expr(
        f"INTERVAL {ALLOWED_LATENESS_MS + run.expected_disorder_ms + 1} MILLISECONDS"
    )
    return as_timestamp(F.least("client_timestamp", "server_timestamp")) - delay


def _apply_watermark(run: StreamRun, df: DataFrame, ends: bool) -> DataFrame:
    if ends:
        # With a constant timestamp, Spark would infer that a downstream filter drops the row and never read it.
        end_of_input_ts = F.when(
            F.col("value").isNotNull(), F.timestamp_millis(F.lit(END_OF_INPUT_MS))
        )
        df = df.unionByName(
            run.end_marks().select(end_of_input_ts.alias(WATERMARK_COL)),
            allowMissingColumns=True,
        )
    return df.withWatermark(WATERMARK_COL, "0 seconds")
