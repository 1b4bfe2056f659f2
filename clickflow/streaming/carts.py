"""Retargeting signals for abandoned carts, and tracking of the checkouts that recover them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query, stream_job
from clickflow.functions.fields import EVENT_ORDER, is_shared_user, is_type, sku
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.runs import Measure, RunRule
from clickflow.operators.timeline import next_non_null
from clickflow.rules import ADD_TO_CART, CHECKOUT, DAY_MS, SESSION_GAP_MS
from clickflow.schemas import CART_SIGNAL_SCHEMA, REQUIRED_FIELDS
from clickflow.sinks.keyed import AggregateTable
from clickflow.sources.tables import read_rows
from clickflow.streaming.event_time import read_on_time_events, with_timeout_watermark
from clickflow.streaming.runtime import StreamRun, run_job_on_events
from clickflow.streaming.state import (
    SLICE_COL,
    array_sum,
    deduplicate_stream,
    sessionize_stream,
    accumulate_slice_rows,
)

# A checkout within this window after a signal counts as a recovery and ends retargeting.
RECOVERY_WINDOW_MS = DAY_MS


def cart_measures() -> dict[str, Measure]:
    """Return the cart measures. Additions are collected, as fixed-size state cannot count lines from out-of-order events."""
    return {
        "additions": Measure(
            F.when(is_type(ADD_TO_CART), F.struct(*EVENT_ORDER)), F.collect_set
        ),
        "last_checkout": Measure(
            F.when(is_type(CHECKOUT), F.struct(*EVENT_ORDER)), F.max
        ),
    }


def cart_lines(run: Column) -> Column:
    """Count the cart additions after the last checkout in a session aggregated with ``cart_measures``."""
    last_checkout = run["last_checkout"]
    return F.size(
        F.filter(
            run["additions"],
            lambda addition: last_checkout.isNull() | (addition > last_checkout),
        )
    ).cast("long")


@stream_job
def signal_abandoned_carts(run: StreamRun) -> None:
    """Publish a signal when a cart has no checkout or further addition for 30 minutes of event time.

    Each signal is published once, unless a late-arriving event changes it. In that case, the same
    ``event_id`` is republished with a higher ``revision``, or retracted with ``is_withdrawn``.
    """

    def extract_signals(sessions_col: str) -> Column:
        abandoned = F.filter(
            sessions_col,
            lambda session: session["is_closed"]
            & (session["last_event"]["event_type"] == ADD_TO_CART),
        )
        return F.transform(
            abandoned,
            lambda session: session["last_event"].withField(
                "cart_lines", cart_lines(session)
            ),
        )

    last_event = Measure(F.struct(*EVENT_ORDER, "event_type", "user_id", "sku"), F.max)
    measures = {
        **cart_measures(),
        "last_event": last_event,
        "event_count": Measure(F.lit(1), F.sum),
    }
    events = read_on_time_events(run).select(*REQUIRED_FIELDS, sku().alias("sku"))
    cart_events = deduplicate_stream(
        with_timeout_watermark(run, events, kept=is_type(ADD_TO_CART, CHECKOUT))
    )
    changes = sessionize_stream(
        cart_events, RunRule("session_id", SESSION_GAP_MS, measures)
    ).select(
        "session_id",
        array_sum(F.col("after.event_count")).alias("revision"),
        extract_signals("before").alias("before"),
        extract_signals("after").alias("after"),
    )
    withdrawn_signals = F.filter(
        "before", lambda signal: ~F.array_contains("after.event_id", signal["event_id"])
    )
    signal_updates = changes.select(
        "*", F.inline(F.concat(F.array_except("after", "before"), withdrawn_signals))
    ).withColumns(
        {
            "last_sku": F.col("sku"),
            "due_ms": F.try_add("client_timestamp", F.lit(SESSION_GAP_MS)),
            "is_withdrawn": ~F.array_contains("after.event_id", F.col("event_id")),
        }
    )
    run.publish(
        "signal_abandoned_carts", signal_updates.select(*CART_SIGNAL_SCHEMA.names)
    )


def read_cart_signals(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest revision of each signal, excluding withdrawn signals."""
    latest_signals = top_n_per_group(
        read_rows(spark, target, CART_SIGNAL_SCHEMA),
        ["event_id"],
        [F.desc("revision")],
        1,
    )
    return latest_signals.filter(~F.col("is_withdrawn")).drop(
        "place", "revision", "is_withdrawn"
    )


@stream_job
def follow_cart_recoveries(run: StreamRun, signals: str) -> None:
    """Match the cart ``signals`` against the event stream and store the first checkout within a day after each signal.

    The checkout must have the same session or signed-in user as the signal. The two may arrive in either order.
    """

    def compute_recoveries(batch: DataFrame) -> DataFrame:
        checkout = F.when(F.col("is_checkout"), F.struct("moment", "event_id"))
        next_checkout = next_non_null(checkout).over(
            ["shopper", SLICE_COL], ["moment", "is_checkout", "event_id"]
        )
        signal_rows = batch.withColumn("next", next_checkout).filter(
            ~F.col("is_checkout")
        )
        checkout_in_window = F.when(
            F.col("next.moment") - F.col("moment") <= RECOVERY_WINDOW_MS, F.col("next")
        )
        by_signal = signal_rows.groupBy("event_id", F.col("moment").alias("due_ms"))
        return by_signal.agg(
            F.max("signal").alias("signal"), F.min(checkout_in_window).alias("checkout")
        )

    shopper_keys = F.array(
        F.concat(F.lit("s"), "session_id"),
        F.when(~is_shared_user(), F.concat(F.lit("u"), "user_id")),
    )
    shopper_key = F.explode(F.array_compact(shopper_keys)).alias("shopper")
    signal = F.struct("revision", "is_withdrawn", "user_id").alias("signal")
    signal_stream = (
        run.reading(signals)
        .rows(CART_SIGNAL_SCHEMA)
        .select(shopper_key, F.col("due_ms").alias("moment"), "event_id", signal)
    )
    checkouts = read_on_time_events(run).filter(is_type(CHECKOUT))
    checkouts = checkouts.select(
        shopper_key, F.col("client_timestamp").alias("moment"), "event_id"
    )
    combined = signal_stream.unionByName(
        checkouts, allowMissingColumns=True
    ).withColumn("is_checkout", F.col("signal").isNull())
    slice_rows = accumulate_slice_rows(
        combined,
        ["shopper"],
        "moment",
        RECOVERY_WINDOW_MS,
        reach=-F.col("is_checkout").cast("int"),
    )
    run.keep(
        "follow_cart_recoveries",
        slice_rows,
        _recoveries_table(run.spark, run.target),
        compute_recoveries,
        "update",
    )


def _recoveries_table(spark: SparkSession, target: str) -> AggregateTable:
    aggregations = {"signal": F.max, "checkout": F.min}
    return AggregateTable(
        spark,
        f"{target}/cart_recoveries",
        ["event_id", "due_ms"],
        aggregations,
        "due_ms",
    )


def read_cart_recoveries(spark: SparkSession, target: str) -> DataFrame:
    active_signals = (
        _recoveries_table(spark, target).current().filter(~F.col("signal.is_withdrawn"))
    )
    wait_ms = (F.col("checkout.moment") - F.col("due_ms")).alias("wait_ms")
    checkout_event_id = F.col("checkout.event_id").alias("checkout_event_id")
    return active_signals.select(
        "event_id", "signal.user_id", "due_ms", checkout_event_id, wait_ms
    )


@query
def abandoned_cart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one signal per abandoned cart after processing the entire stream."""
    return read_cart_signals(
        spark, run_job_on_events(signal_abandoned_carts, spark, data_dir, final=True)
    )


@query
def cart_recovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart signal with its recovery checkout, if any, as matched by a second streaming job."""
    signals_path = run_job_on_events(
        signal_abandoned_carts, spark, data_dir, final=True
    )
    return read_cart_recoveries(
        spark,
        run_job_on_events(
            follow_cart_recoveries, spark, data_dir, signals=signals_path
        ),
    )
