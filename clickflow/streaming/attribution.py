"""Streaming jobs that attribute an event to an earlier event in its session, regardless of arrival order.

A stream-stream join would pair every view in a session with every later event. Instead, these jobs keep a narrow
projection of each session's events in state, in 30-minute time slices, and rescan only the slices that a batch updates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query, stream_job
from clickflow.functions.clock import floor_to_hour
from clickflow.functions.fields import EVENT_ORDER, category, is_type, sku
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.timeline import latest
from clickflow.plans.products import with_window_end
from clickflow.rules import ADD_TO_CART, CHECKOUT, HOUR_MS, PAGE_VIEW, SESSION_GAP_MS
from clickflow.sinks.keyed import KeyedTable, AggregateTable
from clickflow.streaming.event_time import read_on_time_events
from clickflow.streaming.runtime import StreamRun, run_job_on_events
from clickflow.streaming.state import SLICE_COL, time_slice_index, accumulate_slice_rows


@stream_job
def count_categories(run: StreamRun) -> None:
    """Maintain hourly view and purchase counts per category, attributing checkouts to the last browsed category."""
    events = read_on_time_events(run).filter(category().isNotNull() | is_type(CHECKOUT))
    projected = events.select(
        "session_id", *EVENT_ORDER, "event_type", category().alias("category_id")
    )
    slice_offset = F.col("category_id").isNotNull().cast("int")
    slice_rows = accumulate_slice_rows(
        projected, ["session_id"], "client_timestamp", SESSION_GAP_MS, slice_offset
    )
    run.keep(
        "count_categories",
        slice_rows,
        _category_table(run.spark, run.target),
        _compute_category_deltas,
        "update",
    )


def _compute_category_deltas(events: DataFrame) -> DataFrame:
    """Compute the changes to the hourly counts caused by events flagged ``is_new``.

    Checkouts are attributed twice, with and without the new events, and the difference is emitted. A view
    that arrives after its checkout therefore reattributes the purchase to the view's category.
    """
    category_event = F.when(
        F.col("category_id").isNotNull(), F.struct("client_timestamp", "category_id")
    )
    is_existing = ~F.col("is_new")
    last_browsed = {
        "now": latest(category_event),
        "before": latest(F.when(is_existing, category_event)),
    }
    enriched = events.withColumns(
        {
            name: expr.over(["session_id", SLICE_COL], EVENT_ORDER)
            for name, expr in last_browsed.items()
        }
    )
    enriched = enriched.filter(
        F.col(SLICE_COL) == time_slice_index("client_timestamp", SESSION_GAP_MS)
    )

    def get_attributed_category(last_browsed_col: str) -> Column:
        elapsed_ms = (
            F.col("client_timestamp") - F.col(last_browsed_col)["client_timestamp"]
        )
        return F.when(
            is_type(CHECKOUT) & (elapsed_ms < SESSION_GAP_MS),
            F.col(last_browsed_col)["category_id"],
        )

    deltas = F.stack(
        F.lit(3),
        *(
            F.when(is_type(PAGE_VIEW) & ~is_existing, F.col("category_id")),
            F.lit(1),
            F.lit(0),
        ),
        *(get_attributed_category("now"), F.lit(0), F.lit(1)),
        *(F.when(is_existing, get_attributed_category("before")), F.lit(0), F.lit(-1)),
    )
    return (
        enriched.select(
            floor_to_hour("client_timestamp").alias("window_start"),
            deltas.alias("category_id", "views", "buys"),
        )
        .filter(F.col("category_id").isNotNull())
        .groupBy("category_id", "window_start")
        .agg(
            F.sum("views").alias("page_views_count"),
            F.sum("buys").alias("purchases_count"),
        )
    )


def _category_table(spark: SparkSession, target: str) -> AggregateTable:
    aggregations = {"page_views_count": F.sum, "purchases_count": F.sum}
    key_cols = ["category_id", "window_start"]
    return AggregateTable(
        spark,
        f"{target}/category_counts",
        key_cols,
        aggregations,
        "window_start",
        daily=True,
    )


def read_category_counts(spark: SparkSession, target: str) -> DataFrame:
    counts = _category_table(spark, target).current()
    return with_window_end(
        counts.filter(F.col("page_views_count") + F.col("purchases_count") > 0), HOUR_MS
    )


@stream_job
def match_views_to_carts(run: StreamRun) -> None:
    """Match each cart addition with the latest view of that product in the preceding 30 minutes."""
    key_cols = ["session_id", "product_id"]

    def compute_matches(batch: DataFrame) -> DataFrame:
        # Sort views first on timestamp ties, so they can match an addition in the same millisecond.
        order_cols = ["client_timestamp", "is_addition", "event_id"]
        last_view = latest(
            F.when(~F.col("is_addition"), F.struct(*EVENT_ORDER, "is_new"))
        ).over([*key_cols, SLICE_COL], order_cols)
        wait_ms = F.col("client_timestamp") - F.col("view.client_timestamp")
        is_in_window = wait_ms <= SESSION_GAP_MS
        changed_additions = batch.withColumn("view", last_view).filter(
            F.col("is_addition") & (F.col("is_new") | F.col("view.is_new"))
        )
        match_cols = {
            "view_event_id": F.when(is_in_window, F.col("view.event_id")),
            "wait_ms": F.when(is_in_window, wait_ms),
        }
        return changed_additions.withColumns(match_cols).select(
            "event_id", *key_cols, *match_cols, "client_timestamp"
        )

    events = read_on_time_events(run).filter(
        is_type(PAGE_VIEW, ADD_TO_CART) & sku().isNotNull()
    )
    is_addition = is_type(ADD_TO_CART).alias("is_addition")
    projected = events.select(
        "session_id", sku().alias("product_id"), *EVENT_ORDER, is_addition
    )
    slice_rows = accumulate_slice_rows(
        projected,
        key_cols,
        "client_timestamp",
        SESSION_GAP_MS,
        (~F.col("is_addition")).cast("int"),
    )
    run.keep(
        "match_views_to_carts",
        slice_rows,
        _cart_matches_table(run.spark, run.target),
        compute_matches,
        "update",
    )


def _cart_matches_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, f"{target}/cart_matches", ["event_id"], "client_timestamp")


def read_cart_matches(spark: SparkSession, target: str) -> DataFrame:
    return _cart_matches_table(spark, target).current().drop("client_timestamp")


@query
def category_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly view and purchase counts per category."""
    return read_category_counts(
        spark, run_job_on_events(count_categories, spark, data_dir)
    )


@query
def category_recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 24 stored hourly windows per category, ranked newest first for the category page."""
    hourly_counts = read_category_counts(
        spark, run_job_on_events(count_categories, spark, data_dir)
    )
    return top_n_per_group(
        hourly_counts, ["category_id"], [F.desc("window_start")], 24, "recency"
    )


@query
def view_to_cart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart addition with its attributed product view."""
    return read_cart_matches(
        spark, run_job_on_events(match_views_to_carts, spark, data_dir)
    )
