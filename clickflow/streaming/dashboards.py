"""Shop-wide streaming metrics: conversion, GMV, stock, traffic by country, visitors, data quality and lookup latency.

Each job aggregates its micro-batch with map-side combining and merges the result into a keyed table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query, stream_job
from clickflow.functions.clock import floor_to_window, floor_to_hour, floor_to_minute
from clickflow.functions.fields import (
    FUNNEL_COUNTERS,
    MONEY,
    parse_amount,
    is_finite,
    is_type,
    total,
)
from clickflow.functions.sketches import (
    distinct_sketch,
    merged_quantile_sketch,
    quantile_sketch,
    sketch_quantile,
)
from clickflow.operators.geo import build_country_segments, with_country
from clickflow.plans.products import count_by_type, with_window_end
from clickflow.plans.quality import quality_counts
from clickflow.plans.stock import (
    select_added_units,
    compute_stock_burn,
    units_per_minute,
)
from clickflow.rules import (
    CHECKOUT,
    HOUR_MS,
    LATENCY_QUANTILES,
    LOOKUP_TARGET_MS,
    MINUTE_MS,
)
from clickflow.schemas import GEO_BLOCK_SCHEMA, LOOKUP_REQUEST_SCHEMA
from clickflow.sinks.keyed import ColumnAggregations, AggregateTable
from clickflow.sources.tables import read_rows, read_table, table_path
from clickflow.streaming.event_time import read_on_time_events
from clickflow.streaming.runtime import StreamRun, run_job_on_table, run_job_on_events
from clickflow.streaming.state import deduplicate_stream


def _windows_table(
    spark: SparkSession, path: str, aggregations: ColumnAggregations, *key_cols: str
) -> AggregateTable:
    return AggregateTable(
        spark,
        path,
        [*key_cols, "window_start"],
        aggregations,
        "window_start",
        daily=True,
    )


@stream_job
def track_conversion(run: StreamRun, slide_minutes: int = 5) -> None:
    """Maintain view, cart addition and purchase counts over a one-hour sliding window."""
    slide_ms = slide_minutes * MINUTE_MS
    if HOUR_MS % slide_ms:
        raise ValueError("the slide must divide an hour")
    table = _conversion_table(run.spark, run.target)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval, so only the counts are exploded into the overlapping windows.
        window_starts = F.sequence(
            F.col("slide") - (HOUR_MS - slide_ms),
            F.col("slide"),
            F.lit(slide_ms).cast("long"),
        )
        by_window = (
            count_by_type(batch)
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start")
        )
        return by_window.agg(*(F.sum(name).alias(name) for name in FUNNEL_COUNTERS))

    events = read_on_time_events(run).select(
        floor_to_window("client_timestamp", slide_ms).alias("slide"), "event_type"
    )
    run.keep("track_conversion", events, table, aggregate_batch, has_state=False)


def _conversion_table(spark: SparkSession, target: str) -> AggregateTable:
    return _windows_table(
        spark, f"{target}/conversion", dict.fromkeys(FUNNEL_COUNTERS, F.sum)
    )


def read_conversion(spark: SparkSession, target: str) -> DataFrame:
    window_counts = with_window_end(_conversion_table(spark, target).current(), HOUR_MS)
    return window_counts.withColumn(
        "conversion_rate", F.try_divide("purchases_count", "page_views_count")
    )


@stream_job
def track_gmv(run: StreamRun) -> None:
    """Maintain gross merchandise value (GMV) per minute from deduplicated checkouts."""
    table = _gmv_table(run.spark, run.target)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        by_minute = batch.groupBy(
            floor_to_minute("client_timestamp").alias("window_start")
        )
        return by_minute.agg(
            F.count("*").alias("checkouts"),
            F.count_if(F.col("cart_value").isNull()).alias("unpriced"),
            total("cart_value").cast(MONEY).alias("gmv"),
        )

    checkouts = read_on_time_events(run).filter(is_type(CHECKOUT))
    cart_values = checkouts.select(
        "event_id", "client_timestamp", parse_amount("cart_value").alias("cart_value")
    )
    run.keep("track_gmv", deduplicate_stream(cart_values), table, aggregate_batch)


def _gmv_table(spark: SparkSession, target: str) -> AggregateTable:
    aggregations = {
        "checkouts": F.sum,
        "unpriced": F.sum,
        "gmv": lambda name: F.sum(name).cast(MONEY),
    }
    return _windows_table(spark, f"{target}/gmv", aggregations)


def read_gmv(spark: SparkSession, target: str) -> DataFrame:
    return _gmv_table(spark, target).current()


@stream_job
def track_stock(run: StreamRun) -> None:
    """Maintain units added to carts per product and minute from deduplicated cart additions."""
    additions = deduplicate_stream(select_added_units(read_on_time_events(run)))
    run.keep(
        "track_stock", additions, _units_table(run.spark, run.target), units_per_minute
    )


def _units_table(spark: SparkSession, target: str) -> AggregateTable:
    return AggregateTable(
        spark,
        f"{target}/units_added",
        ["sku", "window_start"],
        {"units": F.sum},
        "window_start",
    )


def read_stock_burn(spark: SparkSession, target: str, catalog: DataFrame) -> DataFrame:
    return compute_stock_burn(_units_table(spark, target).current(), catalog)


@stream_job
def track_quality(run: StreamRun) -> None:
    """Maintain per-minute counts of valid, malformed, incomplete, late and bot messages in the raw topic."""
    table = _quality_table(run.spark, run.target)
    run.keep("track_quality", run.messages(), table, quality_counts, has_state=False)


def _quality_table(spark: SparkSession, target: str) -> AggregateTable:
    counters = ("messages", "malformed", "incomplete", "valid", "late", "bots")
    return _windows_table(spark, f"{target}/quality", dict.fromkeys(counters, F.sum))


def read_quality(spark: SparkSession, target: str) -> DataFrame:
    return _quality_table(spark, target).current()


@stream_job
def track_countries(run: StreamRun, geo_blocks: str) -> None:
    """Maintain hourly traffic per country, geolocating IP addresses with the range table at ``geo_blocks``."""
    segments = build_country_segments(
        read_rows(run.spark, geo_blocks, GEO_BLOCK_SCHEMA)
    )
    table = _country_table(run.spark, run.target)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        by_country_hour = with_country(batch, segments).groupBy(*table.key)
        purchases_count = F.count_if(is_type(CHECKOUT))
        return by_country_hour.agg(
            F.count("*").alias("row_count"), purchases_count.alias("purchases_count")
        )

    traffic = read_on_time_events(run).select(
        "ip_address",
        floor_to_hour("client_timestamp").alias("window_start"),
        "event_type",
    )
    run.keep("track_countries", traffic, table, aggregate_batch, has_state=False)


def _country_table(spark: SparkSession, target: str) -> AggregateTable:
    aggregations = {"row_count": F.sum, "purchases_count": F.sum}
    return _windows_table(
        spark, f"{target}/country_traffic", aggregations, "country_code"
    )


def read_country_traffic(spark: SparkSession, target: str) -> DataFrame:
    return _country_table(spark, target).current()


@stream_job
def track_visitors(run: StreamRun) -> None:
    """Estimate distinct users and sessions per hour using HyperLogLog sketches of a few kilobytes each."""
    table = _visitors_table(run.spark, run.target)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start").agg(
            F.count("*").alias("row_count"),
            distinct_sketch("user_id").alias("users"),
            distinct_sketch("session_id").alias("sessions"),
        )

    visits = read_on_time_events(run).select(
        floor_to_hour("client_timestamp").alias("window_start"), "user_id", "session_id"
    )
    run.keep("track_visitors", visits, table, aggregate_batch, has_state=False)


def _visitors_table(spark: SparkSession, target: str) -> AggregateTable:
    aggregations = {
        "row_count": F.sum,
        "users": F.hll_union_agg,
        "sessions": F.hll_union_agg,
    }
    return _windows_table(spark, f"{target}/visitors", aggregations)


def read_visitors(spark: SparkSession, target: str) -> DataFrame:
    sketches = _visitors_table(spark, target).current()
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("users", "sessions")}
    )


@stream_job
def track_lookup_latency(run: StreamRun) -> None:
    """Estimate hourly feature-lookup latency percentiles and count the requests that miss the latency target."""
    table = _lookup_table(run.spark, run.target)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start").agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("response_ms") >= LOOKUP_TARGET_MS).alias("over_target"),
            quantile_sketch("response_ms").alias("times"),
        )

    valid_requests = run.rows(LOOKUP_REQUEST_SCHEMA).filter(is_finite("response_ms"))
    latencies = valid_requests.select(
        floor_to_hour("requested_ms").alias("window_start"), "response_ms"
    )
    run.keep("track_lookup_latency", latencies, table, aggregate_batch, has_state=False)


def _lookup_table(spark: SparkSession, target: str) -> AggregateTable:
    aggregations = {
        "requests": F.sum,
        "over_target": F.sum,
        "times": merged_quantile_sketch,
    }
    return _windows_table(spark, f"{target}/lookup_latency", aggregations)


def read_lookup_latency(spark: SparkSession, target: str) -> DataFrame:
    quantile_cols = {
        name: sketch_quantile("times", quantile)
        for name, quantile in LATENCY_QUANTILES.items()
    }
    return (
        _lookup_table(spark, target).current().withColumns(quantile_cols).drop("times")
    )


@query
def conversion_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's conversion rate over one-hour windows that slide every five minutes."""
    return read_conversion(spark, run_job_on_events(track_conversion, spark, data_dir))


@query
def gmv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross merchandise value per minute."""
    return read_gmv(spark, run_job_on_events(track_gmv, spark, data_dir))


@query
def inventory_burn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's burn rate from cart additions and its remaining stock, as shown on the live dashboard."""
    target = run_job_on_events(track_stock, spark, data_dir)
    return read_stock_burn(
        spark, target, read_table(spark, data_dir, "product_catalog")
    )


@query
def country_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic and purchases per country."""
    target = run_job_on_events(
        track_countries, spark, data_dir, geo_blocks=table_path(data_dir, "geo_blocks")
    )
    return read_country_traffic(spark, target)


@query
def approx_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct user and session counts per hour."""
    return read_visitors(spark, run_job_on_events(track_visitors, spark, data_dir))


@query
def approx_lookup_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate feature-lookup latency percentiles per hour."""
    return read_lookup_latency(
        spark,
        run_job_on_table(track_lookup_latency, spark, data_dir, "lookup_requests"),
    )
