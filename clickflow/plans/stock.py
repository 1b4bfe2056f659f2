"""Inventory depletion from cart additions, and product revenue from checkouts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import floor_to_minute
from clickflow.functions.fields import (
    EVENT_ORDER,
    MONEY,
    parse_amount,
    is_type,
    quantity,
    sku,
    total,
)
from clickflow.operators.events import exclude_bots, build_session_timeline
from clickflow.operators.joins import look_up
from clickflow.operators.timeline import Timeline, running_sum, next_non_null
from clickflow.rules import ADD_TO_CART, CHECKOUT
from clickflow.sources.tables import read_events, read_table


def _filter_valid_cart_additions(events: DataFrame) -> DataFrame:
    return events.filter(
        is_type(ADD_TO_CART) & sku().isNotNull() & quantity().isNotNull()
    )


def select_added_units(events: DataFrame) -> DataFrame:
    """Select the event ordering columns, SKU and units of cart additions with a SKU and a valid quantity."""
    return _filter_valid_cart_additions(events).select(
        *EVENT_ORDER, sku().alias("sku"), quantity().alias("units")
    )


def units_per_minute(distinct_additions: DataFrame) -> DataFrame:
    by_sku_minute = distinct_additions.groupBy(
        "sku", floor_to_minute("client_timestamp").alias("window_start")
    )
    return by_sku_minute.agg(F.sum("units").alias("units"))


def compute_stock_burn(minute_units: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add cumulative units and remaining stock to ``units_per_minute`` output (one row per product and minute)."""
    cumulative_units = F.sum("units").over(
        Window.partitionBy("sku").orderBy("window_start")
    )
    return (
        minute_units.withColumn("units_so_far", cumulative_units)
        .join(catalog, "sku", "left")
        .withColumn("stock_left", F.col("opening_stock") - F.col("units_so_far"))
        .select(
            F.col("sku").alias("product_id"),
            "window_start",
            "units",
            "units_so_far",
            "stock_left",
        )
    )


def find_stockouts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the cart addition, in arrival order, that sold out each catalog product, and count later additions."""
    arrival_order = ("server_timestamp", "event_id")
    additions = _filter_valid_cart_additions(events).select(
        sku().alias("sku"), *arrival_order, quantity().alias("units")
    )
    # Join the opening stock first, so each chunk of a hot key is aggregated in the partition that scans it.
    additions = look_up(
        additions, catalog.select("sku", "opening_stock"), ["sku"], "event_id"
    )
    demand = (
        Timeline.of(additions, ["sku"], arrival_order, drop_copies=True)
        .add(so_far=running_sum(F.col("units")))
        .rows()
    )
    # Quantities are never negative, so a sold-out product stays sold out.
    is_sold_out = F.col("so_far") >= F.col("opening_stock")
    sellout_event = F.min(F.when(is_sold_out, F.struct(*arrival_order)))
    return (
        demand.groupBy("sku")
        .agg(
            F.sum("units").alias("units"),
            sellout_event.alias("sellout"),
            F.count_if(is_sold_out).alias("unmet"),
        )
        .join(catalog.select("sku"), "sku", "right")
        .select(
            "sku",
            F.coalesce("units", F.lit(0)).alias("units"),
            F.col("sellout.event_id").alias("sellout_event_id"),
            F.col("sellout.server_timestamp").alias("sellout_ms"),
            F.greatest(F.col("unmet") - 1, F.lit(0)).alias("adds_after"),
        )
    )


def link_cart_events_to_checkouts(events: DataFrame) -> DataFrame:
    """Return cart additions and checkouts with ``bought_by``, the event ID of the session's next checkout.

    ``units`` and ``line_value`` are null unless both the quantity and the price are valid.
    """
    line_value = quantity() * parse_amount("price")
    timeline = build_session_timeline(
        events.filter(is_type(ADD_TO_CART, CHECKOUT)),
        is_type(ADD_TO_CART).alias("is_line"),
        sku().alias("product_id"),
        F.when(parse_amount("price").isNotNull(), quantity()).alias("units"),
        line_value.cast(MONEY).alias("line_value"),
    )
    return timeline.add(
        bought_by=next_non_null(F.when(~F.col("is_line"), F.col("event_id")))
    ).rows()


def compute_revenue_by_product(events: DataFrame) -> DataFrame:
    """Aggregate added and purchased cart lines, baskets, units sold and revenue per product."""
    cart_lines = link_cart_events_to_checkouts(events).filter(
        F.col("is_line") & F.col("product_id").isNotNull()
    )
    is_purchased = F.col("bought_by").isNotNull()
    return cart_lines.groupBy("product_id").agg(
        F.count("*").alias("lines_added"),
        F.count("bought_by").alias("lines_bought"),
        F.count_distinct("bought_by").alias("baskets"),
        total(F.when(is_purchased, F.col("units"))).alias("units"),
        total(F.when(is_purchased, F.col("line_value"))).cast(MONEY).alias("revenue"),
    )


@query
def inventory_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units added to carts and remaining stock per product and minute."""
    additions = select_added_units(
        exclude_bots(read_events(spark, data_dir))
    ).distinct()
    return compute_stock_burn(
        units_per_minute(additions), read_table(spark, data_dir, "product_catalog")
    )


@query
def stock_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cart addition that sold out each product, and the unmet demand after it."""
    return find_stockouts(
        exclude_bots(read_events(spark, data_dir)),
        read_table(spark, data_dir, "product_catalog"),
    )


@query
def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, revenue and cart abandonment per product."""
    return compute_revenue_by_product(exclude_bots(read_events(spark, data_dir)))
