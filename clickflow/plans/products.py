"""Per-minute product counts with optional key salting, and reports on traffic distribution across products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import floor_to_day, floor_to_minute, window_end
from clickflow.functions.fields import (
    FUNNEL_COUNTERS,
    funnel_counts,
    is_product_view,
    is_type,
    salt_bucket,
    sku,
)
from clickflow.operators.events import exclude_bots, select_distinct_events
from clickflow.operators.joins import look_up
from clickflow.rules import ADD_TO_CART, HOUR_MS, MINUTE_MS, PAGE_VIEW
from clickflow.session import new_work_dir
from clickflow.sinks.keyed import AggregateTable
from clickflow.sources.tables import read_events, read_table

PRODUCT_KEY = ("product_id", "window_start")
SALTED_KEY = ("product_id", "salt_bucket", "window_start")


def product_minutes(events: DataFrame, salted: bool = False) -> DataFrame:
    """Select the grouping key and event type needed for the product counts."""
    salt_cols = [salt_bucket().alias("salt_bucket")] if salted else []
    return events.select(
        sku().alias("product_id"),
        *salt_cols,
        floor_to_minute("client_timestamp").alias("window_start"),
        "event_type",
    )


def count_by_type(keyed_events: DataFrame) -> DataFrame:
    """Count views, cart additions and purchases, grouped by all columns except ``event_type``."""
    return keyed_events.groupBy(*keyed_events.drop("event_type").columns).agg(
        *funnel_counts()
    )


def product_counts(events: DataFrame, salted: bool = False) -> DataFrame:
    """Count events per product and minute. Events without a SKU, including checkouts, get a null ``product_id``."""
    return count_by_type(product_minutes(events, salted))


def with_window_end(counts: DataFrame, window_size_ms: int = MINUTE_MS) -> DataFrame:
    insert_index = counts.columns.index("window_start") + 1
    return counts.select(
        *counts.columns[:insert_index],
        window_end(window_size_ms),
        *counts.columns[insert_index:],
    )


def product_counts_table(
    spark: SparkSession, target_dir: str, salted: bool = False
) -> AggregateTable:
    """Return the product counts table maintained by the streaming, late-event reconciliation and backfill jobs."""
    key_cols, table_name = (
        (SALTED_KEY, "salted_product_counts")
        if salted
        else (PRODUCT_KEY, "product_counts")
    )
    aggregations = dict.fromkeys(FUNNEL_COUNTERS, F.sum)
    return AggregateTable(
        spark,
        f"{target_dir}/{table_name}",
        key_cols,
        aggregations,
        "window_start",
        looked_up_by="product_id",
    )


def merge_salted_counts(salted_counts: DataFrame) -> DataFrame:
    """Sum counts across salt buckets and rank each product's windows, newest first.

    Each product has at most one row per minute.
    """
    recency_window = Window.partitionBy("product_id").orderBy(F.desc("window_start"))
    return (
        salted_counts.filter(F.col("product_id").isNotNull())
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").cast("int").alias("buckets"),
            *(F.sum(name).alias(name) for name in FUNNEL_COUNTERS),
        )
        .select(
            *PRODUCT_KEY,
            F.row_number().over(recency_window).alias("recency"),
            "buckets",
            *FUNNEL_COUNTERS,
        )
    )


def compute_product_skew(events: DataFrame) -> DataFrame:
    """Compute each product's skew relative to the mean row count per key, with and without salting."""
    product_stats = (
        events.groupBy(sku().alias("product_id"), salt_bucket())
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").cast("int").alias("buckets_used"),
            F.max("count").alias("largest_bucket"),
        )
    )
    totals = product_stats.agg(
        F.struct(
            F.sum("row_count").alias("rows"),
            F.count("*").alias("products"),
            F.sum("buckets_used").alias("keys"),
        )
    )
    return product_stats.withColumn("all", totals.scalar()).select(
        "product_id",
        "row_count",
        (F.col("row_count") / F.col("all.rows")).alias("share"),
        (F.col("row_count") / (F.col("all.rows") / F.col("all.products"))).alias(
            "skew"
        ),
        "buckets_used",
        "largest_bucket",
        (F.col("largest_bucket") / (F.col("all.rows") / F.col("all.keys"))).alias(
            "salted_skew"
        ),
    )


def detect_view_spikes(
    events: DataFrame, min_views: int = 3, spike_factor: int = 5
) -> DataFrame:
    """Find minutes in which a product's views exceed ``spike_factor`` times its per-minute mean for the prior hour."""
    views = select_distinct_events(
        events.filter(is_product_view()),
        sku().alias("product_id"),
        floor_to_minute("client_timestamp").alias("window_start"),
    )
    previous_hour = (
        Window.partitionBy("product_id")
        .orderBy("window_start")
        .rangeBetween(-HOUR_MS, -1)
    )
    return (
        views.groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("views"))
        .withColumn(
            "prior_views", F.coalesce(F.sum("views").over(previous_hour), F.lit(0))
        )
        .filter(F.col("views") >= min_views)
        .filter(
            F.col("views") * (HOUR_MS // MINUTE_MS)
            > F.col("prior_views") * spike_factor
        )
    )


def build_traffic_cube(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate product traffic by day and category, with subtotals and exact distinct user and session counts."""
    product_events = select_distinct_events(
        events.filter(is_type(PAGE_VIEW, ADD_TO_CART) & sku().isNotNull()),
        sku().alias("sku"),
        floor_to_day("client_timestamp").alias("day_start"),
        is_type(PAGE_VIEW).alias("is_view"),
        "user_id",
        "session_id",
    )
    # Pre-aggregate by session, because the cube and the distinct counts expand each row into twelve.
    session_counts = (
        look_up(
            product_events,
            catalog.select("sku", "category_id"),
            ["sku"],
            "session_id",
            "left",
        )
        .groupBy(
            "day_start",
            F.coalesce("category_id", F.lit("unknown")).alias("category_id"),
            "user_id",
            "session_id",
        )
        .agg(
            F.count_if("is_view").alias("views"),
            F.count_if(~F.col("is_view")).alias("cart_adds"),
        )
    )
    grain = F.get(
        F.lit(["day_category", "day", "category", "total"]), F.grouping_id().cast("int")
    )
    cube = session_counts.cube("day_start", "category_id").agg(
        grain.alias("grain"),
        F.sum("views").alias("views"),
        F.sum("cart_adds").alias("cart_adds"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return cube.select("grain", *cube.drop("grain").columns)


@query
def product_metrics_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions and purchases per product and minute over the full history, excluding bots."""
    return with_window_end(product_counts(exclude_bots(read_events(spark, data_dir))))


@query
def salted_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product counts into a salted table, then return them merged across buckets and ranked by recency."""
    table = product_counts_table(
        spark, new_work_dir(spark, "salted_fan_in"), salted=True
    )
    table.upsert(
        product_counts(exclude_bots(read_events(spark, data_dir)), salted=True)
    )
    return merge_salted_counts(table.current())


@query
def hot_product_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product key skew in non-bot traffic, before and after salting."""
    return compute_product_skew(exclude_bots(read_events(spark, data_dir)))


@query
def flash_sale_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a product's views spike above its recent baseline."""
    return detect_view_spikes(exclude_bots(read_events(spark, data_dir)))


@query
def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-bot product traffic by day and category, with subtotals."""
    return build_traffic_cube(
        exclude_bots(read_events(spark, data_dir)),
        read_table(spark, data_dir, "product_catalog"),
    )
