"""Lookups for recent product and category metrics, and for trending products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import lookup
from clickflow.functions.clock import timestamp_or_now
from clickflow.plans.products import merge_salted_counts, product_counts_table
from clickflow.plans.trending import attributed_counts_table, rank_products_as_of
from clickflow.rules import MINUTE_MS
from clickflow.schemas import PRODUCT_SCHEMA
from clickflow.sinks.keyed import TimeRange
from clickflow.sources.tables import read_rows
from clickflow.streaming.attribution import read_category_counts
from clickflow.streaming.dashboards import read_stock_burn


@lookup
def minutes_of_product(
    spark: SparkSession,
    target: str,
    product_id: str,
    count: int = 60,
    salted: bool = False,
) -> DataFrame:
    """Return a product's latest per-minute counts, newest first, summed over the 16 salt buckets if ``salted``.

    Reads only the product's key bucket, starting with the latest dates and widening until enough minutes are found.
    """
    table = product_counts_table(spark, target, salted)
    for time_range in table.widening_spans():
        stored_counts = table.current(time_range, [product_id])
        if stored_counts.select("window_start").distinct().count() >= count:
            break
    return (
        merge_salted_counts(stored_counts)
        .filter(F.col("recency") <= count)
        .orderBy("recency")
    )


@lookup
def hours_of_category(
    spark: SparkSession, target: str, category_id: str, count: int = 24
) -> DataFrame:
    """Return a category's latest hourly counts, newest first."""
    hourly_counts = read_category_counts(spark, target).filter(
        F.col("category_id") == category_id
    )
    return hourly_counts.orderBy(F.desc("window_start")).limit(count)


@lookup
def stock_of_product(
    spark: SparkSession, target: str, catalog: str, product_id: str, count: int = 60
) -> DataFrame:
    """Return a product's latest per-minute cart additions and remaining stock, newest first."""
    stock_burn = read_stock_burn(
        spark, target, read_rows(spark, catalog, PRODUCT_SCHEMA)
    )
    return (
        stock_burn.filter(F.col("product_id") == product_id)
        .orderBy(F.desc("window_start"))
        .limit(count)
    )


@lookup
def trending_products(
    spark: SparkSession,
    target: str,
    catalog: str,
    minutes: int = 60,
    places: int = 3,
    now_ms: int | None = None,
) -> DataFrame:
    """Return the top products in the ``minutes`` before ``now_ms``, reading only that range of attributed counts."""
    now_ms = timestamp_or_now(now_ms)
    recent_counts = attributed_counts_table(spark, target).current(
        TimeRange(now_ms - minutes * MINUTE_MS, now_ms - 1)
    )
    counts = recent_counts.withColumn("as_of_ms", F.lit(now_ms).cast("long"))
    return (
        rank_products_as_of(counts, read_rows(spark, catalog, PRODUCT_SCHEMA), places)
        .drop("as_of_ms")
        .orderBy("place")
    )
