"""Trending products from pre-aggregated counts, with each checkout attributed to a product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, query
from clickflow.functions.clock import floor_to_window, floor_to_minute
from clickflow.functions.fields import (
    EVENT_ORDER,
    FUNNEL_COUNTERS,
    is_type,
    salt_bucket,
    sku,
    total,
)
from clickflow.operators.events import exclude_bots, on_time
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.timeline import Timeline, latest
from clickflow.plans.funnels import TRENDING_WEIGHTS, trending_score
from clickflow.plans.products import SALTED_KEY
from clickflow.rules import CHECKOUT, HOUR_MS, MINUTE_MS
from clickflow.schemas import EVENT_SCHEMA
from clickflow.session import new_work_dir
from clickflow.sinks.keyed import KeyedTable
from clickflow.sources.tables import read_rows, read_table, table_path

_AS_OF_INTERVAL_MS = 5 * MINUTE_MS


def attributed_counts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the attributed counts table, partitioned only by time because trending scans all products in an hour."""
    return KeyedTable(
        spark, f"{target}/credited_product_counts", SALTED_KEY, "window_start"
    )


@batch_job
def store_credited_counts(spark: SparkSession, events: str, target: str) -> None:
    """Upsert view, cart addition and checkout counts by product, minute and salt. A rerun overwrites matching keys.

    Checkouts use last-touch attribution within the session. Bots and late events are excluded; duplicates are counted.
    """
    filtered_events = on_time(
        exclude_bots(read_rows(spark, events, EVENT_SCHEMA))
    ).filter(sku().isNotNull() | is_type(CHECKOUT))
    event_counts = filtered_events.groupBy(
        "session_id", *EVENT_ORDER, "event_type", sku().alias("sku")
    ).count()
    attributed = (
        Timeline.of(event_counts, ["session_id"], EVENT_ORDER)
        .add(product_id=latest(F.col("sku")))
        .rows()
    )
    funnel_events = attributed.filter(
        F.col("product_id").isNotNull() & is_type(*FUNNEL_COUNTERS.values())
    )
    group_keys = (
        "product_id",
        salt_bucket().alias("salt_bucket"),
        floor_to_minute("client_timestamp").alias("window_start"),
    )
    agg_exprs = (
        total(F.when(is_type(event_type), F.col("count"))).alias(name)
        for name, event_type in FUNNEL_COUNTERS.items()
    )
    attributed_counts_table(spark, target).upsert(
        funnel_events.groupBy(*group_keys).agg(*agg_exprs)
    )


def rank_products_as_of(
    counts: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products per ``as_of_ms``, summing all rows of ``counts`` for each product and timestamp."""
    weight = sum(
        F.sum(counter) * TRENDING_WEIGHTS[event_type]
        for counter, event_type in FUNNEL_COUNTERS.items()
    )
    weights = (
        counts.dropna(subset="product_id")
        .groupBy("as_of_ms", "product_id")
        .agg(weight.alias("weight"))
    )
    top_products = top_n_per_group(
        weights.filter(F.col("weight") > 0),
        ["as_of_ms"],
        [F.desc("weight"), "product_id"],
        top_n,
    )
    scored = top_products.withColumn(
        "score", trending_score(F.max("weight").over(Window.partitionBy("as_of_ms")))
    )
    categories = catalog.select(
        F.col("sku").alias("product_id"), F.col("category_id").alias("category")
    )
    enriched = scored.join(categories, "product_id", "left")
    return enriched.select(
        "as_of_ms", "place", "product_id", "weight", "score", "category"
    )


@query
def trending_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three products of the trailing hour at five-minute intervals, using only the stored counts."""
    target = new_work_dir(spark, "trending")
    store_credited_counts(spark, table_path(data_dir, "shop_events"), target)
    # Pre-aggregate per five-minute slot, so only the sums are exploded into the twelve overlapping one-hour windows.
    stored_counts = attributed_counts_table(spark, target).current()
    by_product_slot = stored_counts.groupBy(
        "product_id", floor_to_window("window_start", _AS_OF_INTERVAL_MS).alias("slot")
    )
    window_ends = F.sequence(
        F.col("slot") + _AS_OF_INTERVAL_MS,
        F.col("slot") + HOUR_MS,
        F.lit(_AS_OF_INTERVAL_MS).cast("long"),
    )
    counts = by_product_slot.agg(
        *(F.sum(name).alias(name) for name in FUNNEL_COUNTERS)
    ).withColumn("as_of_ms", F.explode(window_ends))
    return rank_products_as_of(counts, read_table(spark, data_dir, "product_catalog"))
