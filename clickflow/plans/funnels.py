"""Conversion reports: funnels, checkout attribution, search outcomes and page paths.

Checkout events have no product or category, so these reports derive them from earlier events in the session.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import floor_to_minute, integer_divide
from clickflow.functions.fields import (
    category,
    is_product_view,
    is_type,
    payload,
    search_query,
    sku,
)
from clickflow.operators.events import exclude_bots, build_session_timeline
from clickflow.operators.ranking import top_n_overall
from clickflow.operators.timeline import latest, previous, next_non_null
from clickflow.rules import ADD_TO_CART, CHECKOUT, MINUTE_MS, PAGE_VIEW, SEARCH
from clickflow.sources.tables import read_events, read_table

# Contribution of one event of each type to a product's trending weight.
TRENDING_WEIGHTS = {PAGE_VIEW: 1, ADD_TO_CART: 3, CHECKOUT: 5}

_FUNNEL_STAGES = ("viewed", "carted", "purchased")


def compute_category_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions per category that viewed, then added to the cart, then checked out."""
    relevant_events = events.filter(
        is_type(PAGE_VIEW, ADD_TO_CART, CHECKOUT) | category().isNotNull()
    )
    session_events = (
        build_session_timeline(
            relevant_events, "event_type", category().alias("named_category")
        )
        .add(category_id=latest(F.col("named_category")))
        .add(
            within=["category_id"],
            after_view=previous(F.when(is_type(PAGE_VIEW), True)),
            before_checkout=next_non_null(F.when(is_type(CHECKOUT), True)),
        )
        .rows()
    )
    is_add_after_view = is_type(ADD_TO_CART) & F.col("after_view")
    stage = (
        F.when(is_add_after_view & F.col("before_checkout"), 3)
        .when(is_add_after_view, 2)
        .when(is_type(PAGE_VIEW), 1)
    )
    session_stages = session_events.groupBy("session_id", "category_id").agg(
        F.max(stage).alias("stage")
    )
    stage_counts = (
        F.count_if(F.col("stage") >= stage_number).alias(name)
        for stage_number, name in enumerate(_FUNNEL_STAGES, 1)
    )
    return (
        session_stages.dropna()
        .groupBy("category_id")
        .agg(*stage_counts)
        .withColumn("cart_rate", F.col("carted") / F.col("viewed"))
        .withColumn("purchase_rate", F.try_divide("purchased", "carted"))
    )


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Count checkouts per minute, attributed to the session's last product and that product's latest category."""
    relevant_events = events.filter(is_type(CHECKOUT) | sku().isNotNull())
    touchpoint = F.when(
        F.col("sku").isNotNull(),
        F.struct(F.col("sku").alias("product_id"), "category_id"),
    )
    session_events = (
        build_session_timeline(
            relevant_events,
            "event_type",
            sku().alias("sku"),
            category().alias("named_category"),
        )
        .add(within=["sku"], category_id=latest(F.col("named_category")))
        .add(credited=previous(touchpoint))
        .rows()
    )
    return (
        session_events.filter(is_type(CHECKOUT))
        .groupBy(
            "credited.product_id",
            "credited.category_id",
            floor_to_minute("client_timestamp").alias("window_start"),
        )
        .agg(F.count("*").alias("purchases_count"))
    )


def trending_score(max_weight: Column) -> Column:
    """Return ``weight`` as a percentage of ``max_weight``, rounded half up to one decimal with exact integer math."""
    return integer_divide(F.col("weight") * 2000 + max_weight, max_weight * 2) / 10


def rank_trending_products(
    events: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top products by trending weight, with scores normalized so that the highest is 100."""
    relevant_events = events.filter(is_type(CHECKOUT) | sku().isNotNull())
    session_events = (
        build_session_timeline(relevant_events, "event_type", sku().alias("sku"))
        .add(last_sku=previous(F.col("sku")))
        .rows()
    )
    weighted_events = session_events.select(
        F.when(is_type(CHECKOUT), F.col("last_sku"))
        .otherwise(F.col("sku"))
        .alias("sku"),
        F.coalesce(
            *(
                F.when(is_type(event_type), weight)
                for event_type, weight in TRENDING_WEIGHTS.items()
            )
        ).alias("weight"),
    )
    contributions = weighted_events.filter(
        F.col("sku").isNotNull() & (F.col("weight") > 0)
    )
    product_weights = (
        contributions.groupBy("sku")
        .agg(F.sum("weight").alias("weight"))
        .join(catalog, "sku", "left")
    )
    max_weight = F.first("weight").over(Window.orderBy("place"))
    return top_n_overall(product_weights, [F.desc("weight"), "sku"], top_n).select(
        "place",
        F.col("sku").alias("product_id"),
        "weight",
        trending_score(max_weight).alias("score"),
        F.col("category_id").alias("category"),
    )


def flag_duplicate_checkouts(
    events: DataFrame, within_ms: int = MINUTE_MS
) -> DataFrame:
    """Flag each checkout that repeats the cart value of the session's previous checkout within ``within_ms``."""
    checkouts = build_session_timeline(
        events.filter(is_type(CHECKOUT)), payload("cart_value").alias("cart_value")
    )
    is_within_window = (
        F.col("client_timestamp") - F.col("before.client_timestamp") <= within_ms
    )
    is_duplicate = F.coalesce(
        is_within_window & (F.col("cart_value") == F.col("before.cart_value")),
        F.lit(False),
    )
    session_events = (
        checkouts.add(before=previous(F.struct("client_timestamp", "cart_value")))
        .add(original_event_id=latest(F.when(~is_duplicate, F.col("event_id"))))
        .rows()
    )
    return session_events.select(
        "event_id",
        "session_id",
        "cart_value",
        is_duplicate.alias("is_repeat"),
        "original_event_id",
    )


def summarize_search_outcomes(events: DataFrame) -> DataFrame:
    """Count searches per normalized query that led to a product view, cart add or checkout before the next search."""
    relevant_events = events.filter(
        is_type(SEARCH, ADD_TO_CART, CHECKOUT) | is_product_view()
    )
    query_text = F.when(
        is_type(SEARCH), F.trim(F.regexp_replace(F.lower(search_query()), " +", " "))
    )
    search = F.when(is_type(SEARCH), F.struct("event_id", "query_text"))
    session_events = (
        build_session_timeline(
            relevant_events, "event_type", query_text.alias("query_text")
        )
        .add(owner=latest(search))
        .rows()
    )
    outcomes = {
        "with_view": PAGE_VIEW,
        "with_cart": ADD_TO_CART,
        "with_checkout": CHECKOUT,
    }
    searches = (
        session_events.filter(F.col("owner.query_text") != "")
        .groupBy("session_id", "owner.event_id", "owner.query_text")
        .agg(
            *(
                F.max(is_type(event_type)).alias(name)
                for name, event_type in outcomes.items()
            )
        )
    )
    return searches.groupBy("query_text").agg(
        F.count("*").alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        *(F.count_if(name).alias(name) for name in outcomes),
    )


def find_top_page_paths(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top three-page paths by session count. A page is a URL without its query string or fragment."""
    page = F.substring_index(F.substring_index("page_url", "?", 1), "#", 1)
    session_events = (
        build_session_timeline(
            events.filter(F.col("page_url").isNotNull()), page.alias("page_3")
        )
        .add(page_2=previous(F.col("page_3")))
        .add(page_1=previous(F.col("page_2")))
        .rows()
    )
    path_columns = ("page_1", "page_2", "page_3")
    path_counts = (
        session_events.filter(F.col("page_1").isNotNull())
        .groupBy(*path_columns)
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count("*").alias("occurrences"),
        )
    )
    return top_n_overall(
        path_counts, [F.desc("sessions"), *path_columns], top_n
    ).select("place", *path_counts.columns)


@query
def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per category that viewed, then added to the cart, then checked out."""
    return compute_category_funnel(exclude_bots(read_events(spark, data_dir)))


@query
def purchases_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute checkouts to the product last seen in their session (last-touch attribution)."""
    return attribute_purchases(exclude_bots(read_events(spark, data_dir)))


@query
def trending_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three trending products with their score and category."""
    return rank_trending_products(
        exclude_bots(read_events(spark, data_dir)),
        read_table(spark, data_dir, "product_catalog"),
    )


@query
def duplicate_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all checkouts, flagging those that duplicate the previous one."""
    return flag_duplicate_checkouts(exclude_bots(read_events(spark, data_dir)))


@query
def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which search queries convert to views, cart additions and checkouts."""
    return summarize_search_outcomes(exclude_bots(read_events(spark, data_dir)))


@query
def top_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page paths."""
    return find_top_page_paths(exclude_bots(read_events(spark, data_dir)))
