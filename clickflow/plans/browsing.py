"""Browsing analytics: co-viewed products, product PageRank and checkout probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.fields import is_product_view, is_type, sku
from clickflow.operators.cooccurrence import find_top_cooccurring_items
from clickflow.operators.events import exclude_bots, build_session_timeline
from clickflow.operators.timeline import previous, next_non_null
from clickflow.operators.walks import compute_page_rank, propagate
from clickflow.rules import CHECKOUT
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events


def find_coviewed_products(
    events: DataFrame, top_n: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Return each product's top co-viewed products by shared sessions, with their session sets' cosine similarity."""
    views = events.filter(is_product_view()).select(
        F.col("session_id").alias("group"), sku().alias("item")
    )
    return find_top_cooccurring_items(views, top_n, min_sessions).select(
        F.col("item").alias("product_id"),
        "place",
        F.col("partner").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
        (
            F.col("shared")
            / F.sqrt(F.col("item_groups").cast("double") * F.col("partner_groups"))
        ).alias("similarity"),
    )


def compute_product_page_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, where an edge links two products viewed consecutively in a session."""
    views = build_session_timeline(
        events.filter(is_product_view()), sku().alias("target")
    )
    transitions = views.add(came_from=previous(F.col("target"))).rows()
    edges = transitions.groupBy(
        F.nullif("came_from", "target").alias("source"), "target"
    ).agg(F.count("*").alias("weight"))
    return compute_page_rank(
        truncate_lineage(edges), iterations, damping
    ).withColumnRenamed("node", "product_id")


def compute_checkout_probability(events: DataFrame, max_steps: int = 15) -> DataFrame:
    """Compute the probability of reaching a checkout within ``max_steps`` from each (event type, product) state.

    All checkouts form one absorbing state with probability 1, which propagates backward along observed transitions.
    """
    checkout_state = F.struct(
        F.lit(CHECKOUT).alias("event_type"),
        F.lit(None).cast("string").alias("product_id"),
    )
    state = F.when(is_type(CHECKOUT), checkout_state).otherwise(
        F.struct("event_type", sku().alias("product_id"))
    )
    transitions = (
        build_session_timeline(events, state.alias("state"))
        .add(next_state=next_non_null(F.col("state")))
        .rows()
    )
    transition_counts = truncate_lineage(
        transitions.filter(F.col("state") != checkout_state)
        .groupBy("state", "next_state")
        .count()
    )
    state_visits = transition_counts.groupBy("state").agg(
        F.sum("count").alias("visits")
    )
    reverse_edges = transition_counts.join(state_visits, "state").select(
        "next_state", "state", F.col("count") / F.col("visits")
    )
    checkout_self_loop = events.sparkSession.range(1, numPartitions=1).select(
        checkout_state, checkout_state, F.lit(1.0)
    )
    matrix = (
        reverse_edges.dropna()
        .union(checkout_self_loop)
        .toDF("source", "target", "share")
    )
    one_step_probabilities = (
        matrix.filter(F.col("source") == checkout_state)
        .select("target", "share")
        .toDF("node", "value")
    )
    probabilities = propagate(matrix, one_step_probabilities, max_steps - 1).toDF(
        "state", "chance"
    )
    return (
        state_visits.join(probabilities, "state", "left")
        .fillna({"chance": 0.0})
        .select("state.*", "visits", "chance")
    )


@query
def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often viewed in the same sessions."""
    return find_coviewed_products(exclude_bots(read_events(spark, data_dir)))


@query
def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over consecutive product views."""
    return compute_product_page_rank(exclude_bots(read_events(spark, data_dir)))


@query
def checkout_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each browsing state leads to a checkout within 15 steps."""
    return compute_checkout_probability(exclude_bots(read_events(spark, data_dir)))
