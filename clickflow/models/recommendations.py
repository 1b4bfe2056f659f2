"""Product recommendations from a category mixture model.

The model assumes that a user picks a category by affinity, then a product within it by popularity. Affinity is
the user's share of products per category, smoothed towards a global prior when the user has little history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.fields import category, is_shared_user, is_type, sku
from clickflow.operators.events import exclude_bots
from clickflow.operators.joins import look_up
from clickflow.operators.ranking import most_frequent, top_n_per_group
from clickflow.operators.timeline import Timeline, running_row_number
from clickflow.rules import ADD_TO_CART, DEFAULT_CUTOFF_MS, PAGE_VIEW
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events

# Weight of the global prior, as a pseudo-count of products added to each user's history.
_PRIOR_PRODUCTS = 10


def recommend(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products that each signed-in user has not yet viewed or added to their cart.

    Within a category, and across all categories new to a user, scores are proportional to popularity. The exact top N
    are therefore near the top of these popularity rankings, which avoids scoring users against the whole catalog.
    """
    interactions = events.filter(
        is_type(PAGE_VIEW, ADD_TO_CART) & sku().isNotNull() & ~is_shared_user()
    )
    seen = truncate_lineage(
        interactions.groupBy("user_id", sku().alias("product_id")).agg(
            F.max(category()).alias("shown_in")
        )
    )
    products = truncate_lineage(
        seen.groupBy("product_id", "shown_in")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("users"),
            F.coalesce(most_frequent("shown_in", "count"), F.lit("")).alias("category"),
        )
    )
    seen_with_category = look_up(seen, products, ["product_id"], "user_id")
    user_category_counts = truncate_lineage(
        seen_with_category.groupBy("user_id", "category").agg(
            F.count("*").alias("known")
        )
    )
    user_totals = user_category_counts.groupBy("user_id").agg(
        F.sum("known").alias("known")
    )
    candidates = truncate_lineage(
        _select_top_candidates(user_category_counts, products, ["category"], count)
        .union(_select_top_candidates(user_totals, products, [], count))
        .subtract(seen.select("user_id", "product_id"))
    )

    categories = products.groupBy("category").agg(
        F.sum("users").alias("category_users")
    )
    category_prior = F.col("category_users") / products.agg(F.sum("users")).scalar()
    affinity = (F.coalesce("known", F.lit(0)) + _PRIOR_PRODUCTS * category_prior) / (
        F.col("all_known") + _PRIOR_PRODUCTS
    )
    scored = (
        look_up(
            candidates,
            look_up(products, categories, ["category"], "product_id"),
            ["product_id"],
            "user_id",
        )
        .join(user_category_counts, ["user_id", "category"], "left")
        .join(user_totals.withColumnRenamed("known", "all_known"), "user_id")
        .withColumn("score", affinity * F.col("users") / F.col("category_users"))
    )
    top_products = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "product_id"], count
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _select_top_candidates(
    seen_counts: DataFrame, products: DataFrame, group_keys: list[str], count: int
) -> DataFrame:
    """Select enough of each group's most popular products to leave ``count`` after excluding those a user has seen."""
    by_popularity = Timeline.of(
        products.withColumn("rarity", -F.col("users")),
        group_keys,
        ["rarity", "product_id"],
    )
    candidate_ranks = seen_counts.withColumn(
        "rank", F.explode(F.sequence(F.lit(1).cast("long"), F.col("known") + count))
    )
    ranked_products = truncate_lineage(
        by_popularity.add(rank=running_row_number())
        .rows()
        .select(*group_keys, "rank", "product_id")
    )
    # Every user joins to the top ranks, so the join keys are heavily skewed.
    return look_up(
        candidate_ranks, ranked_products, [*group_keys, "rank"], "user_id"
    ).select("user_id", "product_id")


@query
def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff_ms: int = DEFAULT_CUTOFF_MS
) -> DataFrame:
    """Recommend ten unseen products per user, based on events received before the cutoff."""
    return recommend(
        exclude_bots(read_events(spark, data_dir)).filter(
            F.col("server_timestamp") < cutoff_ms
        )
    )
