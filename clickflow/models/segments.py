"""Behavioural segmentation of client sessions."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.fields import is_type
from clickflow.operators.events import exclude_bots, select_distinct_events
from clickflow.rules import ADD_TO_CART, CHECKOUT, PAGE_VIEW, SEARCH
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events

ACTIVITY_COUNTERS = {
    "views": PAGE_VIEW,
    "searches": SEARCH,
    "cart_adds": ADD_TO_CART,
    "checkouts": CHECKOUT,
}

# Restart k-means, up to the initialization limit, while the unexplained variance ratio exceeds the target.
_MAX_INITIALIZATIONS = 10
_TARGET_RESIDUAL_RATIO = 0.35


def segment_sessions(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each session's activity counts and its segment, from k-means on the log-transformed counts.

    Sessions with identical counts are collapsed into one weighted point, so training iterates over far fewer rows.
    """
    count_exprs = (
        F.count_if(is_type(event_type)).alias(name)
        for name, event_type in ACTIVITY_COUNTERS.items()
    )
    sessions = truncate_lineage(
        select_distinct_events(events, "session_id", "event_type")
        .groupBy("session_id")
        .agg(*count_exprs)
    )
    features = array_to_vector(F.array(*map(F.log1p, ACTIVITY_COUNTERS)))
    points = truncate_lineage(
        sessions.groupBy(*ACTIVITY_COUNTERS).agg(F.count("*").alias("weight"))
    )
    point_count, total_sum_of_squares = points.agg(
        F.count("*"), sum(map(_sum_squared_deviations, ACTIVITY_COUNTERS))
    ).first()
    if point_count < 2:
        return sessions.withColumn("segment", F.lit(0))
    model = _fit_best_kmeans(
        points.withColumn("features", features),
        num_segments,
        _TARGET_RESIDUAL_RATIO * total_sum_of_squares,
    )
    return model.transform(sessions.withColumn("features", features)).drop("features")


def _sum_squared_deviations(counter: str) -> Column:
    value, weight = F.log1p(counter), F.col("weight")
    return F.sum(weight * value * value) - F.sum(weight * value) ** 2 / F.sum(weight)


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, target_cost: float
) -> KMeansModel:
    candidates = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_segments,
            weightCol="weight",
            predictionCol="segment",
            tol=0.01,
            seed=seed,
        ).fit(points)
        empty_clusters = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        if not empty_clusters and cost <= target_cost:
            return model
        candidates.append((empty_clusters, cost, seed, model))
    return min(candidates)[-1]


@query
def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster non-bot client sessions into five behavioural segments."""
    return segment_sessions(exclude_bots(read_events(spark, data_dir)))
