"""Iterative sparse matrix-vector multiplication on DataFrames."""

from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from clickflow.operators.sizing import choose_join_hint
from clickflow.session import cached, truncate_lineage

_STEPS_PER_CHECKPOINT = 5


def compute_page_rank(edges: DataFrame, num_steps: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over ``num_steps`` iterations. Dangling nodes distribute theirs evenly.

    ``edges`` has ``source``, ``target`` and ``weight``. Every node must appear as a target; a row with a
    null source only declares its target. A score is the sum of contributions from incoming edges plus a
    uniform base score, which is derived from the constraint that scores sum to 1.
    """
    nodes = truncate_lineage(
        edges.select(
            F.col("target").alias("node"), F.lit(0.0).alias("value")
        ).distinct()
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumnRenamed("value", "score")

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "source").select(
        "source", "target", F.col("weight") / F.col("outgoing")
    )
    # Zero-weight self-loops keep every node in the vector without an outer join in each iteration.
    transitions = transitions.union(nodes.select("node", "node", "value")).toDF(
        "source", "target", "share"
    )
    contributions = nodes
    base_score = 1 / node_count
    join_hint = choose_join_hint(nodes)
    with cached(truncate_lineage(transitions)) as matrix:
        for _ in range(num_steps):
            value = damping * (
                F.sum(F.col("share") * F.col("value")) + F.sum("share") * base_score
            )
            observation = Observation()
            contributions = _join_and_group_by_target(
                matrix, contributions.hint(join_hint)
            ).agg(value.alias("value"))
            contributions = truncate_lineage(
                contributions.observe(observation, F.sum("value").alias("total"))
            )
            base_score = (1 - observation.get["total"]) / node_count
    return contributions.select("node", (F.col("value") + base_score).alias("score"))


def propagate(
    transitions: DataFrame, initial_vector: DataFrame, num_steps: int
) -> DataFrame:
    """Multiply the vector (``node``, ``value``) by the matrix (``source``, ``target``, ``share``) ``num_steps`` times."""
    vector = initial_vector
    value = F.sum(F.col("share") * F.col("value")).alias("value")
    with cached(truncate_lineage(transitions)) as matrix:
        join_hint = choose_join_hint(matrix.groupBy("target").agg(F.max("share")))
        for step in range(1, num_steps + 1):
            vector = _join_and_group_by_target(matrix, vector).agg(value)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                vector = truncate_lineage(vector)
            vector = vector.hint(join_hint)
    return vector


def _join_and_group_by_target(matrix: DataFrame, vector: DataFrame) -> GroupedData:
    return matrix.join(vector, F.col("source") == F.col("node")).groupBy(
        F.col("target").alias("node")
    )
