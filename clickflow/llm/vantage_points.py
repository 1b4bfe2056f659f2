"""Maximum inner product search using one vantage-point tree per shard (Yianilos, 1993).

The inner product is not a metric. Adding one coordinate maps all vectors of a shard onto a sphere, where a query's
nearest neighbour has the largest inner product (Bachrach et al., 2014) and the triangle inequality holds.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import from_blob, run_offsets, to_blob
from clickflow.llm.dataflow import deduplicate_by_id, stored
from clickflow.llm.vectors import (
    DISTANCE_TOLERANCE,
    chord_distance,
    directions,
    is_valid_vector,
    to_matrix,
    rows_per_block,
)
from clickflow.operators.joins import look_up
from clickflow.operators.ranking import top_n_per_group

_VANTAGE_TRIALS = 8


class _VantagePointTree(NamedTuple):
    """A complete binary tree in which node n has children 2n + 1 and 2n + 2.

    Each node splits its range of ``vectors`` at the median distance from its vantage point. ``shells`` holds the
    minimum and maximum distance of a node's vectors from its parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    radius: np.ndarray
    vantage_points: np.ndarray
    shells: np.ndarray


def build_index(
    vectors: DataFrame, shard_rows: int = 32_768, leaf_rows: int = 256
) -> DataFrame:
    """Index the valid rows of ``vectors`` (vec_id, embedding), returning one row with a serialized ``tree`` per shard.

    Rows are hash-partitioned by id, so shards are balanced however the vectors cluster. Null vectors, zero vectors,
    vectors with a null or non-finite component, and rows with a null id are dropped. Duplicate ids keep the greatest
    row. Other columns are ignored.
    """

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        tree = _build_tree(
            rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]), max(leaf_rows, 2)
        )
        return pa.table(
            {"dimensions": [key[0]], "shard": [key[1]], "tree": [to_blob(tree)]}
        )

    shards = _assign_blocks(vectors, shard_rows).groupBy("dimensions", "block")
    return shards.applyInArrow(build_shard, "dimensions int, shard long, tree binary")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    pruning_factor: float = 1.0,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each of ``queries`` (vec_id, embedding), excluding the query's own id.

    Returns query_id, ``rank`` (1-based), vec_id and ``score``, the inner product in double precision; ties go to the
    smaller vec_id. A subtree is pruned when ``pruning_factor`` times its distance lower bound exceeds the distance
    of the worst neighbour so far. A factor of 1 is exact. A larger one bounds only distances on the sphere, not inner
    products: a single large-norm vector makes all others nearly equidistant, and most neighbours are then missed. See
    ``measure_recall``.

    Each task searches one shard for one block of queries, so ``index`` is read twice and should be materialized. A
    query is compared only with vectors of the same dimension. Invalid and duplicate queries are handled as in
    ``build_index``. The result is empty if either input is empty.
    """
    if pruning_factor < 1:
        raise ValueError("the factor must be at least 1")

    def search_shard(trees: pa.Table, block: pa.Table) -> pa.Table:
        tree = _VantagePointTree(*from_blob(trees["tree"][0].as_py()))
        return _BatchSearch(
            tree,
            block["vec_id"].to_numpy(),
            to_matrix(block["embedding"]),
            count,
            pruning_factor,
        ).run()

    queries = stored(_assign_blocks(queries, block_rows))
    shards = index.groupBy("dimensions").agg(F.collect_list("shard").alias("shard"))
    blocks = queries.groupBy("dimensions").agg(F.collect_set("block").alias("block"))
    replicated_trees = look_up(index, blocks, ["dimensions"], "shard").withColumn(
        "block", F.explode("block")
    )
    replicated_queries = look_up(queries, shards, ["dimensions"], "vec_id").withColumn(
        "shard", F.explode("shard")
    )
    group_keys = ["dimensions", "shard", "block"]
    cogrouped = replicated_trees.groupBy(*group_keys).cogroup(
        replicated_queries.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    nearest = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: DataFrame, queries: DataFrame, count: int = 20, pruning_factor: float = 1.2
) -> DataFrame:
    """Return each query_id with its ``recall``, the fraction of its exact neighbours that the search finds.

    Use this to tune ``pruning_factor``. Queries with no candidates are omitted.
    """
    join_keys = ["query_id", "vec_id"]
    approx = search_index(index, queries, count, pruning_factor).select(
        *join_keys, "rank"
    )
    exact = search_index(index, queries, count, 1.0).select(*join_keys)
    return (
        exact.join(approx, join_keys, "left")
        .groupBy("query_id")
        .agg((F.count("rank") / F.count("*")).alias("recall"))
    )


def _assign_blocks(vectors: DataFrame, max_rows: int) -> DataFrame:
    """Return the deduplicated, valid vectors with their ``dimensions`` and a hashed ``block`` within that dimension."""
    rows = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    rows = rows.filter(is_valid_vector(F.col("embedding"))).withColumn(
        "dimensions", F.size("embedding")
    )
    n_blocks = F.ceil(
        F.count("*") / rows_per_block(F.col("dimensions"), max_rows)
    ).alias("blocks")
    rows = look_up(
        rows, stored(rows.groupBy("dimensions").agg(n_blocks)), ["dimensions"], "vec_id"
    )
    return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).drop(
        "blocks"
    )


def _build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
) -> _VantagePointTree:
    max_abs = np.float64(np.abs(vectors).max())
    radius = max_abs * np.linalg.norm(vectors / max_abs, axis=1).max()
    scaled = vectors / radius
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )

    n_internal = (1 << ((len(ids) - 1) // leaf_rows).bit_length()) - 1
    vantage_points = np.zeros((n_internal, points.shape[1]))
    shells = np.zeros((2 * n_internal + 1, 2))
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    rng = np.random.default_rng(0)
    for node in range(n_internal):
        start, end = spans[node]
        node_points = points[order[start:end]]
        middle = (start + end) // 2
        # The candidate with the highest distance variance gives the tightest bounds.
        candidates = node_points[rng.integers(len(node_points), size=_VANTAGE_TRIALS)]
        distances = chord_distance(candidates @ node_points.T)
        best = distances.var(axis=1).argmax()
        ranking = distances[best].argsort(kind="stable")
        order[start:end], vantage_points[node] = (
            order[start:end][ranking],
            candidates[best],
        )
        shell_bounds = distances[best][
            ranking[[0, middle - start - 1, middle - start, -1]]
        ]
        shells[2 * node + 1 : 2 * node + 3] = shell_bounds.reshape(2, 2)
        spans += (start, middle), (middle, end)
    return _VantagePointTree(ids[order], vectors[order], radius, vantage_points, shells)


class _BatchSearch:
    """Traverses one tree for a whole block of queries, so that every step is a matrix product."""

    def __init__(
        self,
        tree: _VantagePointTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        count: int,
        pruning_factor: float,
    ):
        self.tree = tree
        self.ids = ids
        self.factor = pruning_factor
        self.vectors = vectors.astype(np.float64)
        self.directions = directions(vectors)
        self.best_possible = (self.vectors * self.directions).sum(axis=1) * tree.radius
        self.scores = np.full((len(ids), count), -np.inf)
        self.found = np.zeros((len(ids), count), np.int64)
        self.home = np.full(len(ids), -1)

    def run(self) -> pa.Table:
        """Return each query's nearest neighbours, scanning its own leaf first to seed the pruning bound."""
        for is_seed_pass in (True, False):
            self._visit(
                0, 0, len(self.tree.ids), np.arange(len(self.ids)), is_seed_pass
            )
        query_idx, rank = np.nonzero(self.scores > -np.inf)
        neighbours = {
            "vec_id": self.found[query_idx, rank],
            "score": self.scores[query_idx, rank],
        }
        return pa.table({"query_id": self.ids[query_idx], **neighbours})

    def _visit(
        self, node: int, start: int, end: int, query_idx: np.ndarray, is_seed_pass: bool
    ) -> None:
        if not len(query_idx):
            return
        if node >= len(self.tree.vantage_points):
            self._scan(query_idx[self.home[query_idx] != node], start, end)
            if is_seed_pass:
                self.home[query_idx] = node
            return
        distances = chord_distance(
            self.directions[query_idx] @ self.tree.vantage_points[node, :-1]
        )
        is_near = distances <= self.tree.shells[2 * node + 1, 1]
        middle = (start + end) // 2
        near = (2 * node + 1, (start, middle), is_near)
        far = (2 * node + 2, (middle, end), ~is_near)
        for child, span, in_child in (near, far):
            min_distance, max_distance = self.tree.shells[child]
            lower_bound = (
                np.maximum(min_distance - distances, distances - max_distance)
                - DISTANCE_TOLERANCE
            )
            may_improve = self.factor * lower_bound <= chord_distance(
                self.scores[query_idx, -1] / self.best_possible[query_idx]
            )
            self._visit(
                child,
                *span,
                query_idx[in_child if is_seed_pass else may_improve],
                is_seed_pass,
            )

    def _scan(self, query_idx: np.ndarray, start: int, end: int) -> None:
        ids = self.tree.ids[start:end]
        leaf = self.tree.vectors[start:end].astype(np.float64)
        count = len(self.found.T)
        products = self.vectors[query_idx] @ leaf.T
        products[self.ids[query_idx, None] == ids] = -np.inf
        kth_score = np.partition(
            np.hstack([self.scores[query_idx], products]), -count, axis=1
        )[:, -count]
        is_candidate = (
            products >= (kth_score - 1e-12 * self.best_possible[query_idx])[:, None]
        )
        rows, columns = np.nonzero(is_candidate & (products > -np.inf))
        # A matrix product may round equal vectors differently. Sum in a fixed order so duplicates get identical scores.
        rows, scores = query_idx[rows], np.zeros(len(rows))
        for query_components, leaf_components in zip(self.vectors.T, leaf.T):
            scores += query_components[rows] * leaf_components[columns]

        affected_rows = np.unique(rows)
        rows = np.concatenate([rows, affected_rows.repeat(count)])
        scores = np.concatenate([scores, self.scores[affected_rows].ravel()])
        candidate_ids = np.concatenate(
            [ids[columns], self.found[affected_rows].ravel()]
        )
        order = np.lexsort((candidate_ids, -scores, rows))
        top_k = order[run_offsets(rows[order])[:-1, None] + np.arange(count)]
        self.scores[affected_rows], self.found[affected_rows] = (
            scores[top_k],
            candidate_ids[top_k],
        )
