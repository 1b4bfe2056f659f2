"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

In a cover tree (Beygelzimer, Kakade and Langford, 2006) the children of a node cover its vectors with balls of half
its scale, and one child inherits its centre. Node pairs whose minimum distance exceeds the limit are pruned. Pairs
whose maximum distance is within the limit are fully linked, so their links are counted without being enumerated.
Only the remaining pairs are expanded.

Spark handles the top level of the traversal: it partitions each label into blocks of nearby vectors and applies the
same two bounds to block pairs. Each remaining pair of trees is traversed independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import (
    from_blob,
    union_labels,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    iter_row_groups,
    run_offsets,
    to_blob,
)
from clickflow.llm.dataflow import find_connected_components, deduplicate_by_id, stored
from clickflow.llm.vectors import (
    DISTANCE_TOLERANCE,
    chord_distance,
    directions,
    is_valid_vector,
    to_matrix,
    rows_per_block,
)
from clickflow.operators.joins import look_up, salted_join
from clickflow.operators.timeline import Timeline, running_row_number

_NUM_LANDMARKS = 64
_LEAF_ROWS = 16
_NODES_PER_STEP = 128
_PAIR_BATCH_SIZE = 4096
_LINKS_SCHEMA = "vec_id long, n_links long, root long"


class _CoverTree(NamedTuple):
    """Array-backed cover tree rooted at node 0.

    Node n covers ``sizes[n]`` vectors starting at ``starts[n]``, the first of which is its centre. Its children are
    the ``fan_out[n]`` nodes starting at ``first_child[n]``; a single-vector node is its own only child.
    ``copies`` holds the number of input rows each vector represents.
    """

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray
    fan_out: np.ndarray


def deduplicate_embeddings(
    vectors: DataFrame, threshold: float = 0.93, block_rows: int = 16_384
) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label) with the same label and cosine similarity of at least ``threshold``.

    Returns one row per vector: vec_id, ``n_links`` (number of direct neighbours), ``component_id`` (smallest id in its
    connected component) and ``kept`` (whether vec_id equals component_id). Similarities use double precision and the
    threshold is inclusive. Identical vectors always link and are indexed only once.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite element.
    Vectors of different dimensions never link. Rows with a null id are dropped, and duplicate ids keep the greatest
    row. Empty input gives empty output. Other columns are ignored.
    """
    deduped, members, distinct, trees = _build_forest(vectors, block_rows)
    links = stored(_traverse_all_trees(trees, threshold))

    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = find_connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "root"
    )
    results = distinct.join(link_counts, "vec_id", "left").join(roots, "vec_id", "left")
    n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    results = results.select(
        "digest", n_links, F.coalesce("root", "vec_id").alias("root")
    )
    results = look_up(
        members, stored(results.filter(F.col("n_links") > 0)), ["digest"], "vec_id"
    )
    component_id = F.coalesce("root", "vec_id")
    return (
        deduped.select("vec_id")
        .join(results, "vec_id", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def find_similar_pairs(
    vectors: DataFrame, threshold: float = 0.93, block_rows: int = 16_384
) -> DataFrame:
    """Return the links counted by ``deduplicate_embeddings`` as (vec_id, other_id, cosine), with vec_id < other_id.

    Identical vectors are not expanded into all pairs: the smallest id represents the group, and each duplicate is
    paired only with it, at cosine 1. Every link between distinct vectors is listed, so the result can be far larger
    than the input; a task holds only a few thousand pairs at a time. Invalid rows and duplicate ids are handled as in
    ``deduplicate_embeddings``.
    """

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in iter_row_groups(batches, ["low", "high"]):
            states = [
                _TraversalState(_CoverTree(*from_blob(block["tree"])), 0)
                for block in blocks
            ]
            yield from _iter_vector_pairs(states[0], states[-1], threshold)

    _, members, distinct, trees = _build_forest(vectors, block_rows)
    block_pairs = (
        _find_candidate_block_pairs(trees, threshold)
        .select("name", "partner")
        .union(trees.select("name", "name"))
    )
    replicated = (
        _replicate_trees_for_pairs(trees, block_pairs)
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "name")
    )
    representatives = distinct.filter(F.col("copies") > 1).select("digest", "vec_id")
    duplicates = look_up(
        members.select("digest", F.col("vec_id").alias("other_id")),
        representatives,
        ["digest"],
        "other_id",
    )
    duplicates = duplicates.filter(F.col("vec_id") < F.col("other_id")).select(
        "vec_id", "other_id", F.lit(1.0)
    )
    return replicated.mapInArrow(
        emit_pairs, "vec_id long, other_id long, cosine double"
    ).union(duplicates)


def _build_forest(
    vectors: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the rows deduplicated by id, metadata per valid vector, metadata per distinct vector, and the trees."""
    deduped = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long"), "embedding", "label"), "vec_id"
    )
    valid = deduped.filter(
        is_valid_vector(F.col("embedding")) & F.col("label").isNotNull()
    )
    members = stored(_assign_landmarks(valid))
    min_aggs = [F.min(name).alias(name) for name in ("vec_id", "landmark", "distance")]
    distinct = stored(
        members.groupBy("space", "digest").agg(*min_aggs, F.count("*").alias("copies"))
    )
    return (
        deduped,
        members,
        distinct,
        stored(_build_block_trees(valid, distinct, block_rows)),
    )


def _assign_landmarks(vectors: DataFrame) -> DataFrame:
    """Compute each vector's ``space`` (dimension and label), 128-bit ``digest``, nearest ``landmark`` and ``distance``.

    Landmarks are only used to sort nearby vectors into the same block; the choice does not affect the final result.
    """
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(_NUM_LANDMARKS)
        .select("embedding")
        .collect()
    )
    dims = {len(row.embedding) for row in sample}
    landmarks = {
        dim: directions(
            np.array([row.embedding for row in sample if len(row.embedding) == dim])
        )
        for dim in dims
    }

    def find_nearest_landmarks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.zeros(batch.num_rows, np.int64)
            distance = np.zeros(batch.num_rows, np.float32)
            for dim, points in landmarks.items():
                if (mask := batch["embedding"].value_lengths().to_numpy() == dim).any():
                    cosines = (
                        directions(
                            to_matrix(
                                pa.chunked_array([batch["embedding"].filter(mask)])
                            )
                        )
                        @ points.T
                    )
                    nearest[mask], distance[mask] = cosines.argmax(
                        axis=1
                    ), chord_distance(cosines.max(axis=1))
            result = batch.drop_columns("embedding").append_column(
                "landmark", pa.array(nearest)
            )
            yield result.append_column("distance", pa.array(distance))

    space = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), space, "embedding")), 16, "0")
        for seed in (0, 1)
    )
    digest = F.unhex(F.concat(*hash_parts))
    hashed = vectors.select(
        "vec_id", space.alias("space"), digest.alias("digest"), "embedding"
    )
    return hashed.mapInArrow(
        find_nearest_landmarks,
        "vec_id long, space string, digest binary, landmark long, distance float",
    )


def _build_block_trees(
    vectors: DataFrame, distinct: DataFrame, block_rows: int
) -> DataFrame:
    """Build one ``tree`` per block, with its centre's id as ``name``, its bounding ball and its input row count."""

    def build_block_tree(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = _build_tree(
            table["vec_id"].to_numpy(),
            table["copies"].to_numpy(),
            to_matrix(table["embedding"]),
        )
        ball = {
            "centre": [directions(tree.vectors[:1])[0]],
            "radius": tree.radii[:1],
            "copies": [tree.copies.sum()],
        }
        return pa.table(
            {"space": [key[0]], "name": tree.ids[:1], **ball, "tree": [to_blob(tree)]}
        )

    ranked = (
        Timeline.of(distinct, ["space"], ["landmark", "distance", "vec_id"])
        .add(place=running_row_number())
        .rows()
    )
    joined = vectors.select("vec_id", "embedding").join(
        ranked.select("vec_id", "space", "copies", "place"), "vec_id"
    )
    block_id = F.floor(
        (F.col("place") - 1) / rows_per_block(F.size("embedding"), block_rows)
    )
    blocks = joined.withColumn("block", block_id).groupBy("space", "block")
    schema = "space string, name long, centre array<double>, radius double, copies long, tree binary"
    return blocks.applyInArrow(build_block_tree, schema)


def _traverse_all_trees(trees: DataFrame, threshold: float) -> DataFrame:
    """Return partial link counts per vector, excluding its exact duplicates, with a connected vector as ``root``."""

    def traverse_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob, n_external in zip(batch["tree"], batch["outside"].to_pylist()):
                tree = _CoverTree(*from_blob(blob.as_py()))
                yield from _traverse_tree_pair(tree, tree, threshold).to_batches()
                if n_external:
                    ones = np.ones_like(tree.ids)
                    yield pa.record_batch(
                        {
                            "vec_id": tree.ids,
                            "n_links": ones * n_external,
                            "root": ones * tree.ids[0],
                        }
                    )

    def traverse_block_pair(pair: pa.Table) -> pa.Table:
        return _traverse_tree_pair(
            *(
                _CoverTree(*from_blob(blob.as_py()))
                for blob in pair.sort_by("name")["tree"]
            ),
            threshold,
        )

    pairs = _find_candidate_block_pairs(trees, threshold)
    fully_linked = pairs.filter("all_linked")
    external_counts = fully_linked.groupBy("name").agg(F.sum("copies").alias("outside"))
    intra_block = look_up(
        trees.select("name", "tree"), external_counts, ["name"], "name", "left"
    ).mapInArrow(traverse_within_blocks, _LINKS_SCHEMA)
    replicated = _replicate_trees_for_pairs(trees, pairs.filter(~F.col("all_linked")))
    cross_block = replicated.groupBy("low", "high").applyInArrow(
        traverse_block_pair, _LINKS_SCHEMA
    )
    return intra_block.union(cross_block).union(
        fully_linked.select("name", F.lit(0), "partner")
    )


def _find_candidate_block_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    """Return block pairs not pruned by the distance bounds, with the partner's ``copies`` and an ``all_linked`` flag."""
    balls = trees.select(
        "space", "name", F.struct("centre", "radius", "copies").alias("one")
    )
    pairs = salted_join(
        balls, balls.toDF("space", "partner", "other"), ["space"], "name"
    )
    squared_diffs = F.zip_with(
        "one.centre", "other.centre", lambda x, y: (x - y) * (x - y)
    )
    excess_distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ) - float(chord_distance(threshold))
    radius_sum = F.col("one.radius") + F.col("other.radius") + DISTANCE_TOLERANCE
    pairs = pairs.filter(
        (F.col("name") != F.col("partner")) & (excess_distance <= radius_sum)
    )
    return stored(
        pairs.select(
            "name",
            "partner",
            "other.copies",
            (excess_distance <= -radius_sum).alias("all_linked"),
        )
    )


def _replicate_trees_for_pairs(trees: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each tree once per partner, keyed by the pair's ordered block names (``low``, ``high``)."""
    partners = pairs.groupBy("name").agg(F.collect_list("partner").alias("partner"))
    replicated = look_up(
        trees.select("name", "tree"), partners, ["name"], "name"
    ).withColumn("partner", F.explode("partner"))
    return replicated.withColumns(
        {"low": F.least("name", "partner"), "high": F.greatest("name", "partner")}
    )


def _build_tree(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> _CoverTree:
    points = directions(vectors)
    order = np.arange(len(ids))
    spans, nodes = [(0, len(ids))], []
    for node_id, (start, size) in enumerate(spans):
        if size == 1:
            nodes.append((0.0, node_id, 1))
            continue
        members = points[order[start : start + size]]
        radius = chord_distance((members @ members[0]).min())
        if size <= _LEAF_ROWS or radius <= DISTANCE_TOLERANCE:
            assignments = np.arange(size)
        else:
            # Skip levels at which the node would be its own only child.
            assignments = _assign_cover_centres(
                members, 2.0 ** np.floor(np.log2(radius - DISTANCE_TOLERANCE / 2))
            )
        sort_idx = np.lexsort((assignments != np.arange(size), assignments))
        order[start : start + size] = order[start : start + size][sort_idx]
        child_offsets = run_offsets(assignments[sort_idx])
        nodes.append((radius, len(spans), len(child_offsets) - 1))
        spans += zip(
            (start + child_offsets[:-1]).tolist(), np.diff(child_offsets).tolist()
        )
    return _CoverTree(
        ids[order],
        copies[order],
        vectors[order],
        *map(np.array, [*zip(*spans), *zip(*nodes)]),
    )


def _assign_cover_centres(points: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point a centre within ``scale``. Centres are more than ``scale`` apart and include point 0."""
    assignments = np.arange(len(points))
    uncovered = np.arange(len(points))
    min_cosine = 1 - scale**2 / 2
    while len(uncovered):
        candidates = uncovered[:_NODES_PER_STEP]
        uncovered = uncovered[_NODES_PER_STEP:]
        is_close = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for i in np.flatnonzero(is_close.any(axis=1)):
            if is_centre[i]:
                assignments[candidates[is_close[i] & is_centre]] = candidates[i]
                is_centre &= ~is_close[i]
        cosines = points[uncovered] @ points[candidates[is_centre]].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[uncovered[is_covered]] = candidates[is_centre][
            cosines[is_covered].argmax(axis=1)
        ]
        uncovered = uncovered[~is_covered]
    return assignments


class _TraversalState:
    """Per-tree traversal state. ``links[n]`` counts the rows found to link to every vector in node n."""

    def __init__(self, tree: _CoverTree, first: int):
        self.tree = tree
        self.first = first
        self.points = directions(tree.vectors)
        offsets = lengths_to_offsets(tree.copies)
        self.copies = offsets[tree.starts + tree.sizes] - offsets[tree.starts]
        self.links = np.zeros(len(tree.starts), np.int64)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.tree.starts[nodes]]

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
        return concat_ranges(
            self.tree.first_child[nodes], self.tree.fan_out[nodes]
        ), lengths_to_row_indices(self.tree.fan_out[nodes])


def _find_linked_nodes(
    left: _TraversalState, right: _TraversalState, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fully linked node pairs that cover each link exactly once, using one matrix product per step."""
    left_tree = left.tree
    right_tree = right.tree
    max_distance = chord_distance(threshold)
    stack = [(np.zeros(1, int), np.zeros(1, int), np.ones((1, 1), bool))]
    while stack:
        row_nodes, parents, is_active = stack.pop()
        col_nodes, parent_idx = right.children(parents)
        is_active = is_active[:, parent_idx]
        cosines = left.centres(row_nodes) @ right.centres(col_nodes).T
        prune_bound = left_tree.radii[row_nodes, None] + (
            right_tree.radii[col_nodes] + max_distance + DISTANCE_TOLERANCE
        )
        row_idx, col_idx = np.nonzero(
            is_active & (2 - 2 * cosines <= prune_bound * prune_bound)
        )

        left_nodes = row_nodes[row_idx]
        right_nodes = col_nodes[col_idx]
        cosines = cosines[row_idx, col_idx]
        is_leaf_pair = (left_tree.sizes[left_nodes] == 1) & (
            right_tree.sizes[right_nodes] == 1
        )
        all_within = (
            chord_distance(cosines)
            + left_tree.radii[left_nodes]
            + right_tree.radii[right_nodes]
            + DISTANCE_TOLERANCE
            <= max_distance
        )
        is_linked = np.where(
            is_leaf_pair,
            (cosines >= threshold)
            | (left_tree is right_tree) & (left_nodes == right_nodes),
            all_within,
        )
        yield left_nodes[is_linked], right_nodes[is_linked]

        is_active = np.zeros_like(is_active)
        unresolved = ~is_linked & ~is_leaf_pair
        is_active[row_idx[unresolved], col_idx[unresolved]] = True
        active_rows = np.flatnonzero(is_active.any(axis=1))
        children, parent_idx = left.children(row_nodes[active_rows])
        for start in range(0, len(children), _NODES_PER_STEP):
            batch_mask = is_active[
                active_rows[parent_idx[start : start + _NODES_PER_STEP]]
            ]
            col_mask = batch_mask.any(axis=0)
            stack.append(
                (
                    children[start : start + _NODES_PER_STEP],
                    col_nodes[col_mask],
                    batch_mask[:, col_mask],
                )
            )


def _iter_vector_pairs(
    left: _TraversalState, right: _TraversalState, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield batches of linked vector pairs between two trees or within one."""
    left_tree, right_tree = left.tree, right.tree
    for left_nodes, right_nodes in _find_linked_nodes(left, right, threshold):
        offsets = lengths_to_offsets(
            left_tree.sizes[left_nodes] * right_tree.sizes[right_nodes]
        )
        for start in range(0, offsets[-1], _PAIR_BATCH_SIZE):
            flat_idx = np.arange(start, min(start + _PAIR_BATCH_SIZE, offsets[-1]))
            pair_idx = offsets.searchsorted(flat_idx, "right") - 1
            left_idx, right_idx = np.divmod(
                flat_idx - offsets[pair_idx], right_tree.sizes[right_nodes[pair_idx]]
            )
            left_idx = left_idx + left_tree.starts[left_nodes[pair_idx]]
            right_idx = right_idx + right_tree.starts[right_nodes[pair_idx]]
            if left_tree is right_tree:
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            low, high = np.sort(
                [left_tree.ids[left_idx], right_tree.ids[right_idx]], axis=0
            )
            cosines = np.einsum(
                "ij,ij->i", left.points[left_idx], right.points[right_idx]
            )
            yield pa.record_batch({"vec_id": low, "other_id": high, "cosine": cosines})


def _traverse_tree_pair(
    left_tree: _CoverTree, right_tree: _CoverTree, threshold: float
) -> pa.Table:
    """Compute link counts and local connected components between two trees or within one."""
    states = (
        [_TraversalState(left_tree, 0)]
        if left_tree is right_tree
        else [
            _TraversalState(left_tree, 0),
            _TraversalState(right_tree, len(left_tree.ids)),
        ]
    )
    left, right = states[0], states[-1]
    ids = np.concatenate([state.tree.ids for state in states])
    labels = np.arange(len(ids))
    for left_nodes, right_nodes in _find_linked_nodes(left, right, threshold):
        for state, nodes, link_counts in zip(
            states,
            (left_nodes, right_nodes),
            (right.copies[right_nodes], left.copies[left_nodes]),
        ):
            np.add.at(state.links, nodes, link_counts)
        labels = union_labels(
            labels,
            left.first + left_tree.starts[left_nodes],
            right.first + right_tree.starts[right_nodes],
        )

    n_links = np.zeros(len(ids), np.int64)
    for state in states:
        nodes = np.flatnonzero(state.links)
        starts = state.first + state.tree.starts[nodes]
        sizes = state.tree.sizes[nodes]
        np.add.at(
            n_links, concat_ranges(starts, sizes), state.links[nodes].repeat(sizes)
        )
        labels = union_labels(
            labels, concat_ranges(starts, sizes), starts.repeat(sizes)
        )
    n_links -= left_tree.copies if left_tree is right_tree else 0
    return pa.table({"vec_id": ids, "n_links": n_links, "root": ids[labels]}).filter(
        n_links > 0
    )
