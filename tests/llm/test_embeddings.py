"""Tests for vector search and deduplication against brute-force matrix products."""

import numpy as np
import pytest

from clickflow.llm.cover_trees import deduplicate_embeddings, find_similar_pairs
from clickflow.llm.dataflow import stored
from clickflow.llm.vantage_points import build_index, measure_recall, search_index
from clickflow.sources.tables import create_local_df
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 6,
    [None, *[1.0] * 5],
    [np.nan] * 6,
    [np.inf, *[1.0] * 5],
    [-np.inf] * 6,
]


def make_clustered_embeddings(count):
    """Generate clusters of varying spread, including exact duplicates. One tight cluster holds a third of the rows."""
    rng = np.random.default_rng(0)
    cluster_ids = np.where(np.arange(count) % 3 == 0, 0, rng.integers(30, size=count))
    stddevs = np.r_[0.002, rng.choice([0, 0.05, 0.3, 1], 29)]
    return (
        rng.normal(size=(30, 6))[cluster_ids]
        + rng.normal(size=(count, 6)) * stddevs[cluster_ids, None]
    )


def vectors(spark, matrix, labels, extra_vectors=()):
    rows = [
        (vec_id, vector, label)
        for vec_id, (vector, label) in enumerate(
            zip([*matrix.tolist(), *extra_vectors], labels)
        )
    ]
    bad_id_rows = [rows[1], (None, rows[2][1], 0)]
    return with_conflicting_columns(
        create_local_df(
            spark, rows + bad_id_rows, "vec_id long, embedding array<double>, label int"
        )
    )


@pytest.fixture(scope="module")
def searched(spark):
    matrix = make_clustered_embeddings(1500)
    df = vectors(spark, matrix, [0] * 2000, INVALID_EMBEDDINGS * 3)
    index = stored(build_index(df, shard_rows=600, leaf_rows=16))
    expected = []
    for query_id in range(0, len(matrix), 10):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return (
        lambda factor: search_index(
            index, df.filter("vec_id % 10 = 0"), 20, factor, 100
        ).collect(),
        expected,
    )


def test_pruning_factor_one_returns_exact_neighbours(searched):
    search, expected = searched
    assert_same_rows(search(1.0), expected)


def test_larger_pruning_factor_reduces_recall(searched):
    search, expected = searched
    expected_pairs = {(row[0], row[2]) for row in expected}
    recalls = [
        sum((row.query_id, row.vec_id) in expected_pairs for row in search(factor))
        / len(expected_pairs)
        for factor in (1.2, 100)
    ]
    assert recalls[0] >= 0.95 and recalls[1] < recalls[0]


@pytest.mark.parametrize("scale", [10, 100])
def test_large_norm_outliers_do_not_reduce_recall(spark, scale):
    matrix = np.random.default_rng(0).normal(size=(2000, 32))
    matrix[[7, 507, 1007]] *= scale
    df = vectors(spark, matrix, [0] * 2000)
    nearest = np.argsort(np.where(np.eye(2000), np.inf, -matrix @ matrix.T), axis=1)[
        :, :20
    ]
    results = search_index(
        stored(build_index(df)), df.filter("vec_id % 20 = 0")
    ).collect()

    assert sum(row.vec_id in nearest[row.query_id] for row in results) / 2000 == 1
    assert all(row.vec_id == nearest[row.query_id, row.rank - 1] for row in results)


def test_measured_recall_matches_brute_force(spark):
    matrix = np.random.default_rng(0).normal(size=(400, 6))
    df = vectors(spark, matrix, [0] * 500, INVALID_EMBEDDINGS)
    index = stored(build_index(df, leaf_rows=8))
    queries_df = df.filter("vec_id % 20 = 0")
    nearest = np.argsort(np.where(np.eye(400), np.inf, -matrix @ matrix.T), axis=1)[
        :, :5
    ]
    hits = [
        row.query_id
        for row in search_index(index, queries_df, 5, 100).collect()
        if row.vec_id in nearest[row.query_id]
    ]

    assert 0 < len(hits) < 100
    assert collect_sorted_rows(measure_recall(index, queries_df, 5, 100)) == [
        (query_id, hits.count(query_id) / 5) for query_id in range(0, 400, 20)
    ]


def test_search_returns_all_same_dimension_candidates_when_fewer_than_k(spark):
    df = vectors(
        spark, np.array([[1.0, 0], [-2, 0], [-2, 0]]), [0] * 4, [[1.0, 2.0, 3.0]]
    )
    assert collect_sorted_rows(
        search_index(build_index(df), df.filter("vec_id in (0, 3)"))
    ) == [(0, 1, 1, -2), (0, 2, 2, -2)]


@pytest.mark.parametrize(
    ("block_rows", "threshold"), [(16_384, 0.93), (40, 0.93), (300, 0.2)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, at_scale, block_rows, threshold
):
    matrix = make_clustered_embeddings(1200)
    labels = [None if i % 50 == 7 else int(i % 4 == 1) for i in range(len(matrix))]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    label_array = np.array(labels, float)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (label_array[:, None] == label_array)
        & ~np.eye(len(matrix), dtype=bool)
    )
    extra_vectors = [*INVALID_EMBEDDINGS, *INVALID_EMBEDDINGS, [1e300, 1e300]]
    roots = reference_connected_components(
        range(len(matrix) + len(extra_vectors)),
        np.argwhere(np.triu(adjacency)).tolist(),
    )
    degrees = adjacency.sum(axis=1).tolist() + [0] * len(extra_vectors)

    df = vectors(
        at_scale() if block_rows == 40 else spark,
        matrix,
        labels + [0] * len(extra_vectors),
        extra_vectors,
    )
    result_df = deduplicate_embeddings(df, threshold, block_rows)
    assert collect_sorted_rows(result_df) == [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_similar_pairs_include_all_distinct_matches_and_one_pair_per_duplicate(spark):
    matrix = make_clustered_embeddings(600)
    labels = (np.arange(len(matrix)) % 4 == 1).astype(int)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    _, first_indices, inverse = np.unique(
        np.column_stack([matrix, labels]),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    is_first = first_indices[inverse] == np.arange(len(matrix))
    adjacency = np.triu(
        (cosines >= 0.93) & (labels[:, None] == labels) & is_first[:, None] & is_first,
        1,
    )
    adjacency[first_indices[inverse][~is_first], np.flatnonzero(~is_first)] = True

    df = vectors(
        spark,
        matrix,
        labels.tolist() + [0] * len(INVALID_EMBEDDINGS),
        INVALID_EMBEDDINGS,
    )
    pairs = np.array(sorted(find_similar_pairs(df, 0.93, block_rows=150).collect()))
    assert not is_first.all()
    assert np.array_equal(pairs[:, :2], np.argwhere(adjacency))
    assert np.allclose(pairs[:, 2], cosines[adjacency], rtol=0, atol=1e-12)
    assert find_similar_pairs(df.filter("false")).collect() == []
