"""Tests for set sketch properties, and for near-duplicate clusters against an all-pairs comparison."""

import itertools
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from clickflow.llm import set_sketch
from clickflow.llm.arrays import lengths_to_offsets
from clickflow.llm.near_duplicates import find_near_duplicates
from tests.llm.support import reference_connected_components, documents, prose
from tests.support import collect_sorted_rows

ELEMENTS = np.random.default_rng(0).integers(2**63, size=30_000, dtype=np.uint64)


def compute_sketches(*sets):
    return set_sketch.build_sketches(
        np.concatenate(sets),
        lengths_to_offsets(np.array([len(elements) for elements in sets])),
    )


@pytest.mark.parametrize("size", [1, 30, 10_000])
def test_merged_sketches_equal_sketch_of_union(size):
    union = ELEMENTS[: 3 * size]
    left, right, union_sketch, empty = compute_sketches(
        union[: 2 * size], union[size:], union, union[:0]
    )
    assert np.array_equal(
        set_sketch.merge(left, right), union_sketch
    ) and np.array_equal(set_sketch.merge(left, empty), left)


def test_jaccard_estimate_is_accurate_and_rejects_only_dissimilar_pairs():
    shifts = np.array([0, 50, 111, 500, 1000])
    base, *shifted = compute_sketches(
        ELEMENTS[:1000], *(ELEMENTS[shift : shift + 1000] for shift in shifts)
    )
    sizes = np.full(len(shifts), 1000)
    estimates, rejection_scores = set_sketch.estimate_jaccard(
        np.tile(base, (len(shifts), 1)), np.array(shifted), sizes, sizes, 0.8
    )
    assert estimates == pytest.approx((1000 - shifts) / (1000 + shifts), abs=0.07)
    assert rejection_scores[:3].max() < 5 and rejection_scores[3:].min() > 50


def make_corpus():
    """Generate near duplicates on both sides of the threshold, a transitive chain, a shared passage, ties and edge cases."""
    rng = Random(0)
    texts = [prose(i, 80) for i in range(50)]
    for i in range(400):
        words = prose("crowd", 120).split()
        for _ in range(i % 7):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice([[], [f"x{i % 40}"]])
        texts.append(" ".join(words))
    texts += [
        " ".join(prose("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [f"{prose('passage', 60)} {prose(i, i % 25, 'bb')}" for i in range(100)]
    texts += [" ".join(f"t{i}" for i in range(size)) for size in (19, 22)]
    texts += [
        None,
        "",
        " \t",
        "",
        "One",
        "oNE ",
        "one two",
        "ONE\x0btwo",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [prose("long", 30_000), prose("long", 29_000), prose("long", 9000)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("words", "threshold"), [(3, "0.85"), (5, "0.8")])
def test_clusters_match_brute_force(spark, at_scale, words, threshold):
    texts, shingle_sets = make_corpus(), []
    for text in texts:
        tokens = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {
                tokens[start : start + words]
                for start in range(max(len(tokens) - words, 0) + 1)
            }
            - {()}
        )
    pairs = itertools.combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    pair_sizes = (
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i]) + len(shingle_sets[j]),
        )
        for i, j in pairs
    )
    edges = [
        pair
        for *pair, overlap, total_size in pair_sizes
        if Fraction(overlap, total_size - overlap) >= Fraction(threshold)
    ]

    df = documents(
        spark if words == 3 else at_scale(),
        [*enumerate(texts), (0, texts[0]), (None, texts[1])],
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]
    assert (
        collect_sorted_rows(find_near_duplicates(df, words, float(threshold)))
        == expected
    )
