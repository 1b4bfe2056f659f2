"""Tests for token budget allocation against reference water-filling, and for sampling up to those budgets."""

from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest

from clickflow.llm.mixing import MixtureRecipe, allocate_budgets, mix_sources
from clickflow.sources.tables import create_local_df
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows


def collect_budgets(spark, supplies, recipe):
    rows = [(*leaf, supply) for leaf, supply in supplies.items()]
    budgets_df = allocate_budgets(
        create_local_df(
            spark, rows, "domain string, lang string, source string, supply long"
        ),
        recipe,
    )
    return {tuple(row[:3]): row.budget for row in budgets_df.collect()}


def reference_budgets(supplies, recipe, path, budget):
    if len(path) == 3:
        return {path: budget}
    capacity = Counter()
    for leaf, supply in supplies.items():
        capacity[leaf[: len(path) + 1]] += (
            supply * recipe.max_epochs * (leaf[: len(path)] == path)
        )
    allocated = dict.fromkeys(+capacity, 0.0)
    while (remaining := budget - sum(allocated.values())) > 1e-9 and (
        unsaturated := [
            child for child in allocated if allocated[child] < capacity[child]
        ]
    ):
        weights = {child: recipe.weights.get(child, 1) for child in unsaturated}
        for child, weight in weights.items():
            allocated[child] = min(
                capacity[child],
                allocated[child] + remaining * weight / sum(weights.values()),
            )
    return {
        leaf: leaf_budget
        for child in allocated
        for leaf, leaf_budget in reference_budgets(
            supplies, recipe, child, allocated[child]
        ).items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    supplies = {
        ("a", "x", "small"): 10,
        ("a", "x", "large"): 999,
        ("a", "y", "s"): 999,
        ("b", "x", "s"): 50,
    }
    supplies |= {("c", "x", "s"): 999, ("unwanted", "x", "s"): 999}
    recipe = MixtureRecipe({("a",): 2, ("unwanted",): 0, ("*", "y"): 3}, tokens=650)
    assert [collect_budgets(spark, supplies, recipe)] == [
        dict(zip(supplies, [10, 90, 300, 50, 200]))
    ]


@pytest.mark.parametrize("tokens", [30_001, 10**15])
def test_budgets_match_reference_water_filling_and_sum_to_total(spark, tokens):
    rng = Random(3)
    supplies = {
        (domain, lang, source): rng.choice([5, 90, 4000])
        for domain in "abc"
        for lang in "xyz"
        for source in "pqr"
    }
    weights = {
        leaf[:depth]: rng.choice([0.1, 1, 2.5])
        for leaf in supplies
        for depth in (1, 2, 3)
    }
    recipe = MixtureRecipe(weights, tokens=tokens, max_epochs=2)
    budgets = collect_budgets(spark, supplies, recipe)
    assert budgets == pytest.approx(
        reference_budgets(supplies, recipe, (), tokens), abs=3
    )
    assert sum(budgets.values()) == min(tokens, 2 * sum(supplies.values()))


def test_each_leaf_samples_across_epochs_until_budget_is_reached(spark, at_scale):
    rows = [
        (doc_id, prose(doc_id, 30), "aa", "hot" if doc_id < 280 else "rare")
        for doc_id in range(300)
    ]
    rows += [(300, None, None, None), (300, "", None, None), (None, "no id"), rows[0]]
    recipe = MixtureRecipe(domains={"rare": "curated"}, share=0.4, max_epochs=4)
    sampled_df = mix_sources(documents(spark, rows), recipe)
    by_leaf = defaultdict(list)
    for sample in sampled_df.orderBy("token_offset").collect():
        by_leaf[sample.source].append(sample)

    for samples in by_leaf.values():
        end_offsets = [sample.token_offset + sample.n_tokens for sample in samples]
        assert [sample.token_offset for sample in samples] == [0, *end_offsets[:-1]]
        assert samples[-1].token_offset < samples[0].budget <= end_offsets[-1]
    epochs = [
        [sample.doc_id for sample in by_leaf["rare"] if sample.epoch == epoch]
        for epoch in (0, 1)
    ]
    assert (
        sorted(epochs[0]) == sorted(epochs[1]) == list(range(280, 300))
        and epochs[0] != epochs[1]
    )
    assert [(sample.doc_id, sample.n_tokens) for sample in by_leaf[""]] == [
        (300, 1)
    ] * 4
    assert 50 < len(by_leaf["hot"]) < 70

    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        mix_sources(documents(at_scale(), rows[::-1]), recipe)
    )
    assert collect_sorted_rows(sampled_df, "doc_id") != collect_sorted_rows(
        mix_sources(documents(spark, rows), replace(recipe, seed=1)), "doc_id"
    )
