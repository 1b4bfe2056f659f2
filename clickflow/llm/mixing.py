"""Sample a corpus to a token budget, with target weights for domains, languages and sources.

The budget is allocated top-down through a domain > language > source hierarchy. A node that cannot fill its share is
capped at its capacity, and the shortfall is redistributed among its siblings by weight. Only the shortfall that the
siblings together cannot cover propagates to the parent and is redistributed among the parent's siblings.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import split_text_batches
from clickflow.llm.dataflow import (
    deduplicate_by_id,
    or_empty,
    ensure_parallelism,
    stored,
)
from clickflow.llm.tokens import TextEncoder
from clickflow.operators.joins import look_up
from clickflow.operators.timeline import Timeline, running_sum

LEVELS = ("domain", "lang", "source")

# Weights are scaled to integers so that shares add up exactly.
_WEIGHT_UNITS = 1_000_000


@dataclass(frozen=True)
class MixtureRecipe:
    """Token budget and target weights for a data mixture. Each node's weight is relative to its siblings.

    ``weights`` is keyed by node path: (domain,), (domain, lang) or (domain, lang, source). "*" is a wildcard, the
    first matching key applies, and the default weight is 1. ``domains`` maps each source to its domain.
    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. Each document is sampled at most
    ``max_epochs`` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                [
                    self.tokens or 0,
                    self.share,
                    self.max_epochs - 1,
                    *self.weights.values(),
                ]
            )
            < 0
        ):
            raise ValueError(
                "weights and budget cannot be negative, and max_epochs is at least 1"
            )


def mix_sources(
    documents: DataFrame, recipe: MixtureRecipe, tokenizer_path: str | None = None
) -> DataFrame:
    """Sample ``documents`` (doc_id, text, lang, source) according to ``recipe``.

    Each leaf (domain, lang, source) shuffles its documents per epoch using the seed, and takes the shortest prefix
    that reaches its budget. Returns one row per sample: doc_id, domain, lang, source, zero-based ``epoch``,
    ``n_tokens``, ``token_offset`` (the number of preceding tokens in the leaf) and the leaf's ``budget``.

    Token counts include one EOS token, so null or empty text counts as 1. A null language or source is treated as "".
    Ordering ties are broken by the smaller id. Rows with a null id are dropped, and duplicate ids keep the greatest
    row. A budget above the available supply takes all of it. Empty input produces empty output. Other columns
    are ignored.
    """
    token_counts = stored(_count_tokens(documents, recipe, TextEncoder(tokenizer_path)))
    leaf_totals = stored(
        token_counts.groupBy(*LEVELS).agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("documents")
        )
    )
    leaf_budgets = stored(
        allocate_budgets(leaf_totals, recipe).join(leaf_totals, list(LEVELS))
    )
    token_counts = look_up(token_counts, leaf_budgets, LEVELS, "doc_id").withColumn(
        "whole_epochs", F.expr("budget div supply")
    )

    last_epoch = F.col("whole_epochs") - (F.col("budget") % F.col("supply") == 0).cast(
        "long"
    )
    samples = token_counts.filter(F.col("budget") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    samples = samples.withColumn(
        "draw", F.xxhash64(F.lit(recipe.seed), "epoch", "doc_id")
    )
    # Hashes are uniform, so equal-width ranges split a leaf of n documents into chunks of about sqrt(n) rows.
    chunk = F.floor(F.col("draw") / 2.0**64 * F.sqrt("documents"))
    timeline = Timeline.cut_by(samples, [*LEVELS, "epoch"], ["draw", "doc_id"], chunk)
    running_totals = timeline.add(reached=running_sum(F.col("n_tokens"))).rows()
    offset = F.col("epoch") * F.col("supply") + F.col("reached") - F.col("n_tokens")
    with_offsets = running_totals.select(
        "doc_id", *LEVELS, "epoch", "n_tokens", offset.alias("token_offset"), "budget"
    )
    return with_offsets.filter(F.col("token_offset") < F.col("budget"))


def allocate_budgets(leaf_totals: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Compute each leaf's ``budget``, given one row per leaf with its available tokens in ``supply``."""
    path_cols = ["root", *LEVELS]
    nodes = leaf_totals.select(
        F.lit(0).alias("root"),
        *LEVELS,
        (F.col("supply") * recipe.max_epochs).alias("capacity"),
    )
    levels = []
    for depth in range(len(LEVELS), 0, -1):
        nodes = nodes.withColumn("weight", _resolve_weight(recipe, depth))
        levels.append(nodes.filter(F.col("weight") > 0))
        totals = (
            F.sum("capacity").alias("capacity"),
            F.sum("weight").alias("children_weight"),
        )
        nodes = levels[-1].groupBy(*path_cols[:depth]).agg(*totals)

    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = round(
            recipe.share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0)
        )
    parents = nodes.withColumn("budget", F.lit(total_budget).cast("long"))
    for depth, children in enumerate(reversed(levels), 1):
        parent_budgets = parents.select(
            *path_cols[:depth], "budget", F.col("children_weight").alias("all_weight")
        )
        parents = _allocate_child_budgets(
            children.join(parent_budgets, path_cols[:depth]),
            path_cols[:depth],
            path_cols[depth],
        )
    return parents.select(*LEVELS, "budget")


def _allocate_child_budgets(
    children: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's share of it.

    Children are sorted by capacity-to-weight ratio, so those capped at their capacity come first. The rest split the
    remaining budget, with rounding applied to cumulative weights so that the shares add up exactly.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    budget = F.col("budget").cast("decimal(19, 0)")
    siblings = Timeline.of(
        children.withColumn("fill", capacity / weight), parent_cols, ["fill", child_col]
    )
    siblings = siblings.add(
        weight_so_far=running_sum(weight), capacity_so_far=running_sum(capacity)
    )
    remaining_weight = (F.col("all_weight") - F.col("weight_so_far")).cast(
        "decimal(18, 0)"
    )
    is_capped = (
        capacity * remaining_weight <= (budget - F.col("capacity_so_far")) * weight
    )
    capped_totals = {
        f"dry_{name}": running_sum(F.when(is_capped, F.col(name)).otherwise(0))
        for name in ("weight", "capacity")
    }

    def get_cumulative_budget(cumulative_weight: Column) -> Column:
        scaled = (budget - F.col("dry_capacity")) * (
            cumulative_weight - F.col("dry_weight")
        )
        return F.call_function(
            "div",
            scaled,
            F.greatest(F.col("all_weight") - F.col("dry_weight"), F.lit(1)),
        )

    share = get_cumulative_budget(F.col("weight_so_far")) - get_cumulative_budget(
        F.col("weight_so_far") - weight
    )
    return (
        siblings.add(**capped_totals)
        .rows()
        .withColumn("budget", F.when(is_capped, capacity).otherwise(share))
    )


def _resolve_weight(recipe: MixtureRecipe, depth: int) -> Column:
    cases = []
    for path, weight in recipe.weights.items():
        if len(path) == depth:
            matches_path = F.lit(True)
            for level, name in zip(LEVELS, path):
                matches_path = (
                    matches_path
                    if name == "*"
                    else matches_path & (F.col(level) == name)
                )
            cases.append(F.when(matches_path, round(weight * _WEIGHT_UNITS)))
    return F.coalesce(*cases, F.lit(_WEIGHT_UNITS)).cast("long")


def _count_tokens(
    documents: DataFrame, recipe: MixtureRecipe, encoder: TextEncoder
) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            _, offsets = encoder.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets) + 1)
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), *map(or_empty, ("text", "lang", "source"))
    )
    texts = ensure_parallelism(deduplicate_by_id(texts, "doc_id"))
    token_counts = texts.mapInArrow(
        count_batch_tokens, "doc_id long, lang string, source string, n_tokens long"
    )
    domain_map = F.create_map(
        *(F.lit(name) for pair in recipe.domains.items() for name in pair)
    )
    domain = domain_map.cast("map<string, string>")[F.col("source")]
    return token_counts.withColumn(
        "domain", F.coalesce(domain, F.lit(recipe.default_domain))
    )
