"""The rare-word lexicon of the n-gram model, which estimates P(word | shape).

Every rare word in the trusted corpus is counted, so this table grows with the corpus and stays sharded. Its discounted
counts are interpolated with a spelling model, which also assigns a probability to unseen words. Without this, random
letters would score as fluent text, because their shapes are common.

Each word is keyed by one integer: a hash of its bytes in the high bits, and its cost (negative log-probability) as an
unseen word in the low bits.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.arrays import get_bytes_and_offsets, mix64, row_sums, run_offsets
from clickflow.llm.dataflow import stored
from clickflow.llm.packets import pack_sums
from clickflow.llm.vocabulary import Vocabulary

KEY_BITS = 48
_COST_BITS = 10
_STEPS_PER_NAT = 4
_BYTE_PAIRS = 256 * 256
_DISCOUNT = 0.75

# Probabilities are stored in fixed point with this unit.
_MASS_UNIT = 2.0**-56


class Lexicon(NamedTuple):
    """The parameters that tasks need to build rare-word lookup requests.

    ``spelling`` holds the cost of each byte given the previous one, and ``novelty`` the unseen-word cost per token.
    """

    vocabulary: Vocabulary
    spelling: np.ndarray
    novelty: np.ndarray
    shards: int

    def ids(self, words: pa.Array) -> np.ndarray:
        """Return word IDs with the token in the high bits and, for rare words, the key in the low bits."""
        tokens, is_rare = self.vocabulary.look_up(words)
        return tokens.astype(np.int64) << KEY_BITS | np.where(
            is_rare, self.keys(words, tokens), 0
        )

    def keys(self, words: pa.Array, tokens: np.ndarray) -> np.ndarray:
        """Return each word's lookup key. Costs are capped at 256 nats, where the probability is effectively zero."""
        pairs, offsets = _byte_pairs(words)
        positions = np.arange(len(pairs)) - np.repeat(offsets[:-1], np.diff(offsets))
        hashes = row_sums(
            mix64((positions * _BYTE_PAIRS + pairs).view(np.uint64)), offsets
        )
        costs = np.rint(
            (self.novelty[tokens] + row_sums(self.spelling[pairs], offsets))
            * _STEPS_PER_NAT
        )
        hashes = (hashes >> np.uint64(64 - KEY_BITS + _COST_BITS)).view(np.int64)
        return hashes << _COST_BITS | np.minimum(costs, (1 << _COST_BITS) - 1).astype(
            np.int64
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return keys // ((1 << KEY_BITS) // self.shards + 1)


def train_lexicon(
    word_counts: DataFrame, vocabulary: Vocabulary, words_per_shard: int
) -> tuple[Lexicon, DataFrame]:
    """Train the lexicon and return it with a materialized table of (shard, packet) rows.

    ``word_counts`` holds one materialized (entry, uses) row per distinct word. Each shard holds about
    ``words_per_shard`` words. Only aggregates by byte pair and by token are collected to the driver.
    """

    def iter_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            tokens, is_rare = vocabulary.look_up(batch["entry"])
            yield batch["entry"].filter(is_rare), tokens[is_rare], batch[
                "uses"
            ].to_numpy()[is_rare]

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rare_words, tokens, counts in iter_rare_words(batches):
            stats = (
                np.bincount(_byte_pairs(rare_words)[0]),
                np.bincount(tokens),
                np.bincount(tokens, counts),
            )
            for table, totals in enumerate(stats):
                items = np.flatnonzero(totals)
                yield pa.record_batch(
                    {
                        "table": np.full(len(items), table),
                        "item": items,
                        "n": totals[items] * 1.0,
                    }
                )

    tables = pair_counts, distinct_counts, totals = (
        np.zeros(_BYTE_PAIRS),
        np.zeros(vocabulary.size),
        np.zeros(vocabulary.size),
    )
    partial_stats = word_counts.mapInArrow(
        compute_stats, "table long, item long, n double"
    )
    for table, item, total in partial_stats.groupBy("table", "item").sum("n").collect():
        tables[table][item] = total
    unseen_costs = -np.log(
        np.divide(
            _DISCOUNT * distinct_counts,
            totals,
            out=np.ones_like(totals),
            where=totals > 0,
        )
    )
    lexicon = Lexicon(
        vocabulary,
        _estimate_spelling_costs(pair_counts),
        unseen_costs,
        int(distinct_counts.sum()) // words_per_shard + 1,
    )

    def compute_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rare_words, tokens, counts in iter_rare_words(batches):
            keys = lexicon.keys(rare_words, tokens)
            masses = np.rint((counts - _DISCOUNT) / totals[tokens] / _MASS_UNIT).astype(
                np.int64
            )[keys.argsort()]
            shards = lexicon.shard_of(keys := np.sort(keys))
            for start, end in itertools.pairwise(run_offsets(shards)):
                packet = pack_sums(keys[start:end], masses[start:end])
                yield pa.record_batch({"shard": [shards[start]], "packet": [packet]})

    return lexicon, stored(
        word_counts.mapInArrow(compute_masses, "shard long, packet binary")
    )


def word_probabilities(keys: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Compute P(word | shape) from each word's stored probability mass and the unseen-word cost in its key."""
    return masses * _MASS_UNIT + np.exp(
        (keys & (1 << _COST_BITS) - 1) / -_STEPS_PER_NAT
    )


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams and the word offsets. The first byte of each word is paired with a leading space."""
    data, offsets = get_bytes_and_offsets(words)
    prev_bytes = np.roll(data, 1).astype(np.int64)
    prev_bytes[offsets[:-1]] = ord(" ")
    return prev_bytes << 8 | data, offsets


def _estimate_spelling_costs(pair_counts: np.ndarray) -> np.ndarray:
    """Estimate Kneser-Ney byte bigram costs. Each distinct word counts once, to approximate unseen words."""
    counts = pair_counts.reshape(256, 256)
    continuations = np.count_nonzero(counts, axis=0) + _DISCOUNT
    discounted = np.maximum(counts - _DISCOUNT, 0) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    backoff_weight = 1 - discounted.sum(axis=1, keepdims=True)
    return -np.log(
        discounted + backoff_weight * continuations / continuations.sum()
    ).ravel()
