"""Extract and serialize n-grams over an unbounded vocabulary.

A word id stores the token in its high bits and, for rare words, the ``lexicon`` key in its low bits. Every task can
therefore assign the same id without a global word table, and words of the same shape occupy a contiguous id range.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickflow.llm.arrays import lengths_to_offsets, row_sums, run_offsets
from clickflow.llm.lexicon import KEY_BITS, Lexicon
from clickflow.llm.packets import pack, unpack
from clickflow.llm.vocabulary import BOUNDARY, UNKNOWN, mark_repeated_words
from clickflow.llm.words import TokenizedTexts, split_words

_MAX_PENDING_NGRAMS = 1 << 19


class Grams(NamedTuple):
    """Dictionary-encoded n-grams, one per column of ``codes``: context (nearest word first), then the predicted word.

    Each code is an index into ``words``, which holds word ids in ascending order.
    """

    words: np.ndarray
    codes: np.ndarray

    def distinct(self) -> tuple["Grams", np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams, the indices that sort all n-grams, and the run offsets in that order."""
        keys = np.zeros(self.codes.shape[1], np.int64)
        key_range = 1
        for codes in self.codes:
            if key_range * len(self.words) >= 1 << 63:
                keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
            keys = keys * len(self.words) + codes
            key_range = key_range * len(self.words)
        sort_indices = keys.argsort()
        offsets = run_offsets(keys[sort_indices])
        return (
            Grams(self.words, self.codes.take(sort_indices[offsets[:-1]], axis=1)),
            sort_indices,
            offsets,
        )

    def by_shard(
        self, shard_bounds: np.ndarray
    ) -> Iterator[tuple[int, "Grams", int, int]]:
        """Yield (shard id, n-grams, start, end) for each shard. The n-grams must be sorted."""
        shards = ids_to_shards(self.words, shard_bounds)[self.codes[0]]
        for start, end in itertools.pairwise(run_offsets(shards)):
            yield shards[start], Grams(self.words, self.codes[:, start:end]), start, end


def tokens_of(ids: np.ndarray) -> np.ndarray:
    return ids >> KEY_BITS


def ids_to_keys(ids: np.ndarray) -> np.ndarray:
    """Return the lexicon key of each word id, or zero for a word that has its own token."""
    return ids & (1 << KEY_BITS) - 1


def ids_to_shards(ids: np.ndarray, shard_bounds: np.ndarray) -> np.ndarray:
    """Range-partition the words of token t by key, from ``shard_bounds[t]`` up to ``shard_bounds[t + 1]``."""
    start = shard_bounds[tokens_of(ids)]
    end = shard_bounds[tokens_of(ids) + 1]
    return np.minimum(
        start + (end - start) * (ids_to_keys(ids) / (1 << KEY_BITS)), end
    ).astype(np.int64)


def encode_words(texts: pa.Array, lexicon: Lexicon) -> TokenizedTexts:
    """Split texts into words and replace each distinct word with its id."""
    tokenized = split_words(texts)
    return tokenized._replace(distinct=pa.array(lexicon.ids(tokenized.distinct)))


def extract_ngrams(
    texts: TokenizedTexts, order: int, skip_loops: bool = False
) -> tuple[Grams, np.ndarray]:
    """Return one n-gram per word and one for the end of each text that has words, plus the n-gram count per text.

    ``texts`` must come from ``encode_words``. A word that only repeats the previous two becomes ``UNKNOWN``, because an
    n-gram model cannot detect a repetition loop and would score it as fluent.
    """
    ids, codes, offsets = texts
    words, word_indices = np.unique(
        np.append(ids, [UNKNOWN << KEY_BITS, BOUNDARY << KEY_BITS]), return_inverse=True
    )
    unknown, boundary = (word_indices := word_indices.astype(np.int32))[-2:]
    codes = np.where(
        is_repeated := mark_repeated_words(texts), unknown, word_indices[codes]
    )
    if skip_loops:
        codes = codes[~is_repeated]
        offsets = lengths_to_offsets(~is_repeated)[offsets]
    lengths = np.diff(offsets)
    codes = np.insert(codes, offsets[1:][lengths > 0], boundary)
    context = [np.roll(codes, 1)]
    for lag in range(2, order):
        context.append(np.where(context[-1] == boundary, boundary, np.roll(codes, lag)))
    return Grams(words, np.stack([*context, codes])), lengths + (lengths > 0)


def pack_ngrams(ngrams: Grams, *columns: np.ndarray) -> bytes:
    """Serialize sorted n-grams. A code is delta-encoded against the previous n-gram if all preceding codes match."""
    is_used = np.zeros(len(ngrams.words), bool)
    ranks = np.empty(len(ngrams.words), np.int32)
    is_used[ngrams.codes] = True
    used_codes = np.flatnonzero(is_used)
    ranks[used_codes] = np.arange(len(used_codes))
    deltas = np.diff(codes := ranks.take(ngrams.codes), prepend=0)
    prefix_changed = np.logical_or.accumulate(deltas[:-1] != 0)
    return pack(
        np.diff(ngrams.words[used_codes], prepend=0),
        deltas[0],
        *np.where(prefix_changed, codes[1:], deltas[1:]),
        *columns,
    )


def unpack_ngrams(packet: bytes, order: int) -> tuple:
    """Deserialize a packet into its n-grams, followed by any columns packed with them."""
    word_deltas, *columns = unpack(packet)
    codes = np.zeros((order, len(columns[0])), np.int32)
    prefix_changed = False
    for position in range(order):
        totals = (deltas := columns.pop(0)).cumsum()
        code_changed = deltas != 0
        previous_totals = np.subtract(totals, deltas, out=deltas)
        previous_totals *= prefix_changed
        totals -= np.maximum.accumulate(previous_totals, out=previous_totals)
        codes[position], prefix_changed = totals, prefix_changed | code_changed
    return Grams(word_deltas.cumsum(), codes), *columns


def merge_count_packets(
    packets: Iterable[bytes], order: int
) -> tuple[Grams, np.ndarray]:
    """Merge one or more packets into sorted n-grams and summed counts. Memory use scales with distinct n-grams."""
    tables, num_pending = [], 0
    for packet in packets:
        tables.append(unpack_ngrams(packet, order))
        num_pending += len(tables[-1][1])
        if num_pending > _MAX_PENDING_NGRAMS + len(tables[0][1]):
            tables = [_merge_count_tables(tables)]
            num_pending = 0
    return _merge_count_tables(tables)


def _merge_count_tables(
    tables: list[tuple[Grams, np.ndarray]],
) -> tuple[Grams, np.ndarray]:
    words = np.unique(
        np.concatenate([ngrams.words for ngrams, _ in tables]), return_counts=True
    )[0]
    codes = np.hstack(
        [
            words.searchsorted(ngrams.words).astype(np.int32)[ngrams.codes]
            for ngrams, _ in tables
        ]
    )
    distinct_ngrams, sort_indices, offsets = Grams(words, codes).distinct()
    return distinct_ngrams, row_sums(
        np.concatenate([counts for _, counts in tables])[sort_indices], offsets
    )
