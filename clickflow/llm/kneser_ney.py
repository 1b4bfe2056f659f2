"""A distributed interpolated modified Kneser-Ney language model (Chen and Goodman, 1999) with sharded counts.

All n-grams of order two and up that contribute to a word's probability share the preceding word. Counts are sharded by
that word, as in Brants et al., "Large Language Models in Machine Translation" (2007), so scoring takes a single join:
each n-gram of the corpus is routed to one shard, which derives the lower orders from its own counts. Only the unigram
distribution over tokens and the discounts are global, and their size is fixed.

The vocabulary is open, and rare words keep their identity in n-grams. A rare word's unigram probability is
P(shape) * P(word | shape), and the same join looks up the second factor in the ``lexicon`` shards. An n-gram shard
returns the probability divided by P(word | shape), so it only needs that factor for its own words.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    iter_row_groups,
    run_offsets,
    search,
    split_text_batches,
)
from clickflow.llm.dataflow import or_empty, ensure_parallelism, stored
from clickflow.llm.lexicon import KEY_BITS, Lexicon, train_lexicon, word_probabilities
from clickflow.llm.ngrams import (
    Grams,
    merge_count_packets,
    extract_ngrams,
    ids_to_keys,
    pack_ngrams,
    ids_to_shards,
    tokens_of,
    unpack_ngrams,
    encode_words,
)
from clickflow.llm.packets import (
    merge_sum_packets,
    join_sign,
    pack,
    pack_sums,
    split_sign,
    unpack,
)
from clickflow.llm.vocabulary import UNKNOWN, choose_vocabulary, count_entries
from clickflow.llm.words import TokenizedTexts

_TEXT_BITS = 15
_BLOCK_GRAMS = 1 << 15
_LOAD_SAMPLE_FRACTION = 0.02
_ROUTED_PACKET_SCHEMA = "shard long, part long, packet binary"

# Lookup requests are about three times the size of the compressed text, so only a sixth of them is on disk at once.
# Every pass rereads the texts and the model, so an extra pass only pays off above a minimum number of tokens.
_MAX_PASSES = 6
_TOKENS_WORTH_A_PASS = 4_000_000

# Sentinel origins for model packets. They sort before lookup requests, whose origin is the source partition ID.
_MASSES, _COUNTS = -2, -1

# Costs (negative log-probabilities) are summed in fixed point with this unit, so that sums are order-independent.
_COST_UNIT = 2.0**-20

# Fallback discounts for counts of 1, 2 and 3 or more, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


class NgramModel(NamedTuple):
    """``counts`` holds materialized (shard, origin, packet) rows, lexicon shards last. Other fields ship with tasks."""

    order: int
    shard_of: np.ndarray
    discounts: np.ndarray
    unigrams: np.ndarray
    lexicon: Lexicon
    counts: DataFrame


def train_ngrams(
    texts: DataFrame,
    order: int = 3,
    vocabulary_size: int = 4096,
    task_tokens: int = 2_000_000,
) -> NgramModel:
    """Train on every word and n-gram in the ``text`` column. Null and empty texts are ignored; duplicates are counted.

    Unigram probabilities for ``vocabulary_size`` words and shapes ship with the tasks; the lexicon holds the rest.
    Each shard is assigned context words covering about ``task_tokens`` tokens. A single frequent word may exceed
    that, and its distinct n-grams must fit in one task.
    """
    if order < 2 or (vocabulary_size - 1).bit_length() > 63 - KEY_BITS:
        raise ValueError(
            "the order must be at least 2, and vocabulary_size at most 2 ** 15"
        )
    texts = ensure_parallelism(texts.select(or_empty("text")))
    entries = stored(count_entries(texts), release_shuffles=True)
    vocabulary = choose_vocabulary(entries, vocabulary_size)
    lexicon, word_masses = train_lexicon(
        entries.filter(~F.col("entry").startswith(" ")), vocabulary, task_tokens
    )
    shard_of = (
        lengths_to_offsets(
            _estimate_group_load(texts, lexicon, tokens_of, vocabulary.size)
        )
        / task_tokens
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            distinct, _, runs = extract_ngrams(
                encode_words(batch["text"], lexicon), order, skip_loops=True
            )[0].distinct()
            counts, slices = np.diff(runs), distinct.by_shard(shard_of)
            yield _packets_to_batch(
                (shard, 0, pack_ngrams(ngrams, counts[start:end]))
                for shard, ngrams, start, end in slices
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), rows in iter_row_groups(batches, ["shard"]):
            yield _packets_to_batch(
                [
                    (
                        shard,
                        0,
                        pack_ngrams(
                            *merge_count_packets((row["packet"] for row in rows), order)
                        ),
                    )
                ]
            )

    partial_counts = (
        texts.mapInArrow(count_ngrams, _ROUTED_PACKET_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    counts = stored(
        partial_counts.mapInArrow(merge_counts, _ROUTED_PACKET_SCHEMA).drop("part"),
        release_shuffles=True,
    )
    masses = stored(
        _collect_masses_by_shard(counts, word_masses, lexicon, order),
        release_shuffles=True,
    )
    masses = masses.union(
        word_masses.withColumn("shard", F.col("shard") + int(shard_of.max()) + 1)
    )
    tables = counts.withColumn("origin", F.lit(_COUNTS)).union(
        masses.withColumn("origin", F.lit(_MASSES))
    )
    return NgramModel(
        order,
        shard_of,
        *_estimate_global_parameters(counts, order, vocabulary.size),
        lexicon,
        tables,
    )


def compute_perplexities(
    documents: DataFrame, model: NgramModel, task_tokens: int = 8_000_000
) -> DataFrame:
    """Return doc_id, ``n_tokens`` (words plus the end marker) and ``perplexity`` for each document that has words.

    ``ngram_perplexity`` uses the same context words, but predicts only a rare word's shape rather than the word
    itself, so it is less sensitive to topic.

    IDs must be unique and non-null. To mitigate skew from common words, a shard that receives lookups for more than
    ``task_tokens`` tokens is replicated across several tasks, each of which streams a subset of the requests.

    Scores are computed eagerly and materialized. A large corpus is split by ID hash into several passes, each of
    which joins the full model and releases its shuffle before the next starts. Scores do not depend on the pass count.
    """
    order, shard_of, discounts, unigrams, lexicon, counts = model
    documents = ensure_parallelism(
        documents.select(F.col("doc_id").cast("long"), or_empty("text"))
    )
    first_word_shard = int(shard_of.max()) + 1
    load = _estimate_group_load(
        documents, lexicon, lambda ids: ids_to_shards(ids, shard_of), first_word_shard
    )
    n_passes = min(int(load.sum()) // _TOKENS_WORTH_A_PASS + 1, _MAX_PASSES)
    load //= n_passes
    ngram_tasks = load // task_tokens + 1
    word_tasks = int(load.sum()) // lexicon.shards // task_tokens + 1
    n_replicas = F.coalesce(
        F.get(F.lit(ngram_tasks), F.col("shard").cast("int")), F.lit(word_tasks)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for start in range(0, batch.num_rows, 1 << _TEXT_BITS):
                doc_ids, texts = (
                    batch.slice(start, 1 << _TEXT_BITS).sort_by("doc_id").columns
                )
                doc_ids = doc_ids.to_numpy()
                texts = encode_words(texts, lexicon)
                yield _packets_to_batch(
                    _build_ngram_requests(
                        doc_ids, *extract_ngrams(texts, order), shard_of
                    )
                )
                yield _packets_to_batch(
                    _build_word_requests(doc_ids, texts, lexicon, first_word_shard)
                )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, _), rows in iter_row_groups(batches, ["shard", "part"]):
            word_shard = _WordShard()
            ngram_shard = _NgramShard(discounts, unigrams)
            for origin, origin_rows in itertools.groupby(
                rows, lambda row: row["origin"]
            ):
                packets = (row["packet"] for row in origin_rows)
                if origin == _MASSES:
                    word_shard = _WordShard(*merge_sum_packets(packets))
                elif origin == _COUNTS:
                    ngram_shard.learn(next(packets), word_shard)
                else:
                    sums = merge_sum_packets(
                        map(
                            (
                                word_shard.answer
                                if shard >= first_word_shard
                                else ngram_shard.answer
                            ),
                            packets,
                        )
                    )
                    yield pa.record_batch(
                        {"origin": [origin], "packet": [pack_sums(*sums)]}
                    )

    def aggregate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in iter_row_groups(batches, ["origin"]):
            doc_ids, n_tokens, costs, gains, token_costs = merge_sum_packets(
                row["packet"] for row in rows
            )
            perplexity, ngram_perplexity = np.exp(
                np.array([costs - gains, token_costs]) * _COST_UNIT / n_tokens
            )
            scores = {"perplexity": perplexity, "ngram_perplexity": ngram_perplexity}
            yield pa.record_batch({"doc_id": doc_ids, "n_tokens": n_tokens, **scores})

    def score_pass(pass_documents: DataFrame) -> DataFrame:
        # Responses are regrouped by their documents' input partition, whose size Spark has already bounded.
        requests = pass_documents.mapInArrow(
            build_requests, _ROUTED_PACKET_SCHEMA
        ).withColumn("origin", F.spark_partition_id())
        requests = requests.withColumn("part", F.col("origin") % n_replicas)
        replicated_counts = counts.withColumn(
            "part", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        joined = requests.unionByName(replicated_counts).repartition("shard", "part")
        sorted_packets = joined.sortWithinPartitions("shard", "part", "origin")
        responses = sorted_packets.mapInArrow(
            process_requests, "origin long, packet binary"
        )
        by_origin = responses.repartition("origin").sortWithinPartitions("origin")
        scores = by_origin.mapInArrow(
            aggregate_scores,
            "doc_id long, n_tokens long, perplexity double, ngram_perplexity double",
        )
        return stored(scores, release_shuffles=True)

    pass_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_passes))
    return reduce(
        DataFrame.union,
        (score_pass(documents.filter(pass_id == i)) for i in range(n_passes)),
    )


class _WordShard:
    """Lookup table of P(word | shape) for the rare words in one shard."""

    def __init__(self, *table: np.ndarray):
        self.table = table

    def masses(self, keys: np.ndarray) -> np.ndarray:
        return _lookup_values(*self.table, keys) if self.table else np.zeros_like(keys)

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        return word_probabilities(keys, self.masses(keys))

    def answer(self, request: bytes) -> bytes:
        key_deltas, *postings = unpack(request)
        return _build_lookup_response(
            postings,
            0,
            self.probabilities(key_deltas.cumsum()),
            np.ones(len(key_deltas)),
        )


class _NgramTable(NamedTuple):
    """The ``contexts``, backoff weights (``left_over``) and observed n-grams (``seen``) of one order.

    Each n-gram has the discounted probability of its word, and the total over all words with the same token.
    """

    contexts: np.ndarray
    left_over: np.ndarray
    seen: np.ndarray
    of_word: np.ndarray
    of_token: np.ndarray


class _NgramShard:
    """N-gram probability tables for the context words assigned to one shard."""

    def __init__(self, discounts: np.ndarray, unigrams: np.ndarray):
        self.discounts = discounts
        self.unigrams = unigrams
        self.tables = []
        self.words = self.token_offsets = np.zeros(0, np.int64)

    def learn(self, packet: bytes, word_shard: _WordShard) -> None:
        self.words, levels = _build_counts_by_order(packet, len(self.discounts))
        self.token_offsets = lengths_to_offsets(
            np.bincount(tokens_of(self.words), minlength=len(self.unigrams))
        )
        emission_probs = word_shard.probabilities(ids_to_keys(self.words))
        self.tables = [
            self._table(*levels.pop(0), discount, emission_probs)
            for discount in self.discounts[1:]
        ]

    def _table(
        self,
        contexts: np.ndarray,
        ngram_keys: np.ndarray,
        counts: np.ndarray,
        discount: np.ndarray,
        emission_probs: np.ndarray,
    ) -> _NgramTable:
        """Build one order's table in blocks of whole contexts to limit temporary memory use."""
        table = _NgramTable(
            contexts,
            np.empty(len(contexts)),
            ngram_keys,
            np.empty(len(ngram_keys)),
            np.empty(len(ngram_keys)),
        )
        n_words = len(self.words)
        for start, end in itertools.pairwise(
            [*np.unique(ngram_keys[::_BLOCK_GRAMS] // n_words), len(contexts)]
        ):
            block = slice(*ngram_keys.searchsorted([start * n_words, end * n_words]))
            (context, word), block_counts = (
                np.divmod(ngram_keys[block] - start * n_words, n_words),
                counts[block],
            )
            block_discounts = discount[np.minimum(block_counts, 3) - 1]
            totals = np.bincount(context, block_counts)
            discounted = (block_counts - block_discounts) / totals[context]
            runs = run_offsets(context, tokens_of(self.words[word]))
            table.left_over[start:end] = np.bincount(context, block_discounts) / totals
            table.of_word[block] = discounted / emission_probs[word]
            table.of_token[block] = np.repeat(row_sums(discounted, runs), np.diff(runs))
        return table

    def answer(self, request: bytes) -> bytes:
        ngrams, *postings = unpack_ngrams(request, len(self.discounts))
        (word_indices, is_known), tokens, n_words = (
            search(self.words, ngrams.words),
            tokens_of(ngrams.words),
            len(self.words),
        )
        *history, predicted = ngrams.codes.astype(np.int64)
        word_probs, token_probs = np.tile(self.unigrams[tokens[predicted]], (2, 1))
        rows, context = np.arange(len(predicted)), np.zeros_like(predicted)
        for context_word, table in zip(history, self.tables):
            # If a context is unseen, so is every longer one, and the lower-order probability is final.
            rows, context = (
                column[is_known[context_word[rows]]] for column in (rows, context)
            )
            context, is_seen = search(
                table.contexts, context * n_words + word_indices[context_word[rows]]
            )
            rows, context = rows[is_seen], context[is_seen]
            word, base_key, backoff_weight = (
                predicted[rows],
                context * n_words,
                table.left_over[context],
            )
            index, is_seen = search(table.seen, base_key + word_indices[word])
            index = np.minimum(index, len(table.seen) - 1)
            word_probs[rows] = (
                table.of_word[index] * (is_seen & is_known[word])
                + backoff_weight * word_probs[rows]
            )
            # A token's words are contiguous, so if any follows the context, one is at this index or the previous one.
            low, high = (
                base_key + self.token_offsets[tokens[word] + i] for i in (0, 1)
            )
            nearest = table.seen[index := index - (table.seen[index] >= high)]
            token_probs[rows] = (
                table.of_token[index] * ((low <= nearest) & (nearest < high))
                + backoff_weight * token_probs[rows]
            )
        return _build_lookup_response(postings, 1, word_probs, token_probs)


def _build_counts_by_order(
    packet: bytes, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Return a shard's words, and the sorted contexts, n-gram keys and counts for each order from 2 up.

    Lower orders use continuation counts (distinct preceding words). A key combines a context index with a word: the
    predicted word, or the word that extends a shorter context. The arrays are large, so they are reused or freed early.
    """
    (words, codes), counts = unpack_ngrams(packet, order)
    n_words = len(words)
    keys = codes[0].astype(np.int64)
    contexts = []
    levels = []
    for position in range(1, order):
        is_new = np.append(True, keys[1:] != keys[:-1])
        contexts.append(keys[is_new])
        keys = (is_new.cumsum() - 1) * n_words
        keys += codes[position]
    del codes
    while contexts:
        levels.insert(0, (context_keys := contexts.pop(), keys, counts))
        if contexts:
            lower_order_keys = context_keys[keys // n_words] // n_words * n_words
            lower_order_keys += keys % n_words
            lower_order_keys.sort()
            runs = run_offsets(lower_order_keys)
            keys = lower_order_keys[runs[:-1]]
            counts = np.diff(runs)
    return words, levels


def _build_lookup_response(
    postings: list[np.ndarray],
    tokens: int,
    word_probs: np.ndarray,
    token_probs: np.ndarray,
) -> bytes:
    """Pack per-document partial sums: token count, word cost (split by sign into cost and gain) and token cost."""
    counts, doc_indices, *id_deltas = postings
    costs = (
        np.repeat(np.rint(-np.log(probs) / _COST_UNIT), counts)
        for probs in (word_probs, token_probs)
    )
    word_totals, token_totals = (
        np.bincount(doc_indices, cost).astype(np.int64) for cost in costs
    )
    sums = (
        np.bincount(doc_indices) * tokens,
        np.maximum(word_totals, 0),
        np.maximum(-word_totals, 0),
        token_totals,
    )
    return pack_sums(join_sign(*id_deltas).cumsum(), *sums)


def _build_ngram_requests(
    doc_ids: np.ndarray, ngrams: Grams, lengths: np.ndarray, shard_of: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield one request packet per shard, holding its distinct n-grams and their posting lists."""
    distinct, sort_order, runs = ngrams.distinct()
    counts = np.diff(runs)
    doc_indices = lengths_to_row_indices(lengths)[sort_order]
    for shard, shard_ngrams, start, end in distinct.by_shard(shard_of):
        yield shard, 0, pack_ngrams(
            shard_ngrams,
            counts[start:end],
            *_encode_doc_ids(doc_indices[runs[start] : runs[end]], doc_ids),
        )


def _build_word_requests(
    doc_ids: np.ndarray, texts: TokenizedTexts, lexicon: Lexicon, first_shard: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield one request packet per lexicon shard, holding its distinct keys and their posting lists."""
    keys = ids_to_keys(texts.distinct.to_numpy())[texts.codes]
    postings = np.sort(
        (keys << _TEXT_BITS | lengths_to_row_indices(np.diff(texts.offsets)))[keys > 0]
    )
    shards = first_shard + lexicon.shard_of(postings >> _TEXT_BITS)
    for start, end in itertools.pairwise(run_offsets(shards)):
        shard_keys = postings[start:end] >> _TEXT_BITS
        doc_indices = postings[start:end] & (1 << _TEXT_BITS) - 1
        runs = run_offsets(shard_keys)
        yield shards[start], 0, pack(
            np.diff(shard_keys[runs[:-1]], prepend=0),
            np.diff(runs),
            *_encode_doc_ids(doc_indices, doc_ids),
        )


def _encode_doc_ids(
    doc_indices: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Renumber the referenced documents consecutively and delta-encode their IDs."""
    is_referenced = np.bincount(doc_indices, minlength=len(doc_ids)) > 0
    return lengths_to_offsets(is_referenced)[doc_indices], *split_sign(
        np.diff(doc_ids[is_referenced], prepend=0)
    )


def _collect_masses_by_shard(
    counts: DataFrame, words: DataFrame, lexicon: Lexicon, order: int
) -> DataFrame:
    """Return (shard, packet) rows with the lexicon masses from ``words`` for the rare words each shard predicts."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (requester,), rows in iter_row_groups(batches, ["shard"]):
            ngrams = unpack_ngrams(next(rows)["packet"], order)[0]
            keys = np.setdiff1d(
                ids_to_keys(
                    ngrams.words[np.flatnonzero(np.bincount(ngrams.codes[-1]))]
                ),
                [0],
            )
            runs = itertools.pairwise(run_offsets(shards := lexicon.shard_of(keys)))
            yield _packets_to_batch(
                (shards[start], requester, pack_sums(keys[start:end]))
                for start, end in runs
            )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in iter_row_groups(batches, ["shard"]):
            word_shard = _WordShard()
            for requester, requester_rows in itertools.groupby(
                rows, lambda row: row["part"]
            ):
                table = merge_sum_packets(row["packet"] for row in requester_rows)
                if requester == _MASSES:
                    word_shard = _WordShard(*table)
                else:
                    yield _packets_to_batch(
                        [(requester, 0, pack_sums(*table, word_shard.masses(*table)))]
                    )

    joined = counts.mapInArrow(build_requests, _ROUTED_PACKET_SCHEMA).unionByName(
        words.withColumn("part", F.lit(_MASSES))
    )
    return (
        joined.repartition("shard")
        .sortWithinPartitions("shard", "part")
        .mapInArrow(process_requests, _ROUTED_PACKET_SCHEMA)
        .drop("part")
    )


def _estimate_global_parameters(
    counts: DataFrame, order: int, n_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate three discounts per order and the unigram distribution. Unknown shapes get the minimum probability."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in iter_row_groups(batches, ["shard"]):
            words, levels = _build_counts_by_order(next(rows)["packet"], order)
            unigrams = np.unique(
                tokens_of(words)[levels[0][1] % len(words)], return_counts=True
            )
            stats = [
                unigrams,
                *((np.arange(4), _counts_of_counts(counts)) for *_, counts in levels),
            ]
            for level, (items, totals) in enumerate(stats):
                yield pa.record_batch(
                    {"level": np.full(len(items), level), "item": items, "n": totals}
                )

    partial_stats = counts.mapInArrow(compute_stats, "level long, item long, n long")
    continuations = np.zeros(n_tokens, np.int64)
    counts_of_counts = np.zeros((order, 4))
    for level, item, total in partial_stats.groupBy("level", "item").sum("n").collect():
        (counts_of_counts[level] if level else continuations)[item] = total
    continuations[UNKNOWN] = 0
    counts_of_counts[0] = _counts_of_counts(continuations)
    discounts = np.array(
        [_estimate_discounts(histogram) for histogram in counts_of_counts]
    )
    token_discounts = np.where(
        continuations > 0, discounts[0][np.minimum(continuations, 3) - 1], 0
    )
    discounted = (continuations - token_discounts) / max(continuations.sum(), 1)
    return discounts, discounted + (1 - discounted.sum()) / len(discounted)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _estimate_discounts(rare: np.ndarray) -> np.ndarray:
    """Estimate discounts from ``rare``, the numbers of n-grams with counts 1 to 4."""
    if rare.all():
        counts = np.arange(1, 4)
        estimated = (
            counts
            - (counts + 1) * rare[0] / (rare[0] + 2 * rare[1]) * rare[1:] / rare[:-1]
        )
        if (estimated > 0).all():
            return estimated
    return np.array(_DEFAULT_DISCOUNTS)


def _estimate_group_load(
    texts: DataFrame,
    lexicon: Lexicon,
    group_fn: Callable[[np.ndarray], np.ndarray],
    n_groups: int,
) -> np.ndarray:
    """Estimate from a small sample how many tokens follow each word group. Affects only load balancing, not scores."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, (previous, _) = extract_ngrams(
                encode_words(batch["text"], lexicon), 2
            )[0]
            groups, counts = np.unique(group_fn(words)[previous], return_counts=True)
            yield pa.record_batch({"group": groups, "uses": counts})

    sample_counts = (
        texts.select("text")
        .sample(fraction=_LOAD_SAMPLE_FRACTION, seed=0)
        .mapInArrow(count_tokens, "group long, uses long")
    )
    load = np.zeros(n_groups, np.int64)
    for group, count in sample_counts.groupBy("group").sum("uses").collect():
        load[group] = count / _LOAD_SAMPLE_FRACTION
    return load


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or zero if it is missing from the sorted ``keys``."""
    indices, is_found = search(keys, query_keys)
    return values.take(indices, mode="clip") * is_found


def _packets_to_batch(packets: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    row_type = pa.struct(
        {"shard": pa.int64(), "part": pa.int64(), "packet": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(list(packets), row_type))
