"""Tests for the sharded Kneser-Ney model against the textbook formulas, and for the quality filter built on it."""

import math
import time
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise, zip_longest
from pathlib import Path
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm import kneser_ney
from clickflow.llm.arrays import search
from clickflow.llm.dataflow import stored
from clickflow.llm.kneser_ney import compute_perplexities, train_ngrams
from clickflow.llm.lexicon import KEY_BITS
from clickflow.llm.ngrams import Grams, pack_ngrams
from clickflow.llm.packets import merge_sum_packets, pack_sums
from clickflow.llm.quality import classify_quality
from clickflow.llm.vocabulary import BOUNDARY, UNKNOWN
from clickflow.sources.tables import create_local_df
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows


class ReferenceKneserNey:
    """Reference model over words given as (token, spelling) pairs. Only unigrams are keyed by token alone."""

    def __init__(self, sentences, order, size):
        self.order = order
        self.size = size
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram
            for sentence in sentences
            if sentence
            for ngram in self.grams(sentence)
        )
        for length in range(order, 0, -1):
            if length == 1:
                counts = Counter(
                    (token,) for ((token, _),) in counts.elements() if token != UNKNOWN
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimated_discounts = Counter(counts.values()), [0]
            if all(n[count] for count in (1, 2, 3, 4)):
                estimated_discounts = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(
                    estimated_discounts
                    if min(estimated_discounts) > 0
                    else (0.5, 1, 1.5)
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, sentence):
        padded = [(BOUNDARY, "")] * (self.order - 1) + sentence + [(BOUNDARY, "")]
        return list(zip(*(padded[start:] for start in range(self.order))))

    def probability(self, ngram, share=None):
        """Return the conditional probability of the last word, given its ``share`` of its token's probability mass.

        If ``share`` is omitted, return the total probability of all words that map to that token.
        """
        context, word = ngram[:-1], ngram[-1]
        followers = self.followers.get(context, Counter())
        probability = self.probability(ngram[1:], share) if context else 1 / self.size
        if followers:
            discounts = {
                follower: self.discounts[len(ngram)][min(count, 3)]
                for follower, count in followers.items()
            }
            targets = (
                [word[0]]
                if not context
                else (
                    [word]
                    if share
                    else [follower for follower in followers if follower[0] == word[0]]
                )
            )
            discounted_count = sum(
                followers[target] - discounts.get(target, 0) for target in targets
            )
            probability = (
                discounted_count + sum(discounts.values()) * probability
            ) / followers.total()
        return probability * share if share and not context else probability

    def perplexity(self, sentence, shares=()):
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(*args))
                    for args in zip_longest(self.grams(sentence), shares)
                ]
            )
        )


class ReferenceLexicon:
    def __init__(self, words, vocabulary):
        self.vocabulary = vocabulary
        self.behind = defaultdict(Counter)
        self.followers = defaultdict(Counter)
        for word, token in self.rare(words):
            self.behind[token][word] += 1
        for word in dict(self.rare(words)):
            for prev_byte, byte in pairwise(f" {word}".encode()):
                self.followers[prev_byte][byte] += 1
        self.continuations = Counter(
            byte for followers in self.followers.values() for byte in followers
        )

    def rare(self, words):
        tokens = self.vocabulary.look_up(pa.array(words))[0]
        common_words = set(self.vocabulary.entries)
        return [
            (word, token)
            for word, token in zip(words, tokens)
            if word not in common_words
        ]

    def byte_probability(self, prev_byte, byte):
        backoff_prob = (self.continuations[byte] + 0.75) / (
            self.continuations.total() + 0.75 * 256
        )
        counts = self.followers[prev_byte]
        return (
            (max(counts[byte] - 0.75, 0) + 0.75 * len(counts) * backoff_prob)
            / counts.total()
            if counts
            else backoff_prob
        )

    def probability(self, word, token):
        counts = self.behind[token]
        backoff_prob = math.prod(
            self.byte_probability(*bigram) for bigram in pairwise(f" {word}".encode())
        )
        backoff_prob *= 0.75 * len(counts) / counts.total() if counts else 1
        return max(counts[word] - 0.75, 0) / max(counts.total(), 1) + math.exp(
            round(4 * math.log(backoff_prob)) / 4
        )

    def shares(self, words):
        rare_tokens = dict(self.rare(words))
        return [
            self.probability(word, rare_tokens[word]) if word in rare_tokens else 1
            for word in words
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**40)),
        min_size=1,
    )
)
def test_merging_packed_tables_gives_exact_sums(tables):
    packets = [
        pack_sums(*np.array(sorted(table.items()), np.int64).reshape(-1, 2).T)
        for table in tables
    ]
    expected = {
        key: sum(counts.get(key, 0) for counts in tables)
        for table in tables
        for key in table
    }
    assert list(zip(*merge_sum_packets(packets))) == sorted(expected.items())


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 128, 1000])
def test_search_matches_searchsorted_for_present_and_missing_keys(length):
    keys = np.arange(length) * 2
    queries = np.random.default_rng(0).permutation(np.arange(-2, 2 * length + 2))
    positions, is_found = search(keys, queries)
    assert np.array_equal(positions, keys.searchsorted(queries)) and np.array_equal(
        is_found, np.isin(queries, keys)
    )


def test_shard_training_has_bounded_peak_memory(monkeypatch):
    rng = np.random.default_rng(0)
    words = np.unique(rng.integers(0, 100 << KEY_BITS, 20_000))
    ngrams = Grams(
        words, (rng.random((3, 500_000)) ** 4 * len(words)).astype(np.int32)
    ).distinct()[0]
    packet = pack_ngrams(ngrams, rng.integers(1, 6, ngrams.codes.shape[1]))

    def train_shard():
        shard = kneser_ney._NgramShard(
            np.tile([0.5, 1, 1.5], (3, 1)), np.full(100, 0.01)
        )
        shard.learn(packet, kneser_ney._WordShard())
        return [column for table in shard.tables for column in table]

    tracemalloc.start()
    try:
        blockwise_columns, (_, peak_bytes) = (
            train_shard(),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    monkeypatch.setattr(kneser_ney, "_BLOCK_GRAMS", ngrams.codes.shape[1])

    assert peak_bytes < 90 * ngrams.codes.shape[1]
    assert all(map(np.array_equal, blockwise_columns, train_shard()))


@pytest.mark.parametrize("order", [2, 3, 5])
def test_sharded_perplexities_match_reference_model(spark, order):
    trusted_texts = [prose(seed, 150) for seed in range(200)] + [
        None,
        "",
        prose(0, 150),
    ]
    model = train_ngrams(
        documents(spark, list(enumerate(trusted_texts))),
        order,
        vocabulary_size=120,
        task_tokens=200,
    )
    vocabulary = model.lexicon.vocabulary
    repeat_marker = (UNKNOWN, "")

    def tokenize(text):
        words = (text or "").split()
        pairs = zip(vocabulary.look_up(pa.array(words, pa.string()))[0].tolist(), words)
        return [
            repeat_marker if i > 1 and len(set(words[i - 2 : i + 1])) == 1 else pair
            for i, pair in enumerate(pairs)
        ]

    reference = ReferenceKneserNey(
        [
            [pair for pair in tokenize(text) if pair != repeat_marker]
            for text in trusted_texts
        ],
        order,
        vocabulary.size,
    )
    texts = {(i - 100) * 2**55: prose(i * 3, 40) for i in range(200)} | {
        1: "ka",
        2: "$$$ ka ka ka ka",
        3: " ",
    }
    texts[4] = "ka qwértz kakatatama"
    scored_rows = compute_perplexities(
        documents(spark, list(texts.items())), model, task_tokens=50
    ).collect()

    assert model.shard_of.max() > 3 and model.lexicon.shards > 1
    context = reference.grams(tokenize(trusted_texts[0]))[9][:-1]
    assert sum(
        reference.probability((*context, (token, "")))
        for token in range(reference.size)
    ) == pytest.approx(1)
    expected = {
        doc_id: reference.perplexity(tokenize(text))
        for doc_id, text in texts.items()
        if text.strip()
    }
    assert {row.doc_id: row.ngram_perplexity for row in scored_rows} == pytest.approx(
        expected, rel=1e-5
    )
    lexicon = ReferenceLexicon(
        " ".join(filter(None, trusted_texts)).split(), vocabulary
    )
    expected = {
        doc_id: reference.perplexity(
            tokenize(texts[doc_id]), lexicon.shares(texts[doc_id].split())
        )
        for doc_id in expected
    }
    assert {row.doc_id: row.perplexity for row in scored_rows} == pytest.approx(
        expected, rel=1e-5
    )


def test_multi_pass_scoring_matches_single_pass_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    corpus_df = documents(spark, [(doc_id, prose(doc_id, 40)) for doc_id in range(600)])
    model = train_ngrams(
        corpus_df.filter("doc_id < 100"), vocabulary_size=120, task_tokens=500
    )
    single_pass_rows = collect_sorted_rows(compute_perplexities(corpus_df, model))
    pass_stats = []
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def store_and_record_stats(df, **options):
        existing_files = list_shuffle_files()
        stored_df = stored(df, **options)
        deadline = time.monotonic() + 5
        while (
            leaked_files := list_shuffle_files() - existing_files
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        pass_stats.append((stored_df.count(), leaked_files))
        return stored_df

    monkeypatch.setattr(kneser_ney, "_TOKENS_WORTH_A_PASS", 100)
    monkeypatch.setattr(kneser_ney, "stored", store_and_record_stats)

    assert (
        collect_sorted_rows(compute_perplexities(corpus_df, model)) == single_pass_rows
    )
    assert sum(row_count for row_count, _ in pass_stats) == 600
    assert all(
        row_count < 150 and not leaked_files for row_count, leaked_files in pass_stats
    )


def test_order_of_rare_words_with_same_shape_affects_perplexity(spark):
    # Synthetic data: more distinct words than fit in the vocabulary, and a passage with its words shuffled.
    words = sorted(
        {"".join(Random(seed).choices(ascii_lowercase, k=7)) for seed in range(70_000)}
    )
    model = train_ngrams(
        documents(spark, [(doc_id, " ".join(words)) for doc_id in range(3)])
    )
    rows = [
        (0, " ".join(words[-200:])),
        (1, " ".join(Random(0).sample(words[-200:], 200))),
    ]
    in_order, shuffled = sorted(
        compute_perplexities(documents(spark, rows), model).collect()
    )

    assert shuffled.perplexity > 100 * in_order.perplexity
    assert shuffled.ngram_perplexity > in_order.ngram_perplexity


def test_per_language_cutoffs_reject_junk_and_keep_unseen_clean_text(at_scale):
    clean_rows = [
        (doc_id, prose(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 300 + ["bb"] * 120)
    ]
    clean_rows += [
        (500, prose(1, 5), "aa"),
        (501, prose(2, 50_000), "aa"),
        (502, prose(3), None),
        clean_rows[0],
    ]
    words = prose(9).split()
    junk_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        "kata " * 200,
        None,
        "",
        " \n",
    ]
    junk_texts += [
        " ".join(
            "".join(Random(seed).choices(ascii_lowercase, k=6)) for seed in range(200)
        ),
        "z" * 1_000_000,
    ]
    spark = at_scale()
    trusted_ids_df = create_local_df(
        spark,
        [[doc_id] for doc_id in range(420) if doc_id % 4] + [[None], [1], [9999]],
        "doc_id long",
    )
    rows = [*clean_rows, *enumerate(junk_texts, 600), (None, "no id")]
    results_by_id = {
        row.doc_id: row
        for row in classify_quality(documents(spark, rows), trusted_ids_df).collect()
    }

    assert {doc_id: row.kept for doc_id, row in results_by_id.items()} == {
        row[0]: row[0] < 600 for row in rows[:-1]
    }
    assert len({results_by_id[doc_id].cutoff for doc_id in (0, 4, 300, 502)}) == 3


def test_keeps_all_non_empty_documents_without_trusted_text(spark):
    result_df = classify_quality(
        documents(spark, [(1, "a b"), (2, None)]),
        create_local_df(spark, [], "doc_id long"),
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens", "cutoff", "kept") == [
        (1, 3, None, True),
        (2, 0, None, False),
    ]
