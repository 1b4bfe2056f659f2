"""Tests for tokenization against the ``tokenizers`` library, and round-trip tests for sequence packing."""

import os
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickflow.llm import tokens
from clickflow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_bins,
    pack_examples,
    pad_sequences,
)
from clickflow.llm.reply_trees import as_reply_chains, format_branches
from clickflow.sources.tables import create_local_df
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "a",
    "'s",
    "é",
    "я",
    "中",
    "😀",
    "7",
    "!",
    "<|endoftext|>",
]


@cache
def vocabulary(name=tokens.DEFAULT_VOCABULARY):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return tokens.TextEncoder(path), Tokenizer.from_file(path)


def reference_token_ids(text, name=tokens.DEFAULT_VOCABULARY):
    return vocabulary(name)[1].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    st.sampled_from(["byte_bpe_50k", "word_bpe_49k"]),
)
def test_encoding_by_distinct_words_matches_reference_tokenizer(texts, name):
    ids, offsets = vocabulary(f"{name}.json")[0].encode(pa.array(texts, pa.string()))
    encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoded == [reference_token_ids(text, f"{name}.json") for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    for text in map(prose, range(5)):
        assert vocabulary()[0].encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


def test_bin_packing_pairs_complementary_items():
    loss_heavy, loss_light = [40, 1, 45], [50, 1, 5]
    bins = list(
        fill_bins(
            np.array([loss_heavy, loss_heavy, loss_light, loss_light]).T, (100, 4, 50)
        )
    )
    assert bins == [[0, 2], [1, 3]]


def test_each_token_is_packed_exactly_once_regardless_of_partitioning(spark):
    rows = [(i, prose(i, i * 7 % 500)) for i in range(300)] + [
        (300, None),
        (None, "x"),
        (301, prose(1, 60_000)),
    ]
    packed_df = pack_examples(documents(spark, rows), shard_rows=200)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for segment in sorted(packed_df.collect(), key=lambda row: row.start):
        assert segment.start == len(by_document[segment.doc_id])
        by_document[segment.doc_id] += np.frombuffer(segment.token_ids, "<u4").tolist()
        by_sequence[segment.sequence_id] += range(
            segment.offset, segment.offset + segment.length
        )

    assert by_document == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in rows
    }
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 1024
        for positions in by_sequence.values()
    )
    assert sum(map(len, by_sequence.values())) > 0.98 * 1024 * len(by_sequence)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_examples(documents(spark, rows[::-1]).repartition(3), shard_rows=200)
    )


def test_packing_preserves_duplicate_rows(spark):
    assert collect_sorted_rows(
        pack_examples(documents(spark, [(1, "")] * 3)), "offset", "length"
    ) == [(0, 1), (1, 1), (2, 1)]


def test_rows_with_same_key_are_distributed_across_shards(spark):
    packed_df = pack_examples(
        documents(spark, [(None, prose(seed, 9)) for seed in range(400)]), shard_rows=50
    )
    shard_sizes = [
        row["count"]
        for row in packed_df.selectExpr("sequence_id >> 32 AS shard")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 80


def test_packed_chats_respect_limits_and_apply_loss_only_to_assistant_tokens(spark):
    # The conversation turns are synthetic.
    turns = [(conv_id, 0, "user", prose(conv_id, conv_id % 9)) for conv_id in range(60)]
    turns += [
        (conv_id, 1, "assistant", prose(conv_id, conv_id % 20, "bb"))
        for conv_id in range(60)
    ]
    turns_df = create_local_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    chats_df = format_branches(as_reply_chains(turns_df))
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    packed_df = pack_examples(
        chats_df, limits, key=["conv_id", "branch", "part"], loss_spans="loss_spans"
    )

    loss_token_ids = []
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        mask = np.frombuffer(sequence.loss_mask, bool)
        assert len(ids) == sum(sequence.segment_lengths)
        assert all(
            np.less_equal([len(ids), len(sequence.segment_lengths), mask.sum()], limits)
        )
        loss_token_ids += ids[mask].tolist()
    assert sorted(loss_token_ids) == sorted(
        token_id
        for *_, role, text in turns
        if role == "assistant"
        for token_id in reference_token_ids(text)
    )


def test_padding_is_masked_from_loss_and_skips_power_of_two_lengths(spark):
    def make_sequence(length, padding=0):
        return (
            length,
            np.array([7] * length + [300] * padding, "<u4").tobytes(),
            b"\1" * length + b"\0" * padding,
        )

    padding_by_length = {1: 0, 3: 13, 8: 0, 15: 1, 16: 0, 17: 0}
    df = spark.createDataFrame(
        list(map(make_sequence, padding_by_length)),
        "sequence_id long, token_ids binary, loss_mask binary",
    )
    assert sorted(pad_sequences(df, tokens=16, pad_id=300).collect()) == [
        make_sequence(*case) for case in padding_by_length.items()
    ]
