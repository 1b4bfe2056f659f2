"""Tests for reply tree paths against brute-force enumeration and for chat template round trips, on synthetic turns."""

from hashlib import sha256
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.llm import reply_trees
from clickflow.llm.chat_template import BOS_TOKEN, escape, parse_turns, render_turn
from clickflow.llm.reply_trees import (
    as_reply_chains,
    format_branches,
    digest_formatted_branches,
)
from clickflow.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
FRAGMENTS = [
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "</s>",
    "[/INST]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
    "\n",
    "é",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@given(
    st.lists(st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS))
)
def test_chat_template_round_trips_arbitrary_turns(turns):
    formatted_text = BOS_TOKEN + "".join(
        segment for turn in turns for segment in render_turn(*turn)
    )
    assert list(parse_turns(formatted_text)) == turns
    assert not any(
        marker in escape(text)
        for _, text in turns
        for marker in ("</s>", "[INST]", "[/INST]")
    )


def test_top_branches_match_brute_force_enumeration(at_scale):
    rng, rows, expected = Random(0), [], []
    for conv_id, size in enumerate([1, 2, 9, 40, 900]):
        parent_ids = [None] + [
            rng.choice([0, i - 1, i - 1, rng.randrange(i)]) for i in range(1, size)
        ]
        scores, paths = [float(rng.randrange(3)) for _ in parent_ids], []
        for message_id, parent_id in enumerate(parent_ids):
            paths.append([*(paths[parent_id] if message_id else []), message_id])
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    "user",
                    str(message_id),
                    scores[message_id],
                )
            )
        leaf_paths = [path for path in paths if path[-1] not in parent_ids]
        ranked = sorted(
            (-sum(scores[i] for i in path) / len(path), -len(path), path[-1])
            for path in leaf_paths
        )
        expected += [
            (conv_id, branch, -sort_key[0], paths[sort_key[2]])
            for branch, sort_key in enumerate(ranked[:3], 1)
        ]

    formatted_rows = format_branches(
        with_conflicting_columns(create_local_df(at_scale(), rows, MESSAGE_SCHEMA)),
        branches=3,
    ).collect()
    actual = [
        (*row[:2], row.score, [int(text) for _, text in parse_turns(row.text)])
        for row in formatted_rows
    ]
    assert sorted(actual) == expected


def test_joins_per_plan_are_bounded_by_log2_of_thread_depth(spark, monkeypatch):
    def count_joins_and_store(df):
        join_counts.append(get_physical_plan(df).count("Join "))
        return original_stored(df)

    join_counts = []
    original_stored = reply_trees.stored
    monkeypatch.setattr(reply_trees, "stored", count_joins_and_store)
    rows = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(16)]
    (formatted_row,) = format_branches(
        create_local_df(spark, rows, MESSAGE_SCHEMA)
    ).collect()
    assert [int(text) for _, text in parse_turns(formatted_row.text)] == list(range(16))
    assert max(join_counts) == 4


def test_treats_orphans_as_roots_and_drops_cycles_and_null_ids(spark):
    edges = [
        (1, 5, 99),
        (1, 6, 5),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 1),
        (3, 1, 1),
        (None, 1, None),
        (4, None, None),
    ]
    rows = [
        (*edge, "assistant", f"m{edge[1]}", score)
        for edge, score in zip(edges, [None, float("nan")] * 4)
    ]
    formatted_rows = format_branches(
        create_local_df(spark, rows, MESSAGE_SCHEMA)
    ).collect()
    assert formatted_rows == [
        (1, 1, 0, 0.0, "<s>m5</s>m6</s>", [(3, 5), (9, 11)], True)
    ]


def test_multipart_conversation_with_edge_case_turns_round_trips(spark):
    turns = [(i * 3, "assistant" if i % 2 else "user", f"</s>😀{i}") for i in range(37)]
    turns += [
        (200, None, None),
        (200, "assistant", "a"),
        (200, "assistant", "a"),
        (None, "tool", "x" * 300_000),
    ]
    turns_df = create_local_df(
        spark,
        [(7, *turn) for turn in turns[::-1]],
        "conv_id long, turn long, role string, text string",
    )
    formatted_df = format_branches(
        as_reply_chains(with_conflicting_columns(turns_df)), part_chars=100
    )

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    digests = (
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert collect_sorted_rows(
        digest_formatted_branches(formatted_df).drop("formatted_chars")
    ) == [(7, 1, len(turns), *digests)]
    assert formatted_df.count() > 5


def test_large_conversation_is_split_across_tasks_and_digest_ignores_row_order(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts_by_conv = {
        1: [f"[INST]{i}" for i in range(31)],
        2: ["a", "b", "c"],
        3: ["x" * 90, "y" * 90],
    }
    rows = [
        (conv_id, i, i - 1, "assistant", text, 0.0)
        for conv_id in texts_by_conv
        for i, text in enumerate(texts_by_conv[conv_id])
    ]
    formatted_df = format_branches(
        create_local_df(spark, rows, MESSAGE_SCHEMA), part_chars=100, part_messages=3
    )
    parts = sorted(formatted_df.withColumn("task", F.spark_partition_id()).collect())

    large_conv_parts = [part for part in parts if part.conv_id == 1]
    assert (
        len(large_conv_parts) == 11
        and len({part.task for part in large_conv_parts}) > 3
    )
    assert "".join(part.text for part in large_conv_parts) == BOS_TOKEN + "".join(
        f"{escape(text)}</s>" for text in texts_by_conv[1]
    )
    assert [part.conv_id for part in parts if part.is_whole] == [2]

    reversed_df = spark.createDataFrame(
        [part[:-1] for part in parts[::-1]], formatted_df.schema
    )
    expected = [
        (conv_id, len(texts), sha256("".join(texts).encode()).hexdigest())
        for conv_id, texts in texts_by_conv.items()
    ]
    assert (
        collect_sorted_rows(
            digest_formatted_branches(reversed_df), "conv_id", "n_turns", "loss_sha256"
        )
        == expected
    )
