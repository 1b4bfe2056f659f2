"""Convert reply trees into training conversations.

When a message has several replies, every root-to-leaf path is a candidate conversation. All paths are traversed at once
by pointer jumping: each self-join doubles the distance covered, so a thread of n messages takes log n joins. The joins
carry only ids and scores; texts are joined once, for the selected paths.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import iter_row_groups
from clickflow.llm.chat_template import BOS_TOKEN, parse_turns, render_turn, unescape
from clickflow.llm.dataflow import map_to_rows, or_empty, stored
from clickflow.operators.joins import look_up, salted_join
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.timeline import Timeline, previous

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "branch"]
_NULL_TURN_SENTINEL = 2**63 - 1
_PART_BITS = 32

_TEXT_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_FORMATTED_SCHEMA = f"conv_id long, branch int, part long, score double, {_TEXT_SCHEMA}, is_whole boolean"
_DIGEST_SCHEMA = (
    "conv_id long, branch int, "
    "digest struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>"
)


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (conv_id, turn, role, text) to messages whose parent is the previous turn.

    A null turn sorts last. Rows that share a turn become one message.
    """
    message_id = F.coalesce(
        F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)
    ).alias("message_id")
    texts = turns.select("conv_id", message_id, or_empty("role"), or_empty("text"))
    timeline = Timeline.of(
        texts.select(*_MESSAGE_KEY), ["conv_id"], ["message_id"], drop_copies=True
    )
    parent_links = timeline.add(parent_id=previous(F.col("message_id"))).rows()
    return texts.unionByName(parent_links, allowMissingColumns=True).withColumn(
        "score", F.lit(0.0)
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select the messages on each conversation's top-scoring paths.

    Returns conv_id, ``branch`` (1-based), ``score``, ``length``, message_id and ``depth``. A path's score is the mean
    score of its messages, and ``length`` is its message count. Ties go to the longer path, then to the smaller leaf id.
    """
    id_cols = [F.col(name).cast("long") for name in (*_MESSAGE_KEY, "parent_id")]
    rows = messages.select(
        *id_cols, F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    )
    node_aggs = (
        F.min("parent_id").alias("ancestor"),
        F.zeroifnull(F.max("score")).alias("total"),
    )
    nodes = stored(
        rows.dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(*node_aggs, F.lit(1).cast("long").alias("depth"))
    )

    # In a forest, every iteration resolves at least one message to its root. If an iteration makes no progress, the
    # pending messages are on or below a cycle. Fully resolved trees are excluded from later iterations.
    is_resolved = F.col("ancestor").isNull()
    jump_tables = []
    resolved_dfs = [nodes.filter(is_resolved)]
    active = nodes
    prev_n_pending = None
    while (n_pending := (pending := active.filter(~is_resolved)).count()) not in (
        0,
        prev_n_pending,
    ):
        resolved = look_up(
            active.filter(is_resolved),
            pending.select("conv_id").distinct(),
            ["conv_id"],
            "message_id",
        )
        updated = stored(_pointer_jump(pending, resolved))
        jump_tables.append(pending.select(*_MESSAGE_KEY, "ancestor"))
        resolved_dfs.append(
            updated.filter(F.col("has_moved") & is_resolved).drop("has_moved")
        )
        active = updated.drop("has_moved")
        prev_n_pending = n_pending

    # Use an outer join: Spark would push an anti-join through the union and repeat it for every input.
    parents = nodes.select(
        "conv_id", F.col("ancestor").alias("message_id"), F.lit(True).alias("has_reply")
    ).distinct()
    leaves = (
        reduce(DataFrame.unionByName, resolved_dfs)
        .join(parents, _MESSAGE_KEY, "left")
        .filter(F.col("has_reply").isNull())
    )
    leaves = leaves.withColumn("score", F.col("total") / F.col("depth"))
    top_leaves = top_n_per_group(
        leaves,
        ["conv_id"],
        [F.desc("score"), F.desc("depth"), "message_id"],
        branches,
        "branch",
    )

    path_cols = [*_BRANCH_KEY, "score", "length"]
    paths = stored(
        top_leaves.withColumn("length", F.col("depth")).select(
            *path_cols, "message_id", "depth"
        )
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        endpoints = F.stack(
            F.lit(2), "message_id", "depth", "ancestor", F.col("depth") - 2**level
        )
        paths = paths.join(jump_table, _MESSAGE_KEY, "left").select(
            *path_cols, endpoints.alias("message_id", "depth")
        )
        paths = paths.filter(F.col("depth") > 0)
    return paths


def format_branches(
    messages: DataFrame,
    branches: int = 1,
    part_chars: int = 1 << 20,
    part_messages: int = 4096,
) -> DataFrame:
    """Format the top ``branches`` paths of each tree in ``messages``, one conversation per path.

    ``messages`` has conv_id, message_id, parent_id, role, text and score. Returns conv_id, ``branch``, ``part``,
    ``score``, the formatted ``text``, and ``loss_spans``, which cover exactly the assistant's text, in code points.
    A conversation is a single row with ``is_whole`` set, unless it exceeds ``part_chars`` or ``part_messages``. It is
    then split at turn boundaries into parts, whose numbers increase from 0 but are not consecutive. Each chunk of
    ``part_messages`` messages is formatted independently, so a very long conversation is distributed across tasks.

    A message whose parent is null or missing is a root. Messages on or below a cycle and rows with a null id are
    dropped. A null or NaN score is treated as 0. A null role or text is treated as empty, but a row where both are null
    contributes only its parent and score. Rows that share a message_id form one message, with the minimum parent_id and
    the maximum score, and they all become turns, ordered by role and text. Empty input gives empty output. Other
    columns are ignored.
    """
    if min(branches, part_chars, part_messages) < 1:
        raise ValueError(
            "the number of branches and the limits of a part must be at least 1"
        )

    def format_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (*branch_key, chunk_id), turns in iter_row_groups(
            batches, [*_BRANCH_KEY, "stretch"]
        ):
            parts = itertools.chain(
                _render_parts(turns, "" if chunk_id else BOS_TOKEN, part_chars), [None]
            )
            for part_id, (part, next_part) in enumerate(
                itertools.pairwise(parts), (chunk_id or 0) << _PART_BITS
            ):
                yield *branch_key, part_id, *part, chunk_id is None and part_id == 0 and next_part is None

    content_rows = messages.filter(
        F.col("role").isNotNull() | F.col("text").isNotNull()
    )
    texts = content_rows.select(
        *(F.col(name).cast("long") for name in _MESSAGE_KEY),
        or_empty("role"),
        or_empty("text"),
    )
    turns = look_up(
        texts, stored(select_best_paths(messages, branches)), _MESSAGE_KEY, "text"
    )
    chunk_id = F.when(
        F.col("length") > part_messages, F.floor((F.col("depth") - 1) / part_messages)
    ).alias("stretch")
    partitioned = turns.select(
        *_BRANCH_KEY, chunk_id, "score", "depth", "role", "text"
    ).repartition(*_BRANCH_KEY, "stretch")
    return map_to_rows(
        partitioned.sortWithinPartitions(*_BRANCH_KEY, "depth", "role", "text"),
        format_paths,
        _FORMATTED_SCHEMA,
    )


def digest_formatted_branches(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_branches`` and compute a digest per conversation, to audit for data loss.

    ``turns_sha256`` covers role, newline, text, newline for each turn; ``loss_sha256`` and ``loss_chars`` cover the
    unescaped text in the loss spans. Rows may be in any order. Single-row conversations are hashed without a shuffle.
    SHA-256 is sequential, so the parts of a split conversation are sorted by Spark and streamed through a single task.
    """

    def digest_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (*branch_key, is_whole), rows in iter_row_groups(
            batches, [*_BRANCH_KEY, "is_whole"]
        ):
            if is_whole:
                yield from (
                    (*branch_key, _compute_digest([row]), None, None, None)
                    for row in rows
                )
            else:
                yield from (
                    (*branch_key, None, row["part"], row["text"], row["loss_spans"])
                    for row in rows
                )

    def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (*branch_key, _compute_digest(parts))
            for branch_key, parts in iter_row_groups(batches, _BRANCH_KEY)
        )

    first_pass = stored(
        map_to_rows(
            formatted, digest_whole, f"{_DIGEST_SCHEMA}, part long, {_TEXT_SCHEMA}"
        )
    )
    parts = (
        first_pass.filter(F.col("part").isNotNull())
        .repartition(*_BRANCH_KEY)
        .sortWithinPartitions(*_BRANCH_KEY, "part")
    )
    whole_digests = first_pass.filter(F.col("part").isNull()).select(
        *_BRANCH_KEY, "digest"
    )
    return whole_digests.union(map_to_rows(parts, digest_parts, _DIGEST_SCHEMA)).select(
        *_BRANCH_KEY, "digest.*"
    )


def _compute_digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    n_chars = 0
    for part in parts:
        turns = [f"{role}\n{text}\n" for role, text in parse_turns(part["text"])]
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        n_chars = n_chars + len(part["text"])
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars


def _pointer_jump(pending: DataFrame, resolved: DataFrame) -> DataFrame:
    """Point each ``pending`` message to its ancestor's ancestor, accumulating depth and total score.

    These rows have ``has_moved`` set. The ``resolved`` messages have reached their root and pass through unchanged.
    """
    ancestor_state = F.struct("ancestor", "total", "depth").alias("above")
    ancestors = pending.unionByName(resolved).select(
        "conv_id", F.col("message_id").alias("ancestor"), ancestor_state
    )
    joined = salted_join(
        pending, ancestors, ["conv_id", "ancestor"], "message_id", "left"
    )
    sums = (
        (F.col(name) + F.zeroifnull(F.col("above")[name])).alias(name)
        for name in ("total", "depth")
    )
    updated = joined.select(
        *_MESSAGE_KEY, "above.ancestor", *sums, F.lit(True).alias("has_moved")
    )
    return updated.unionByName(resolved.withColumn("has_moved", F.lit(False)))


def _render_parts(
    turns: Iterable[dict], prefix: str, part_chars: int
) -> Iterator[tuple[float, str, list[tuple[int, int]]]]:
    fragments = [prefix]
    loss_spans = []
    n_chars = len(prefix)
    for turn in turns:
        header, text, footer = render_turn(turn["role"], turn["text"])
        if (
            len(fragments) > 1
            and n_chars + len(header) + len(text) + len(footer) > part_chars
        ):
            yield turn["score"], "".join(fragments), loss_spans
            fragments, loss_spans, n_chars = [], [], 0
        if turn["role"] == "assistant":
            loss_spans.append(
                (n_chars + len(header), n_chars + len(header) + len(text))
            )
        fragments += header, text, footer
        n_chars += len(header) + len(text) + len(footer)
    yield turn["score"], "".join(fragments), loss_spans
