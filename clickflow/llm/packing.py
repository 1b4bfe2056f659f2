"""Pack examples into training sequences under multiple capacity constraints.

Each example consumes three resources of a sequence: tokens, one segment, and loss tokens. Sequences are filled one at
a time using the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011): among the
examples that still fit, pick the one whose demand vector has the largest dot product with the remaining capacity.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickflow.llm.arrays import lengths_to_offsets, split_text_batches
from clickflow.llm.dataflow import or_empty
from clickflow.llm.tokens import TextEncoder

_PIECE_COLUMNS = (
    "start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary, loss_mask binary"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_POOL_PIECES = 4096
_SEQUENCE_BITS = 32


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class _Piece(NamedTuple):
    shard: int
    key: tuple
    start: int
    doc_tokens: int
    ids: np.ndarray
    loss_mask: np.ndarray


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    key: Sequence[str] = ("doc_id",),
    loss_spans: str | None = None,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    shard_rows: int = 1024,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eos_id``, and assign it to a sequence within ``limits``.

    ``loss_spans`` names a column of ascending (start, end) spans in code points, as produced by ``format_branches``;
    only tokens inside them contribute to the loss. If it is omitted or the value is null, all tokens do. An example is
    split only if it cannot fit in an empty sequence, and nothing is truncated.

    Returns one row per piece: the ``key`` columns; ``start``, ``length``, ``loss_tokens`` and ``doc_tokens``;
    ``sequence_id`` and the ``offset`` within it, with no gaps between pieces; ``token_ids`` as little-endian 32-bit
    integers, and ``loss_mask`` with one byte per token. Sequence ids are unique but not consecutive.

    Rows are hash-partitioned by key and text into shards of about ``shard_rows``, which stream through the packer in
    bounded pools. Ties are broken by hash order, so the result does not depend on the input partitioning. Null or
    empty text yields only the EOS token. Null keys are treated like any other key, and duplicate rows are packed once
    per occurrence. Empty input produces empty output. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    encoder = TextEncoder(tokenizer_path)
    schema = StructType(
        [*examples.select(*key).schema, *StructType.fromDDL(_PIECE_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_text_batches(batches, "_text")
        pieces = (
            piece
            for batch in sub_batches
            for piece in _split_into_pieces(batch, key, encoder, eos_id, limits)
        )
        for shard, shard_pieces in itertools.groupby(pieces, lambda piece: piece.shard):
            sequence_ids = itertools.count(shard << _SEQUENCE_BITS)
            while pool := list(itertools.islice(shard_pieces, _POOL_PIECES)):
                yield pa.record_batch(
                    list(zip(*_assign_to_sequences(pool, limits, sequence_ids))),
                    arrow_schema,
                )

    row_hash = F.xxhash64(*key, "text")
    sharded = examples.select(
        *key,
        or_empty("text").alias("_text"),
        (F.col(loss_spans) if loss_spans else F.lit(None))
        .cast(_SPANS_TYPE)
        .alias("_spans"),
        row_hash.alias("_draw"),
        F.pmod(row_hash, F.lit(examples.count() // shard_rows + 1)).alias("_shard"),
    )
    sorted_examples = sharded.repartition("_shard").sortWithinPartitions(
        "_shard", "_draw", *key, "_text", "_spans"
    )
    return sorted_examples.mapInArrow(pack_batches, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one unpadded training row per sequence, with ``token_ids``, ``loss_mask`` and ``segment_lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids", "loss_mask"))
    )

    def concat_field(name: str) -> Column:
        return F.aggregate(
            F.col("pieces")[name], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias(name)

    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    lengths = F.col("pieces.length").alias("segment_lengths")
    return sequences.select(
        "sequence_id", concat_field("token_ids"), concat_field("loss_mask"), lengths
    )


def pad_sequences(
    sequences: DataFrame, tokens: int = SequenceLimits().tokens, pad_id: int = 0
) -> DataFrame:
    """Right-pad the output of ``assemble_sequences`` to ``tokens`` with ``pad_id``, masking the padding from the loss.

    Sequences whose length is a power of two already batch well and are left unchanged. Sequences are never truncated,
    and ``segment_lengths`` excludes the padding.
    """
    length = F.length("loss_mask")
    padded_length = F.when(F.bit_count(length) == 1, length).otherwise(
        F.greatest(length, F.lit(tokens))
    )
    token_ids = F.rpad(
        "token_ids", 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.withColumns(
        {
            "token_ids": token_ids,
            "loss_mask": F.rpad("loss_mask", padded_length, F.lit(b"\0")),
        }
    )


def fill_bins(demands: np.ndarray, capacity: Sequence[int]) -> Iterator[list[int]]:
    """Yield the item indices of each bin. ``demands`` has one row per resource and one column per item.

    Every item must fit in an empty bin. Demands and remaining capacity are normalized by the total capacity, and each
    resource is weighted by its average demand.
    """
    capacity = np.array(capacity)
    weights = demands.mean(axis=1) / capacity.astype(float) ** 3
    fills_bin = demands[0] == capacity[0]
    yield from ([item] for item in np.flatnonzero(fills_bin))
    unassigned = np.flatnonzero(~fills_bin)
    while len(unassigned):
        remaining_capacity, bin_items = capacity, []
        candidates = unassigned
        candidate_demands = demands[:, unassigned]
        while len(candidates):
            best = (
                ((remaining_capacity * weights)[:, None] * candidate_demands)
                .sum(axis=0)
                .argmax()
            )
            bin_items.append(candidates[best])
            remaining_capacity = remaining_capacity - candidate_demands[:, best]
            fits = (candidate_demands <= remaining_capacity[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            candidate_demands = candidate_demands[:, fits]
        unassigned = np.delete(unassigned, np.searchsorted(unassigned, bin_items))
        yield bin_items


def _assign_to_sequences(
    pool: list[_Piece], limits: SequenceLimits, sequence_ids: Iterable[int]
) -> Iterator[tuple]:
    lengths = [len(piece.ids) for piece in pool]
    loss_counts = [np.count_nonzero(piece.loss_mask) for piece in pool]
    for piece_indices, sequence_id in zip(
        fill_bins(np.array([lengths, [1] * len(pool), loss_counts]), limits),
        sequence_ids,
    ):
        offset = 0
        for index in piece_indices:
            _, key, start, doc_tokens, ids, loss_mask = pool[index]
            metadata = (
                start,
                lengths[index],
                loss_counts[index],
                doc_tokens,
                sequence_id,
                offset,
            )
            yield *key, *metadata, ids.tobytes(), loss_mask.tobytes()
            offset += lengths[index]


def _split_into_pieces(
    batch: pa.RecordBatch,
    key: Sequence[str],
    encoder: TextEncoder,
    eos_id: int,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    ids, loss_mask, offsets = _tokenize(
        batch["_text"], batch["_spans"], encoder, eos_id
    )
    keys = zip(*(batch[name].to_pylist() for name in key))
    for shard, row_key, (row_start, row_end) in zip(
        batch["_shard"].to_pylist(), keys, itertools.pairwise(offsets.tolist())
    ):
        start = row_start
        while start < row_end:
            end = min(row_end, start + limits.tokens)
            if np.count_nonzero(loss_mask[start:end]) > limits.loss_tokens:
                end = start + int(
                    np.flatnonzero(loss_mask[start:end])[limits.loss_tokens]
                )
            yield _Piece(
                shard,
                row_key,
                start - row_start,
                row_end - row_start,
                ids[start:end],
                loss_mask[start:end],
            )
            start = end


def _tokenize(
    texts: pa.Array, spans: pa.Array, encoder: TextEncoder, eos_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids, loss mask and row offsets. Texts are first split at span boundaries so no token crosses one."""
    spans_are_null = spans.is_null().to_numpy(zero_copy_only=False)
    parts = texts
    part_loss_mask = spans_are_null
    part_counts = np.ones(len(texts), np.int64)
    if not spans_are_null.all():
        rows = list(map(_split_at_spans, texts.to_pylist(), spans.to_pylist()))
        part_texts, part_loss_mask = zip(*itertools.chain.from_iterable(rows))
        parts = pa.array(part_texts, pa.string())
        part_counts = np.array(list(map(len, rows)))
    ids, offsets = encoder.encode(parts)
    loss_mask = np.repeat(part_loss_mask, np.diff(offsets))
    offsets = offsets[lengths_to_offsets(part_counts)]
    row_ends = offsets[1:]
    return (
        np.insert(ids, row_ends, eos_id),
        np.insert(loss_mask, row_ends, spans_are_null),
        offsets + np.arange(len(offsets)),
    )


def _split_at_spans(text: str, spans: list[dict] | None) -> list[tuple[str, bool]]:
    """Split ``text`` into alternating parts outside and inside the spans. Spans containing a null are skipped."""
    if spans is None:
        return [(text, True)]
    boundaries = [
        boundary
        for span in spans
        if span and None not in span.values()
        for boundary in span.values()
    ]
    ranges = itertools.pairwise(itertools.accumulate([0, *boundaries, len(text)], max))
    return [
        (text[start:end], index % 2 == 1) for index, (start, end) in enumerate(ranges)
    ]
