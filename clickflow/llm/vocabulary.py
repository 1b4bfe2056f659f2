"""Token vocabulary for the n-gram model.

Frequent words get their own token. Out-of-vocabulary (OOV) words map to a word shape token, which encodes
capitalization, digits, punctuation and length: "Quixotic," becomes "Xx,9". N-grams distinguish all words; tokens are
used by the lowest order, which the model backs off to for unseen words. At that order, ``lexicon`` models which word
a shape represents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    split_text_batches,
)
from clickflow.llm.words import TokenizedTexts, split_words

UNKNOWN, BOUNDARY, _FIRST_ENTRY = range(3)

_MAX_ENTRY_BYTES = 48
_MAX_SHAPE_LENGTH = 16
_MIN_FREQUENCY = 3

_BYTE_SHAPE = np.arange(256, dtype=np.uint8)
_BYTE_SHAPE[ord("0") : ord("9") + 1] = ord("d")
_BYTE_SHAPE[ord("A") : ord("Z") + 1] = ord("X")
_BYTE_SHAPE[ord("a") : ord("z") + 1] = _BYTE_SHAPE[0x80:] = ord("x")


class Vocabulary(NamedTuple):
    """A vocabulary whose ``entries`` are words and word shapes. Shapes are prefixed with a space."""

    entries: list[str]

    @property
    def size(self) -> int:
        return len(self.entries) + _FIRST_ENTRY

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ID of each word and a mask of the out-of-vocabulary words."""
        entries = pa.array(self.entries, pa.string())
        word_indices = pc.index_in(words, entries)
        indices = pc.coalesce(
            word_indices, pc.index_in(_compute_word_shapes(words), entries)
        ).fill_null(UNKNOWN - _FIRST_ENTRY)
        return indices.to_numpy() + _FIRST_ENTRY, word_indices.is_null().to_numpy(
            zero_copy_only=False
        )


def mark_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that equal both of the two preceding words in the same text."""
    codes = words.codes
    text_indices = lengths_to_row_indices(np.diff(words.offsets))
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[2:] = (
        (codes[2:] == codes[1:-1])
        & (codes[2:] == codes[:-2])
        & (text_indices[2:] == text_indices[:-2])
    )
    return is_repeat


def count_entries(texts: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each word and shape (``entry``) in ``text``, which must not contain nulls."""
    partial_counts = texts.select("text").mapInArrow(
        _count_partition_entries, "entry string, uses long"
    )
    return partial_counts.groupBy("entry").agg(F.sum("uses").alias("uses"))


def choose_vocabulary(entry_counts: DataFrame, size: int) -> Vocabulary:
    """Build a vocabulary from the most frequent entries, breaking ties lexicographically."""
    eligible = entry_counts.filter(
        (F.col("uses") >= _MIN_FREQUENCY)
        & (F.octet_length("entry") <= _MAX_ENTRY_BYTES)
    )
    top_entries = eligible.orderBy(F.desc("uses"), "entry").limit(size - _FIRST_ENTRY)
    return Vocabulary([row.entry for row in top_entries.collect()])


def _count_partition_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized_chunks = (
            split_words(chunk["text"]) for chunk in split_text_batches([batch])
        )
        chunk_counts = [
            pa.table({"word": words.distinct, "uses": np.bincount(words.codes)})
            for words in tokenized_chunks
        ]
        words, word_counts = (
            pa.concat_tables(chunk_counts)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
            .columns
        )
        shapes = _compute_word_shapes(words.combine_chunks()).dictionary_encode()
        shape_counts = np.bincount(
            shapes.indices.to_numpy(), word_counts.to_numpy()
        ).astype(np.int64)
        for entries, counts in (
            (words, word_counts),
            (shapes.dictionary, shape_counts),
        ):
            yield from pa.table(
                {"entry": entries.cast(pa.string()), "uses": counts}
            ).to_batches()


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(words)
    data = _BYTE_SHAPE[data]
    keep_mask = (data != np.roll(data, 1)) | ~np.isin(data, list(b"dXx"))
    keep_mask[offsets[:-1]] = True
    collapsed_shapes = to_binary_array(
        data[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    ).cast(pa.string())
    lengths = pc.min_element_wise(pc.utf8_length(words), _MAX_SHAPE_LENGTH).cast(
        pa.string()
    )
    return pc.binary_join_element_wise(" ", collapsed_shapes, lengths, "")
