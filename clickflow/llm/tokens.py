"""Encode text to token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from clickflow.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 24 << 20


class TextEncoder:
    """Batch-encodes texts without adding special tokens.

    The file is read when the encoder is constructed, and its contents are serialized to the tasks. ``path`` defaults to
    the byte-level vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. ``texts`` must not contain nulls.

        A byte-level tokenizer never merges a word with the whitespace after it, so the texts are split there and each
        distinct word is encoded once. This produces the same ids several times faster.
        """
        if self._token_bytes is None:
            encoded = [self._ids_of(text) for text in texts.to_pylist()]
            return np.concatenate([np.empty(0, "<u4"), *encoded]), lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64)
            )
        words, text_offsets = _pretokenize(texts)
        id_bytes, byte_offsets = get_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        return id_bytes.view("<u4"), byte_offsets[text_offsets] // 4

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses.

        A full cache evicts its newest entries, because the words seen first tend to be the most frequent.
        """
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._word_ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._word_ids)
            )
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(word_indices) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, to_binary_array(*self._encode_words(words.take(misses)))]
        )
        return self._word_ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each run of words that cannot merge in one call, recovering word offsets from token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        is_batch_boundary = ~_find_word_ends(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        batches = (
            to_binary_array(data, offsets[is_batch_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.concatenate([np.empty(0, "<u4"), *map(self._ids_of, batches)])
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """The byte length of each token, indexed by id, or None if this is not a plain byte-level tokenizer."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and tokenizer.normalizer is None
        )
        if (
            not is_byte_level
            or not pre_tokenizer.use_regex
            or pre_tokenizer.add_prefix_space
        ):
            return None
        if any(
            token.lstrip or token.rstrip or not re.fullmatch("[!-~]+", token.content)
            for token in added_tokens
        ):
            return None
        vocabulary = tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words, each with its leading whitespace, and the index of each text's first word."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = _find_word_ends(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space or newline follows a known non-whitespace character."""
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_word_end
