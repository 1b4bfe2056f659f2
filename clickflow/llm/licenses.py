"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds. At least one seed survives any k edits, so a single exact-match
pass over the text finds every candidate position. The ``regex`` module's fuzzy matching runs only on those candidates.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickflow.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    row_sums,
    split_text_batches,
)
from clickflow.llm.dataflow import or_empty, ensure_parallelism


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int = 0


# Common license phrases. Each allows about one edit per nine characters; short phrases must match exactly.
NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "into the public domain", 2),
)

_RESULT_SCHEMA = (
    "doc_id long, n_words long, notices "
    "array<struct<label: string, phrase: string, word: long, start: long, end: long, edits: int, similarity: double>>"
)
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        bytes([byte]).lower()[0] if _WORD_PATTERN.match(chr(byte)) else 32
        for byte in range(256)
    ],
    np.uint8,
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return doc_id, ``n_words`` and the matched ``notices``, in text order, for each (doc_id, text) row.

    Words are runs of digits, ASCII letters and non-ASCII characters. Notices match whole words, ignoring separators
    and ASCII case. Each match has its label and phrase, the index of its first ``word``, its span in code points of
    the original text (``start`` inclusive, ``end`` exclusive), the minimum number of ``edits``, and ``similarity``,
    defined as 1 - edits / phrase length. All exact matches are reported. A fuzzy match is dropped if it overlaps a
    match of the same phrase that has fewer edits, or has equally many and comes earlier.

    Texts are scanned in full, and null texts are treated as empty. Rows are processed independently without a
    shuffle: duplicate rows produce duplicate results, null IDs are preserved, and empty input produces empty output.
    Other columns are ignored.
    """
    matcher = _NoticeMatcher(notices)
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            normalized_texts = _normalize_texts(batch["text"])
            matches = [
                matcher.notices_in(normalized, text)
                for normalized, text in zip(normalized_texts, batch["text"])
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    [normalized.count(" ") - 1 for normalized in normalized_texts],
                    matches,
                ],
                arrow_schema,
            )

    return ensure_parallelism(
        documents.select(F.col("doc_id").cast("long"), or_empty("text"))
    ).mapInArrow(scan_batches, schema)


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Lowercase ASCII letters and separate words with single spaces, with one space at each end of the text."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    data = _BYTE_NORMALIZATION_TABLE[data]
    in_word = data != 32
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    return (
        to_binary_array(
            data[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets, np.int64))
        )
        .cast(pa.string())
        .to_pylist()
    )


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("there are no notices to look for")
        phrases = _normalize_texts(pa.array([notice.phrase for notice in notices]))
        self.notices = [
            notice._replace(phrase=phrase.strip(" "))
            for notice, phrase in zip(notices, phrases)
        ]
        self.patterns = [
            [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(1, max_edits + 1)
            ]
            for _, phrase, max_edits in self.notices
        ]
        seed_locations = defaultdict(list)
        for notice_index, (_, phrase, max_edits) in enumerate(self.notices):
            if not 0 <= max_edits < len(phrase) / 2:
                raise ValueError(f"{phrase!r} cannot tolerate {max_edits} edits")
            for start, end in itertools.pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                seed_locations[phrase[start:end]].append((notice_index, end))
        self.seeds = ahocorasick.Automaton()
        for seed, locations in seed_locations.items():
            self.seeds.add_word(seed, locations)
        self.seeds.make_automaton()

    def notices_in(self, normalized: str, text: pa.Scalar) -> list[dict]:
        candidates = {
            (notice_index, last_pos + 1 - end)
            for last_pos, locations in self.seeds.iter(normalized)
            for notice_index, end in locations
        }
        matches = {
            match
            for notice_index, start in candidates
            if (match := self._verify(normalized, notice_index, start))
        }
        if not matches:
            return []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text.as_py())]
        results, word_index, prev_start = [], 0, 1
        for start, end, notice_index, edits in sorted(
            _drop_overlapping_matches(matches)
        ):
            word_index = word_index + normalized.count(" ", prev_start, start)
            prev_start = start
            label, phrase, _ = self.notices[notice_index]
            location = {
                "word": word_index,
                "start": spans[word_index][0],
                "end": spans[word_index + normalized.count(" ", start, end)][1],
            }
            metrics = {"edits": edits, "similarity": 1 - edits / len(phrase)}
            results.append({"label": label, "phrase": phrase, **location, **metrics})
        return results

    def _verify(
        self, normalized: str, notice_index: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the notice's match with the fewest edits near the candidate position ``start``, or None."""
        _, phrase, max_edits = self.notices[notice_index]
        if start > 0 and normalized.startswith(f" {phrase} ", start - 1):
            return start, start + len(phrase), notice_index, 0
        window = max(start - max_edits - 1, 0), start + len(phrase) + max_edits + 1
        for edits, pattern in enumerate(self.patterns[notice_index], 1):
            if match := pattern.search(normalized, *window):
                return match.start() + 1, match.end() - 1, notice_index, edits
        return None


def _drop_overlapping_matches(
    matches: set[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, int]]:
    covered = defaultdict(set)
    for start, end, notice_index, edits in sorted(
        matches, key=lambda match: (match[3], match)
    ):
        if edits == 0 or covered[notice_index].isdisjoint(range(start, end)):
            covered[notice_index].update(range(start, end))
            yield start, end, notice_index, edits
