"""Tests for license detection against a brute-force edit-distance search. The misspelled notices are synthetic."""

import re
from random import Random

import pytest

from clickflow.llm.licenses import Notice, scan_licenses
from tests.llm.support import documents, prose


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def collect_license_scan(spark, texts, **options):
    return sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    )


def test_min_edit_distance_matches_brute_force_over_word_windows(spark):
    phrase = "all rights reserved"
    rng = Random(0)
    texts = []
    for seed in range(300):
        chars = list(phrase)
        for _ in range(seed % 5):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", " ", "é"]
            )
        texts.append(
            f"{prose(seed, seed % 3)} {''.join(chars)} {prose(-seed, seed % 2)}"
        )

    for text, row in zip(
        texts,
        collect_license_scan(spark, texts, notices=[Notice("reserved", phrase, 2)]),
    ):
        words = text.split()
        windows = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(edit_distance(phrase, window) for window in windows)
        assert [notice.edits for notice in row.notices] == (
            [min_edits] if min_edits <= 2 else []
        ), text


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 é: GNU General\n  Public Licence (v3); CC-BY-SA. Small rights reservedly, acc by"
    (row,) = collect_license_scan(spark, [text])
    matches = [
        (notice.label, notice.word, text[notice.start : notice.end], notice.edits)
        for notice in row.notices
    ]
    assert matches[0] == ("gpl", 3, "General\n  Public Licence", 1)
    assert matches[1:] == [("cc-by", 7, "CC-BY", 0), ("cc-by-sa", 7, "CC-BY-SA", 0)]
    assert row.n_words == len(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    )


def test_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = f"{prose(0, 200_000)} cc by cc by"
    rows = [
        (1, None),
        (2, ""),
        (3, "\x00 ..."),
        (None, "cc by"),
        (4, long_text),
        (4, long_text),
    ]
    actual = [
        (row.doc_id, row.n_words, len(row.notices))
        for row in scan_licenses(documents(spark, rows)).collect()
    ]
    assert sorted(actual, key=str) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 200_004, 2),
        (4, 200_004, 2),
        (None, 2, 1),
    ]


def test_rejects_edit_tolerance_too_high_for_phrase_length(spark):
    with pytest.raises(ValueError, match="cannot tolerate"):
        scan_licenses(documents(spark, []), [Notice("short", "cc", 1)])
