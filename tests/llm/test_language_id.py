"""Tests for detected languages and their proportions on held-out texts."""

import pytest

from clickflow.llm.language_id import identify_languages, train_language_model
from tests.llm.support import SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 300, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(10)
    ]
    return train_language_model(
        documents(
            spark,
            [*rows, (None, None, "empty"), (1, "42", "digits"), (2, "text", None)],
        )
    )


def collect_language_predictions(spark, model, texts, **options):
    return sorted(
        identify_languages(
            documents(spark, list(enumerate(texts))), model, **options
        ).collect()
    )


def test_monolingual_text_returns_single_language(spark, model):
    lang_by_text = {
        prose(100 + n_words, n_words, lang).upper(): lang
        for lang in SYLLABLES
        for n_words in (3, 50, 100_000)
    }
    assert model.languages == sorted(SYLLABLES)
    for row, lang in zip(
        collect_language_predictions(spark, model, lang_by_text), lang_by_text.values()
    ):
        assert (row.lang_pred, row.languages) == (
            lang,
            [(lang, 1.0)],
        ) and 0.99 < row.score <= 1


def test_multilingual_shares_are_proportional_to_byte_length(spark, model):
    parts = {
        "bb": prose(20, 400, "bb"),
        "aa": prose(21, 200, "aa"),
        "cc": prose(22, 40, "cc"),
    }
    (row,) = collect_language_predictions(
        spark, model, [text := " ".join(parts.values())]
    )
    assert [entry.lang for entry in row.languages] == [
        "bb",
        "aa",
        "cc",
    ] and row.score == row.languages[0].share
    expected_shares = {
        lang: len(part.encode()) / len(text.encode()) for lang, part in parts.items()
    }
    assert dict(row.languages) == pytest.approx(expected_shares, abs=0.02)


def test_penalty_controls_detection_of_short_foreign_passage(spark, model):
    text = f"{prose(30, 300, 'bb')} {prose(31, 20, 'aa')}"
    assert [
        len(
            collect_language_predictions(spark, model, [text], penalty=penalty)[
                0
            ].languages
        )
        for penalty in (8, 10_000)
    ] == [2, 1]


def test_text_without_letters_or_empty_model_returns_undetermined(spark, model):
    predictions = collect_language_predictions(
        spark, model, [None, "", " \n", "12 + 3 = 15 😀", "́", None]
    )
    predictions += collect_language_predictions(
        spark, train_language_model(documents(spark, [])), ["kata"]
    )
    assert [row[1:] for row in predictions] == [("und", 0.0, [])] * 7


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same words", "y"), (2, "same words", "x")])
    )
    assert collect_language_predictions(spark, tied_model, ["words"])[0][1:3] == (
        "x",
        0.5,
    )
