"""Identify the languages of a document and estimate their proportions.

Each language is modeled as a distribution over the byte n-grams of its words, and each document as a mixture in which
every short span is drawn from one language. Expectation-maximization (EM) estimates the proportions, and a language is
selected only if it raises the log-likelihood by more than a penalty. Based on Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.llm.arrays import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
    split_text_batches,
)
from clickflow.llm.dataflow import or_empty, ensure_parallelism
from clickflow.llm.words import split_words

UNDETERMINED = "und"

# The model is a dense matrix of hashed n-grams by languages, so these two constants cap its size at 128 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_ORDERS = 4
_UNSEEN_MASS = 0.01
_SPAN_BYTES = 48
_EM_STEPS = 20
_RESULT_COLUMNS = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """``log_probs`` has a row for each n-gram bucket and a column for each of the sorted ``languages``."""

    languages: list[str]
    log_probs: np.ndarray


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train on the n-grams of all ``examples`` (text, lang), ignoring rows with a null in either or no letters."""
    examples = examples.select(or_empty("text"), F.col("lang").cast("string")).filter(
        F.col("lang") != UNDETERMINED
    )
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    partial_counts = ensure_parallelism(examples).mapInArrow(
        _count_ngrams, "lang string, bucket long, n double"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    by_language = totals.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "n")).alias("counts")
    )
    tables = by_language.toArrow().sort_by("lang")
    frequencies = np.zeros((1 << _BUCKET_BITS, tables.num_rows), np.float32)
    for column, table in enumerate(tables["counts"]):
        buckets, bucket_counts = (
            values.to_numpy() for values in table.values.flatten()
        )
        frequencies[buckets, column] = bucket_counts / bucket_counts.sum()
    return LanguageModel(
        tables["lang"].to_pylist(),
        np.log((1 - _UNSEEN_MASS) * frequencies + _UNSEEN_MASS / len(frequencies)),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    penalty: float = 8.0,
) -> DataFrame:
    """Return the ``keep`` columns and language predictions for each row, based only on its full ``text``.

    ``languages`` lists the selected languages by descending ``share`` of the letters, and ``lang_pred`` is the top
    one. ``score`` is its share times the probability that no unselected language fits the text better. Each
    additional language must raise the log-likelihood by ``penalty`` plus half the log of the number of spans.

    If the text is null or has no letters, or the model is empty, the result is "und" with score 0 and no languages.
    Ties are broken alphabetically. Rows are processed independently without a shuffle: duplicate rows produce
    duplicate results, and empty input produces empty output. Other columns are ignored.
    """
    languages = model.languages
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(model.log_probs)
    result_schema = StructType.fromDDL(_RESULT_COLUMNS)
    keep = [name for name in keep if name not in result_schema.names]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (
            batch.append_column("_text", batch["text"].fill_null(""))
            for batch in batches
        )
        for batch in split_text_batches(
            batches, "_text", 8 * SLICE_BYTES // max(len(languages), 8)
        ):
            predictions = _predict(
                batch["_text"],
                LanguageModel(languages, broadcast_log_probs.value),
                penalty,
            )
            yield pa.record_batch(
                [*batch.select(keep).columns, *predictions],
                [*keep, *result_schema.names],
            )

    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    input_df = documents.select(*(name for name in keep if name != "text"), text)
    return ensure_parallelism(input_df).mapInArrow(
        predict_batches, StructType([*input_df.select(*keep).schema, *result_schema])
    )


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each order, the hash bucket of the n-gram ending at each byte, along with the word offsets.

    Words are lowercased and reduced to letters and their combining marks. Non-empty words are padded with spaces.
    """
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words), r"(?:^\p{M}+|[^\p{L}\p{M}]\p{M}*)+", ""
    )
    data, offsets = get_bytes_and_offsets(letters)
    lengths = np.diff(offsets)
    data = np.insert(data, offsets[1:][lengths > 0], 32).astype(np.uint32)
    ngrams, prev_bytes, buckets = data, data, []
    for order in range(_ORDERS):
        if order:
            prev_bytes = (
                np.roll(data, 1)
                if order == 1
                else np.where(prev_bytes == 32, prev_bytes, np.roll(data, order))
            )
            ngrams = ngrams | prev_bytes << np.uint32(8 * order)
        buckets.append(ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS))
    return buckets, lengths_to_offsets(lengths + (lengths > 0))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in split_text_batches(batches):
        for lang in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            buckets_by_order, offsets = _hash_ngrams(words.distinct)
            weights = np.repeat(
                np.bincount(words.codes, minlength=len(words.distinct)),
                np.diff(offsets),
            )
            for buckets in buckets_by_order:
                counts[lang.as_py()] += np.bincount(buckets, weights, 1 << _BUCKET_BITS)
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _spans(
    texts: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's log-likelihood per language, the span sizes, and the number of spans per text."""
    words = split_words(texts)
    buckets_by_order, offsets = _hash_ngrams(words.distinct)
    # All n-gram orders cover the same letters, so average their log-likelihoods.
    word_scores = (
        row_sums(
            sum(log_probs.take(buckets, axis=0) for buckets in buckets_by_order),
            offsets,
        )
        / _ORDERS
    )
    sizes = np.diff(offsets)[words.codes]
    text_indices, byte_offsets = lengths_to_row_indices(
        np.diff(words.offsets)
    ), lengths_to_offsets(sizes)
    span_indices = (
        byte_offsets[:-1] - byte_offsets[words.offsets[:-1]][text_indices]
    ) // _SPAN_BYTES
    codes, text_indices, span_indices, sizes = (
        column[sizes > 0] for column in (words.codes, text_indices, span_indices, sizes)
    )
    span_offsets = run_offsets(text_indices, span_indices)
    scores = row_sums(word_scores.take(codes, axis=0), span_offsets).astype(np.float64)
    return (
        scores,
        row_sums(sizes, span_offsets),
        np.bincount(text_indices[span_offsets[:-1]], minlength=len(texts)),
    )


def _fit_mixtures(
    scores: np.ndarray, span_counts: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``selected`` languages. Return per-text log-likelihoods and per-span posteriors."""
    offsets = lengths_to_offsets(span_counts)
    scores = np.where(np.repeat(selected, span_counts, axis=0), scores, -np.inf)
    max_scores = scores.max(axis=1)
    likelihoods = np.exp(scores - max_scores[:, None])
    proportions = selected / selected.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(proportions, span_counts, axis=0)
        evidence = joint.sum(axis=1)
        posteriors = joint / evidence[:, None]
        proportions = row_sums(posteriors, offsets) / span_counts[:, None]
    return row_sums(np.log(evidence) + max_scores, offsets), posteriors


def _choose_mixtures(
    scores: np.ndarray, sizes: np.ndarray, span_counts: np.ndarray, min_gain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages by their weight in the full mixture. Return each text's shares and log-likelihood."""
    offsets = lengths_to_offsets(span_counts)
    shape = (len(span_counts), scores.shape[1])
    best_loglik = np.full(len(span_counts), -np.inf)
    selected = np.zeros(shape, bool)
    shares = np.zeros(shape)
    upper_bound = row_sums(scores.max(axis=1), offsets)
    _, posteriors = _fit_mixtures(scores, span_counts, np.ones(shape, bool))
    for candidates in np.argsort(
        -row_sums(posteriors, offsets), axis=1, kind="stable"
    ).T:
        can_improve = upper_bound - best_loglik > min_gain
        if not can_improve.any():
            break
        rows = np.flatnonzero(can_improve)
        span_mask = np.repeat(can_improve, span_counts)
        proposed = selected[rows] | (np.arange(shape[1]) == candidates[rows, None])
        loglik, posteriors = _fit_mixtures(
            scores[span_mask], span_counts[rows], proposed
        )
        lang_bytes = row_sums(
            posteriors * sizes[span_mask, None], lengths_to_offsets(span_counts[rows])
        )
        accepted = loglik - best_loglik[rows] > min_gain[rows]
        (
            best_loglik[rows[accepted]],
            selected[rows[accepted]],
            shares[rows[accepted]],
        ) = (loglik[accepted], proposed[accepted], lang_bytes[accepted])
    return shares / shares.sum(axis=1, keepdims=True), best_loglik


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> list[pa.Array]:
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(model.languages)))
    confidence = np.zeros(len(texts))
    predicted_lang = np.full(len(texts), len(model.languages))
    rows = np.arange(len(texts))
    if model.languages:
        scores, sizes, span_counts = _spans(texts, model.log_probs)
        offsets = lengths_to_offsets(span_counts)
        min_gain = penalty + np.log(np.maximum(span_counts, 1)) / 2
        monolingual_loglik = row_sums(scores, offsets)
        shares[rows, monolingual_loglik.argmax(axis=1)] = span_counts > 0
        # Assigning every span its best language is an upper bound on any mixture, so most texts can skip EM.
        best_loglik = monolingual_loglik.max(axis=1)
        needs_fit = row_sums(scores.max(axis=1), offsets) - best_loglik > min_gain
        span_mask = np.repeat(needs_fit, span_counts)
        shares[needs_fit], best_loglik[needs_fit] = _choose_mixtures(
            scores[span_mask],
            sizes[span_mask],
            span_counts[needs_fit],
            min_gain[needs_fit],
        )
        top_lang = shares.argmax(axis=1)
        unselected_log_ratios = np.where(
            shares > 0, -np.inf, monolingual_loglik - best_loglik[:, None]
        )
        confidence = shares[rows, top_lang] * np.exp(
            -np.logaddexp.reduce(unselected_log_ratios, axis=1, initial=0)
        )
        predicted_lang = np.where(span_counts > 0, top_lang, predicted_lang)
    text_indices, lang_indices = np.nonzero(shares)
    sort_order = np.lexsort(
        (lang_indices, -shares[text_indices, lang_indices], text_indices)
    )
    entries = pa.StructArray.from_arrays(
        [labels.take(lang_indices), shares[text_indices, lang_indices]],
        ["lang", "share"],
    )
    lang_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(shares, axis=1)), entries.take(sort_order)
    )
    return [labels.take(predicted_lang), pa.array(confidence), lang_lists]
