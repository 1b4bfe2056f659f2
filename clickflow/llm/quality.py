"""Quality filtering by perplexity under an n-gram language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.dataflow import deduplicate_by_id, or_empty, stored, filter_by_ids
from clickflow.llm.kneser_ney import compute_perplexities, train_ngrams
from clickflow.operators.joins import fits_broadcast, look_up
from clickflow.operators.quantiles import compute_histogram_quantiles

_HOLDOUT_MODULUS = 5
_MIN_HOLDOUT_DOCS = 10

# Three standard deviations of the per-token log loss in nats, excluding and including the rare-word term. The margin
# for a mean over n tokens is this value divided by sqrt(n).
_NGRAM_NOISE = 6.0
_WORD_NOISE = 40.0

_METRICS = ("perplexity", "ngram_perplexity")


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.9,
    tolerance: float = 1.5,
    order: int = 3,
    vocabulary_size: int = 4096,
) -> DataFrame:
    """Classify the quality of ``documents`` (doc_id, text, lang), using those in ``trusted_ids`` as the reference.

    A Kneser-Ney model is trained on 80% of the trusted documents, with no cap on their number. The other 20% are held
    out: the ``quantile`` of their perplexity in each language is that language's baseline, with duplicates counted
    once. A language with fewer than ten held-out documents falls back to the quantile over all languages. N-grams are
    counted over all words; ``vocabulary_size`` sets how many words and word shapes have a unigram outside the sharded
    lexicon.

    A document must pass two cutoffs, both relaxed for short texts, whose perplexity is noisy. ``ngram_perplexity``
    detects repetition, lists and symbols, and may be up to ``tolerance`` times its baseline. The full ``perplexity``
    also detects unseen words, but varies far more by topic, so it may be up to its baseline to the power of
    ``tolerance``.

    Returns doc_id, lang, ``n_tokens``, the two perplexities, ``cutoff``, ``ngram_cutoff`` and ``kept``; cutoffs are
    inclusive. A text that is null or has no words has no perplexity and is rejected. Without trusted text there are no
    cutoffs, and all other documents are kept. A null language is treated as "". Rows with a null id are dropped, and
    duplicate ids keep the greatest row. Empty input gives empty output. Other columns are ignored.
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), or_empty("text"), or_empty("lang")
    )
    documents = deduplicate_by_id(documents, "doc_id")
    trusted_ids = trusted_ids.select(F.col("doc_id").cast("long"))
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(_HOLDOUT_MODULUS)) == 0

    training_ids = trusted_ids.filter(~is_held_out)
    training = filter_by_ids(documents, training_ids).select("text")
    model = train_ngrams(
        training if fits_broadcast(training_ids) else stored(training),
        order,
        vocabulary_size,
    )
    scores = stored(
        documents.select("doc_id", "lang").join(
            compute_perplexities(documents, model), "doc_id", "left"
        )
    )

    holdout_scores = scores.join(trusted_ids.filter(is_held_out), "doc_id", "left_semi")
    baselines = stored(_compute_baseline_costs(holdout_scores, quantile))
    pooled = baselines.filter("pooled").agg(*map(F.max, _METRICS)).first()
    by_language = baselines.filter(
        ~F.col("pooled") & (F.col("count") >= _MIN_HOLDOUT_DOCS)
    )
    by_language = by_language.select("lang", F.struct(*_METRICS).alias("baseline"))
    baseline, ngram_baseline = (
        F.coalesce(F.col("baseline")[metric], F.lit(cost))
        for metric, cost in zip(_METRICS, pooled)
    )
    cutoff = F.exp(tolerance * baseline + _WORD_NOISE / F.sqrt("n_tokens"))
    ngram_cutoff = tolerance * F.exp(ngram_baseline + _NGRAM_NOISE / F.sqrt("n_tokens"))
    passes_cutoffs = (F.col("perplexity") <= cutoff) & (
        F.col("ngram_perplexity") <= ngram_cutoff
    )
    return look_up(scores, by_language, ["lang"], "doc_id", "left").select(
        "doc_id",
        "lang",
        F.zeroifnull("n_tokens").alias("n_tokens"),
        *_METRICS,
        cutoff.alias("cutoff"),
        ngram_cutoff.alias("ngram_cutoff"),
        F.coalesce(passes_cutoffs, F.col("perplexity").isNotNull()).alias("kept"),
    )


def _compute_baseline_costs(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the quantile of each log-perplexity, to two decimals, per language and ``pooled`` over all languages."""
    metrics = (
        scores.select("lang", *_METRICS)
        .dropna()
        .distinct()
        .unpivot("lang", _METRICS, "measure", "value")
    )
    groups = F.stack(F.lit(2), "lang", F.lit(False), F.lit(""), F.lit(True)).alias(
        "lang", "pooled"
    )
    costs = metrics.select(groups, "measure", F.round(F.log("value"), 2).alias("cost"))
    histogram = costs.groupBy("lang", "pooled", "measure", "cost").count()
    baselines = compute_histogram_quantiles(
        histogram,
        ["lang", "pooled", "measure"],
        "cost",
        "count",
        {"baseline": quantile},
    )
    return (
        baselines.groupBy("lang", "pooled", "count")
        .pivot("measure", list(_METRICS))
        .max("baseline")
    )
