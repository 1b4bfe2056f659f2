"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read back by the next
stage. All stages but the last return the ``documents`` schema: extra columns and rows with a null id are dropped, and
rows are deduplicated by id. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.dataflow import deduplicate_by_id, stored, filter_by_ids
from clickflow.llm.language_id import identify_languages, train_language_model
from clickflow.llm.mixing import mix_sources
from clickflow.llm.near_duplicates import find_near_duplicates
from clickflow.llm.packing import pack_examples
from clickflow.llm.quality import classify_quality
from clickflow.llm.queries import TRAINING_RECIPE
from clickflow.llm.tables import TABLE_COLUMNS, read_corpus, read_trusted_ids

MIN_LANGUAGE_SCORE = 0.5

# Use a single epoch so that mixing does not reintroduce duplicates after the deduplication stage.
PIPELINE_RECIPE = replace(TRAINING_RECIPE, share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or an excessively high perplexity for their language."""
    docs = _deduplicate_documents(docs)
    return _filter_to_selected_docs(
        docs, classify_quality(docs, read_trusted_ids(spark, sf_dir)).filter("kept")
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to each document's predicted language, and drop documents scoring below ``MIN_LANGUAGE_SCORE``.

    If no document has a language label, no model can be trained, and only documents without letters are dropped.
    """
    docs = _deduplicate_documents(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(docs, model, keep=docs.columns).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    docs = _deduplicate_documents(docs)
    return _filter_to_selected_docs(
        docs, find_near_duplicates(docs, words=5, threshold=0.8).filter("kept")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep 80% of the tokens by downsampling the sources that most exceed their mixture weight."""
    docs = _deduplicate_documents(docs)
    return _filter_to_selected_docs(docs, mix_sources(docs, PIPELINE_RECIPE))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk with its token ids and position."""
    return pack_examples(_deduplicate_documents(docs)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*TABLE_COLUMNS["documents"]), "doc_id")


def _filter_to_selected_docs(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return filter_by_ids(docs, stored(selected_docs.select("doc_id")))
