"""Tests for the corpus queries and pipeline on sample data, edge-case rows and empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.catalog import load_expected_sql
from clickflow.llm import queries
from clickflow.llm.__main__ import QUERIES
from clickflow.llm.dataflow import stored
from clickflow.llm.tables import TABLE_COLUMNS, read_corpus
from tests.llm.support import assert_matches_sql, documents
from tests.support import collect_sorted_rows

SQL_STATEMENT_NAMES = {
    "near_duplicate_documents": "near_duplicate_documents",
    "embedding_duplicates": "embedding_duplicates",
    "nearest_neighbours": "exact_neighbours",
    "license_notices": "exact_license_phrases",
}
ENTRY_POINTS = {"pipeline": corpus_pipeline.run, **QUERIES}


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty_dir(sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_COLUMNS:
        pq.write_table(
            pq.read_table(f"{sample}/{table}.parquet").slice(0, 0),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("name", SQL_STATEMENT_NAMES)
def test_query_matches_reference_sql(spark, sample, side_by_side, name):
    def check_query(name):
        expected_sql = load_expected_sql(QUERIES[name], SQL_STATEMENT_NAMES[name])
        assert_matches_sql(
            QUERIES[name](spark.newSession(), sample), expected_sql, sample
        )

    side_by_side(check_query)


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_empty_input_returns_no_rows(spark, empty_dir, side_by_side, name):
    assert (
        side_by_side(
            lambda name: ENTRY_POINTS[name](spark.newSession(), empty_dir).collect()
        )
        == []
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        read_corpus(spark, sample, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert predictions_df.filter("held_out").agg(F.avg(is_correct)).first()[0] > 0.98


def test_pipeline_stages_filter_expected_documents(spark, sample):
    sample_df = read_corpus(spark, sample, "documents")
    labels = read_corpus(spark, sample, "labels").collect()
    high_quality_ids, low_quality_ids = (
        {row.doc_id for row in labels if row.quality == quality} for quality in (1, 0)
    )
    text = (
        sample_df.filter(F.col("doc_id").isin(high_quality_ids))
        .orderBy(F.desc("n_chars"))
        .first()
        .text
    )
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, text),
        *[(-5, text, None, None)] * 2,
        (-4, text),
        (-3, f"{text} more"),
    ]
    docs_df, ids_by_stage = (
        documents(spark, edge_cases)
        .withColumn("lang", F.lit(None))
        .unionByName(sample_df, allowMissingColumns=True),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, sample))
        ids_by_stage[name] = {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        }
        assert name == "packing" or (tuple(docs_df.columns), docs_df.count()) == (
            TABLE_COLUMNS["documents"],
            len(ids_by_stage[name]),
        )

    assert (
        ids_by_stage["quality"]
        >= ids_by_stage["language"]
        > ids_by_stage["near_duplicates"]
        > ids_by_stage["mixing"]
        == ids_by_stage["packing"]
    )
    assert len(high_quality_ids & ids_by_stage["language"]) > 0.99 * len(
        high_quality_ids
    ) and len(low_quality_ids & ids_by_stage["quality"]) < 0.1 * len(low_quality_ids)
    assert [
        {doc_id for doc_id in ids_by_stage[name] if doc_id < 0}
        for name in ("language", "near_duplicates")
    ] == [{-5, -4, -3}, {-5}]
