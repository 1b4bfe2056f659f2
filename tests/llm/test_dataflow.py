"""Tests for the DataFrame transformations shared by the operators."""

from pyspark.sql import functions as F

from clickflow.llm import dataflow
from clickflow.llm.licenses import scan_licenses
from clickflow.sources.tables import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import get_physical_plan, collect_sorted_rows


def test_bloom_filter_prunes_rows_before_shuffle_join_without_false_negatives(
    at_scale, monkeypatch
):
    monkeypatch.setattr(dataflow, "_SIEVE_WORDS", 512)
    spark = at_scale()
    df = spark.range(-10_000, 10_000)
    ids_df = spark.range(-10_000, 10_000, 10)
    assert (
        ids_df.count()
        < dataflow._apply_bloom_filter(df, ids_df).count()
        < 1.3 * ids_df.count()
    )
    filtered_df = dataflow.filter_by_ids(df, ids_df.union(ids_df))
    assert get_physical_plan(filtered_df).index("SortMergeJoin") < get_physical_plan(
        filtered_df
    ).index("BroadcastHashJoin")
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(ids_df)


def test_connected_components_span_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(dataflow, "_LINKS_PER_TASK", 50)
    edges = [(i * 37 % 211, (i + 1) * 37 % 211) for i in range(210) if i % 70]
    components_df = dataflow.find_connected_components(
        dataflow.stored(create_local_df(spark, edges, "a long, b long").repartition(5))
    )
    expected = {
        node: root
        for node, root in reference_connected_components(range(211), edges).items()
        if node != root
    }
    assert dict(components_df.collect()) == expected


def test_deduplicate_by_id_keeps_greatest_row(spark):
    df = create_local_df(
        spark,
        [(1, None), (1, "b"), (1, "a"), (2, None), (None, "c")],
        "id long, text string",
    )
    assert collect_sorted_rows(dataflow.deduplicate_by_id(df, "id")) == [
        (1, "b"),
        (2, None),
    ]


def test_operator_tolerates_invalid_utf8(spark):
    # The text is corrupted on purpose.
    corrupt_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.lit(b"\xff\xfe cc by").cast("string").alias("text"),
    )
    assert scan_licenses(corrupt_df).first().n_words == 3
