"""Compare each query with its reference SQL on sample and edge-case data, and run it on empty tables."""

import pytest

from clickflow.catalog import load_expected_sql, listed
from tests.support import assert_matches_sql, write_tables

QUERIES = listed("query")

# Reference SQL statements that omit a column with no fixed expected value.
PARTIAL_STATEMENTS = {
    "enrichment_stream": ("enrichment_stream_fields", "ingestion_timestamp"),
    "user_keyed_log": ("user_arrival_order", "shard_no"),
}
QUERIES_WITH_SQL = [
    name
    for name, query_fn in QUERIES.items()
    if load_expected_sql(query_fn) or name in PARTIAL_STATEMENTS
]


def compare_with_sql(spark, name, data_dir):
    statement_name, *ignored_columns = PARTIAL_STATEMENTS.get(name, [name])
    result_df = QUERIES[name](spark, str(data_dir)).drop(*ignored_columns)
    return assert_matches_sql(
        result_df, load_expected_sql(QUERIES[name], statement_name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, side_by_side, name):
    assert (
        side_by_side(
            lambda name: compare_with_sql(
                spark.newSession(), name, data_root / "sf0.01"
            )
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_key_splitting(
    at_scale, odd_dir, side_by_side, name
):
    assert side_by_side(lambda name: compare_with_sql(at_scale(), name, odd_dir)) > 0


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, side_by_side, name):
    rows = side_by_side(
        lambda name: QUERIES[name](spark.newSession(), empty_dir).collect()
    )
    assert len(rows) == (5 if name == "late_threshold_sweep" else 0)
