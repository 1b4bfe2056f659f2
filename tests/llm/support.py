"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import duckdb

from clickflow.llm.tables import TABLE_COLUMNS
from clickflow.sources.tables import create_local_df
from tests.support import assert_same_rows

SYLLABLES = {
    "aa": "ka ta ma na la ri ku so".split(),
    "bb": "sch ung ei ber keit ö zw pf".split(),
    "cc": "да не по ст ов ли ра ко".split(),
}


def prose(seed, words=200, lang="aa"):
    rng = Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3])))
        for _ in range(words)
    )


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, plus columns whose names the operators also use."""
    full_rows = [
        (*row, *(None, None, "aa", "web")[len(row) :], len(row[1] or ""))
        for row in rows
    ]
    return with_conflicting_columns(
        create_local_df(
            spark,
            full_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )


def with_conflicting_columns(df):
    names = "kept count score n_tokens domain epoch start length root depth host block label _salt _shard _text".split()
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in names if name not in df.columns)
    )


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, using naive union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert_same_rows(
            result.select(*expected.columns).collect(), expected.fetchall()
        )
