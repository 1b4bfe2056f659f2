"""Test the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest

from clickflow.catalog import listed
from clickflow.plans.keying import write_user_log
from clickflow.serving.sessions import events_of_user
from clickflow.session import truncate_lineage, get_shared_dir
from clickflow.sources.tables import read_table, table_path
from clickflow.streaming.ingest import requests_to_messages, enriched
from tests.support import get_physical_plan

QUERIES = listed("query")


def test_product_counts_prune_columns_and_preaggregate_before_single_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(QUERIES["product_metrics_1m"](spark, odd_dir))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert (
        re.sub(r"#\w+", "", scanned_columns)
        == "event_type,client_timestamp,user_agent,payload"
    )
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_bot_filter_lowercases_user_agent_once_and_allows_predicate_pushdown(
    spark, odd_dir
):
    plan = get_physical_plan(QUERIES["session_search_intent"](spark, odd_dir))
    assert plan.count("lower(") == 1
    assert "EqualTo(event_type,search)" in plan


def test_ingestion_parses_each_message_once_in_jvm_without_shuffle(spark, odd_dir):
    enrichment_plan = get_physical_plan(
        enriched(read_table(spark, odd_dir, "topic_messages"), classify_agents=True)
    )
    collector_plan = get_physical_plan(
        requests_to_messages(read_table(spark, odd_dir, "collector_requests"))
    )
    assert enrichment_plan.count("from_json(") == collector_plan.count("parseJson") == 1
    assert not re.search("Exchange|Python", enrichment_plan + collector_plan)


def test_session_timeline_deduplicates_without_extra_shuffle(spark, odd_dir):
    assert (
        get_physical_plan(QUERIES["duplicate_checkouts"](spark, odd_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_range_lookup_uses_equi_join_with_sort_merge_for_large_lookup_table(
    spark, at_scale, odd_dir
):
    assert "BroadcastHashJoin" in get_physical_plan(
        QUERIES["country_by_ip_range"](spark, odd_dir)
    )
    large_table_plan = get_physical_plan(
        QUERIES["country_by_ip_range"](at_scale(), odd_dir)
    )
    assert "SortMergeJoin" in large_table_plan and "Broadcast" not in large_table_plan


def test_latest_write_per_key_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES["profile_serving_view"](spark, odd_dir)),
    )


def test_user_event_lookup_prunes_to_single_shard(spark, odd_dir, tmp_path):
    target = str(tmp_path / "log")
    write_user_log(spark, table_path(odd_dir, "shop_events"), target)
    assert re.search(
        r"PartitionFilters: \[.*shard_no#\d+ = \d+",
        get_physical_plan(events_of_user(spark, target, "ann")),
    )


def test_truncate_lineage_uses_configured_checkpoint_dir(spark):
    assert truncate_lineage(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
