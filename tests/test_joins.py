"""Tests for skewed joins, where one hot key accounts for a third of all rows."""

import pytest
from pyspark.sql import functions as F

from clickflow.models import recommendations
from clickflow.operators import joins
from clickflow.plans import stock
from clickflow.schemas import PRODUCT_SCHEMA
from tests.support import event, frame, get_physical_plan, collect_sorted_rows

NUM_ROWS = 6000


@pytest.fixture
def shuffling(at_scale):
    session = at_scale()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_key_and_matches_unsalted_join(shuffling, how):
    skewed_df = shuffling.range(NUM_ROWS).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.nullif("id", F.lit(1)))
    )
    lookup_df = shuffling.range(NUM_ROWS // 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = joins.look_up(skewed_df, lookup_df, ["key"], "id", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df.filter("key = 0")) < 0.5


def test_small_lookup_table_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.look_up(spark.range(10**12), spark.range(9), ["id"], "id")
    )


@pytest.mark.parametrize("module", [stock, recommendations])
def test_hot_product_join_is_spread_across_tasks(shuffling, monkeypatch, module):
    def look_up_spy(df, lookup_df, join_keys, *args):
        joined_df = joins.look_up(df, lookup_df, join_keys, *args)
        *hot_key, row_count = (
            df.groupBy(*join_keys).count().orderBy(F.desc("count")).first()
        )
        if row_count >= NUM_ROWS // 3:
            task_shares.append(
                largest_task_share(
                    joined_df.filter(F.col(join_keys[-1]) == hot_key[-1])
                )
            )
        return joined_df

    task_shares = []
    monkeypatch.setattr(module, "look_up", look_up_spy)
    shuffling.conf.unset("spark.clickflow.hotKeys.minChunkRows")
    products = ["hot" if i % 3 == 0 else f"p{i % 500}" for i in range(NUM_ROWS)]
    events = [
        event(i, "add_to_cart", user_id=f"u{i}", sku=sku, quantity="1")
        for i, sku in enumerate(products)
    ]
    if module is stock:
        stock.find_stockouts(
            frame(shuffling, events),
            frame(shuffling, [{"sku": "hot", "opening_stock": 5}], PRODUCT_SCHEMA),
        )
    else:
        recommendations.recommend(frame(shuffling, events), count=1)
    assert task_shares and max(task_shares) < 0.75
