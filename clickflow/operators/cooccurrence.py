"""Exact top-N co-occurring items for each item, with no limit on group size.

Pair generation is quadratic in group size, so large groups, such as a crawler that saw the whole catalog, are
never expanded into item pairs, however many there are. Each item gets a list of its large groups instead:

- Pairs that also share a small group are generated from it, and their shared large groups are added to the count.
- For pairs that share only large groups, items with equal lists form an equivalence class. Only the smallest
  few items of each class can reach the top N, so classes are compared rather than items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.joins import look_up
from clickflow.operators.ranking import top_n_per_group
from clickflow.session import truncate_lineage

LARGE_GROUP_MIN_ITEMS = 1024
_ITEMS_PER_BLOCK = 128


def find_top_cooccurring_items(
    memberships: DataFrame,
    n: int,
    min_shared: int,
    large_group_min_items: int = LARGE_GROUP_MIN_ITEMS,
) -> DataFrame:
    """Return each item's top ``n`` partners, ordered by shared group count descending, then partner ascending.

    ``memberships`` has the non-null columns ``group`` and ``item``; duplicate rows are ignored. The result
    has ``item``, ``partner``, ``shared``, ``place``, and the two items' ``item_groups`` and ``partner_groups``.
    """
    members = memberships.select("group", "item").distinct()
    support = (
        members.groupBy("item")
        .agg(F.count("*").alias("item_groups"))
        .filter(F.col("item_groups") >= min_shared)
    )
    members = truncate_lineage(
        _with_group_sizes(truncate_lineage(members.join(support, "item")))
    )
    large_groups_by_item = members.filter(
        F.col("size") >= large_group_min_items
    ).groupBy("item")
    large_group_lists = truncate_lineage(
        large_groups_by_item.agg(F.sort_array(F.collect_list("group")).alias("giants"))
    )
    candidates = (
        _add_large_group_counts(
            _count_shared_groups(
                members.filter(F.col("size") < large_group_min_items), 1
            ),
            large_group_lists,
        )
        .unionByName(_find_large_group_candidates(large_group_lists, n, min_shared))
        .filter(F.col("shared") >= min_shared)
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )

    support = members.select("item", "item_groups").distinct()
    top_partners = top_n_per_group(
        candidates, ["item"], [F.desc("shared"), "partner"], n
    )
    return top_partners.join(support, "item").join(
        support.toDF("partner", "partner_groups"), "partner"
    )


def _with_group_sizes(members: DataFrame) -> DataFrame:
    return look_up(
        members,
        members.groupBy("group").agg(F.count("*").alias("size")),
        ["group"],
        "item",
    )


def _count_shared_groups(members: DataFrame, min_shared: int) -> DataFrame:
    """Count the groups shared by each item pair, emitting the pair in both directions.

    Each group is split into blocks, and the unit of work is a pair of blocks, so no single task holds or
    self-joins a whole large group. Pair counts are partially aggregated map-side, before the shuffle.
    """
    last_block = F.floor((F.col("size") - 1) / _ITEMS_PER_BLOCK)
    members_with_block = members.filter(F.col("size") > 1).withColumn(
        "block", F.pmod(F.xxhash64("item"), last_block + 1)
    )
    blocks = members_with_block.groupBy("group", "block", "size").agg(
        F.collect_list("item").alias("items")
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pairs = (
        blocks.withColumn("other_block", F.explode(F.sequence("block", last_block)))
        .join(
            blocks.drop("size").toDF("group", "other_block", "other_items"),
            ["group", "other_block"],
        )
        .repartition(num_partitions, "group", "block", "other_block")
    )
    pair_counts = (
        block_pairs.withColumn("one", F.explode("items"))
        .withColumn("other", F.explode("other_items"))
        .filter(
            (F.col("block") < F.col("other_block")) | (F.col("one") < F.col("other"))
        )
        .groupBy(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    return pair_counts.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("item", "partner"),
        "shared",
    )


def _add_large_group_counts(
    pairs: DataFrame, large_group_lists: DataFrame
) -> DataFrame:
    large_group_count = F.zeroifnull(
        F.array_size(F.array_intersect("giants", "partner_giants"))
    )
    joined = pairs.join(large_group_lists, "item", "left").join(
        large_group_lists.toDF("partner", "partner_giants"), "partner", "left"
    )
    return joined.select(
        "item", "partner", (F.col("shared") + large_group_count).alias("shared")
    )


def _find_large_group_candidates(
    large_group_lists: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Find each item's top partners by large groups only. Keep ``n + 1`` per class, as one may be the item itself."""
    large_group_lists = large_group_lists.filter(F.size("giants") >= min_shared)
    classes = large_group_lists.groupBy("giants").agg(F.min("item").alias("kind"))
    items = large_group_lists.join(classes, "giants").select("item", "kind")
    overlaps = _count_shared_groups(
        _with_group_sizes(
            classes.select("kind", F.explode("giants")).toDF("item", "group")
        ),
        min_shared,
    )
    overlaps = overlaps.union(classes.select("kind", "kind", F.size("giants"))).toDF(
        "kind", "partner_kind", "shared"
    )
    representatives = top_n_per_group(
        items.toDF("partner", "partner_kind"), ["partner_kind"], ["partner"], n + 1
    ).drop("place")
    top_partners = top_n_per_group(
        overlaps.join(representatives, "partner_kind"),
        ["kind"],
        [F.desc("shared"), "partner"],
        n + 1,
    )
    return (
        items.join(top_partners, "kind")
        .filter(F.col("item") != F.col("partner"))
        .select("item", "partner", "shared")
    )
