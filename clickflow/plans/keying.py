"""Event sharding by user, with reports on partition skew and hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, query
from clickflow.functions.fields import sku, total
from clickflow.operators.ranking import most_frequent
from clickflow.operators.timeline import Timeline, running_row_number, running_max
from clickflow.schemas import EVENT_SCHEMA, extend_schema
from clickflow.session import truncate_lineage, new_work_dir
from clickflow.sources.tables import read_events, read_rows, read_table, table_path

NUM_SHARDS = 16

_KEYED_EVENT_SCHEMA = extend_schema(
    EVENT_SCHEMA, user_seq="long", out_of_order="boolean", shard_no="integer"
)

# With this many counters, the frequent-items sketch has an error below 0.1% of the row count.
_MAX_TRACKED_KEYS = 3000
_SUMMARY_GROUPS = 64


def shard_of(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(NUM_SHARDS)).cast("int")


@batch_job
def write_user_log(spark: SparkSession, events: str, target: str) -> None:
    """Write deduplicated events partitioned by user shard, with a per-user sequence number in arrival order.

    Each shard is a directory written by many tasks, so neither the 16 shards nor a hot user limit parallelism.
    """
    comparable_events = read_rows(spark, events, EVENT_SCHEMA).withColumn(
        "payload", F.map_entries("payload")
    )
    timeline = Timeline.of(
        comparable_events,
        ["user_id"],
        ["server_timestamp", "event_id"],
        drop_copies=True,
    )
    sequenced_events = timeline.add(
        user_seq=running_row_number(), reached=running_max(F.col("client_timestamp"))
    ).rows()
    keyed_events = sequenced_events.withColumns(
        {
            "payload": F.map_from_entries("payload"),
            "out_of_order": F.col("reached") > F.col("client_timestamp"),
            "shard_no": shard_of(F.col("user_id")),
        }
    )
    sorted_events = keyed_events.select(
        *_KEYED_EVENT_SCHEMA.names
    ).sortWithinPartitions("shard_no", "user_id", "user_seq")
    sorted_events.write.partitionBy("shard_no").parquet(target)


def read_user_log(spark: SparkSession, target: str) -> DataFrame:
    return read_rows(spark, target, _KEYED_EVENT_SCHEMA)


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Return each topic partition's load relative to the mean, and its most frequent key."""
    key_stats = messages.groupBy("topic_partition", "message_key").agg(
        F.count("*").alias("key_messages"),
        total(F.octet_length("message_value")).alias("value_bytes"),
    )
    partition_stats = key_stats.groupBy("topic_partition").agg(
        F.sum("key_messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("message_key").alias("distinct_keys"),
        most_frequent("message_key", "key_messages").alias("top_key"),
        F.max(
            F.when(F.col("message_key").isNotNull(), F.col("key_messages")).otherwise(0)
        ).alias("top_key_messages"),
    )
    partition_stats = truncate_lineage(partition_stats)
    return partition_stats.withColumn(
        "load_ratio",
        F.col("messages") / partition_stats.agg(F.avg("messages")).scalar(),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users, IP addresses and products with at least ``min_share`` of all rows, in one pass with bounded memory.

    All such keys are returned. Keys below 75% of that share are excluded, subject to the sketch's estimation error.
    """
    key_columns = {
        "user": F.col("user_id"),
        "address": F.col("ip_address"),
        "product": sku(),
    }
    share_threshold = 0.75 * min_share
    # Merge sketches in two stages so that no single task receives one from every input split.
    partial_sketches = (
        events.select(
            *(column.alias(kind) for kind, column in key_columns.items()),
            F.spark_partition_id().alias("split"),
        )
        .groupBy(F.col("split") % _SUMMARY_GROUPS)
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.expr(f"approx_top_k_accumulate(`{kind}`, {_MAX_TRACKED_KEYS})").alias(
                    kind
                )
                for kind in key_columns
            ),
        )
    )
    top_k = min(int(1 / share_threshold) + 1, _MAX_TRACKED_KEYS)
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {_MAX_TRACKED_KEYS}), {top_k})"
    )
    return (
        partial_sketches.unpivot("total_rows", list(key_columns), "key_kind", "summary")
        .groupBy("key_kind")
        .agg(F.sum("total_rows").alias("total_rows"), top_keys.alias("leaders"))
        .select(
            "key_kind",
            F.inline("leaders").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * share_threshold)
        )
    )


@query
def user_keyed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its user's shard and its per-user sequence number in arrival order."""
    target = new_work_dir(spark, "user_log")
    write_user_log(spark, table_path(data_dir, "shop_events"), target)
    return read_user_log(spark, target).select(
        "event_id", "user_id", "shard_no", "user_seq", "out_of_order"
    )


@query
def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew across topic partitions when messages are keyed by user."""
    return compute_partition_skew(read_table(spark, data_dir, "topic_messages"))


@query
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, IP addresses and products that are frequent enough to be hot keys."""
    return find_heavy_hitters(read_events(spark, data_dir))
