"""Size checks for choosing between a cheap plan for small inputs and a plan that is safe at any scale."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import truncate_lineage, using_settings

BROADCAST_BYTES_SETTING = "spark.clickflow.broadcast.maxBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from file listings alone. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def limit_shuffle_partitions(
    df: DataFrame, num_batches: int = 1
) -> AbstractContextManager[None]:
    """Within a ``with`` block, cap shuffle partitions at the number of cores or input splits, whichever is larger.

    Spark coalesces the partitions of a batch query automatically, but not streaming state partitions. Each of those
    adds overhead to every micro-batch, so if ``df`` arrives in ``num_batches`` batches, only one batch's splits count.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // num_batches // _MIN_SPLIT_BYTES,
    )
    return using_settings(
        spark, {conf_key: str(min(int(spark.conf.get(conf_key)), max_partitions))}
    )


def get_target_parallelism(df: DataFrame) -> int | None:
    """Return the task count for expensive per-row work if the input has too few splits, otherwise None."""
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return num_tasks if num_tasks > 2 * (input_bytes // _MIN_SPLIT_BYTES + 1) else None


def repartition_small_input(df: DataFrame) -> DataFrame:
    num_tasks = get_target_parallelism(df)
    return df.repartition(num_tasks) if num_tasks else df


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes that a join may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def choose_join_hint(df: DataFrame) -> str:
    """Return the join hint for ``df``: broadcast only if its size, measured over all rows, is within the threshold.

    Larger inputs use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    size_bytes = (
        df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    return (
        "broadcast"
        if size_bytes <= get_broadcast_threshold(df.sparkSession)
        else "merge"
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and apply a join hint based on its measured size."""
    materialized = truncate_lineage(df)
    return materialized.hint(choose_join_hint(materialized))
