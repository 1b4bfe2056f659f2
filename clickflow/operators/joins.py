"""Joins that tolerate arbitrarily skewed keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StringType

from clickflow.operators.sizing import get_broadcast_threshold

_ROW_OVERHEAD_BYTES = 16
_MIN_HOT_ROWS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, measured over all rows, is within the broadcast threshold."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            is_string_or_binary = isinstance(field.dataType, (StringType, BinaryType))
            row_bytes += F.zeroifnull(
                F.octet_length(
                    field.name
                    if is_string_or_binary
                    else F.col(field.name).cast("string")
                )
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def look_up(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one or a few rows per key, using a broadcast join if it fits and a salted join otherwise.

    Both sides may be read twice, so they should be materialized or cheap to recompute.
    """
    if fits_broadcast(lookup_table):
        return df.join(F.broadcast(lookup_table), list(join_keys), how)
    return salted_join(df, lookup_table, join_keys, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    demand: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` by ``salt_by`` and replicates their ``lookup_table`` rows.

    ``demand`` names a ``lookup_table`` column with each key's row count in ``df``, which avoids recounting. At most
    four hot key hashes are collected per shuffle partition; any other key fills under a quarter of a partition.
    """
    max_hot_keys = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"xxhash64({', '.join(join_keys)})"
    counts = (
        lookup_table.selectExpr(key_hash, f"{demand} AS count")
        if demand
        else df.groupBy(F.expr(key_hash)).count()
    )
    hot_keys = (
        counts.filter(F.col("count") > _MIN_HOT_ROWS)
        .orderBy(F.desc("count"))
        .limit(max_hot_keys)
        .collect()
    )

    # Salt counts are rounded up to powers of two, so a few set lookups determine the count for any key.
    rows_per_salt = max(
        _MIN_HOT_ROWS, sum(count for _, count in hot_keys) // max_hot_keys
    )
    hashes_by_power = defaultdict(list)
    for hash_value, count in hot_keys:
        hashes_by_power[((count - 1) // rows_per_salt).bit_length()].append(
            f"{hash_value}L"
        )
    cases = (
        F.when(F.expr(f"{key_hash} IN ({', '.join(hashes)})"), 1 << power)
        for power, hashes in hashes_by_power.items()
    )
    num_salts = F.coalesce(*cases, F.lit(1)).cast("long")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = lookup_table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
