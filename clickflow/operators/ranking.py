"""Top-N ranking helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so a hot key shuffles at most ``n`` rows from each map task.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
    )
    return ranked.filter(F.col(rank_col) <= n)


def top_n_overall(
    df: DataFrame, order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in the column ``place``, without a full global sort."""
    return (
        df.orderBy(*order_cols)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_cols)))
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(
        F.when(
            F.col(value_col).isNotNull(),
            F.struct((-F.col(count_col)).alias("rarity"), value_col),
        )
    )[value_col]
