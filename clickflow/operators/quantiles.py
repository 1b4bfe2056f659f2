"""Exact quantiles of groups that are too large to hold in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.timeline import Timeline, running_sum
from clickflow.session import truncate_lineage


def compute_histogram_quantiles(
    histogram: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute the sum of ``count_col``, the named quantiles of ``value_col`` and ``extra_aggs`` for each key.

    ``histogram`` has one row for each non-null key and value. Quantile q of n sorted values lies at position
    q * (n - 1), interpolated linearly. The built-in ``percentile`` would keep all distinct values of a group
    in the memory of one task; here they are ranked by a running sum, which splits large groups.
    """
    histogram = truncate_lineage(histogram)
    ranked = (
        Timeline.of(histogram, key_cols, [value_col])
        .add(_reached=running_sum(F.col(count_col)))
        .rows()
    )
    group_sizes = histogram.groupBy(*key_cols).agg(F.sum(count_col).alias("_size"))

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (F.col("_reached") - F.col(count_col) <= rank) & (
            rank < F.col("_reached")
        )
        return F.max(F.when(contains_rank, F.col(value_col).cast("double")))

    def compute_quantile(probability: float) -> Column:
        rank = (F.col("_size") - 1) * probability
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        ranked.join(group_sizes, list(key_cols))
        .groupBy(*key_cols, "_size")
        .agg(
            *(
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            *extra_aggs
        )
        .withColumnRenamed("_size", count_col)
    )
