"""Mergeable, bounded-size sketches for approximate distinct counts and quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14

# Rank error below 0.1% in about 100 KB.
_KLL_SIZE = 4096


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION)


def quantile_sketch(column: str) -> Column:
    return F.kll_sketch_agg_double(column, _KLL_SIZE)


def merged_quantile_sketch(sketches: str) -> Column:
    return F.kll_merge_agg_double(sketches, _KLL_SIZE)


def sketch_quantile(sketch: str, quantile: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(quantile))
