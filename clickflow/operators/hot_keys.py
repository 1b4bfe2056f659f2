"""Detection of hot keys that are too large for one task, and of the boundaries at which to split them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickflow.operators.sizing import estimate_input_bytes
from clickflow.session import cached

CHUNK_ROWS_SETTING = "spark.clickflow.hotKeys.minChunkRows"
_DEFAULT_CHUNK_ROWS = 32_768
_BYTES_PER_ROW = 256
_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class HotKeySplitPlan:
    """``holds_row`` is true for rows with a hot key; ``chunk`` is the chunk index, non-decreasing in sort order per key."""

    holds_row: Column
    chunk: Column


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> HotKeySplitPlan | None:
    """Return a plan that splits every hot key into chunks of consecutive rows, or None if there are no hot keys.

    A chunk is about a quarter of an average shuffle partition, so the number of hot keys and boundaries is
    bounded by the partition count, regardless of data size. A small random sample affects only partitioning:
    the boundaries are embedded in the plan as literals, and results do not depend on which are chosen.
    """
    conf = df.sparkSession.conf
    min_chunk_rows = int(conf.get(CHUNK_ROWS_SETTING, str(_DEFAULT_CHUNK_ROWS)))
    if estimate_input_bytes(df) < min_chunk_rows * _BYTES_PER_ROW:
        return None

    key_hash = F.xxhash64(F.lit(0), *key_cols)
    sort_key = F.struct(key_hash.alias("key_hash"), *order_cols)
    sample_fraction = min(1.0, _SAMPLES_PER_CHUNK / min_chunk_rows)
    with cached(
        df.sample(fraction=sample_fraction, seed=0).select(sort_key.alias("place"))
    ) as samples:
        max_chunks = _CHUNKS_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        boundaries = _compute_chunk_boundaries(
            samples,
            max(int(min_chunk_rows * sample_fraction), samples.count() // max_chunks),
        ).collect()
    if not boundaries:
        return None

    boundaries.sort(key=lambda row: (row.key_hash, row.probe_no))
    boundary_array = F.from_json(
        F.lit(f"[{','.join(row.place for row in boundaries)}]"),
        ArrayType(samples.schema[0].dataType),
    )
    return HotKeySplitPlan(
        key_hash.isin({row.key_hash for row in boundaries}),
        _find_chunk_index(sort_key, boundary_array, len(boundaries)),
    )


def _compute_chunk_boundaries(samples: DataFrame, samples_per_chunk: int) -> DataFrame:
    """Return one boundary per chunk of each key's samples, downsampling so a task sorts only a few rows per chunk."""
    step = min(samples_per_chunk, _SAMPLES_PER_CHUNK)
    sample_number = F.row_number().over(
        Window.partitionBy("place.key_hash").orderBy("place")
    )
    return (
        samples.sample(fraction=step / samples_per_chunk, seed=1)
        .select(
            "place.key_hash",
            sample_number.alias("probe_no"),
            F.to_json("place").alias("place"),
        )
        .filter(F.col("probe_no") % step == 0)
    )


def _find_chunk_index(
    sort_key: Column, boundaries: Column, num_boundaries: int
) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``sort_key``, using binary search."""
    strides = [1 << power for power in reversed(range(num_boundaries.bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
