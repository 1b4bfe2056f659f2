"""Shared DataFrame helpers: materializing intermediate tables, filtering by id, and connected components."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickflow.llm.arrays import union_labels
from clickflow.operators.components import component_roots
from clickflow.operators.joins import fits_broadcast
from clickflow.operators.sizing import estimate_input_bytes
from clickflow.session import using_settings, new_work_dir

_SMALL_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 512 << 10
_SMALL_VALUE_BYTES = 16
_RESULT_BATCH_BYTES = 1 << 20
_LINKS_PER_TASK = 1_000_000
_SIEVE_WORDS = 1 << 19

# A single row can be megabytes, so have the writer check the row group size from the first row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Cap the batch size because sending a batch to Python keeps several copies in memory, all outside the JVM heap.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def stored(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared work directory so the result survives executor loss.

    Spark normally keeps upstream shuffle files until a later garbage collection. Set ``release_shuffles`` to free
    that disk space as soon as the table is written.
    """
    path = new_work_dir(rows.sparkSession, "table")
    with using_settings(
        rows.sparkSession,
        _ARROW_BATCH_CONF | (_SHUFFLE_CLEANUP_CONF if release_shuffles else {}),
    ):
        rows.write.options(**_TABLE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_to_rows(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Like ``mapInArrow``, but for a function that yields row tuples instead of record batches."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in function(batches):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, (str, bytes)) else _SMALL_VALUE_BYTES
                for value in row
            )
            if buffer_bytes > _RESULT_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return rows.mapInArrow(map_partition, schema)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition inputs with too few splits to use the available cores; return larger inputs unchanged."""
    input_bytes = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(n_partitions)
        if n_partitions > 1 and input_bytes < cores * _SMALL_SPLIT_BYTES
        else rows
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose id is in the single-column DataFrame ``ids``, or exclude them with ``left_anti``.

    Wide rows are shuffled only if ``ids`` is too large to broadcast. In that case a semi-join prefilters them with a
    Bloom filter. ``ids`` is scanned more than once.
    """
    if fits_broadcast(ids):
        return rows.join(F.broadcast(ids), ids.columns, how).select(*rows.columns)
    if how == "left_anti":
        return rows.join(ids, ids.columns, how).select(*rows.columns)
    # Use an inner join because Spark would push a semi-join below the Bloom filter.
    return (
        _apply_bloom_filter(rows, ids)
        .join(ids.distinct(), ids.columns)
        .select(*rows.columns)
    )


def _apply_bloom_filter(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Apply a fixed-size Bloom filter in which each id sets three bits of one word. There are no false negatives."""
    id_hash = F.xxhash64(*ids.columns)
    bit_positions = (
        F.shiftrightunsigned(id_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    word_idx = F.pmod(id_hash, F.lit(_SIEVE_WORDS)).alias("_word")
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = ids.groupBy(word_idx).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_idx).join(F.broadcast(bloom_filter), "_word")
    return joined.where(F.col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, compared column by column."""
    rows = rows.where(F.col(key).isNotNull())
    duplicate_ids = rows.groupBy(key).count().where(F.col("count") > 1).select(key)
    if duplicate_ids.isEmpty():
        return rows
    max_rows = (
        filter_by_ids(rows, duplicate_ids)
        .groupBy(key)
        .agg(F.max(F.struct(*rows.columns)).alias("row"))
    )
    return filter_by_ids(rows, duplicate_ids, "left_anti").unionByName(
        max_rows.select("row.*")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` should be a materialized DataFrame with two id columns. Each task first reduces its edges to star
    graphs, which leaves little work for the distributed steps.
    """
    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    return component_roots(
        edges.toDF("one", "other")
        .coalesce(n_partitions)
        .mapInArrow(_reduce_to_star_edges, "node long, root long")
    )


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while True:
        edge_chunks, n_edges = [], 0
        while n_edges < _LINKS_PER_TASK and (batch := next(batches, None)) is not None:
            edge_chunks.append(
                np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()], axis=1)
            )
            n_edges += batch.num_rows
        if not edge_chunks:
            return
        nodes, endpoints = np.unique(
            np.concatenate(edge_chunks).ravel(), return_inverse=True
        )
        roots = nodes[
            union_labels(np.arange(len(nodes)), endpoints[0::2], endpoints[1::2])
        ]
        yield pa.record_batch({"node": nodes, "root": roots})
