"""Stateful streaming operators backed by Spark's state store: deduplication, time-slice buffering and sessionization.

A batch reads and writes only the state of its own keys. None of the operators drops late rows, so a job's result
does not depend on input order or micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from clickflow.functions.clock import integer_divide
from clickflow.operators.runs import RunRule
from clickflow.streaming.event_time import WATERMARK_COL
from clickflow.streaming.session_state import AggregationSpec

SLICE_COL = "slice_no"
COUNT_WEIGHT_COL = "tally"


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Deduplicate events by id, however far apart the duplicates arrive. Every id stays in state indefinitely."""
    return events.dropDuplicates(["event_id"])


def with_count_weights(events: DataFrame, counted: DataFrame) -> DataFrame:
    """Union raw ``events``, with a ``COUNT_WEIGHT_COL`` of 0, and the narrower ``counted``, deduplicated, with 1.

    Deduplication shuffles events by id, which spreads a key's events over too many partitions to pre-aggregate them
    before the next shuffle. Rows with the same id are identical, so duplicates do not affect min, max or set
    aggregates, and only the counted rows need deduplicating. The trade-off is a second scan of the source.
    """
    weighted_events = deduplicate_stream(counted).withColumn(COUNT_WEIGHT_COL, F.lit(1))
    return events.withColumn(COUNT_WEIGHT_COL, F.lit(0)).unionByName(
        weighted_events, allowMissingColumns=True
    )


def time_slice_index(timestamp_col: str, width_ms: int) -> Column:
    """Return the index of the time slice that contains the timestamp."""
    return integer_divide(F.col(timestamp_col), width_ms) - (
        F.col(timestamp_col) % width_ms < 0
    ).cast("int")


def accumulate_slice_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
    width_ms: int,
    reach: Column,
) -> DataFrame:
    """Emit all distinct rows seen so far for each key and time slice that a batch updates, with an ``is_new`` flag.

    Use in update mode. Each row is assigned to its own slice and to the one at offset ``reach``. This lets a job match
    each row to the nearest other row within ``width_ms`` regardless of arrival order, whereas a stream-stream join
    would produce all such pairs.
    """
    slice_index = time_slice_index(timestamp_col, width_ms)
    entry = F.struct(F.struct(*df.drop(*key_cols).columns).alias("row"), "batch")
    exploded = df.withColumn(
        SLICE_COL, F.explode(F.sequence(slice_index, slice_index + reach))
    ).withColumn("batch", F.current_timestamp())
    slices = exploded.groupBy(*key_cols, SLICE_COL).agg(
        F.sort_array(F.collect_set(entry)).alias("entries")
    )
    first_occurrences = F.filter(
        "entries", lambda x, i: ~x["row"].eqNullSafe(F.get("entries", i - 1)["row"])
    )
    is_new = (F.col("batch") == F.current_timestamp()).alias("is_new")
    return slices.select(*key_cols, SLICE_COL, F.inline(first_occurrences)).select(
        *key_cols, SLICE_COL, "row.*", is_new
    )


def sessionize_stream(
    events: DataFrame,
    rule: RunRule,
    forgets_closed: bool = False,
    since: str = "client_timestamp",
    last_batch_id: int | None = None,
) -> DataFrame:
    """Emit one row per key whose sessions change, with ordered arrays of its sessions ``before`` and ``after``.

    If the events come from ``with_timeout_watermark``, a session's ``is_closed`` becomes true once the watermark has
    passed its inactivity gap. Late events still extend or bridge closed sessions unless ``forgets_closed`` is set. In
    that case each closed session is emitted once, in ``after``, and evicted from state, and a late event starts a new
    session. For rows that cover a time interval, ``since`` names the start timestamp column. No input follows batch
    ``last_batch_id``, so the sessions of its keys are closed in that same batch.
    """
    has_watermark = WATERMARK_COL in events.columns
    aggregates = {
        name: measure.combine.__name__ for name, measure in rule.measures.items()
    }
    spec = AggregationSpec(
        rule.gap_ms,
        tuple(rule.split_by),
        aggregates,
        has_watermark,
        forgets_closed,
        last_batch_id,
    )
    bounds = F.col(since).alias("first_ts"), F.col("client_timestamp").alias("last_ts")
    measure_cols = (
        measure.value.alias(name) for name, measure in rule.measures.items()
    )
    projected = events.select(
        F.col(rule.key).alias("key"), "event_id", *bounds, *rule.split_by, *measure_cols
    )
    agg_exprs = (
        measure.combine(name).alias(name) for name, measure in rule.measures.items()
    )
    session_schema = (
        projected.groupBy(
            "first_ts", "last_ts", F.lit(False).alias("is_closed"), *rule.split_by
        )
        .agg(*agg_exprs)
        .schema
    )
    sessions_type = ArrayType(session_schema.toNullable())

    # The "clock" column is always null. It only carries the watermark metadata that Spark needs for timeouts.
    watermark_metadata = (
        events.schema[WATERMARK_COL].metadata if has_watermark else None
    )
    partial_schema = (
        StructType()
        .add("key", "string")
        .add("pieces", "binary")
        .add("clock", "long", metadata=watermark_metadata)
    )
    partials = projected.mapInArrow(spec.summarize, partial_schema)
    change_schema = (
        StructType()
        .add(rule.key, "string")
        .add("before", sessions_type)
        .add("after", sessions_type)
    )
    timeout = (
        GroupStateTimeout.EventTimeTimeout
        if has_watermark
        else GroupStateTimeout.NoTimeout
    )
    changes = partials.groupBy("key").applyInPandasWithState(
        spec.advance,
        StructType().add("change", change_schema),
        StructType().add("runs", sessions_type),
        "append",
        timeout,
    )
    return changes.select("change.*")


def array_sum(array_col: Column) -> Column:
    return F.aggregate(array_col, F.lit(0).cast("long"), lambda acc, x: acc + x)
