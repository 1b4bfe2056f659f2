"""Change data feed for the served profiles, used to keep an external key-value store in sync."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickflow.catalog import query, stream_job
from clickflow.functions.fields import map_size
from clickflow.plans.features import profile_expiry_ms
from clickflow.rules import MINUTE_MS, PROFILE_TTL_MS
from clickflow.schemas import PROFILE_CHANGE_SCHEMA, PROFILE_WRITE_SCHEMA
from clickflow.sources.tables import read_rows, read_table
from clickflow.streaming.event_time import (
    WATERMARK_COL,
    END_OF_INPUT_MS,
    with_timeout_watermark,
)
from clickflow.streaming.runtime import StreamRun, run_job_on_table
from clickflow.streaming.session_state import is_last_batch

_WRITE_DDL = "struct<written_ms: long, write_id: long, profile: string>"
_STATE_DDL = f"current {_WRITE_DDL}, is_served boolean, waiting array<struct<sync_ms: long, write: {_WRITE_DDL}>>"
_CHANGE_DDL = f"change struct<sync_ms: long, store_key: string, change_type: string, write: {_WRITE_DDL}>"


@stream_job
def feed_profile_changes(
    run: StreamRun, sync_every_ms: int = MINUTE_MS, until_ms: int | None = None
) -> None:
    """Read the profile write log and publish the inserted, updated, deleted and expired profiles at each sync.

    A sync is published once the watermark passes it. Writes that arrive later take effect at the next open sync.
    The last sync is the first at or after ``until_ms``; if that is unset, a final run continues until all profiles
    have expired.
    """
    last_batch_id = run.last_batch_id("feed_profile_changes")

    def ceil_to_sync(timestamp_ms: int) -> int:
        return -(-timestamp_ms // sync_every_ms) * sync_every_ms

    def update_profile_state(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current_write, is_served, pending_writes = (
            state.get if state.exists else (None, False, [])
        )
        pending_writes = dict(map(tuple, pending_writes))
        watermark_ms = state.getCurrentWatermarkMs()
        changes = []
        for pdf in pdf_iter:
            for write in (tuple(fields.values()) for fields in pdf["write"].values):
                sync_ms = ceil_to_sync(
                    max(write[0], watermark_ms) if watermark_ms else write[0]
                )
                pending_writes[sync_ms] = max(
                    write,
                    pending_writes.get(sync_ms, write),
                    key=lambda w: (w[0], w[1] or 0),
                )

        # Spark's watermark reflects the end of input one batch late, which would require another pass over every key.
        is_final_batch = is_last_batch(last_batch_id)
        effective_watermark_ms = END_OF_INPUT_MS if is_final_batch else watermark_ms
        pending_syncs = sorted(pending_writes, reverse=True)
        while candidate_syncs := pending_syncs[-1:] + (
            [ceil_to_sync(current_write[0] + PROFILE_TTL_MS + 1)] if is_served else []
        ):
            sync_ms = min(candidate_syncs)
            previous_write = current_write
            was_served = is_served
            if until_ms is not None and sync_ms > ceil_to_sync(until_ms):
                break
            if sync_ms >= effective_watermark_ms:
                state.setTimeoutTimestamp(max(sync_ms, 1))
                break
            if sync_ms in pending_writes and (
                (write := pending_writes.pop(pending_syncs.pop()))[:2]
                > (current_write or ())[:2]
            ):
                current_write = write
            is_served = (
                current_write[2] is not None
                and sync_ms <= current_write[0] + PROFILE_TTL_MS
            )
            if is_served and current_write is not previous_write:
                changes.append(
                    (
                        sync_ms,
                        key[0],
                        "update" if was_served else "insert",
                        current_write,
                    )
                )
            elif was_served and not is_served:
                changes.append(
                    (
                        sync_ms,
                        key[0],
                        "delete" if current_write[2] is None else "expire",
                        current_write,
                    )
                )
        if is_final_batch:
            state.remove()
        else:
            state.update((current_write, is_served, list(pending_writes.items())))
        if changes:
            yield pd.DataFrame({"change": changes})

    profile_json = F.when(map_size("hash_fields") > 0, F.to_json("hash_fields")).alias(
        "profile"
    )
    writes = run.rows(PROFILE_WRITE_SCHEMA).select(
        "store_key", "written_ms", "write_id", profile_json
    )
    watermarked = with_timeout_watermark(
        run, writes, kept=F.col("written_ms").isNotNull(), clock=F.col("written_ms")
    )
    # Spark converts every column to pandas separately for each key, and timestamps are by far the most expensive.
    # This column only carries the watermark metadata that Spark needs for timeouts, so a numeric type is enough.
    watermark_micros = F.unix_micros(WATERMARK_COL).alias(
        WATERMARK_COL, metadata=watermarked.schema[WATERMARK_COL].metadata
    )
    projected_writes = watermarked.select(
        "store_key",
        F.struct("written_ms", "write_id", "profile").alias("write"),
        watermark_micros,
    )
    grouped_by_key = projected_writes.groupBy("store_key")
    changes = grouped_by_key.applyInPandasWithState(
        update_profile_state,
        _CHANGE_DDL,
        _STATE_DDL,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    is_served = F.col("change_type").isin("insert", "update")
    serving_columns = {
        "hash_fields": F.when(is_served, F.from_json("profile", "map<string, string>")),
        "expires_at": F.when(is_served, profile_expiry_ms(F.col("written_ms"))),
    }
    changes = changes.select("change.*", "change.write.*").withColumns(serving_columns)
    run.publish("feed_profile_changes", changes.select(*PROFILE_CHANGE_SCHEMA.names))


def read_profile_changes(spark: SparkSession, target: str) -> DataFrame:
    changes = read_rows(spark, target, PROFILE_CHANGE_SCHEMA).withColumnRenamed(
        "hash_fields", "field_count"
    )
    return changes.withColumn("field_count", F.array_size(F.map_keys("field_count")))


@query
def profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changes published by the feed, up to and including the sync that covers the last write."""
    last_write_ms = (
        read_table(spark, data_dir, "profile_writes")
        .agg(F.max("written_ms"))
        .first()[0]
    )
    target = run_job_on_table(
        feed_profile_changes,
        spark,
        data_dir,
        "profile_writes",
        final=True,
        until_ms=last_write_ms,
    )
    return read_profile_changes(spark, target)
