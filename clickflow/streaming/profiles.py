"""Feature store for client session profiles with a sliding two-hour TTL.

A profile describes the session's latest run of activity. Earlier runs are retained in state because an out-of-order
event can still bridge the inactivity gap between two runs and merge them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query, stream_job
from clickflow.functions.fields import (
    EVENT_ORDER,
    map_size,
    is_type,
    search_query,
    sku,
    with_event_order,
)
from clickflow.operators.events import last_arrival
from clickflow.operators.runs import Measure, RunRule
from clickflow.plans.features import (
    PROFILE_EXPIRY_GAP_MS,
    profile_expiry_ms,
    select_profile_events,
    build_profile_rule,
)
from clickflow.plans.profiles import WRITE_ORDER, last_writes
from clickflow.rules import SEARCH
from clickflow.schemas import PROFILE_WRITE_SCHEMA
from clickflow.sinks.keyed import IS_DELETED_COL, KeyedTable, AggregateTable
from clickflow.sources.tables import read_events
from clickflow.streaming.carts import cart_lines, cart_measures
from clickflow.streaming.event_time import read_on_time_events
from clickflow.streaming.runtime import StreamRun, run_job_on_table, run_job_on_events
from clickflow.streaming.state import (
    COUNT_WEIGHT_COL,
    array_sum,
    deduplicate_stream,
    sessionize_stream,
    with_count_weights,
)


@stream_job
def keep_session_profiles(run: StreamRun) -> None:
    """Maintain the user, activity, purchase flag and category affinity of each client session."""

    def build_profile_columns(run_rows: Column) -> dict[str, Column]:
        category_views = F.filter(
            run_rows, lambda row: row["viewed_category"].isNotNull()
        )
        category_sort_keys = F.transform(
            category_views,
            lambda row: F.struct(
                -row["event_count"], row["viewed_category"].alias("name")
            ),
        )
        return {
            "user_id": F.array_max(run_rows["last_user"])["value"],
            "event_count": array_sum(run_rows["event_count"]),
            "is_purchased": F.array_max(run_rows["is_purchased"]),
            "last_activity_timestamp": run_rows[0]["last_ts"],
            "affinity_category": F.array_min(category_sort_keys)["name"],
        }

    changes = _build_latest_run_changelog(
        deduplicate_stream(select_profile_events(read_on_time_events(run))),
        build_profile_rule(),
        build_profile_columns,
    )
    run.keep("keep_session_profiles", changes, profiles_table(run.spark, run.target))


@stream_job
def keep_session_features(run: StreamRun) -> None:
    """Maintain the search intent and cart status of each client session."""

    def build_feature_columns(run_rows: Column) -> dict[str, Column]:
        latest_values = {
            name: run_rows[0][name]["value"] for name in ("last_query", "last_sku")
        }
        return {
            "searches": run_rows[0]["searches"],
            **latest_values,
            "cart_lines": cart_lines(run_rows[0]),
        }

    measures = {
        "searches": Measure(
            is_type(SEARCH).cast("int") * F.col(COUNT_WEIGHT_COL), F.sum
        ),
        "last_query": Measure(with_event_order(F.col("query")), F.max),
        "last_sku": Measure(with_event_order(F.col("sku")), F.max),
        **cart_measures(),
    }
    search_text = F.when(is_type(SEARCH), search_query()).alias("query")
    events = read_on_time_events(run).select(
        "session_id", *EVENT_ORDER, "event_type", search_text, sku().alias("sku")
    )
    weighted_events = with_count_weights(
        events, counted=events.filter(is_type(SEARCH)).drop("query", "sku")
    )
    changes = _build_latest_run_changelog(
        weighted_events,
        RunRule("session_id", PROFILE_EXPIRY_GAP_MS, measures),
        build_feature_columns,
    )
    run.keep("keep_session_features", changes, features_table(run.spark, run.target))


def _build_latest_run_changelog(
    events: DataFrame,
    rule: RunRule,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Build a changelog that deletes the previous row and inserts the new row of each changed session.

    ``build_columns`` receives the rows of the session's latest run as an array.
    """
    before_and_after = F.stack(
        F.lit(2), "before", F.lit(True), "after", F.lit(False)
    ).alias("runs", IS_DELETED_COL)
    changes = (
        sessionize_stream(events, rule)
        .select("session_id", before_and_after)
        .filter(F.size("runs") > 0)
    )
    changes = changes.withColumn(
        "runs",
        F.filter(
            "runs", lambda row: row["first_ts"] == F.element_at("runs", -1)["first_ts"]
        ),
    )
    columns = {
        **build_columns(F.col("runs")),
        "expires_at": profile_expiry_ms(F.col("runs")[0]["last_ts"]),
    }
    return changes.withColumns(columns).select("session_id", *columns, IS_DELETED_COL)


def profiles_table(spark: SparkSession, target: str) -> KeyedTable:
    return _expiring_table(spark, f"{target}/session_profiles")


def features_table(spark: SparkSession, target: str) -> KeyedTable:
    return _expiring_table(spark, f"{target}/session_features")


def _expiring_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table bucketed by expiry time, so serving reads can skip buckets of expired profiles."""
    return KeyedTable(
        spark, path, ["session_id"], "expires_at", looked_up_by="session_id"
    )


def read_profiles(spark: SparkSession, target: str, now_ms: Column | int) -> DataFrame:
    """Read all stored profiles and flag whether each is still active at ``now_ms``."""
    return (
        profiles_table(spark, target)
        .current()
        .withColumn("is_active", F.col("expires_at") >= now_ms)
    )


@stream_job
def apply_profile_writes(run: StreamRun) -> None:
    """Apply a log of full-profile upserts and deletes to a keyed store, tolerating out-of-order arrival."""
    store = profile_store(run.spark, run.target)
    run.keep(
        "apply_profile_writes",
        run.rows(PROFILE_WRITE_SCHEMA),
        store,
        last_writes,
        has_state=False,
    )


def profile_store(spark: SparkSession, target: str) -> AggregateTable:
    """Return the table of latest writes per key. Tombstones are retained so an older write cannot undo a delete."""
    latest_value_aggs = dict.fromkeys(
        [*WRITE_ORDER, "hash_fields"],
        lambda name: F.max_by(name, F.struct(*WRITE_ORDER)),
    )
    return AggregateTable(
        spark,
        f"{target}/profile_store",
        ["store_key"],
        latest_value_aggs,
        "written_ms",
        looked_up_by="store_key",
    )


def with_status(current_writes: DataFrame, now_ms: Column | int) -> DataFrame:
    """Add ``status`` ('deleted', 'expired' or 'active' at ``now_ms``), ``expires_at`` and ``field_count``."""
    is_deleted = map_size("hash_fields") == 0
    expires_at = profile_expiry_ms(F.col("written_ms"))
    return current_writes.withColumns(
        {
            "status": F.when(is_deleted, "deleted")
            .when(expires_at < now_ms, "expired")
            .otherwise("active"),
            "expires_at": F.when(~is_deleted, expires_at),
            "field_count": map_size("hash_fields"),
        }
    )


def read_store_status(spark: SparkSession, target: str) -> DataFrame:
    """Read the status of every key as of the store's latest write."""
    store = profile_store(spark, target)
    statuses = with_status(
        store.current(), store.read().agg(F.max("written_ms")).scalar()
    )
    return statuses.select(
        "store_key", "write_id", "status", "expires_at", "field_count"
    )


@query
def session_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of each client session after processing the entire stream."""
    target = run_job_on_events(keep_session_profiles, spark, data_dir)
    return read_profiles(spark, target, last_arrival(read_events(spark, data_dir)))


@query
def session_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search intent and cart status of each client session after processing the entire stream."""
    return features_table(
        spark, run_job_on_events(keep_session_features, spark, data_dir)
    ).current()


@query
def profile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status (active, expired or deleted) of each key in the profile store."""
    return read_store_status(
        spark, run_job_on_table(apply_profile_writes, spark, data_dir, "profile_writes")
    )
