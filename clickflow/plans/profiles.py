"""Batch versions of serving-layer reads: typed profiles, multi-gets, point-in-time features and pagination."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import floor_to_hour, integer_divide
from clickflow.functions.fields import map_size, is_type, sku, with_event_order
from clickflow.operators.events import exclude_bots
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.timeline import (
    Timeline,
    latest,
    running_row_number,
    running_count,
    running_max,
)
from clickflow.rules import ADD_TO_CART, CHECKOUT, PROFILE_TTL_MS
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events, read_table

KEY_PREFIX = "session:"
WRITE_ORDER = ("written_ms", "write_id")
PAGE_SIZE = 50


def last_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each store key."""
    return top_n_per_group(
        writes, ["store_key"], [F.desc(name) for name in WRITE_ORDER], 1
    ).drop("place")


def parse_profiles(writes: DataFrame, now_ms: Column | int) -> DataFrame:
    """Parse stored profile strings into typed responses. Missing numbers default to 0; invalid ones become null."""

    def parse_long_field(field_name: str) -> Column:
        raw_value = _hash_field(field_name)
        return F.when(raw_value.isNull(), 0).when(
            raw_value.rlike(r"\A-?[0-9]{1,18}\z"), raw_value.try_cast("long")
        )

    event_count = parse_long_field("event_count")
    last_active = parse_long_field("last_activity_timestamp")
    profiles = last_writes(_filter_session_writes(writes)).filter(
        map_size("hash_fields") > 0
    )
    return profiles.select(
        "session_id",
        _user_id(),
        event_count.alias("event_count"),
        _is_purchased(),
        last_active.alias("last_active"),
        (event_count.isNotNull() & last_active.isNotNull()).alias("readable"),
        (F.col("written_ms") >= F.lit(now_ms) - PROFILE_TTL_MS).alias("is_active"),
    )


def _filter_session_writes(writes: DataFrame) -> DataFrame:
    session_id = F.substr("store_key", F.lit(len(KEY_PREFIX) + 1))
    return writes.filter(F.col("store_key").startswith(KEY_PREFIX)).withColumn(
        "session_id", session_id
    )


def _hash_field(field_name: str) -> Column:
    return F.col("hash_fields")[field_name]


def _user_id() -> Column:
    return F.coalesce(_hash_field("user_id"), F.lit("unknown")).alias("user_id")


def _is_purchased() -> Column:
    return F.lower(_hash_field("is_purchased")).eqNullSafe("true").alias("is_purchased")


def _build_lookup_timeline(
    history: DataFrame, requests: DataFrame, tiebreaker_col: str
) -> Timeline:
    """Union each session's ``history`` and lookups into one timeline, ordered by ``moment``.

    This reduces an as-of join to a single scan instead of pairing every lookup with every earlier row. History
    rows have a null ``request_id``, which sorts first, so a lookup includes rows from the same millisecond.
    """
    lookups = requests.select(
        "request_id",
        F.col("requested_ms").alias("moment"),
        F.explode("session_ids").alias("session_id"),
    )
    combined = history.unionByName(
        lookups.filter(F.col("session_id").isNotNull()), allowMissingColumns=True
    )
    return Timeline.of(
        combined,
        ["session_id"],
        ["moment", "request_id", tiebreaker_col],
        drop_copies=True,
    )


def _resolve_lookups(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Match each lookup to the latest write as of request time, adding ``found``, ``age_ms`` and ``outcome``."""
    profile = F.struct(
        "written_ms",
        "write_id",
        (map_size("hash_fields") > 0).alias("exists"),
        _user_id(),
        _is_purchased(),
        _hash_field("affinity_category").alias("affinity_category"),
    )
    history = _filter_session_writes(writes).select(
        "session_id",
        F.col("written_ms").alias("moment"),
        "write_id",
        profile.alias("profile"),
    )
    timeline_rows = (
        _build_lookup_timeline(history, requests, "write_id")
        .add(found=latest(F.col("profile")))
        .rows()
    )
    age_ms = F.col("moment") - F.col("found.written_ms")
    outcome = (
        F.when(F.col("found").isNull(), "unknown")
        .when(~F.col("found.exists"), "deleted")
        .when(age_ms > PROFILE_TTL_MS, "expired")
        .otherwise("hit")
    )
    return timeline_rows.filter(F.col("request_id").isNotNull()).withColumns(
        {"age_ms": age_ms, "outcome": outcome}
    )


def get_point_in_time_profiles(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the stored profile for each lookup as of request time, omitting misses."""
    hits = _resolve_lookups(requests, writes).filter(F.col("outcome") == "hit")
    profile_cols = ("found.user_id", "found.is_purchased", "found.affinity_category")
    return hits.select(
        "request_id", "session_id", "found.write_id", "age_ms", *profile_cols
    )


def compute_hit_rates(requests: DataFrame, writes: DataFrame) -> DataFrame:
    lookups_by_hour = _resolve_lookups(requests, writes).groupBy(
        floor_to_hour("moment").alias("window_start")
    )
    is_hit = F.col("outcome") == "hit"
    return lookups_by_hour.agg(
        F.count("*").alias("lookups"),
        F.count_if(is_hit).alias("hits"),
        *(
            F.count_if(F.col("outcome") == miss_reason).alias(miss_reason)
            for miss_reason in ("expired", "deleted", "unknown")
        ),
        F.avg(is_hit.cast("int")).alias("hit_rate"),
    )


def compute_point_in_time_features(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Compute session features as of each request, excluding later arrivals to prevent data leakage."""
    history = events.select(
        "session_id",
        F.col("server_timestamp").alias("moment"),
        "event_id",
        "event_type",
        "client_timestamp",
        sku().alias("sku"),
    )
    timeline = _build_lookup_timeline(history, requests, "event_id").add(
        event_count=running_count(F.col("event_id").isNotNull()),
        cart_adds=running_count(is_type(ADD_TO_CART)),
        checkouts=running_count(is_type(CHECKOUT)),
        last_activity_timestamp=running_max(F.col("client_timestamp")),
        last_sku=running_max(with_event_order(F.col("sku"))),
    )
    lookups = timeline.rows().filter(F.col("request_id").isNotNull())
    return lookups.select(
        "request_id",
        "session_id",
        "event_count",
        "cart_adds",
        (F.col("checkouts") > 0).alias("is_purchased"),
        "last_activity_timestamp",
        F.col("last_sku.value").alias("last_sku"),
    )


def get_last_session_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("session_id").agg(
        F.max("client_timestamp").alias("last_activity_timestamp")
    )


def get_session_page(
    sessions: DataFrame,
    cursor: tuple[int, str] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page of sessions after ``cursor`` (activity timestamp, session ID), most recently active first."""
    activity_ts = F.col("last_activity_timestamp")
    if cursor:
        cursor_ts, cursor_session_id = cursor
        is_tie_after_cursor = (activity_ts == cursor_ts) & (
            F.col("session_id") > cursor_session_id
        )
        sessions = sessions.filter((activity_ts < cursor_ts) | is_tie_after_cursor)
    return sessions.orderBy(activity_ts.desc(), "session_id").limit(page_size)


def build_page_index(sessions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per page of ``get_session_page``, with its first session and the cursor for the next page."""
    sort_rows = truncate_lineage(
        sessions.select("session_id", (-F.col("last_activity_timestamp")).alias("age"))
    )
    ranked_sessions = (
        Timeline.of(sort_rows, [], ["age", "session_id"])
        .add(row_no=running_row_number())
        .rows()
    )
    sort_key = F.struct("age", "session_id")
    pages = ranked_sessions.groupBy(
        (integer_divide(F.col("row_no") - 1, page_size) + 1).alias("page_no")
    )
    return pages.agg(
        F.count("*").cast("int").alias("sessions"),
        F.min(sort_key)["session_id"].alias("first_session_id"),
        (-F.min(sort_key)["age"]).alias("first_activity_ts"),
        F.max(sort_key)["session_id"].alias("cursor_session_id"),
        (-F.max(sort_key)["age"]).alias("cursor_activity_ts"),
    )


@query
def profile_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profiles as typed session responses."""
    writes = read_table(spark, data_dir, "profile_writes")
    return parse_profiles(writes, writes.agg(F.max("written_ms")).scalar())


@query
def session_multiget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup against the profile store as of request time."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return get_point_in_time_profiles(
        requests, read_table(spark, data_dir, "profile_writes")
    )


@query
def profile_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the profile store's hourly hit rate and miss reasons, for tuning the profile TTL."""
    return compute_hit_rates(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "profile_writes"),
    )


@query
def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session features as of each lookup's request time."""
    return compute_point_in_time_features(
        read_table(spark, data_dir, "lookup_requests"),
        exclude_bots(read_events(spark, data_dir)),
    )


@query
def sessions_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page index and cursors for all non-bot client sessions."""
    return build_page_index(
        get_last_session_activity(exclude_bots(read_events(spark, data_dir)))
    )
