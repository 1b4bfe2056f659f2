"""Streaming product counts and rankings, with batch reconciliation of late events."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, lookup, query, stream_job
from clickflow.functions.clock import is_late, floor_to_minute
from clickflow.functions.fields import (
    FUNNEL_COUNTERS,
    funnel_counts,
    is_product_view,
    sku,
)
from clickflow.operators.events import exclude_bots, late, on_time
from clickflow.operators.messages import to_json_messages, encode
from clickflow.operators.ranking import top_n_per_group
from clickflow.plans.products import (
    PRODUCT_KEY,
    product_counts,
    product_counts_table,
    product_minutes,
    with_window_end,
)
from clickflow.rules import MINUTE_MS
from clickflow.schemas import ENRICHED_EVENT_SCHEMA, EVENT_SCHEMA
from clickflow.session import cached, new_work_dir
from clickflow.sinks.batches import forward, is_folder
from clickflow.sinks.keyed import KeyedTable, TimeRange, AggregateTable
from clickflow.sinks.snapshots import IdempotencyToken
from clickflow.sources.streams import Topic
from clickflow.sources.tables import read_rows, table_path
from clickflow.streaming.event_time import (
    EVENT_TIME_COL,
    read_on_time_events,
    with_event_time,
)
from clickflow.streaming.ingest import enrich_messages
from clickflow.streaming.runtime import (
    BatchHandler,
    StreamRun,
    create_stream_run,
    run_job_on_table,
    run_job_on_events,
)


@stream_job
def count_products(
    run: StreamRun, salted: bool = False, dead_letters: str | None = None
) -> None:
    """Maintain view, cart addition and purchase counts per product and minute, from plain or enriched events.

    ``salted`` spreads each product over 16 salted keys. Late events are written to ``dead_letters`` if it is set.
    The job has no windows to close; its watermark only reports completed minutes to the progress log.
    """
    table = product_counts_table(run.spark, run.target, salted)

    def upsert_counts(batch: DataFrame, token: IdempotencyToken) -> None:
        run.upsert(table, product_counts(on_time(batch), salted), token)

    def upsert_counts_with_dead_letters(
        batch: DataFrame, token: IdempotencyToken
    ) -> None:
        with cached(batch):
            forward(late(batch), dead_letters, token)
            upsert_counts(batch, token)

    events = with_event_time(
        run,
        exclude_bots(run.rows(ENRICHED_EVENT_SCHEMA)).dropna(subset="client_timestamp"),
    )
    aggregation_columns = [
        "client_timestamp",
        "server_timestamp",
        "event_type",
        "payload",
        *(["event_id"] if salted else []),
    ]
    projected_events = events.select(
        *(EVENT_SCHEMA.names if dead_letters else aggregation_columns)
    )
    run.each_batch(
        "count_products",
        projected_events,
        upsert_counts_with_dead_letters if dead_letters else upsert_counts,
    )


@stream_job
def follow_product_minutes(run: StreamRun, dead_letters: str | None = None) -> None:
    """Maintain running totals for each product's open one-minute windows in Spark state, and write every change.

    Duplicates are counted again while their window is open. Rows whose window the watermark has closed go to
    ``dead_letters``, which defaults to a dead_letters directory under the target, or under the checkpoint if the
    target is not a directory. Topic output is keyed by product and minute, so log compaction retains the latest totals.
    """

    def upsert_counts(counts: DataFrame, token: IdempotencyToken) -> None:
        run.upsert(table, counts, token)

    def publish_counts(counts: DataFrame, token: IdempotencyToken) -> None:
        forward(
            (
                to_json_messages(counts, encode(PRODUCT_KEY))
                if Topic.at(run.target)
                else counts
            ),
            run.target,
            token,
        )

    table = open_minutes_table(run.spark, run.target) if is_folder(run.target) else None
    events = read_on_time_events(run)
    counts_handler = upsert_counts if table else publish_counts
    updated_counts = _aggregate_window_counts(
        with_event_time(run, events).groupBy(*_product_window())
    )
    _start_query_with_dead_letters(
        run,
        "follow_product_minutes",
        events,
        updated_counts,
        "update",
        counts_handler,
        dead_letters,
    )


@stream_job
def publish_product_minutes(
    run: StreamRun, forward_to: str | None = None, dead_letters: str | None = None
) -> None:
    """Publish each product's one-minute window once, after the watermark closes it, for append-only consumers.

    Counts go to ``forward_to`` and rows that miss their window go to ``dead_letters``. These default to the
    closed_product_minutes and dead_letters directories under the target. Events are deduplicated by an initial
    aggregation which, unlike ``dropDuplicates``, combines duplicates before the shuffle.
    """
    events = read_on_time_events(run)
    grouped_by_event = with_event_time(run, events, ends=True).groupBy(
        *_product_window(), "event_type", "event_id"
    )
    final_counts = _aggregate_window_counts(
        grouped_by_event.count().groupBy(*PRODUCT_KEY, "window")
    )

    def publish_counts(counts: DataFrame, token: IdempotencyToken) -> None:
        forward(counts, forward_to or f"{run.target}/closed_product_minutes", token)

    _start_query_with_dead_letters(
        run,
        "publish_product_minutes",
        events,
        final_counts,
        "append",
        publish_counts,
        dead_letters,
    )


def _product_window() -> list[Column]:
    window_start = floor_to_minute("client_timestamp").alias("window_start")
    return [
        sku().alias("product_id"),
        window_start,
        F.window(EVENT_TIME_COL, "1 minute"),
    ]


def _aggregate_window_counts(grouped_events: GroupedData) -> DataFrame:
    return with_window_end(grouped_events.agg(*funnel_counts()).drop("window"))


def _start_query_with_dead_letters(
    run: StreamRun,
    name: str,
    events: DataFrame,
    window_counts: DataFrame,
    output_mode: str,
    counts_handler: BatchHandler,
    dead_letters: str | None,
) -> None:
    """Start a windowed query and dead-letter the events dropped by the watermark.

    Spark has no side output for late rows, so the events are unioned with the counts and filtered to those that
    missed their window. ``window_counts`` must derive from this same ``events`` DataFrame: a source that is opened
    twice can deliver the same rows to the two branches in different micro-batches.
    """

    def process_batch(batch: DataFrame, token: IdempotencyToken) -> None:
        is_count = F.col("counts").isNotNull()
        is_late_event = (
            floor_to_minute("event.client_timestamp")
            <= run.late_before_ms(name, token) - MINUTE_MS
        )
        with cached(batch.filter(is_count | is_late_event)) as filtered_batch:
            late_events = filtered_batch.filter(is_late_event).select("event.*")
            if late_events.count():
                forward(late_events, dead_letters or f"{base_dir}/dead_letters", token)
            counts_handler(filtered_batch.filter(is_count).select("counts.*"), token)

    base_dir = run.target if is_folder(run.target) else run.checkpoint
    passthrough_events = events.select(F.struct("*").alias("event"))
    counts_and_events = window_counts.select(F.struct("*").alias("counts")).unionByName(
        passthrough_events, allowMissingColumns=True
    )
    run.each_batch(name, counts_and_events, process_batch, output_mode)


def open_minutes_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, f"{target}/product_minutes", PRODUCT_KEY, "window_start")


def read_closed_minutes(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(
        f"{target}/closed_product_minutes", recursiveFileLookup=True
    )


@batch_job
def reconcile_product_counts(
    spark: SparkSession, dead_letters: str, target: str, salted: bool = False
) -> None:
    """Merge unprocessed dead-lettered events into the stored product counts.

    The checkpoint is stored alongside the counts, so a rerun cannot merge the same events twice.
    """

    def merge_new_dead_letters(run: StreamRun) -> None:
        late_events = late(exclude_bots(run.events()))
        table = product_counts_table(spark, target, salted)
        query_name = "salted" if salted else "plain"
        run.keep(
            query_name,
            late_events,
            table,
            lambda batch: product_counts(batch, salted),
            has_state=False,
        )

    StreamRun(
        spark, dead_letters, target, checkpoint=f"{target}/merged_dead_letters"
    ).execute(merge_new_dead_letters)


@lookup
def audited_product_counts(spark: SparkSession, target: str, events: str) -> DataFrame:
    """Return the stored counts with the late-event reconciliation outcome of each row.

    Evaluating the result fails if the stored counts differ from a recount of ``events``.
    """
    non_bot_events = exclude_bots(read_rows(spark, events, EVENT_SCHEMA))
    stored_counts = product_counts_table(spark, target).current()
    recount = non_bot_events.groupBy(
        sku().alias("product_id"),
        floor_to_minute("client_timestamp").alias("window_start"),
    ).agg(
        F.struct(*funnel_counts()).alias("recount"),
        F.count_if(is_late()).alias("late_rows"),
        F.count("*").alias("all_rows"),
    )
    stored = stored_counts.select(
        F.struct(*PRODUCT_KEY).alias("key"), F.struct(*FUNNEL_COUNTERS).alias("stored")
    )
    joined = stored.join(
        recount.withColumn("key", F.struct(*PRODUCT_KEY)), "key", "full"
    )
    mismatch_message = F.concat(
        F.lit("stored counts differ from a recount: "),
        F.to_json(F.struct("key", "stored", "recount")),
    )
    outcome = (
        F.when(F.col("late_rows") == 0, "unchanged")
        .when(F.col("late_rows") == F.col("all_rows"), "inserted")
        .otherwise("updated")
    )
    validated = joined.filter(
        F.assert_true(
            F.col("stored").eqNullSafe(F.col("recount")), mismatch_message
        ).isNull()
    )
    return validated.select("key.*", "stored.*", "late_rows", outcome.alias("outcome"))


@stream_job
def rank_products(run: StreamRun, places: int = 3) -> None:
    """Maintain a ranking of the most viewed products per minute."""
    views_table = AggregateTable(
        run.spark,
        f"{run.target}/product_views",
        PRODUCT_KEY,
        {"views": F.sum},
        "window_start",
    )
    ranking = ranking_table(run.spark, run.target)

    def rank_changed_windows(batch: DataFrame, token: IdempotencyToken) -> None:
        with cached(
            batch.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("views"))
        ) as counts:
            views_table.upsert(counts, token)
            changed_windows = counts.select("window_start").distinct()
            candidates = views_table.current(
                TimeRange.of(changed_windows, "window_start")
            ).join(changed_windows, "window_start", "left_semi")
            top_products = top_n_per_group(
                candidates, ["window_start"], [F.desc("views"), "product_id"], places
            )
            run.upsert(
                ranking,
                top_products.select("window_start", "place", "product_id", "views"),
                token,
            )

    run.each_batch(
        "rank_products",
        product_minutes(read_on_time_events(run).filter(is_product_view())),
        rank_changed_windows,
    )


def ranking_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the ranking table, keyed by minute and rank so that an upsert overwrites the displaced product."""
    return KeyedTable(
        spark,
        f"{target}/product_ranking",
        ["window_start", "place"],
        "window_start",
        daily=True,
    )


@query
def product_aggregation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product counts after processing the entire stream."""
    return with_window_end(
        product_counts_table(
            spark, run_job_on_events(count_products, spark, data_dir)
        ).current()
    )


@query
def product_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published running totals per product and minute."""
    return open_minutes_table(
        spark, run_job_on_events(follow_product_minutes, spark, data_dir)
    ).current()


@query
def closed_product_minutes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts of deduplicated events, published once per product and minute."""
    return read_closed_minutes(
        spark, run_job_on_events(publish_product_minutes, spark, data_dir, final=True)
    )


@query
def salted_product_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming product counts as stored in 16 salt buckets per product."""
    target = run_job_on_events(count_products, spark, data_dir, salted=True)
    return with_window_end(product_counts_table(spark, target, salted=True).current())


@query
def raw_topic_to_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product counts after running enrichment and aggregation as two chained streams."""
    enriched_topic = run_job_on_table(
        enrich_messages, spark, data_dir, "topic_messages"
    )
    aggregation_run = create_stream_run(spark, enriched_topic, source_format="messages")
    aggregation_run.execute(
        count_products, dead_letters=new_work_dir(spark, "dead_letters")
    )
    return with_window_end(
        product_counts_table(spark, aggregation_run.target).current()
    )


@query
def late_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product counts after merging dead-lettered events, audited against a full recount."""
    dead_letters = new_work_dir(spark, "dead_letters")
    target = run_job_on_events(
        count_products, spark, data_dir, dead_letters=dead_letters
    )
    reconcile_product_counts(spark, dead_letters, target)
    return audited_product_counts(spark, target, table_path(data_dir, "shop_events"))


@query
def trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed products per minute."""
    return ranking_table(
        spark, run_job_on_events(rank_products, spark, data_dir)
    ).current()
