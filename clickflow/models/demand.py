"""Next-day forecast of hourly cart additions per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import query
from clickflow.functions.clock import integer_divide
from clickflow.functions.fields import is_type, sku, total
from clickflow.operators.events import exclude_bots, select_distinct_events
from clickflow.rules import ADD_TO_CART, DAY_MS, DEFAULT_CUTOFF_MS, HOUR_MS
from clickflow.session import truncate_lineage
from clickflow.sources.tables import read_events, read_table

# Weight of each day relative to the following day.
_DAILY_DECAY = 0.9


def forecast_cart_additions(
    events: DataFrame, catalog: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Return forecast and actual cart additions per category for each of the 24 hours from the cutoff.

    The forecast is the exponentially weighted mean of the same hour on all previous days. It captures daily
    seasonality and recurring flash sales per category, so a sale in one category does not inflate the others.
    """
    ms_since_cutoff = F.col("server_timestamp") - cutoff_ms
    time_of_day = F.pmod(ms_since_cutoff, F.lit(DAY_MS))
    additions = select_distinct_events(
        events.filter(
            is_type(ADD_TO_CART) & (F.col("server_timestamp") < cutoff_ms + DAY_MS)
        ),
        sku().alias("sku"),
        integer_divide(time_of_day, HOUR_MS).alias("hour"),
        integer_divide(time_of_day - ms_since_cutoff, DAY_MS).alias("days_ago"),
    )
    categorized_products = catalog.filter(F.col("category_id").isNotNull())
    # Pre-aggregate to avoid join skew: even a flash-sale product has only one row per hour.
    hourly_rows = (
        additions.groupBy("sku", "hour", "days_ago")
        .count()
        .join(categorized_products, "sku")
    )
    counts = truncate_lineage(
        hourly_rows.groupBy("category_id", "hour", "days_ago").agg(
            F.sum("count").alias("count")
        )
    )

    weight = F.when(F.col("days_ago") > 0, F.pow(_DAILY_DECAY, F.col("days_ago") - 1))
    total_weight = (1 - F.pow(_DAILY_DECAY, counts.agg(F.max("days_ago")).scalar())) / (
        1 - _DAILY_DECAY
    )
    hourly_rows = (
        categorized_products.select("category_id")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    return (
        hourly_rows.join(counts, ["category_id", "hour"], "left")
        .groupBy(
            "category_id",
            (F.col("hour").cast("long") * HOUR_MS + cutoff_ms).alias("window_start"),
        )
        .agg(
            total(F.when(F.col("days_ago") == 0, F.col("count"))).alias("actual"),
            F.sum(weight * F.col("count")).alias("forecast"),
        )
        .withColumn(
            "forecast", F.coalesce(F.try_divide("forecast", total_weight), F.lit(0.0))
        )
    )


@query
def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff_ms: int = DEFAULT_CUTOFF_MS
) -> DataFrame:
    """Forecast the next day's hourly cart additions per category, alongside the actual counts."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return forecast_cart_additions(
        exclude_bots(read_events(spark, data_dir)), catalog, cutoff_ms
    )
