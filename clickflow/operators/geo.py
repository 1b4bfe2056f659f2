"""Country lookup in a table of IPv4 ranges that may nest, overlap and leave gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.addresses import (
    OCTET_COUNTRIES,
    UNKNOWN_COUNTRY,
    parse_first_octet,
    ip_number,
    is_private,
)
from clickflow.operators.sizing import prepare_lookup_table
from clickflow.sources.tables import create_local_df

_HOST_BITS = 16
_MAX_IPV4_ADDRESS = 2**32 - 1


def build_country_segments(ip_blocks: DataFrame) -> DataFrame:
    """Flatten the IP ranges into disjoint segments, each mapped to the narrowest range that covers it.

    Overlaps are resolved once up front, so an address matches at most one segment and events need no
    aggregation after the join. No segment crosses a /16 network, which provides an equi-join key.
    """
    width = F.col("ip_hi").cast("decimal(20,0)") - F.col("ip_lo")
    ranges = ip_blocks.filter(F.col("country_code").isNotNull()).select(
        F.greatest("ip_lo", F.lit(0)).alias("low"),
        F.least("ip_hi", F.lit(_MAX_IPV4_ADDRESS)).alias("high"),
        F.struct(width.alias("width"), "block_id", "country_code").alias("block"),
    )
    networks = F.sequence(
        F.shiftright("low", _HOST_BITS), F.shiftright("high", _HOST_BITS)
    )
    network_ranges = (
        ranges.filter(F.col("low") <= F.col("high"))
        .withColumn("network", F.explode(networks))
        .groupBy(
            "network",
            F.greatest("low", F.shiftleft("network", _HOST_BITS)).alias("start"),
            F.least(
                F.col("high") + 1, F.shiftleft(F.col("network") + 1, _HOST_BITS)
            ).alias("stop"),
        )
        .agg(F.min("block").alias("block"))
    )
    next_boundary = F.lead("segment_start").over(
        Window.partitionBy("network").orderBy("segment_start")
    )
    segments = (
        network_ranges.select(
            "network", F.explode(F.array("start", "stop")).alias("segment_start")
        )
        .distinct()
        .withColumn("segment_stop", next_boundary)
        .join(network_ranges, "network")
        .filter(
            (F.col("start") <= F.col("segment_start"))
            & (F.col("segment_start") < F.col("stop"))
        )
        .groupBy("network", "segment_start", "segment_stop")
        .agg(F.min("block").alias("block"))
    )
    return prepare_lookup_table(
        segments.select("*", "block.block_id", "block.country_code").drop("block")
    )


def with_country(events: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``block_id`` and ``country_code`` to a batch or a stream. Private and malformed addresses map to unknown."""
    numeric_ip = F.col("_number")
    in_segment = (
        (F.shiftright(numeric_ip, _HOST_BITS) == F.col("network"))
        & (F.col("segment_start") <= numeric_ip)
        & (numeric_ip < F.col("segment_stop"))
        & ~is_private(numeric_ip)
    )
    return (
        events.withColumn("_number", ip_number())
        .join(segments, in_segment, "left")
        .select(
            *events.columns,
            "block_id",
            F.coalesce("country_code", F.lit(UNKNOWN_COUNTRY)).alias("country_code")
        )
    )


def with_country_by_first_octet(
    events: DataFrame, countries: Sequence[str] = OCTET_COUNTRIES
) -> DataFrame:
    """Add ``country_code`` without a range table, indexing ``countries`` by the first octet modulo the list length."""
    mapping = create_local_df(
        events.sparkSession,
        list(enumerate(countries)),
        "remainder int, country_code string",
    )
    joined = events.join(
        F.broadcast(mapping),
        parse_first_octet() % len(countries) == F.col("remainder"),
        "left",
    )
    return joined.drop("remainder").fillna({"country_code": UNKNOWN_COUNTRY})
