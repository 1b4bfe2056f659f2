"""Boundary value tests for column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from clickflow.functions import addresses, agents, clock, fields
from clickflow.sources.tables import create_local_df


def assert_maps(spark, column_ddl, expression, expected):
    """Assert that ``expression`` maps each key of ``expected`` to its value, with ``column_ddl`` as the input schema."""
    input_df = create_local_df(spark, [[value] for value in expected], column_ddl)
    assert dict(input_df.select("*", expression).collect()) == expected


def test_bot_keywords_match_as_case_insensitive_substrings(spark):
    expected = dict.fromkeys(
        [
            "ExampleBot/2",
            "CRAWLER",
            "a spider",
            "scraper",
            "x" * 5000 + "HeadlessChrome",
        ],
        "true",
    )
    expected |= dict.fromkeys(["Mozilla/5.0", "b o t", "scrap", "", None], "false")
    assert_maps(spark, "user_agent string", agents.bot_flag(), expected)


def test_user_agent_classification_uses_first_match(spark):
    classes = F.concat_ws(
        " ", *agents.classify_user_agent(agents.lowercase_user_agent()).values()
    )
    expected = {
        "(Windows NT 10.0) Chrome/120 Safari/537 Edg/120": "Desktop Windows Edge",
        "(Linux; Android 14) Chrome/120 Mobile Safari/537": "Mobile Android Chrome",
        "(Linux; Android 14) Chrome/120 Safari/537": "Tablet Android Chrome",
        "(IPAD; like Macintosh) MOBILE SAFARI/604": "Tablet iOS Safari",
        "(Macintosh) Firefox/121": "Desktop macOS Firefox",
        "(iPhone) ExampleBot": "Bot iOS Other",
        None: "Desktop Other Other",
    }
    assert_maps(spark, "user_agent string", classes, expected)


def test_ip_parsing_requires_four_decimal_octets(spark):
    expected = {
        "0.0.0.0": 0,
        "1.2.3.4": 0x01020304,
        "001.002.003.010": 0x0102030A,
        "255.255.255.255": 2**32 - 1,
    }
    expected |= dict.fromkeys(
        [
            "256.0.0.0",
            "1.2.3",
            "1.2.3.4.5",
            "1.2.3.4\n",
            "0001.2.3.4",
            "١.2.3.4",
            "::1",
            None,
        ]
    )
    assert_maps(spark, "ip_address string", addresses.ip_number(), expected)


def test_private_ip_range_bounds_are_inclusive(spark):
    private = [
        "10.0.0.0",
        "10.255.255.255",
        "127.0.0.1",
        "172.16.0.0",
        "172.31.255.255",
        "192.168.255.255",
    ]
    public = [
        "9.255.255.255",
        "11.0.0.0",
        "172.15.255.255",
        "172.32.0.0",
        "192.169.0.0",
    ]
    expected = dict.fromkeys(private, "private") | dict.fromkeys(public, "public")
    expected |= {"": "missing", None: "missing", " ": "unparsed"}
    assert_maps(
        spark,
        "ip_address string",
        addresses.address_class(addresses.ip_number()),
        expected,
    )


def test_placeholder_country_lookup_uses_only_first_octet(spark):
    expected = {
        "5.0.0.0": "US",
        "1.x.y.z": "GB",
        "192.168.1.1": "IN",
        "8...": "DE",
        "999.1.1.1": "CA",
    }
    expected |= dict.fromkeys(
        ["a.b.c.d", "1.2.3", "-1.2.3.4", "1234567890.1.1.1", "", None], "Unknown"
    )
    assert_maps(
        spark, "ip_address string", addresses.country_from_first_octet(), expected
    )


def test_floor_to_minute_handles_pre_epoch_timestamps(spark):
    expected = {
        0: 0,
        59_999: 0,
        60_000: 60_000,
        -1: -60_000,
        -(2**63): None,
        None: None,
    }
    assert_maps(spark, "moment long", clock.floor_to_minute("moment"), expected)


def test_dates_are_utc_and_limited_to_four_digit_years(spark):
    expected = {
        0: date(1970, 1, 1),
        86_399_999: date(1970, 1, 1),
        clock.MAX_TIMESTAMP_MS: date.max,
    }
    expected |= dict.fromkeys([-1, clock.MAX_TIMESTAMP_MS + 1, 2**63 - 1])
    assert_maps(spark, "moment long", clock.utc_date("moment"), expected)


def test_delay_of_exactly_five_minutes_is_not_late(spark):
    timestamps = [(0, 300_000), (0, 300_001), (10**9, 0), (0, None), (-(2**63), 2**62)]
    events_df = create_local_df(
        spark, timestamps, "client_timestamp long, server_timestamp long"
    )
    assert [row[0] for row in events_df.select(clock.is_late()).collect()] == [
        False,
        True,
        False,
        False,
        True,
    ]


def test_parse_amount_requires_plain_digits_with_up_to_two_decimals(spark):
    expected = {
        "0": Decimal(0),
        "19.9": Decimal("19.90"),
        "999999999.99": Decimal("999999999.99"),
    }
    expected |= dict.fromkeys(
        ["1.234", "-5", "1e3", " 5", "5\n", ".5", "5.", "1234567890", "", None]
    )
    input_df = create_local_df(spark, [[text] for text in expected], "text string")
    events_df = input_df.withColumn("payload", F.create_map(F.lit("price"), "text"))
    assert (
        dict(events_df.select("text", fields.parse_amount("price")).collect())
        == expected
    )


def test_salting_spreads_one_product_evenly_over_sixteen_buckets(spark):
    ids_df = spark.range(16_000).select(F.col("id").cast("string").alias("event_id"))
    bucket_sizes = dict(ids_df.groupBy(fields.salt_bucket()).count().collect())
    assert sorted(bucket_sizes) == list(range(16))
    assert max(bucket_sizes.values()) < 1150
