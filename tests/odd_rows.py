"""Small edge-case tables covering ties, boundary values, nulls, extreme clock skew, duplicates and hot keys.

All users, IP addresses and malformed messages are synthetic.
"""

import json
from random import Random

from tests.support import DAY, HOUR, MINUTE, SECOND, START, event

_USERS = [
    "usr_guest",
    "",
    "Ann",
    "ann",
    "ann ",
    "üser",
    "u\U0001f600",
    "u￮",
    *(f"u{i}" for i in range(24)),
]
_EVENT_TYPES = (
    ["page_view"] * 8
    + ["add_to_cart"] * 5
    + ["checkout"] * 3
    + ["search"] * 3
    + ["Checkout", "", "scroll"]
)
_EVENT_GAPS_MS = [
    0,
    0,
    1,
    499,
    500,
    *[7 * SECOND] * 12,
    MINUTE,
    MINUTE + 1,
    20 * MINUTE,
]
_LONG_EVENT_GAPS_MS = [
    30 * MINUTE - 1,
    30 * MINUTE,
    30 * MINUTE + 1,
    2 * HOUR,
    2 * HOUR + 1,
]
_DELAYS_MS = [
    0,
    *[120] * 14,
    2499,
    2500,
    10_001,
    4 * MINUTE,
    5 * MINUTE,
    5 * MINUTE + 1,
    HOUR + 1,
    -3 * SECOND,
]
_EXTREME_CLOCK_SKEWS_MS = [
    365 * DAY,
    3 * HOUR,
    -START,
    -START - 3 * DAY,
    8000 * 366 * DAY,
]
_SKUS = ["hot"] * 6 + [
    "a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "A",
    "",
    " a",
    "é",
    "unlisted",
    None,
]
_CATEGORIES = ["toys", "toys", "books", "books", "Toys", "", None]
_AMOUNTS = [
    "50",
    "50",
    "50.00",
    "19.9",
    "0",
    "999999999.99",
    "1234567890",
    "1.234",
    "-5",
    "1e3",
    " 5",
    "5\n",
    "",
    None,
]
_QUANTITIES = ["1", "1", "2", "0", "0007", "9999", "10000", "-1", "1.0", "٣", "", None]
_SEARCH_QUERIES = [
    "lamp",
    "Lamp",
    "  red   LAMP ",
    "red lamp",
    "red\tlamp",
    "CAFÉ",
    " ",
    "",
    None,
]
_URLS = [
    "/",
    "/a",
    "/a",
    "/a?x=1",
    "/a#top?y",
    "/b",
    "/b",
    "?only",
    "",
    None,
    "/long/" + "x" * 6000,
]
_USER_AGENTS = [
    *["Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36"] * 5,
    "Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 Edg/120.0",
    "Mozilla/5.0 (iPhone; like Macintosh) Mobile Safari/604.1",
    "mozilla/5.0 (ipad) mobile safari/604.1",
    "Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Safari/537.36",
    "Mozilla/5.0 (X11; Linux) Firefox/121.0",
    "x" * 1200 + "HeadLESS",
    "ExampleBOT/2.1",
    "",
    None,
]
_IP_ADDRESSES = [
    *(f"198.51.100.{host}" for host in (0, 9, 10, 20, 21, 127, 128, 255)),
    *("198.051.100.010", "198.52.0.1", "203.0.113.7", "0.0.0.0", "255.255.255.255"),
    *(
        "10.0.0.0",
        "9.255.255.255",
        "127.0.0.1",
        "172.15.255.255",
        "172.16.0.0",
        "172.31.255.255",
        "172.32.0.0",
    ),
    *(
        "192.168.1.1",
        "256.1.1.1",
        "1.2.3",
        "1.2.3.4.5",
        "a.b.c.d",
        "7.x..z",
        " 1.2.3.4",
        "1.2.3.4\n",
        "1.2.3.4:80",
    ),
    *("1234567890.1.1.1", "2001:db8::1", "", None),
]
_NON_CONVERTING_VIEW = {
    "event_type": "page_view",
    "user_agent": None,
    "payload": {"sku": "leads nowhere"},
}
_INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"event_id":"x"}]',
    "{'event_id':'x'}",
    "{} {}",
    "{},{}",
]
_INVALID_FIELD_VALUES = [None, 17, True, "17", 1.5, 2**63]
_INVALID_PAYLOADS = [
    None,
    "text",
    3,
    [],
    ["sku"],
    {"sku": 12},
    {"sku": True},
    {"sku": None},
    {"more": {"sku": "a"}},
]


def tables(seed=7):
    rng = Random(seed)
    events = _generate_events(rng)
    extra_events = [
        _generate_event(rng, "u1", "elsewhere", START + i * 9 * SECOND)
        for i in range(260)
    ]
    return {
        "shop_events": events + rng.choices(events, k=40) + [events[5]] * 150,
        "legacy_events": extra_events[:30]
        + extra_events[:3]
        + [{**row, "user_id": "older"} for row in events[:5]],
        "topic_messages": _generate_messages(
            rng, extra_events + events[:20] + extra_events[:15]
        ),
        "collector_requests": _generate_requests(rng, extra_events),
        "geo_blocks": _make_geo_blocks(),
        "product_catalog": _make_catalog(),
        "profile_writes": _generate_profile_writes(rng),
        "lookup_requests": _generate_lookups(rng, events),
        "metric_samples": _generate_samples(rng),
        "event_deliveries": _generate_deliveries(Random(0), events),
    }


def _generate_event(rng, user_id, session_id, timestamp_ms, clock_skew_ms=0):
    event_type = rng.choice(_EVENT_TYPES)
    payload_choices = {
        "page_view": {"sku": _SKUS, "category": _CATEGORIES},
        "add_to_cart": {"sku": _SKUS, "price": _AMOUNTS, "quantity": _QUANTITIES},
        "checkout": {"cart_value": _AMOUNTS},
        "search": {"search_query": _SEARCH_QUERIES},
    }.get(event_type, {})
    if rng.random() < 0.15:
        payload_choices = {
            **payload_choices,
            "sku": _SKUS,
            "category": _CATEGORIES,
            "search_query": _SEARCH_QUERIES,
        }
    payload = {key: rng.choice(values) for key, values in payload_choices.items()}
    return {
        "event_id": f"{rng.choice('eE')}{rng.getrandbits(48):012x}",
        "user_id": user_id,
        "session_id": session_id,
        "event_type": event_type,
        "client_timestamp": timestamp_ms + clock_skew_ms,
        "server_timestamp": timestamp_ms + rng.choice(_DELAYS_MS),
        "ip_address": rng.choice(_IP_ADDRESSES),
        "user_agent": rng.choice(_USER_AGENTS),
        "page_url": rng.choice(_URLS),
        "payload": rng.choice([payload] * 15 + [{}, None]),
    }


def _visit(rng, user_id, session_id, num_events, clock_skew_ms=0):
    timestamp_ms = START + rng.randrange(-20, 60) * HOUR + rng.choice([0, 59 * MINUTE])
    for _ in range(num_events):
        timestamp_ms += rng.choice(
            _LONG_EVENT_GAPS_MS if rng.random() < 0.12 else _EVENT_GAPS_MS
        )
        yield _generate_event(rng, user_id, session_id, timestamp_ms, clock_skew_ms)


def _generate_events(rng):
    events = list(_visit(rng, "hot", "hot", 330))
    for i in range(60):
        session_id = rng.choice([f"s{i}"] * 5 + ["", "S1", "s1"])
        events += _visit(
            rng, rng.choice(_USERS), session_id, rng.choice([1, 2, 5, 9, 20])
        )
    for i, clock_skew_ms in enumerate(_EXTREME_CLOCK_SKEWS_MS):
        events += _visit(rng, f"u{i}", f"s{i}", 6, clock_skew_ms)
    for user_id, count in [("at the limit", 20), ("too fast", 21), ("usr_guest", 25)]:
        burst = (
            _generate_event(rng, user_id, user_id, START + i * SECOND)
            for i in range(count)
        )
        events += (
            {**row, "server_timestamp": row["client_timestamp"]} for row in burst
        )
    events.append(
        {**_generate_event(rng, "u1", "one view", START), **_NON_CONVERTING_VIEW}
    )
    for row in rng.choices(events, k=30):
        retry_fields = {
            "event_id": f"r{len(events)}",
            "payload": dict(reversed((row["payload"] or {}).items())),
        }
        events.append(
            {
                **row,
                **retry_fields,
                "server_timestamp": row["server_timestamp"] + rng.choice([0, 900]),
            }
        )
    return events


def _generate_json_text(rng, fields):
    target_field = rng.choice([name for name in fields if name != "payload"])
    variants = [
        *[fields] * 6,
        {**fields, target_field: rng.choice(_INVALID_FIELD_VALUES)},
        {**fields, target_field: rng.choice(_INVALID_FIELD_VALUES)},
        {**fields, "payload": rng.choice(_INVALID_PAYLOADS)},
        {
            key.upper() if key == target_field else key: value
            for key, value in fields.items()
        },
        {
            key: value
            for key, value in fields.items()
            if key not in ("page_url", "payload")
        },
        {
            "extra": rng.choice([[1], {"user_id": "inner"}, 1.0, 1e30]),
            **dict(reversed(fields.items())),
        },
    ]
    text = json.dumps(
        rng.choice(variants),
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [text] * 20
        + [text[:-1], text[: len(text) // 2], f"{text} trailing", f" \n{text}\n"]
    )


def _make_json_injection_bodies():
    """Return synthetic request bodies: a valid event plus a suffix that tries to break out of a parser's JSON wrapper."""
    valid_json = json.dumps(event())
    suffixes = [
        '],"whole":true} junk',
        '],"x":[1',
        ',{"whole":1}] junk',
        ",{}]} junk",
        f'],"values":[{valid_json}',
    ]
    return [valid_json + suffix for suffix in suffixes]


def _generate_messages(rng, events):
    message_values = (
        [_generate_json_text(rng, row) for row in events]
        + _INVALID_JSON_OBJECTS
        + ["{}"]
        + _make_json_injection_bodies()
    )
    return [
        {
            "message_offset": offset * 3,
            "topic_partition": rng.choice([0, 0, 1, 2]) if value else 3,
            "broker_time": (START + rng.randrange(-3, 3) * MINUTE) * 1000
            + rng.choice([0, -1, 999]),
            "message_key": rng.choice(["ann", "üser", "", None]) if value else None,
            "message_value": value,
        }
        for offset, value in enumerate(message_values)
    ]


def _generate_requests(rng, events):
    client_events = (
        {key: row[key] for key in row if key not in ("event_id", "server_timestamp")}
        for row in events
    )
    bodies = (
        [_generate_json_text(rng, row) for row in client_events]
        + _INVALID_JSON_OBJECTS
        + ["{}"]
        + _make_json_injection_bodies()
    )
    return [
        {"request_id": request_id, "received_at": START * 1000 + 999, "body": body}
        for request_id, body in enumerate(bodies + bodies[:10])
    ]


def _make_geo_blocks():
    base_ip = (198 << 24) + (51 << 16) + (100 << 8)
    blocks = [
        (190 << 24, (200 << 24) - 1, "US"),
        (base_ip, base_ip + 255, "DE"),
        (base_ip, base_ip + 127, "FR"),
        (base_ip, base_ip + 127, "IT"),
        (base_ip + 10, base_ip + 20, "nl"),
        (base_ip + 9, base_ip + 9, None),
        (base_ip + 21, base_ip + 148, "PL"),
        (base_ip + 255, base_ip, "XX"),
        (10 << 24, (11 << 24) - 1, "ZZ"),
        (-5, 0, "AQ"),
        (2**32 - 1, 2**40, ""),
    ]
    return [
        dict(zip(("block_id", "ip_lo", "ip_hi", "country_code"), (-i, *block)))
        for i, block in enumerate(blocks)
    ]


def _make_catalog():
    products = [
        ("hot", "toys", 20),
        ("a", "books", 0),
        ("b", None, -3),
        ("c", "toys", None),
        ("d", "unknown", 9999),
    ]
    products += [("", "", 1), ("é", "books", 2**31 - 1), ("never seen", "garden", 5)]
    return [
        dict(zip(("sku", "category_id", "opening_stock"), product))
        for product in products
    ]


def _generate_profile_writes(rng):
    field_choices = {
        "user_id": ["ann", "", None],
        "event_count": ["14", "-3", "007", "", "1.5", "9" * 18, "9" * 19, "5\n", None],
        "is_purchased": ["True", "true", "TRUE ", "1", None],
        "last_activity_timestamp": [str(START), "soon", None],
        "affinity_category": ["toys", None],
    }
    store_keys = (
        ["session:hot"] * 12
        + [f"session:s{i}" for i in range(20)]
        + ["session:", "Session:s1", "cart:s1"]
    )
    writes = []
    for write_id in rng.sample(range(1000), 150):
        profile = {
            name: rng.choice(values)
            for name, values in field_choices.items()
            if rng.random() < 0.8
        }
        writes.append(
            {
                "write_id": write_id,
                "store_key": rng.choice(store_keys),
                "written_ms": START
                + rng.randrange(-3, 4) * HOUR
                + rng.choice([0, 0, -1]),
                "hash_fields": rng.choice([profile] * 6 + [{}, None]),
            }
        )
    return writes + writes[:9]


def _generate_lookups(rng, events):
    session_ids = (
        ["hot"] * 8 + [f"s{i}" for i in range(20)] + ["", "S1", "s1 ", "unknown", None]
    )
    timestamps_ms = [START + hours * HOUR for hours in range(-4, 7)] * 6 + [
        row["server_timestamp"] for row in events[:60]
    ]
    return [
        {
            "request_id": request_id,
            "requested_ms": rng.choice(timestamps_ms),
            "session_ids": rng.choice(
                [rng.choices(session_ids, k=rng.choice([0, 1, 1, 30]))] * 9 + [None]
            ),
            "response_ms": rng.choice(
                [rng.uniform(0, 12)] * 6 + [10.0, None, float("nan"), float("-inf")]
            ),
        }
        for request_id in range(200)
    ]


def _generate_samples(rng):
    thresholds = {
        "kafka_consumergroup_lag": 100_000,
        "spark_batch_duration_seconds": 30,
    }
    scrape_intervals_ms = (
        [15 * SECOND] * 3 + [MINUTE] * 5 + [5 * MINUTE, 5 * MINUTE + 1]
    )
    samples = []
    for metric in [*thresholds, "collector_events_received_total", "other"]:
        threshold = thresholds.get(metric, 1000)
        values = [threshold + 0.5, threshold * 2, threshold * 3] * 4 + [
            threshold,
            0,
            None,
            float("nan"),
            float("inf"),
        ]
        for job, instance, count in [
            ("enrich", "a", 120),
            ("enrich", "B", 40),
            ("Enrich", "a", 30),
            ("", "", 1),
        ]:
            series_labels = {
                "metric_name": metric,
                "job_name": job,
                "instance_name": instance,
            }
            timestamp_ms = START
            for _ in range(count):
                timestamp_ms += rng.choice(scrape_intervals_ms)
                samples.append(
                    {
                        **series_labels,
                        "scraped_ms": timestamp_ms,
                        "sample_value": rng.choice(values),
                    }
                )
    return samples + rng.sample(samples, 40)


def _generate_deliveries(rng, events):
    delivery_delays_ms = [0] * 6 + [
        -1,
        MINUTE,
        MINUTE + 1,
        5 * MINUTE,
        HOUR,
        2 * HOUR,
        2 * HOUR + 1,
    ]
    return [
        {
            **row,
            "delivery_id": delivery_id,
            "delivered_ms": row["server_timestamp"] + rng.choice(delivery_delays_ms),
        }
        for delivery_id, row in enumerate(events + events[:1] * 300)
    ]
