"""Column expressions that serialize events to Avro binary. Equal events always produce identical bytes."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.fields import payload_or_empty
from clickflow.schemas import LEGACY_EVENT_SCHEMA

EVENT_SCHEMA_JSON = json.dumps(
    {
        "type": "record",
        "name": "ShopEvent",
        "fields": [
            *(
                {"name": field.name, "type": field.dataType.typeName()}
                for field in LEGACY_EVENT_SCHEMA
            ),
            {"name": "page_url", "type": ["null", "string"], "default": None},
            {
                "name": "payload",
                "type": {"type": "map", "values": "string"},
                "default": {},
            },
        ],
    }
)


def encode_avro_event() -> Column:
    """Encode the row as an ``EVENT_SCHEMA_JSON`` record, or return null if a non-nullable value is null."""
    encoders = {"string": _encode_string, "long": _encode_long}
    required_fields = (
        encoders[field.dataType.typeName()](F.col(field.name))
        for field in LEGACY_EVENT_SCHEMA
    )
    page_url = F.coalesce(
        F.concat(_encode_count(F.lit(1)), _encode_string(F.col("page_url"))),
        _encode_count(F.lit(0)),
    )
    return F.concat(*required_fields, page_url, _encode_map(payload_or_empty()))


def _encode_map(mapping: Column) -> Column:
    """Encode a map as a single block sorted by key, followed by the terminating empty block."""
    entries = F.sort_array(F.map_entries(mapping))
    header = F.when(F.size(mapping) > 0, _encode_count(F.size(mapping))).otherwise(
        F.lit(b"")
    )
    block = F.aggregate(
        entries,
        header,
        lambda acc, entry: F.concat(
            acc, _encode_string(entry["key"]), _encode_string(entry["value"])
        ),
    )
    return F.concat(block, _encode_count(F.lit(0)))


def _encode_string(text: Column) -> Column:
    return F.concat(_encode_count(F.octet_length(text)), text.cast("binary"))


def _encode_count(number: Column) -> Column:
    return _encode_varint(number.cast("long") * 2, most_bytes=5)


def _encode_long(number: Column) -> Column:
    return _encode_varint(
        F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63)), most_bytes=10
    )


def _encode_varint(unsigned: Column, most_bytes: int) -> Column:
    """Encode a varint: seven bits per byte, least significant first, with the high bit as the continuation bit."""

    def append_byte(acc: Column, shift: Column) -> Column:
        remaining = F.call_function("shiftrightunsigned", unsigned, shift)
        byte = remaining.bitwiseAND(127) + F.when(
            F.shiftrightunsigned(remaining, 7) != 0, 128
        ).otherwise(0)
        is_needed = (shift == 0) | (remaining != 0)
        return F.concat(
            acc,
            F.lit(bytes(range(256))).substr(
                byte.cast("int") + 1, is_needed.cast("int")
            ),
        )

    return F.aggregate(
        F.lit(list(range(0, 7 * most_bytes, 7))), F.lit(b""), append_byte
    )
