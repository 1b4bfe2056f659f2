"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. These functions instead wrap the text
in an array, followed by a random sentinel. The input cannot predict the sentinel, so it is the array's second and
last element only if the text is exactly one JSON value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = f"m{secrets.token_hex(12)}"
_SENTINEL_SUFFIX = f',{{"{_SENTINEL_KEY}":true}}]'


def parse_records(text: Column, schema: StructType) -> Column:
    """Parse JSON for ``extract_single_record``. This is the expensive step. Fields of the wrong type become null."""
    wrapper = StructType().add(
        _SENTINEL_KEY, ArrayType(StructType(list(schema)).add(_SENTINEL_KEY, "boolean"))
    )
    return F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f"{_SENTINEL_SUFFIX}}}")),
        wrapper,
        _STRICT_JSON_OPTIONS,
    )


def extract_single_record(records: Column) -> Column:
    """Return the parsed struct if the input was exactly one JSON object, otherwise null."""
    values = records[_SENTINEL_KEY]
    return F.when(
        (F.array_size(values) == 2) & F.get(values, 1)[_SENTINEL_KEY], values[0]
    )


def parse_objects(text: Column) -> Column:
    """Parse JSON for ``extract_single_object``. This is the expensive step."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(_SENTINEL_SUFFIX)))
    return F.try_variant_get(parsed, "$", "array<map<string,variant>>")


def extract_single_object(objects: Column) -> Column:
    """Return a single JSON object as a map of variants, preserving JSON types, or null for any other input."""
    return F.when(
        (F.array_size(objects) == 2)
        & F.map_contains_key(F.get(objects, 1), _SENTINEL_KEY),
        objects[0],
    )


def is_string(member: Column) -> Column:
    return F.schema_of_variant(member) == "STRING"


def is_long(member: Column) -> Column:
    return F.schema_of_variant(member) == "BIGINT"


def is_long_or_digits(member: Column) -> Column:
    text = member.try_cast("string")
    return is_long(member) | (
        is_string(member)
        & text.rlike(r"\A-?[0-9]+\z")
        & text.try_cast("long").isNotNull()
    )


def is_optional_string(member: Column) -> Column:
    return member.isNull() | F.is_variant_null(member) | is_string(member)


def is_absent_or_string_map(member: Column) -> Column:
    return member.isNull() | F.forall(
        F.map_values(member.try_cast("map<string,variant>")), is_string
    )


def json_type(member: Column, name: Column, text: Column) -> Column:
    """Return the JSON type of member ``name`` in the object ``text``. Numbers are 'integer' or 'float' as written.

    A variant cannot distinguish 1.0 from an integer wider than 64 bits, so these rare cases use the raw text.
    """
    spark_type = F.schema_of_variant(member)
    raw_members = F.from_json(text, "map<string,string>")
    last_entry = F.try_element_at(
        F.filter(F.map_entries(raw_members), lambda entry: entry["key"] == name),
        F.lit(-1),
    )
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BIGINT", "integer")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(last_entry["value"].rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )
