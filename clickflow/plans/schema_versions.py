"""Backward compatibility checks and usage reports for registered Avro schema versions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.catalog import query
from clickflow.operators import avro
from clickflow.sources.tables import read_table

# Avro type promotions: maps each reader type to the other writer types it accepts.
_PROMOTIONS = {
    "long": ["int"],
    "float": ["int", "long"],
    "double": ["int", "long", "float"],
    "string": ["bytes"],
    "bytes": ["string"],
}


def check_backward_compatibility(registry: DataFrame) -> DataFrame:
    """Check each version against the previous one, listing incompatible fields in ``breaking_fields`` (null if none).

    A field is a breaking change if it is new and has no default, or if it no longer accepts its previous type.
    Any change inside a nested type counts as breaking. The registry has only one row per release, so an
    unpartitioned window is safe.
    """
    fields = F.from_json("schema_json", "fields array<map<string,string>>")["fields"]
    previous_fields = F.lag("fields").over(Window.orderBy("version_no", "schema_id"))

    def is_breaking_change(field: Column) -> Column:
        previous_field = F.get(
            F.filter(
                "earlier_fields", lambda candidate: candidate["name"] == field["name"]
            ),
            0,
        )
        compatible_types = F.flatten(
            F.transform(_union_branches(field["type"]), _compatible_writer_types)
        )
        incompatible_types = F.array_except(
            _union_branches(previous_field["type"]), compatible_types
        )
        return F.when(
            previous_field.isNull(), ~F.map_contains_key(field, "default")
        ).otherwise(F.array_size(incompatible_types) > 0)

    breaking_names = F.concat_ws(
        ",",
        F.transform(
            F.filter("fields", is_breaking_change), lambda field: field["name"]
        ),
    )
    breaking_fields = F.when(
        F.col("earlier_fields").isNotNull() & (breaking_names != ""), breaking_names
    )
    versions = registry.withColumn("fields", fields).withColumn(
        "earlier_fields", previous_fields
    )
    return versions.select(
        "schema_id", "version_no", breaking_fields.alias("breaking_fields")
    )


def _union_branches(type_json: Column) -> Column:
    return F.coalesce(F.from_json(type_json, "array<string>"), F.array(type_json))


def _compatible_writer_types(reader_type: Column) -> Column:
    promotion_cases = (
        F.when(reader_type == type_name, F.lit([type_name, *writer_types]))
        for type_name, writer_types in _PROMOTIONS.items()
    )
    return F.coalesce(*promotion_cases, F.array(reader_type))


def summarize_version_usage(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize usage for each registered or observed schema ID. Unregistered IDs have a null ``version_no``."""
    encoded = messages.select(
        "schema_id", "message_value", F.col("schema_id").alias("id"), "broker_time"
    )
    decoded = avro.decode_avro(encoded, registry, StructType())
    usage = decoded.groupBy(F.col("id").alias("schema_id")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("status") != avro.OK).alias("undecodable"),
        F.unix_millis(F.min("broker_time")).alias("first_seen"),
        F.unix_millis(F.max("broker_time")).alias("last_seen"),
    )
    return (
        check_backward_compatibility(registry)
        .join(usage, "schema_id", "full")
        .fillna(0, ["messages", "undecodable"])
    )


@query
def schema_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each schema version is backward compatible and whether producers still use it."""
    return summarize_version_usage(
        read_table(spark, data_dir, "avro_messages"),
        read_table(spark, data_dir, "schema_versions"),
    )
