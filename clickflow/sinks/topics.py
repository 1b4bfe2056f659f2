"""Writing to Kafka topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.messages import encode
from clickflow.sources.streams import ROUTE_COL, Topic

# Prevent data loss and duplicates on producer retries, and send small compressed batches.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "20",
    "kafka.compression.type": "snappy",
}

_KEY_COLUMNS = (
    "user_id",
    "session_id",
    "store_key",
    "product_id",
    "event_id",
    "window_start",
)


def producer_options(topic: Topic) -> dict[str, str]:
    return {**_PRODUCER_OPTIONS, **topic.options}


def to_kafka_records(df: DataFrame, topic: Topic) -> DataFrame:
    """Convert rows to the Kafka sink schema.

    Message rows keep their key and value, and their other columns become headers. Other rows are serialized as
    JSON and keyed by the first of ``_KEY_COLUMNS`` present in the schema.
    If there is a ``route`` column, its value is appended to the topic name.
    """
    topic_name = (
        F.concat(F.lit(f"{topic.name}."), ROUTE_COL)
        if ROUTE_COL in df.columns
        else F.lit(topic.name)
    )
    data_cols = [name for name in df.columns if name != ROUTE_COL]
    if "message_key" in data_cols:
        key = F.col("message_key")
        value = F.col("message_value")
        header_cols = [
            name for name in data_cols if name not in ("message_key", "message_value")
        ]
        if "schema_id" in data_cols:
            # Schema Registry wire format: prefix the record with a zero magic byte and the four-byte schema ID.
            value = F.coalesce(
                F.concat(F.unhex(F.lpad(F.hex("schema_id"), 10, "0")), value), value
            )
    else:
        key = next(
            (F.col(name) for name in _KEY_COLUMNS if name in data_cols), F.lit(None)
        ).cast("string")
        value, header_cols = encode(data_cols), []
    headers = F.array(
        *(
            F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
            for name in header_cols
        )
    )
    return df.select(
        topic_name.alias("topic"),
        key.alias("key"),
        value.alias("value"),
        headers.cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
