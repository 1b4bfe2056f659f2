"""Batch sources. A data folder holds one Parquet file or folder per table, named ``<table>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder. For a streaming output folder, only committed batches are read."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_rows(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or metadata whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
