"""Prevent Spark from evaluating an expensive expression multiple times per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_materialized_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters and branches can reference without recomputing it.

    Spark inlines a regular column's expression into a filter at every reference. It cannot inline the output
    of a generator, while filters on other columns are still pushed down through the generator to the scan.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
