"""Reading the document tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.sources.tables import stored, table_location

__all__ = ["numbered", "read", "stored"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def numbered(rows: DataFrame, name: str = "_row") -> DataFrame:
    """``rows`` with a number that tells them apart where ids are missing or
    repeated.  Stored, so that a row keeps its number."""
    return stored(rows.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
