"""Reading files written before and after fields were added, as one table.

Older files lack the newer columns; Parquet schema merging reads them as NULL there. The declared
schema fixes the column set and types, so a file missing a column never changes the result's shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_evolved(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    """All files under ``paths`` with the declared ``schema``; absent columns come back NULL."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).option("mergeSchema", "true").parquet(*paths)
