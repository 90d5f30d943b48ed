"""Stored intermediate tables: write a DataFrame, read it back with its schema.

Reading back with the written schema never infers anything, so an empty
result (no data files at all) reads back as an empty table instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` (partition folders included) with ``schema``."""
    return spark.read.schema(schema).parquet(path)


def with_fields(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    """``schema`` plus partition fields that live in folder names."""
    names = set(schema.fieldNames())
    return T.StructType(list(schema.fields) + [f for f in extra if f.name not in names])


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder this run created) and
    return the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(df.sparkSession, path, df.schema)
