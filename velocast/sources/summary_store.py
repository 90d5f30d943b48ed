"""The hourly summary store.

Summaries are kept in one folder per UTC day of the hour start. Parquet is
the working format; header CSV under ``date=yyyyMMdd`` folders is the
exchange format the training job also reads. Rewriting a day replaces that
day's files only (dynamic partition overwrite), so a replayed write never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("obs_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("cloudiness", T.IntegerType()),
        T.StructField("average_docking_station_utilisation", T.DoubleType()),
        T.StructField("max_docking_station_utilisation", T.DoubleType()),
        T.StructField("min_docking_station_utilisation", T.DoubleType()),
        T.StructField("std_dev_docking_station_utilisation", T.DoubleType()),
    ]
)

# Timestamp text of the CSV store: microseconds and an explicit UTC offset,
# so a round trip keeps every instant exactly.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# Text comes back as it was: with edge spaces, quotes, line breaks, and names
# such as "NULL". A missing value is written as \N, which no name may be.
CSV_OPTIONS = {
    "header": True,
    "timestampFormat": CSV_TIME_FORMAT,
    "nullValue": r"\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_date_folder(df: DataFrame, ts: str = "timestamp", fmt: str = "yyyyMMdd") -> DataFrame:
    """Add ``date``, the UTC day of ``ts`` as folder text."""
    return df.withColumn("date", F.date_format(F.col(ts), fmt))


def write_parquet_by_date(df: DataFrame, path: str, ts: str = "timestamp") -> None:
    """Write ``df`` as Parquet under ``date=yyyyMMdd`` folders; days are replaced."""
    dated = with_date_folder(df, ts)
    (
        dated.repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_parquet_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read every day folder written by :func:`write_parquet_by_date`."""
    return (
        spark.read.option("basePath", path)
        .option("recursiveFileLookup", "false")
        .schema(T.StructType(list(SUMMARY_SCHEMA.fields) + [T.StructField("date", T.StringType())]))
        .parquet(path)
    )


def write_summary_csv(df: DataFrame, path: str) -> None:
    """Write header CSV under ``date=yyyyMMdd``, the UTC day of ``timestamp``."""
    dated = with_date_folder(df)
    (
        dated.repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all day folders of the CSV store with the summary schema.

    ``date`` comes back as the folder's ``yyyyMMdd`` text, read as a string so
    a leading zero or a later format change cannot alter it.
    """
    schema = T.StructType(list(SUMMARY_SCHEMA.fields) + [T.StructField("date", T.StringType())])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
