"""Readers for the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reading through ``spark.read.parquet`` keeps column pruning and filter
pushdown available to every job downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "cities",
    "station_snapshots",
    "status_readings",
    "weather_obs",
    "feed_messages",
    "usage_history",
    "prediction_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cities")


def station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "station_snapshots")


def status_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "status_readings")


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "weather_obs")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_messages")


def usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "usage_history")


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prediction_requests")
