"""Small landed-table frames built by the tests, with the landed schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc

READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("num_bikes_available", T.IntegerType()),
        T.StructField("num_docks_available", T.IntegerType()),
        T.StructField("is_renting", T.BooleanType()),
        T.StructField("last_reported", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
SNAPSHOTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("snapshot_at", T.TimestampType()),
    ]
)
CITIES = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
WEATHER = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("dt", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("cloudiness", T.IntegerType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)
FEED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def at(hh: int, mm: int, ss: int = 0, day: int = 2) -> dt.datetime:
    return dt.datetime(2025, 6, day, hh, mm, ss, tzinfo=UTC)


def readings(spark, rows):
    """rows: (reading_id, station_id, bikes, received_at)."""
    return spark.createDataFrame([(i, s, b, None, None, None, t) for i, s, b, t in rows], READINGS)


def snapshots(spark, rows):
    """rows: (station_id, city_id, capacity, snapshot_at)."""
    return spark.createDataFrame([(s, c, f"st {s}", None, 0.0, 0.0, cap, t) for s, c, cap, t in rows], SNAPSHOTS)


def cities(spark, rows):
    """rows: (city_id, city_name, system_id, time_zone)."""
    return spark.createDataFrame([(i, n, sy, "XX", tz, 0.0, 0.0) for i, n, sy, tz in rows], CITIES)


def weather(spark, rows):
    """rows: (obs_id, city_name, observed_at)."""
    return spark.createDataFrame([(i, c, t, t, 290.0, 50, 3.0, 10, None, "clear") for i, c, t in rows], WEATHER)
