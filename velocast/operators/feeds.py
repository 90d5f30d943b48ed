"""Decoding and flattening of the feed documents.

The station feeds carry every station of a city in one document; these
operators explode them to one row per station with typed values, and pull the
weather values out of weather documents. The record timestamp is the event
time throughout: the payloads' own times are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions import json_checks as js
from velocast.functions.rates import hour_window, utilisation_rate
from velocast.operators.utilisation import rate_statistics, summary_columns


def decode_messages(messages: DataFrame) -> DataFrame:
    """Records as text documents: key and value read as UTF-8, record time as
    event time. Bytes that are not valid UTF-8 give NULL text rather than a
    lossy decoding."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.try_validate_utf8(F.col("key").cast("string")).alias("message_key"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("json"),
        F.col("timestamp").alias("event_time"),
    )


def _stations(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*keep, F.explode(js.items(F.col("doc"), "$.data.stations")).alias("s"))


def flatten_station_info(docs: DataFrame, cities: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed station of accepted station-information documents.

    ``capacity`` is kept only when it is a JSON integer within INT range; the
    city is the one whose ``system_id`` equals the record key. ``carry`` names
    extra columns passed through unchanged.
    """
    rows = _stations(docs, "partition", "offset", "key", "timestamp", *carry)
    flat = rows.select(
        *carry,
        "partition",
        "offset",
        F.col("key").cast("string").alias("system_id"),
        js.string_of(js.field(F.col("s"), "$.station_id")).alias("station_id"),
        js.int_if_integer(js.field(F.col("s"), "$.capacity")).alias("capacity"),
        F.col("timestamp").alias("snapshot_time"),
    )
    systems = cities.select("system_id", "city_name")
    return flat.join(systems, "system_id", "left").select(
        *carry, "partition", "offset", "station_id", "capacity", "city_name", "snapshot_time"
    )


def station_counts(doc: Column) -> Column:
    """The readings of a station-status document as an array of id and both counts,
    which are kept only when they are JSON integers within INT range."""
    return F.transform(js.items(doc, "$.data.stations"), lambda s: F.struct(
        js.string_of(js.field(s, "$.station_id")).alias("station_id"),
        js.int_if_integer(js.field(s, "$.num_bikes_available")).alias("num_bikes_available"),
        js.int_if_integer(js.field(s, "$.num_docks_available")).alias("num_docks_available"),
    ))


def flatten_station_status(docs: DataFrame, with_place: bool = False) -> DataFrame:
    """One row per station reading of accepted station-status documents;
    ``with_place`` adds its place in the document."""
    rows = docs.select("partition", "offset", "timestamp", F.posexplode(station_counts(F.col("doc"))).alias("place", "s"))
    place = ["place"] if with_place else []
    return rows.select("partition", "offset", *place, "s.*", F.col("timestamp").alias("status_timestamp"))


def extract_weather(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """City, temperature (kelvin), wind, cloudiness and rain of accepted weather
    documents, one row per record; an absent path gives NULL. ``carry`` names
    extra columns passed through unchanged."""
    d = F.col("doc")
    return docs.select(
        *carry,
        "partition",
        "offset",
        F.try_variant_get(d, "$.name", "string").alias("city_name"),
        F.try_variant_get(d, "$.main.temp", "double").alias("temperature"),
        F.try_variant_get(d, "$.wind.speed", "double").alias("wind_speed"),
        js.whole_part(js.field(d, "$.clouds.all")).alias("cloudiness"),
        F.try_variant_get(d, "$.rain.1h", "double").alias("precipitation"),
        F.col("timestamp").alias("weather_timestamp"),
    )


def publish_documents(docs: DataFrame) -> DataFrame:
    """Accepted documents re-serialised as compact JSON under their topic and key."""
    return docs.select(
        "topic",
        "partition",
        "offset",
        "key",
        F.to_json(F.col("doc")).alias("value"),
        F.col("timestamp").alias("event_time"),
    )


def newest_info_rows(info_rows: DataFrame) -> DataFrame:
    """The info rows of each station's newest record time, where only the first
    copy of a re-sent ``document`` counts: mostly one row per station. Newer rows
    can be added to the result and the result taken again."""
    first = info_rows.groupBy("station_id", "capacity", "city_name", "snapshot_time", "document").agg(
        F.min(F.struct("partition", "offset")).alias("first")
    )
    newest = info_rows.groupBy("station_id").agg(F.max("snapshot_time").alias("snapshot_time"))
    return first.join(newest, ["station_id", "snapshot_time"]).select(
        "document", "first.partition", "first.offset", "station_id", "capacity", "city_name", "snapshot_time"
    )


def latest_feed_station_info(info_rows: DataFrame) -> DataFrame:
    """Per station the info row of the newest record (ties: highest partition,
    then offset), giving capacity and city."""
    order = F.struct("snapshot_time", "partition", "offset")
    latest = info_rows.groupBy("station_id").agg(
        F.max_by(F.struct("capacity", "city_name"), order).alias("v")
    )
    return latest.select("station_id", F.col("v.capacity").alias("capacity"), F.col("v.city_name").alias("city_name"))


def feed_hourly_summary(status_rows: DataFrame, info: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Hourly city summary from flattened feed rows.

    Readings of stations without info or city drop out; weather joins on exact
    city name and the hour of its record time, once per weather record.
    """
    known = info.filter(F.col("city_name").isNotNull())
    rated = status_rows.join(known, "station_id", "inner").withColumn(
        "utilisation_rate", utilisation_rate("num_bikes_available", "capacity")
    )
    stats = rated.groupBy("city_name", hour_window("status_timestamp").alias("window")).agg(
        *rate_statistics()
    ).select(
        "city_name",
        F.col("window.start").alias("window_start"),
        "avg_utilisation",
        "max_utilisation",
        "min_utilisation",
        "stddev_utilisation",
    )
    weather = weather_rows.select(
        F.col("partition").alias("weather_partition"),
        F.col("offset").alias("weather_offset"),
        "city_name",
        "temperature",
        "wind_speed",
        "precipitation",
        "cloudiness",
        hour_window("weather_timestamp").start.alias("window_start"),
    )
    joined = stats.join(weather, ["city_name", "window_start"], "inner")
    return summary_columns(joined, ["weather_partition", "weather_offset"])
