"""Feed-quality reports: what the summary would otherwise drop silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.rates import hour_window, utilisation_rate
from velocast.operators.dedupe import dedupe_on_key
from velocast.operators.ordered import max_before

LATE_AFTER_SECONDS = 600


def unmatched_station_readings(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deduplicated readings whose station no snapshot lists (exact match)."""
    listed = snapshots.select("station_id").distinct()
    slim = dedupe_on_key(readings.select("reading_id", "station_id", "received_at"), ["reading_id"])
    return slim.join(listed, "station_id", "left_anti").select("reading_id", "station_id", "received_at")


def reading_quality_report(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per station, counts of dirty readings.

    Readings are first reduced to one row per (station, bike count) with its
    multiplicity, so the join to the dimension sees at most a few hundred rows
    per station however many readings it sent.
    """
    slim = dedupe_on_key(readings.select("reading_id", "station_id", "num_bikes_available"), ["reading_id"])
    per_value = slim.groupBy("station_id", "num_bikes_available").agg(F.count(F.lit(1)).alias("n"))
    caps = dimension.select("station_id", "capacity", F.lit(True).alias("known"))
    joined = per_value.join(caps, "station_id", "left")
    bikes = F.col("num_bikes_available")
    u = utilisation_rate(bikes, "capacity")
    n = F.col("n")

    def count_if(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    return joined.groupBy("station_id").agg(
        F.coalesce(F.max("known"), F.lit(False)).alias("known"),
        F.sum(n).cast("long").alias("readings"),
        count_if(bikes.isNull()).alias("null_bikes"),
        count_if(bikes < 0).alias("negative_bikes"),
        count_if(u > 100).alias("over_capacity"),
        count_if(bikes.isNotNull() & u.isNull()).alias("undefined_rate"),
    )


def late_rows(
    df: DataFrame,
    groups: list[str],
    order_key: str,
    ts: str,
    threshold_seconds: int = LATE_AFTER_SECONDS,
    width: int = 1 << 20,
) -> DataFrame:
    """Rows whose ``ts`` lies more than ``threshold_seconds`` behind the newest
    ``ts`` among earlier rows (smaller ``order_key``) of the same ``groups``.

    Adds ``lateness_seconds``, the whole seconds behind, rounded down.
    """
    with_prev = max_before(df, groups, order_key, ts, "_newest", width)
    behind = F.unix_micros(F.col("_newest")) - F.unix_micros(F.col(ts))
    return (
        with_prev.withColumn("_behind", behind)
        .filter(F.col("_behind") > F.lit(threshold_seconds * 1_000_000))
        .withColumn("lateness_seconds", F.floor(F.col("_behind") / F.lit(1_000_000)).cast("long"))
        .drop("_newest", "_behind")
    )


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Readings more than ten minutes behind the newest earlier reading of their
    ingest stream (``reading_id div 2^40``); replays count once."""
    slim = dedupe_on_key(readings.select("reading_id", "station_id", "received_at"), ["reading_id"])
    streams = slim.withColumn("stream", F.shiftright("reading_id", 40))
    late = late_rows(streams, ["stream"], "reading_id", "received_at")
    return late.select("reading_id", "station_id", "received_at", "lateness_seconds")


def after_closing(readings: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Readings that came after their hour's live summary had closed, once each.

    An hour closes when its ingest stream has brought a reading ``delay_seconds``
    beyond its end. These are the rows that a live job drops.
    """
    slim = dedupe_on_key(
        readings.select("reading_id", "station_id", "num_bikes_available", "received_at"), ["reading_id"]
    ).withColumn("stream", F.shiftright("reading_id", 40))
    seen = max_before(slim, ["stream"], "reading_id", "received_at", "_newest")
    closes = F.unix_micros(hour_window("received_at").end) + F.lit(delay_seconds * 1_000_000)
    return seen.where(closes <= F.unix_micros("_newest")).drop("_newest", "stream")


def summary_corrections(rated: DataFrame, late: DataFrame) -> DataFrame:
    """Per city and hour with late readings, the mean rate without and with them.

    ``late`` are the rows of ``rated`` that came too late. Sums and counts of the late
    ones are taken off those of all, so the others needn't be told apart one by one.
    """
    keys = ["city_name", "window_start"]

    def sums(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("city_name", hour_window("received_at").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_readings"), F.count("utilisation_rate").alias(f"{prefix}_rates"),
            F.coalesce(F.sum("utilisation_rate"), F.lit(0.0)).alias(f"{prefix}_sum"),
        )

    both = sums(rated, "all").alias("a").join(
        sums(late, "late").alias("l"), [F.col(f"a.{key}").eqNullSafe(F.col(f"l.{key}")) for key in keys]
    )
    on_time = F.col("all_rates") - F.col("late_rates")
    return both.select(
        *[F.col(f"a.{key}").alias(key) for key in keys], (F.col("all_readings") - F.col("late_readings")).alias("on_time_readings"),
        "late_readings", F.try_divide(F.col("all_sum") - F.col("late_sum"), on_time).alias("published_avg_utilisation"),
        F.try_divide("all_sum", "all_rates").alias("corrected_avg_utilisation"),
    )


def late_feed_records(messages: DataFrame) -> DataFrame:
    """Feed records more than ten minutes behind the newest earlier record of
    their topic and partition; re-sent copies are records of their own."""
    slim = messages.select("topic", "partition", "offset", "timestamp")
    late = late_rows(slim, ["topic", "partition"], "offset", "timestamp")
    return late.select("topic", "partition", "offset", "timestamp", "lateness_seconds")


def _strip(c):
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def city_name_mismatches(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Weather city names that equal no city exactly, with the city they
    would match after trimming and lower-casing (NULL if none or several).

    Observations are counted per name first, so the joins see one row per
    distinct name.
    """
    names = (
        dedupe_on_key(weather.select("obs_id", "city_name"), ["obs_id"])
        .groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    exact = cities.select("city_name").distinct()
    unmatched = names.join(exact, "city_name", "left_anti")
    folded = (
        cities.select(F.lower(_strip(F.col("city_name"))).alias("folded"), "city_name")
        .groupBy("folded")
        .agg(F.count(F.lit(1)).alias("_k"), F.min("city_name").alias("_name"))
        .select("folded", F.when(F.col("_k") == 1, F.col("_name")).alias("folded_match"))
    )
    keyed = unmatched.withColumn("folded", F.lower(_strip(F.col("city_name"))))
    return keyed.join(folded, "folded", "left").select(
        F.col("city_name").alias("weather_city_name"), "folded_match", "observations"
    )
