"""What happens at a station between one reading and the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.rates import hour_window
from velocast.operators.ordered import with_next

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def one_per_instant(readings: DataFrame, values: list[str]) -> DataFrame:
    """One reading per station and ``received_at``: the one with the greatest
    ``reading_id``. Replayed copies share all three, so they fall together too."""
    latest = F.max(F.struct("reading_id", *values)).alias("latest")
    kept = readings.groupBy("station_id", "received_at").agg(latest)
    return kept.select("station_id", "received_at", *[F.col(f"latest.{c}").alias(c) for c in values])


def city_hourly_turnover(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Bikes taken and returned per city and hour.

    A fall of a station's bike count from one reading to the next counts as bikes
    taken, a rise as bikes returned, in the hour of the later reading. Missing and
    negative counts are no readings. Stations are joined after their hours are
    summed up.
    """
    counted = one_per_instant(readings.where("num_bikes_available >= 0"), ["num_bikes_available"])
    pairs = with_next(counted, "station_id", "received_at", ["num_bikes_available"]).where("next is not null")
    change = (F.col("next.num_bikes_available") - F.col("num_bikes_available")).cast("long")
    pairs = pairs.select("station_id", F.col("next.received_at").alias("received_at"), change.alias("change"))
    hours = pairs.groupBy("station_id", hour_window("received_at").start.alias("window_start")).agg(
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("bikes_taken"),
        F.sum(F.greatest(F.col("change"), F.lit(0))).alias("bikes_returned"),
    )
    return hours.join(dimension.where("city_name is not null"), "station_id").groupBy("city_name", "window_start").agg(
        F.sum("bikes_taken").alias("bikes_taken"), F.sum("bikes_returned").alias("bikes_returned")
    )


def empty_full_hours(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Minutes per station and hour without a bike or without a free dock.

    The counts of a reading hold until the station's next one, those of its last
    reading until the latest reading of all. ``stations`` lists the stations to
    report. A missing count is neither empty nor full.
    """
    values = ["num_bikes_available", "num_docks_available"]
    end = readings.agg(F.max(F.unix_micros("received_at"))).first()[0]
    listed = readings.join(stations.select("station_id"), "station_id", "left_semi")
    held = with_next(one_per_instant(listed, values), "station_id", "received_at", [])
    held = held.select(
        "station_id", *values, F.unix_micros("received_at").alias("begin"),
        F.coalesce(F.unix_micros("next.received_at"), F.lit(end).cast("long")).alias("end"),
    ).where("end > begin")
    hours = F.sequence(F.floor(F.col("begin") / MICROS_PER_HOUR), F.floor((F.col("end") - 1) / MICROS_PER_HOUR))
    parts = held.withColumn("hour", F.explode(hours)).withColumn("hour", F.col("hour") * MICROS_PER_HOUR)
    length = F.least("end", F.col("hour") + MICROS_PER_HOUR) - F.greatest("begin", "hour")
    empty = F.coalesce(F.col("num_bikes_available") <= 0, F.lit(False))
    full = F.coalesce(F.col("num_docks_available") <= 0, F.lit(False))

    def minutes(name: str, condition: Column) -> Column:
        return (F.sum(F.when(condition, length).otherwise(0)) / MICROS_PER_MINUTE).alias(name)

    return parts.groupBy("station_id", F.timestamp_micros("hour").alias("window_start")).agg(
        minutes("observed_minutes", F.lit(True)), minutes("empty_minutes", empty),
        minutes("full_minutes", full), minutes("empty_or_full_minutes", empty | full),
    )


def reporting_gaps(readings: DataFrame, stations: DataFrame, longest_minutes: int = 60) -> DataFrame:
    """Every time in which a station sent nothing for more than ``longest_minutes``.

    Readings are first reduced to the first and last one of each such span of the
    clock, inside which there can't be a gap; so a busy station is no heavier than a
    quiet one. A gap that lasts until the latest reading of all has no silent_until,
    and a listed station that never reported has a row of NULLs.
    """
    width = longest_minutes * MICROS_PER_MINUTE
    time = F.unix_micros("received_at")
    now = readings.agg(F.max(time)).first()[0]
    spans = readings.groupBy("station_id", F.floor(time / width).alias("span")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    follows = F.lead("first").over(Window.partitionBy("station_id").orderBy("span"))
    gaps = spans.select("station_id", F.col("last").alias("begin"), follows.alias("end"))
    length = F.coalesce("end", F.lit(now).cast("long")) - F.col("begin")
    listed = stations.select("station_id").distinct()
    gaps = listed.join(gaps, "station_id", "left").withColumn("length", length).where(f"begin is null or length > {width}")
    return gaps.select(
        "station_id", F.timestamp_micros("begin").alias("silent_from"), F.timestamp_micros("end").alias("silent_until"),
        (F.when(F.col("begin").isNotNull(), F.col("length")) / MICROS_PER_MINUTE).alias("silent_minutes"),
    )


def weather_effect(turnover: DataFrame, weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Bikes taken in each kind of weather, against what is usual in the same city at
    the same local hour on such a day (working day or weekend).

    An hour has the weather of its last observation; hours without one count nowhere.
    """
    last = F.max_by("description", F.struct("observed_at", "obs_id")).alias("description")
    seen = weather.groupBy("city_name", hour_window("observed_at").start.alias("window_start")).agg(last)
    zones = cities.groupBy("city_name").agg(F.min("time_zone").alias("time_zone"))
    hours = turnover.join(seen, ["city_name", "window_start"]).join(zones, "city_name")
    local = F.from_utc_timestamp("window_start", F.col("time_zone"))
    hours = hours.withColumn("hour", F.hour(local)).withColumn("weekend", F.dayofweek(local).isin(1, 7))
    usual = hours.groupBy("city_name", "hour", "weekend").agg(F.avg("bikes_taken").alias("usual"))
    effect = hours.join(usual, ["city_name", "hour", "weekend"]).groupBy("city_name", "description").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("bikes_taken").alias("bikes_taken"), F.sum("usual").alias("usual_bikes_taken")
    )
    return effect.withColumn("use_ratio", F.try_divide("bikes_taken", "usual_bikes_taken"))
