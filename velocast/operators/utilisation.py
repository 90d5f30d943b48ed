"""Hourly dock utilisation: the readings side of the summary.

The plan these operators build keeps the large table (readings) map-side:

* replays are removed with one hash aggregate on ``reading_id``;
* the station dimension (one row per station) is joined with a plain
  equi-join. Adaptive execution measures its size at run time and broadcasts
  it when it is small, else falls back to a sort-merge join whose skewed
  partitions (a station that sends a large share of all readings) it splits;
* hourly statistics are partial aggregates, so only one partial row per
  city-hour and map task crosses the shuffle, however hot a station is;
* weather is attached after aggregation, on the equality of city and hour,
  so the interval condition never becomes a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.rates import HOUR, hour_window, utilisation_rate
from velocast.operators.dedupe import dedupe_status_readings, dedupe_weather_obs

def join_stations(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach capacity and city to each reading; unlisted stations drop out."""
    return readings.join(dimension, "station_id", "inner")


def with_utilisation(df: DataFrame, out: str = "utilisation_rate") -> DataFrame:
    """Add the reading's utilisation rate (bikes / capacity * 100)."""
    return df.withColumn(out, utilisation_rate("num_bikes_available", "capacity"))


def with_hour_window(df: DataFrame, ts: str, width: str = HOUR) -> DataFrame:
    """Add ``window_start``/``window_end`` of the tumbling window holding ``ts``."""
    w = hour_window(ts, width)
    return (
        df.withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def rate_statistics(rate: str = "utilisation_rate") -> list:
    """Mean, max, min and sample deviation of the non-NULL rates, and the count."""
    u = F.col(rate)
    return [
        F.count(F.lit(1)).alias("readings"),
        F.avg(u).alias("avg_utilisation"),
        F.max(u).alias("max_utilisation"),
        F.min(u).alias("min_utilisation"),
        F.stddev_samp(u).alias("stddev_utilisation"),
    ]


def kept_readings(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Deduplicated readings of listed stations, with capacity, city and rate."""
    slim = readings.select("reading_id", "station_id", "num_bikes_available", "received_at")
    joined = join_stations(dedupe_status_readings(slim), dimension)
    return with_utilisation(joined)


def hourly_stats(rated: DataFrame, keys: list[str], ts: str = "received_at", width: str = HOUR) -> DataFrame:
    """Statistics of ``utilisation_rate`` per ``keys`` and tumbling window of ``ts``."""
    return (
        rated.groupBy(*keys, hour_window(ts, width).alias("window"))
        .agg(*rate_statistics())
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "readings",
            "avg_utilisation",
            "max_utilisation",
            "min_utilisation",
            "stddev_utilisation",
        )
    )


def city_hourly_stats(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per city and UTC hour, statistics of every kept reading's rate."""
    return hourly_stats(kept_readings(readings, dimension), ["city_name"])


def station_hourly_stats(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per station and UTC hour, statistics of the station's reading rates."""
    stats = hourly_stats(kept_readings(readings, dimension), ["station_id", "city_name"])
    return stats.drop("window_end")


def weather_by_hour(weather: DataFrame, ts: str = "observed_at", width: str = HOUR) -> DataFrame:
    """Deduplicated observations with the start of the hour they fall in."""
    w = dedupe_weather_obs(weather) if "obs_id" in weather.columns else weather
    return w.withColumn("window_start", hour_window(ts, width).start)


def join_weather(stats: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Pair each city-hour with every observation of that city inside the hour.

    Exact city-name equality (NULL never matches) and equality of the hour
    start express ``start <= observed < end`` as an equi-join.
    """
    return stats.join(weather_hours, ["city_name", "window_start"], "inner")


def summary_columns(joined: DataFrame, weather_key: list[str] | None = None) -> DataFrame:
    """The stored summary layout: hour start, city, weather, four statistics."""
    key = weather_key or ["obs_id"]
    return joined.select(
        F.col("window_start").alias("timestamp"),
        "city_name",
        *key,
        "temperature",
        "wind_speed",
        "precipitation",
        F.col("cloudiness").cast("int").alias("cloudiness"),
        F.col("avg_utilisation").alias("average_docking_station_utilisation"),
        F.col("max_utilisation").alias("max_docking_station_utilisation"),
        F.col("min_utilisation").alias("min_docking_station_utilisation"),
        F.col("stddev_utilisation").alias("std_dev_docking_station_utilisation"),
    )


def hourly_summary(readings: DataFrame, dimension: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly city utilisation statistics joined to the weather of the hour.

    An hour without weather vanishes; an hour with n observations appears n
    times, once per ``obs_id``.
    """
    stats = city_hourly_stats(readings, dimension)
    return summary_columns(join_weather(stats, weather_by_hour(weather)))


def station_variants(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Every snapshot row of a station reduced to (capacity, city) with a count.

    Joining a reading to all snapshot rows of its station repeats it once per
    row. The repeats only differ by capacity and city, so they are carried as
    a weight ``copies`` on each distinct (station, capacity, city) instead of
    being materialised.
    """
    names = cities.select("city_id", "city_name")
    return (
        snapshots.select("station_id", "city_id", "capacity")
        .join(names, "city_id", "left")
        .groupBy("station_id", "capacity", "city_name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def merge_moments(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial rate moments into statistics per ``keys`` and ``window``.

    Each group row carries the count ``n`` of its non-NULL rates, their mean
    ``m``, second central moment ``m2``, maximum ``hi`` and minimum ``lo``, and
    stands ``copies`` times. Groups are merged with the parallel-variance
    formula; a window over one cell's groups (bounded by its stations) gives
    the cell mean.
    """
    w = F.col("copies") * F.col("n")
    cell = Window.partitionBy(*keys, "window")
    total = F.sum(w).over(cell)
    mean = F.sum(F.when(F.col("n") > 0, w * F.col("m"))).over(cell) / total
    with_mean = groups.withColumn("_N", total).withColumn("_mean", mean)
    spread = F.col("copies") * (F.col("m2") + F.col("n") * F.pow(F.col("m") - F.col("_mean"), 2))
    merged = with_mean.groupBy(*keys, "window").agg(
        F.first("_N").alias("_N"),
        F.first("_mean").alias("avg_utilisation"),
        F.max("hi").alias("max_utilisation"),
        F.min("lo").alias("min_utilisation"),
        F.sum(F.when(F.col("n") > 0, spread)).alias("_M2"),
    )
    deviation = F.when(F.col("_N") >= 2, F.sqrt(F.greatest(F.col("_M2"), F.lit(0.0)) / (F.col("_N") - 1)))
    return merged.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.when(F.col("_N") > 0, F.col("avg_utilisation")).alias("avg_utilisation"),
        "max_utilisation",
        "min_utilisation",
        F.when(F.col("max_utilisation") == F.col("min_utilisation"), F.when(F.col("_N") >= 2, F.lit(0.0)))
        .otherwise(deviation)
        .alias("stddev_utilisation"),
    )


def bike_moments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: count, mean, second central moment, max and min of the
    non-NULL bike counts (capacity is constant within a station)."""
    b = F.col("num_bikes_available")
    return df.groupBy(*keys).agg(
        F.count(b).alias("bn"),
        F.avg(b).alias("bm"),
        (F.var_pop(b) * F.count(b)).alias("bm2"),
        F.max(b).alias("bhi"),
        F.min(b).alias("blo"),
    )


def rate_moments(moments: DataFrame) -> DataFrame:
    """Bike-count moments of one station and capacity as rate moments.

    u = b / c * 100 is affine in b for a fixed capacity c, so the mean and the
    deviation scale by 100 / c, and the extremes map to the extremes (swapped
    for a negative capacity). No rate exists when c is NULL or 0. Each row stands
    for ``copies`` equal ones, or for itself without that column.
    """
    c = F.col("capacity")
    scale = F.try_divide(F.lit(100.0), c)
    ok = c.isNotNull() & (c != 0)
    once = [] if "copies" in moments.columns else [F.lit(1).alias("copies")]
    return moments.select(
        "*",
        F.when(ok, F.col("bn")).otherwise(F.lit(0)).alias("n"),
        F.when(ok, F.col("bm") / c * 100.0).alias("m"),
        F.when(ok, F.col("bm2") * scale * scale).alias("m2"),
        F.when(ok, F.when(c > 0, F.col("bhi")).otherwise(F.col("blo")) / c * 100.0).alias("hi"),
        F.when(ok, F.when(c > 0, F.col("blo")).otherwise(F.col("bhi")) / c * 100.0).alias("lo"),
        *once,
    )


def hourly_summary_all_snapshots(readings: DataFrame, variants: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly summary where every reading counts once per snapshot row of its
    station, with that row's capacity and city.

    The readings of a station and hour are summed up before they meet the station's
    rows, so a station that sends very many brings one row per hour to the join.
    """
    slim = dedupe_status_readings(
        readings.select("reading_id", "station_id", "num_bikes_available", "received_at")
    )
    hours = bike_moments(slim.withColumn("window", hour_window("received_at")), ["station_id", "window"])
    stats = merge_moments(rate_moments(hours.join(variants, "station_id", "inner")), ["city_name"])
    return summary_columns(join_weather(stats, weather_by_hour(weather)))


def join_point_in_time(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each reading with the station row valid at its ``received_at``.

    ``intervals`` holds per station the half-open validity ranges
    ``[valid_from, valid_to)``; the join is an equi-join on the station with a
    range condition, fanning out only over that station's few intervals.
    Readings before a station's first interval drop out.
    """
    joined = readings.join(intervals, "station_id", "inner")
    t = F.col("received_at")
    return joined.filter(
        (t >= F.col("valid_from")) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    ).drop("valid_from", "valid_to", "is_current")


def hourly_summary_point_in_time(readings: DataFrame, intervals: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly summary using the capacity and city valid when each reading arrived."""
    slim = dedupe_status_readings(
        readings.select("reading_id", "station_id", "num_bikes_available", "received_at")
    )
    rated = with_utilisation(join_point_in_time(slim, intervals))
    stats = hourly_stats(rated, ["city_name"])
    return summary_columns(join_weather(stats, weather_by_hour(weather)))


def station_hourly_stats_point_in_time(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per station and hour, statistics of rates that each use the capacity valid
    when the reading arrived. The city is that of the hour's latest reading."""
    slim = dedupe_status_readings(readings.select("reading_id", "station_id", "num_bikes_available", "received_at"))
    rated = with_utilisation(join_point_in_time(slim, intervals))
    city = F.max_by("city_name", F.struct("received_at", "reading_id")).alias("city_name")
    hours = rated.groupBy("station_id", hour_window("received_at").start.alias("window_start"))
    return hours.agg(city, *rate_statistics())


def utilisation_profile(rated: DataFrame, ts: str = "received_at") -> DataFrame:
    """Mean rate per city, day of week (1 = Sunday) and hour of day, in UTC."""
    t = F.col(ts)
    return rated.groupBy(
        "city_name", F.dayofweek(t).alias("day_of_week"), F.hour(t).alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("utilisation_rate").alias("avg_utilisation"))


def utilisation_quantiles(rated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the non-NULL rates per city, one pass.

    ``percentile_approx`` merges fixed-size sketches, so a city with a large
    share of the readings costs no more memory than any other.
    """
    u = F.col("utilisation_rate")
    q = F.percentile_approx(u, [0.5, 0.9, 0.99], accuracy)
    return (
        rated.filter(u.isNotNull())
        .groupBy("city_name")
        .agg(F.count(u).alias("readings"), q.alias("_q"))
        .select(
            "city_name",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_reporting_stations(rated: DataFrame, rsd: float = 0.02, ts: str = "received_at") -> DataFrame:
    """Approximate distinct reporting stations per city and hour (HyperLogLog++)."""
    return rated.groupBy("city_name", hour_window(ts).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("station_id", rsd).alias("stations"),
    )
