"""Utilisation over longer periods and wider areas, from small stored parts.

Readings are reduced once, to moments per hour or day. Those of overlapping periods
and of whole countries are then merged from the moments, so no reading is looked at
again, however many periods and levels it counts in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.rates import hour_window

SKETCH_BITS = 13
"""Distinct counts are off by about 1.04 / sqrt(2 ** SKETCH_BITS), or 1.1 %."""

PERIOD_DAYS = (1, 7, 28)


def moments(rated: DataFrame, *keys: Column | str) -> DataFrame:
    """Per ``keys``: the readings, and the count, sum, sum of squares, maximum and
    minimum of their rates. Readings without a rate only count in ``readings``."""
    u = F.col("utilisation_rate")
    return rated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.count(u).alias("n"), F.sum(u).alias("total"),
        (F.count(u) * (F.var_pop(u) + F.pow(F.avg(u), 2))).alias("squares"), F.max(u).alias("hi"), F.min(u).alias("lo"),
    )


def merged_statistics() -> list[Column]:
    """Statistics of all rates behind a group of :func:`moments` rows. Every part is a
    plain sum or extreme, so it is combined inside each task first."""
    n = F.sum("n")
    mean = F.sum("total") / F.when(n > 0, n)
    variance = F.greatest(F.sum("squares") - n * mean * mean, F.lit(0.0)) / F.when(n > 1, n - 1)
    same = (F.max("hi") == F.min("lo")) & (n > 1)
    return [
        F.sum("readings").alias("readings"), mean.alias("avg_utilisation"), F.max("hi").alias("max_utilisation"),
        F.min("lo").alias("min_utilisation"), F.when(same, F.lit(0.0)).otherwise(F.sqrt(variance)).alias("stddev_utilisation"),
    ]


def moving_day(rated: DataFrame, until: Column) -> DataFrame:
    """Per city and full hour up to ``until``, statistics of the 24 hours before it."""
    hours = moments(rated, "city_name", hour_window("received_at").start.alias("hour"))
    days = hours.withColumn("window_end", F.window("hour", "24 hours", "1 hour").end).where(F.col("window_end") <= until)
    return days.groupBy("city_name", "window_end").agg(*merged_statistics())


def network_report(rated: DataFrame) -> DataFrame:
    """Per day, statistics of the whole network, each country, city and station.

    ``rated`` needs country_code and city_id besides the reading's columns. Stations
    are counted by their one row per day.
    """
    places = ["country_code", "city_id", "station_id"]
    days = moments(rated, F.to_date("received_at").alias("date"), *places)
    levels = [["date", *places[:count]] for count in range(4)]
    report = days.groupingSets(levels, "date", *places).agg(
        F.grouping_id().alias("below"), F.count(F.lit(1)).alias("stations"), *merged_statistics()
    )
    level = F.when(F.col("below") == 7, "network").when(F.col("below") == 3, "country").when(F.col("below") == 1, "city")
    return report.select(
        "date", level.otherwise("station").alias("level"), *places, "stations", "readings",
        "avg_utilisation", "max_utilisation", "min_utilisation", "stddev_utilisation",
    )


def daily_station_sketches(rated: DataFrame) -> DataFrame:
    """Per city and day, the readings and a sketch of the stations that sent them."""
    return rated.groupBy("city_name", F.to_date("received_at").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("station_id", SKETCH_BITS).alias("stations")
    )


def active_stations(sketches: DataFrame, last_date: Column) -> DataFrame:
    """Distinct stations per city in the PERIOD_DAYS up to each date, from the daily
    sketches alone. A day counts in every period that reaches it."""
    periods = F.array(*[F.lit(days) for days in PERIOD_DAYS])
    reached = sketches.withColumn("days", F.explode(periods))
    last = F.least(F.date_add("date", F.col("days") - 1), last_date)
    reached = reached.withColumn("date", F.explode(F.sequence("date", last)))
    return reached.groupBy("city_name", "date", "days").agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations")
    )
