"""The nearest station that has what another one lacks.

Stations lie in a grid of cubes around the globe, so neighbours are found by equality
joins, also across the date line and at the poles. A search begins in small cubes. As
long as nothing is near enough to be surely the nearest, it goes on in larger ones, and
only for the stations that are still without an answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.session import run_folder
from velocast.sources.stored import store

EARTH_RADIUS = 6_371_000
FIRST_CUBE = 500
"""Metres along the side of the smallest cubes."""

GROWTH = 4


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere, in whole metres."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def hourly_states(readings: DataFrame, values: list[str]) -> DataFrame:
    """The ``values`` of each station's last reading at every full hour (checked_at),
    from its first reading on, as long as any station reports."""
    hour = F.timestamp_seconds(F.ceil(F.unix_micros("received_at") / 3_600_000_000) * 3600)
    latest = F.max_by(F.struct(*values), F.struct("received_at", "reading_id")).alias("held")
    hours = readings.groupBy("station_id", hour.alias("checked_at")).agg(latest, F.max("received_at").alias("newest"))
    last = hours.agg(F.date_trunc("hour", F.max("newest")).alias("last"))
    follows = F.lead("checked_at").over(Window.partitionBy("station_id").orderBy("checked_at"))
    hours = hours.withColumn("until", follows - F.expr("INTERVAL 1 HOUR")).join(F.broadcast(last))
    hours = hours.withColumn("until", F.coalesce("until", "last")).where("checked_at <= until")
    times = F.explode(F.sequence("checked_at", "until", F.expr("INTERVAL 1 HOUR")))
    return hours.select("station_id", times.alias("checked_at"), *[F.col(f"held.{c}").alias(c) for c in values])


def _cube(side: int) -> list[Column]:
    """The cube that a station lies in, by its place in space."""
    lat, lon = F.radians("lat"), F.radians("lon")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS / side) for axis in place]


def _shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles it. Hourly station tables compress so well that
    Spark takes them for small ones by their files, and would send them whole to the
    driver and to every executor."""
    return df.hint("merge")


def nearest_in_reach(left: DataFrame, offers: DataFrame, groups: list[str], side: int) -> DataFrame:
    """The nearest offer (best: distance_m, other) in the cubes of ``side`` metres around
    each row of ``left``; rows without an offer there are left out."""
    near = F.array(*[F.struct(*[F.lit(step).alias(axis) for axis, step in zip("xyz", steps)]) for steps in NEIGHBOURS])
    x, y, z = _cube(side)
    seekers = left.withColumn("step", F.explode(near))
    seekers = seekers.withColumn("x", x + F.col("step.x")).withColumn("y", y + F.col("step.y")).withColumn("z", z + F.col("step.z"))
    places = offers.select(
        *groups, x.alias("x"), y.alias("y"), z.alias("z"), F.col("station_id").alias("other"),
        F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
    )
    pairs = seekers.drop("step").join(_shuffled(places), [*groups, "x", "y", "z"])
    distance = distance_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    return pairs.groupBy(*left.columns).agg(F.min(F.struct(distance.alias("distance_m"), F.col("other"))).alias("best"))


def nearest_with(wanted: DataFrame, offers: DataFrame, groups: list[str]) -> DataFrame:
    """The nearest row of ``offers`` with the same ``groups`` for each row of ``wanted``.

    Both have station_id, lat and lon. Adds redirect_station_id and distance_m, NULL if
    there is no offer; of equal distances in whole metres, the smallest id is taken.
    """
    spark, columns = wanted.sparkSession, wanted.columns
    folder = run_folder(spark, "redirects")
    offers = store(offers.select(*groups, "station_id", "lat", "lon"), f"{folder}/offers")
    wanted = store(wanted, f"{folder}/wanted")
    offered = _shuffled(offers.select(*groups).distinct())
    none = wanted.join(offered, groups, "left_anti")
    found = none.withColumn("redirect_station_id", F.lit(None).cast("string")).withColumn("distance_m", F.lit(None).cast("long"))
    left = wanted.join(offered, groups, "left_semi")
    side = FIRST_CUBE
    while not left.isEmpty():
        best = nearest_in_reach(left, offers, groups, side)
        # All within a cube's side are in the neighbouring cubes; a metre is left for rounding.
        sure = best.where(F.col("best.distance_m") < side - 1)
        sure = sure.select(*columns, F.col("best.other").alias("redirect_station_id"), F.col("best.distance_m").alias("distance_m"))
        sure = store(sure, f"{folder}/within-{side}")
        found = found.unionByName(sure)
        left = store(left.join(_shuffled(sure), [*groups, "station_id"], "left_anti"), f"{folder}/beyond-{side}")
        side *= GROWTH
    return found


NEIGHBOURS = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]


def redirects(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """For every full hour and station without a bike or a free dock, the nearest
    station of its city that has one. ``stations`` has station_id, city_id, lat, lon."""
    counts = ["num_bikes_available", "num_docks_available"]
    known = readings.dropna(subset=counts).join(stations.select("station_id"), "station_id", "left_semi")
    states = hourly_states(known, counts).join(stations, "station_id")
    needs = F.array(*[
        F.struct(F.lit(need).alias("need"), F.col(count).alias("left")) for need, count in zip(("bike", "dock"), counts)
    ])
    each = states.select("checked_at", "station_id", "city_id", "lat", "lon", F.explode(needs).alias("of"))
    each = each.select("checked_at", "station_id", "city_id", "lat", "lon", "of.need", "of.left")
    each = store(each, run_folder(readings.sparkSession, "hourly-station-states"))
    found = nearest_with(each.where("left <= 0").drop("left"), each.where("left > 0"), ["checked_at", "city_id", "need"])
    return found.select("checked_at", "station_id", "need", "redirect_station_id", "distance_m")
