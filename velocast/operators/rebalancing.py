"""Which bikes to move between a city's stations so that all are equally full."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.operators.redirects import EARTH_RADIUS

MOVES = "city_id long, from_station_id string, to_station_id string, bikes long, distance_m long"
BLOCK = 256
"""Stations whose distances to all others are held at a time."""


def latest_bikes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``stations`` (station_id, capacity and more) with the bikes of each one's last
    possible reading, from 0 to its capacity; stations without one are left out."""
    counted = readings.join(stations.select("station_id", "capacity"), "station_id")
    counted = counted.where(F.col("num_bikes_available").between(0, F.col("capacity")))
    last = F.max_by("num_bikes_available", F.struct("received_at", "reading_id")).cast("long").alias("bikes")
    return stations.join(counted.groupBy("station_id").agg(last), "station_id")


def spare_bikes(states: DataFrame) -> DataFrame:
    """The whole bikes each station has above (or, below 0, misses for) its city's share.

    A station's share is its capacity times the city's bikes over the city's
    capacity. Everything is multiplied by the city's capacity, so no rounding decides.
    """
    states = states.withColumn("capacity", F.col("capacity").cast("long"))
    cities = states.groupBy("city_id").agg(F.sum("bikes").alias("all_bikes"), F.sum("capacity").alias("all_docks"))
    above = F.expr("(bikes * all_docks - all_bikes * capacity) div all_docks")
    return states.join(cities, "city_id").withColumn("spare", above).where("spare != 0")


def _nearest(places: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the first of the nearest ``others``, and its distance in whole metres."""
    best, metres = np.zeros(len(places), int), np.zeros(len(places), int)
    for begin in range(0, len(places), BLOCK):
        lat, lon = places[begin : begin + BLOCK, :1], places[begin : begin + BLOCK, 1:]
        half = np.sin((others[:, 0] - lat) / 2) ** 2 + np.cos(lat) * np.cos(others[:, 0]) * np.sin((others[:, 1] - lon) / 2) ** 2
        distance = np.floor(2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(half, 1))) + 0.5).astype(int)
        best[begin : begin + BLOCK] = distance.argmin(axis=1)
        metres[begin : begin + BLOCK] = distance.min(axis=1)
    return best, metres


def city_moves(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves within one city, always between the closest stations left.

    Two stations that are each other's nearest are a closest pair whatever happens
    elsewhere, so all such pairs move their bikes in the same step. A nearest
    station is looked up again only when the one found before has had its share.
    """
    stations = stations.sort_values("station_id")
    sides = [stations[stations["spare"] > 0], stations[stations["spare"] < 0]]
    names = [side["station_id"].to_numpy() for side in sides]
    places = [np.radians(side[["lat", "lon"]].to_numpy(float)) for side in sides]
    left = [side["spare"].abs().to_numpy(np.int64) for side in sides]
    nearest, metres = ([np.full(len(side), -1) for side in sides] for _ in range(2))
    moves = []
    while left[0].any() and left[1].any():
        for own, other in ((0, 1), (1, 0)):
            stale = np.flatnonzero((left[own] > 0) & ((nearest[own] < 0) | (left[other][nearest[own]] == 0)))
            open_places = np.flatnonzero(left[other])
            found, metres[own][stale] = _nearest(places[own][stale], places[other][open_places])
            nearest[own][stale] = open_places[found]
        giving = np.flatnonzero(left[0])
        giving = giving[nearest[1][nearest[0][giving]] == giving]
        taking = nearest[0][giving]
        bikes = np.minimum(left[0][giving], left[1][taking])
        left[0][giving] -= bikes
        left[1][taking] -= bikes
        moves.append(pd.DataFrame({
            "from_station_id": names[0][giving], "to_station_id": names[1][taking], "bikes": bikes, "distance_m": metres[0][giving],
        }))
    out = pd.concat(moves) if moves else pd.DataFrame(columns=["from_station_id", "to_station_id", "bikes", "distance_m"])
    out.insert(0, "city_id", stations["city_id"].iloc[0])
    return out


def rebalancing_plan(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per move: city_id, from_station_id, to_station_id, bikes, distance_m.

    ``stations`` has one row per station with city_id, lat, lon and capacity; those
    without docks take no part. The readings are reduced to one row per station first,
    so the task that plans a city holds its stations (thousands at most), never its
    readings. Of equal distances, the smallest from and then to station goes first.
    """
    spare = spare_bikes(latest_bikes(readings, stations.where("capacity >= 1")))
    columns = ["city_id", "station_id", "lat", "lon", "spare"]
    return spare.select(*columns).groupBy("city_id").applyInPandas(city_moves, MOVES)
