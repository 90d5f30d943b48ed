"""Gaps, redirects, sketches and corrections against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.operators import as_of, redirects, station_time
from velocast.plans import history, modelling, monitoring, readings as reading_jobs
from velocast.sources.history import LABEL

from . import frames
from .compare import assert_same_rows, spark_rows


def test_exactly_an_hour_is_no_gap(spark):
    rows = [(1, "A", 1, frames.at(1, 0)), (2, "A", 1, frames.at(2, 0)), (3, "A", 1, frames.at(3, 0, 1)), (4, "B", 1, frames.at(5, 0))]
    stations = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "station_id string")
    found = station_time.reporting_gaps(frames.readings(spark, rows), stations).collect()
    found = sorted((r.station_id, round((r.silent_minutes or 0) * 60), r.silent_until is None) for r in found)
    assert found == [("A", 3601, False), ("A", 7199, True), ("C", 0, True)]


def haversine(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(half, 1.0))))


def test_nearest_equals_all_pairs_everywhere(spark):
    """Dense and lonely places, the date line, a pole, cube edges, and equal places."""
    rng = np.random.default_rng(6)
    places = [(50 + x, 4 + y) for x, y in rng.normal(0, 0.02, (60, 2))] + [(0.0, 0.0), (0.0, 0.0), (0.0, 0.0045), (-17.0, 179.999), (-17.0, -179.999)]
    places += [(89.9999, 10.0), (89.9999, -170.0), (-80.0, 0.0)]
    rows = [(k % 2, f"s{k:03d}", float(lat), float(lon), bool(rng.random() < 0.3)) for k, (lat, lon) in enumerate(places)]
    rows.append((7, "alone", 1.0, 1.0, False))
    table = spark.createDataFrame(rows, "city int, station_id string, lat double, lon double, offers boolean")
    found = redirects.nearest_with(table.where("not offers").drop("offers"), table.where("offers"), ["city"])
    expected = {}
    for city, name, lat, lon, offers in rows:
        if not offers:
            near = [(haversine((lat, lon), (a, b)), other) for c, other, a, b, o in rows if o and c == city]
            expected[name] = min(near) if near else (None, None)
    assert {r.station_id: (r.distance_m, r.redirect_station_id) for r in found.collect()} == expected


def test_hourly_station_tables_are_not_sent_whole_to_every_executor(spark):
    row = (frames.at(1, 0), "A", 1.0, 1.0)
    table = spark.createDataFrame([row], "checked_at timestamp, station_id string, lat double, lon double")
    search = redirects.nearest_in_reach(table, table, ["checked_at"], 500)
    for found in (search, redirects.nearest_with(table, table, ["checked_at"])):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_distinct_stations_stay_near_the_exact_counts(spark, sf001):
    found = {(r.city_name, r.date, r.days): r for r in monitoring.active_stations_by_period(spark, sf001).collect()}
    rows = reading_jobs.rated_readings(spark, sf001).select("city_name", F.to_date("received_at").alias("date"), "station_id")
    by_day, counts = defaultdict(set), defaultdict(int)
    for r in rows.groupBy(*rows.columns).count().collect():
        by_day[r.city_name, r.date].add(r.station_id)
        counts[r.city_name, r.date] += r["count"]
    first, last = min(d for _, d in by_day), max(d for _, d in by_day)
    assert {d for _, d, _ in found} <= {first + (last - first) * k / (last - first).days for k in range((last - first).days + 1)}
    for (city, date, days), row in found.items():
        inside = [key for key in by_day if key[0] == city and 0 <= (date - key[1]).days < days]
        exact = len(set().union(*(by_day[key] for key in inside)))
        assert row.readings == sum(counts[key] for key in inside)
        assert abs(row.stations - exact) <= 0.05 * exact
    assert len(found) == sum(
        any(c == city and 0 <= k - (d - first).days < days for c, d in by_day)
        for city in {c for c, _ in by_day} for k in range((last - first).days + 1) for days in (1, 7, 28)
    )


def test_on_time_and_late_readings_add_up(spark, sf001):
    hours = reading_jobs.city_hourly_stats(spark, sf001)
    found = monitoring.late_summary_corrections(spark, sf001)
    total = F.expr("on_time_readings + late_readings").alias("readings")
    got = spark_rows(found.select("city_name", "window_start", total, "corrected_avg_utilisation"), ["city_name", "window_start", "readings", "corrected_avg_utilisation"])
    same = hours.join(found.select("city_name", "window_start"), ["city_name", "window_start"], "left_semi")
    assert got
    assert_same_rows(got, spark_rows(same, ["city_name", "window_start", "readings", "avg_utilisation"]))


@pytest.fixture
def weather(spark):
    rows = [(1, "Town", frames.at(1, 30)), (2, "Town", frames.at(1, 30)), (3, "Town", frames.at(4, 10)), (4, "Ville", frames.at(9, 0)), (5, None, frames.at(0, 0))]
    return frames.weather(spark, rows).select("city_name", "observed_at", "obs_id")


def test_weather_as_of_hour_edges(spark, weather):
    times = [(1, 29), (1, 30), (2, 0), (4, 9), (4, 10), (23, 59)]
    rows = spark.createDataFrame([("Town", frames.at(*t)) for t in times] + [("Ville", frames.at(8, 59)), (None, frames.at(3, 0))], "city_name string, t timestamp")
    known = as_of.known_by_hour(weather, "city_name", ["observed_at", "obs_id"], F.lit(frames.at(23, 59)))
    found = as_of.join_as_of(rows, known, "city_name", "t", "observed_at", ["obs_id"]).orderBy("city_name", "t").collect()
    assert [r.obs_id for r in found] == [None, None, 2, 2, 2, 3, 3, None]


def test_as_of_join_compares_no_ranges_across_the_join(spark, weather):
    rows = spark.createDataFrame([("Town", frames.at(2, 0))], "city_name string, t timestamp")
    known = as_of.known_by_hour(weather, "city_name", ["observed_at", "obs_id"], F.lit(frames.at(3, 0)))
    joined = as_of.join_as_of(rows, known, "city_name", "t", "observed_at", ["obs_id"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_next_hour_forecasts_stay_within_the_labels(spark, sf0001):
    found = modelling.live_next_hour_forecast(spark, sf0001).collect()
    stats = {(r.city_name, r.window_start): r.avg_utilisation for r in reading_jobs.city_hourly_stats(spark, sf0001).collect()}
    summary = reading_jobs.hourly_summary(spark, sf0001).select("city_name", "timestamp").distinct().collect()
    hour = dt.timedelta(hours=1)
    assert {(r.city_name, r.timestamp) for r in found} == {(r.city_name, r.timestamp + hour) for r in summary}
    assert len(found) == len(summary)
    assert all(r.actual_utilisation == stats.get((r.city_name, r.timestamp)) for r in found)
    low, high = history.history_load(spark, sf0001).agg(F.min(LABEL), F.max(LABEL)).first()
    assert all(low <= r.predicted_utilisation <= high for r in found)
