"""Turnover, empty and full hours, and lagged features against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from velocast.operators import station_time
from velocast.operators import utilisation as ut
from velocast.plans import history, modelling

from . import frames

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
START = dt.datetime(2025, 6, 2)


def minute(n: float) -> dt.datetime:
    return START.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=n)


# (reading_id, station, bikes, docks, minute); made up, with a replay, a tie in time, and nulls.
ROWS = [
    (1, "A", 5, 0, 10), (2, "A", 2, 3, 50), (2, "A", 2, 3, 50), (3, "A", 9, 1, 50), (4, "A", 0, None, 1500),
    (5, "A", None, 0, 1530), (6, "A", 4, 4, 4400), (7, "B", 0, 0, 30), (8, "X", 1, 1, 4500), (9, "B", -1, 5, 61),
]


@pytest.fixture(scope="module")
def readings(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [(i, s, b, d, minute(m)) for i, s, b, d, m in ROWS]
    return spark.createDataFrame(
        rows, "reading_id long, station_id string, num_bikes_available int, num_docks_available int, received_at timestamp"
    )


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([("A", 10, "Town"), ("B", 10, "Town"), ("C", 5, None)], "station_id string, capacity int, city_name string")


def hour_of(row) -> int:
    return int((row["window_start"].replace(tzinfo=None) - START).total_seconds() // 3600)


def test_turnover(readings, stations):
    found = {hour_of(r): (r.bikes_taken, r.bikes_returned) for r in station_time.city_hourly_turnover(readings, stations).collect()}
    assert found == {0: (0, 4), 25: (9, 0), 73: (0, 4)}


def test_empty_and_full_minutes(readings, stations):
    want = defaultdict(lambda: [0, 0, 0, 0])
    times = {"A": [(10, 5, 0), (50, 9, 1), (1500, 0, None), (1530, None, 0), (4400, 4, 4), (4500, 0, 0)], "B": [(30, 0, 0), (61, -1, 5), (4500, 0, 0)]}
    for station, held in times.items():
        for (begin, bikes, docks), (end, _, _) in zip(held, held[1:]):
            empty, full = bikes is not None and bikes <= 0, docks is not None and docks <= 0
            for m in range(begin, end):
                cell = want[station, m // 60]
                for k, true in enumerate((True, empty, full, empty or full)):
                    cell[k] += true
    rows = station_time.empty_full_hours(readings, stations).collect()
    assert {(r.station_id, hour_of(r)): [*r[2:]] for r in rows} == dict(want)


def test_station_hours_use_the_capacity_of_their_time(spark, readings):
    intervals = spark.createDataFrame(
        [("A", 10, "Town", minute(0), minute(50)), ("A", 20, "City", minute(50), None)],
        "station_id string, capacity int, city_name string, valid_from timestamp, valid_to timestamp",
    )
    first = min(ut.station_hourly_stats_point_in_time(readings, intervals).collect(), key=hour_of)
    assert (first.readings, first.city_name, first.max_utilisation, first.min_utilisation) == (3, "City", 50.0, 10.0)


def test_lagged_features_never_bridge_a_gap(spark):
    rows = history.weather_lag_features(spark, SMALL).collect()
    hours = {(r.city_name, r.timestamp) for r in history.impute_weather_means(spark, SMALL).collect()}
    assert len({(r.city_name, r.timestamp) for r in rows}) == len(rows) > 0
    for r in rows:
        before = r.timestamp - dt.timedelta(hours=1)
        assert ((r.city_name, before) in hours) == (r.previous_temperature is not None)
        if r.previous_hour_of_day is not None:
            assert (r.previous_hour_of_day, r.previous_is_weekend) == (before.hour, int(before.weekday() >= 5))


def test_model_curves_end_at_the_reported_errors(spark):
    reported = {r.split: r for r in modelling.train_utilisation_model(spark, SMALL).collect()}
    last = {}
    for r in modelling.model_error_curves(spark, SMALL).orderBy("row_number").collect():
        assert r.split not in last or r.cumulative_r2 <= last[r.split].cumulative_r2 + 1e-12
        last[r.split] = r
    for split, r in reported.items():
        got = last[split]
        assert got.row_number == r.rows
        assert (got.cumulative_rmse, got.cumulative_mae, got.cumulative_r2) == pytest.approx((r.rmse, r.mae, r.r2))


def test_live_report_obeys_its_laws(spark):
    rows = modelling.live_model_monitoring(spark, SMALL).collect()
    assert rows
    for r in rows:
        assert abs(r.bias) <= r.mae + 1e-9 and r.mae <= r.rmse + 1e-9
        assert r.bias == pytest.approx(r.mean_predicted - r.mean_actual)
