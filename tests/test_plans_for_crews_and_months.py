"""The rebalancing plan against a plain search, and the laws of the monthly backtest."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import floor

import numpy as np
from pyspark.sql import functions as F

from velocast.operators import backtest, rebalancing
from velocast.session import run_folder
from velocast.sources.history import LABEL, WEATHER_COLUMNS

from . import frames
from .test_monitoring import haversine

STATIONS = "station_id string, city_id long, lat double, lon double, capacity int"


def plan_by_search(stations, bikes):
    """All pairs of a city by distance and ids, each moving what it still can."""
    moves = []
    for city in {s[1] for s in stations}:
        own = [s for s in stations if s[1] == city and (s[4] or 0) >= 1 and s[0] in bikes]
        if not own:
            continue
        fill = Fraction(sum(bikes[s[0]] for s in own), sum(s[4] for s in own))
        over = {s: floor(max(bikes[s[0]] - fill * s[4], 0)) for s in own}
        under = {s: floor(max(fill * s[4] - bikes[s[0]], 0)) for s in own}
        pairs = sorted((haversine(a[2:4], b[2:4]), a[0], b[0], a, b) for a in own if over[a] for b in own if under[b])
        for metres, name, other, a, b in pairs:
            moved = min(over[a], under[b])
            if moved:
                over[a], under[b] = over[a] - moved, under[b] - moved
                moves.append((city, name, other, moved, metres))
    return sorted(moves)


def test_rebalancing_equals_a_search_over_all_pairs(spark):
    """Near, far and equal places, a level city, a city of one station, and unusable stations."""
    rng = np.random.default_rng(5)
    stations = [(f"s{k:03d}", k % 2, 50 + float(x), 4 + float(y), int(rng.integers(1, 30))) for k, (x, y) in enumerate(rng.normal(0, 0.02, (120, 2)))]
    stations += [(f"same{k}", 2, 1.0, 1.0, 10) for k in range(9)] + [(f"level{k}", 3, 1.0, float(k), 10) for k in range(3)]
    stations += [("alone", 4, 1.0, 1.0, 10), ("closed", 0, 50.0, 4.0, 0), ("unknown", 0, 50.0, 4.0, None), ("silent", 0, 50.0, 4.0, 20)]
    bikes = {s[0]: int(rng.integers(0, (s[4] or 5) + 1)) for s in stations if s[0] != "silent"} | {f"level{k}": 4 for k in range(3)}
    rows = [(k, name, count, frames.at(9, 0)) for k, (name, count) in enumerate(bikes.items())]
    rows += [(1000 + k, name, wrong, frames.at(10, 0)) for k, name in enumerate(bikes) for wrong in (-1, 99, None)]
    rows += [(2000 + k, name, 0, frames.at(8, 0)) for k, name in enumerate(bikes)]
    found = rebalancing.rebalancing_plan(frames.readings(spark, rows + rows[:50]), spark.createDataFrame(stations, STATIONS)).collect()
    assert sorted(map(tuple, found)) == plan_by_search(stations, bikes)
    assert {r.city_id for r in found} == {0, 1, 2}


def test_backtest_knows_only_earlier_months(spark):
    """Neither later months nor the order of the rows change a month's errors."""
    hours = spark.range(0, 2100, 7).select(
        (F.timestamp_seconds(F.lit(1735689600)) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("timestamp"),
        F.concat(F.lit("city "), F.col("id") % 2).alias("city_name"),
        *[F.when(F.col("id") % 5 != k, F.col("id") % (7 + k) * 1.0).alias(c) for k, c in enumerate(WEATHER_COLUMNS)],
        F.when(F.col("id") % 11 != 0, 20.0 + F.col("id") % 24).alias(LABEL),
        *[F.lit(1.0).alias(f"{c}_docking_station_utilisation") for c in ("max", "min", "std_dev")],
    )
    shuffled = hours.where("timestamp < '2025-03-01'").repartition(5, "temperature").orderBy(F.xxhash64("timestamp"))
    full, early = (backtest.monthly_backtest(rows, run_folder(spark, "backtest-test")).collect() for rows in (hours, shuffled))
    usable = Counter(r.month for r in hours.where(F.col(LABEL).isNotNull()).select(F.month("timestamp").alias("month")).collect())
    assert [(r.month.month, r.training_rows, r.rows) for r in full] == [(2, usable[1], usable[2]), (3, usable[1] + usable[2], usable[3])]
    assert len(early) == 1 and np.allclose(early[0][1:], full[0][1:], rtol=1e-9)
    assert all(0 <= r.mae <= r.rmse and r.r2 <= 1 and r.baseline_rmse > 0 for r in full)
    assert backtest.monthly_backtest(hours.limit(0), run_folder(spark, "backtest-test")).collect() == []
