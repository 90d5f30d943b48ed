"""Hand-computed cases: hourly summary, fan-out, running metrics, calendar."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from velocast.functions.calendar import with_calendar
from velocast.operators import metrics
from velocast.operators import stations as st
from velocast.operators import utilisation as ut

from . import frames


@pytest.fixture(scope="module")
def one_city(spark):
    # Capacities A = 10, B = 20, Z = 0; station X is listed nowhere.
    snaps = frames.snapshots(
        spark,
        [("A", 1, 10, frames.at(9, 0)), ("B", 1, 20, frames.at(9, 0)), ("Z", 1, 0, frames.at(9, 0))],
    )
    city = frames.cities(spark, [(1, "Town", "town", "UTC")])
    reads = frames.readings(
        spark,
        [
            (1, "A", 5, frames.at(10, 5)),
            (2, "B", 5, frames.at(10, 5)),
            (3, "X", 4, frames.at(10, 10)),
            (4, "Z", 3, frames.at(10, 30)),
            (5, "A", 12, frames.at(10, 55)),
            (5, "A", 12, frames.at(10, 55)),
            (6, "A", 2, frames.at(11, 0)),
            (7, "B", 10, frames.at(12, 10)),
        ],
    )
    weather = frames.weather(
        spark,
        [(1, "Town", frames.at(10, 0)), (2, "Town", frames.at(10, 59, 59)), (3, "Town", frames.at(11, 0)), (3, "Town", frames.at(11, 0)), (4, "town", frames.at(12, 0))],
    )
    return snaps, city, reads, weather


def _by_hour(df):
    return sorted(df.collect(), key=lambda r: (r["timestamp"], r["obs_id"]))


def test_hourly_summary_hand_case(spark, one_city):
    snaps, city, reads, weather = one_city
    rows = _by_hour(ut.hourly_summary(reads, st.station_dimension(snaps, city), weather))
    assert len(rows) == 3
    ten = [r for r in rows if r["timestamp"].hour == 10]
    assert len(ten) == 2
    for r in ten:
        assert r["average_docking_station_utilisation"] == pytest.approx(65)
        assert r["max_docking_station_utilisation"] == pytest.approx(120)
        assert r["min_docking_station_utilisation"] == pytest.approx(25)
        assert r["std_dev_docking_station_utilisation"] == pytest.approx(49.2443, abs=1e-4)
    eleven = [r for r in rows if r["timestamp"].hour == 11]
    assert len(eleven) == 1
    assert eleven[0]["average_docking_station_utilisation"] == pytest.approx(20)
    assert eleven[0]["std_dev_docking_station_utilisation"] is None


def test_fan_out_over_every_snapshot(spark, one_city):
    snaps, city, reads, weather = one_city
    doubled = snaps.unionByName(snaps)
    variants = ut.station_variants(doubled, city)
    rows = _by_hour(ut.hourly_summary_all_snapshots(reads, variants, weather))
    ten = [r for r in rows if r["timestamp"].hour == 10]
    assert ten[0]["average_docking_station_utilisation"] == pytest.approx(65)
    assert ten[0]["std_dev_docking_station_utilisation"] == pytest.approx(44.0454, abs=1e-4)
    eleven = [r for r in rows if r["timestamp"].hour == 11]
    assert eleven[0]["std_dev_docking_station_utilisation"] == 0.0


def test_point_in_time_uses_capacity_valid_at_arrival(spark):
    snaps = frames.snapshots(
        spark,
        [("A", 1, 10, frames.at(9, 0)), ("A", 1, 20, frames.at(10, 30)), ("A", 1, 20, frames.at(10, 45))],
    )
    city = frames.cities(spark, [(1, "Town", "town", "UTC")])
    reads = frames.readings(
        spark, [(1, "A", 5, frames.at(8, 59)), (2, "A", 5, frames.at(10, 5)), (3, "A", 5, frames.at(10, 35))]
    )
    intervals = st.with_city_name(st.capacity_history(snaps, ("capacity", "city_id")), city).drop("city_id")
    kept = ut.with_utilisation(ut.join_point_in_time(reads, intervals))
    rates = {r["reading_id"]: r["utilisation_rate"] for r in kept.collect()}
    assert rates == {2: 50.0, 3: 25.0}


def test_capacity_history_reopens_on_return(spark):
    snaps = frames.snapshots(
        spark,
        [
            ("A", 1, 10, frames.at(1, 0)),
            ("A", 1, 10, frames.at(2, 0)),
            ("A", 1, None, frames.at(3, 0)),
            ("A", 1, None, frames.at(4, 0)),
            ("A", 1, 10, frames.at(5, 0)),
            ("A", 1, 10, frames.at(5, 0)),
        ],
    )
    rows = sorted(st.capacity_history(snaps).collect(), key=lambda r: r["valid_from"])
    assert [(r["capacity"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["is_current"]) for r in rows] == [
        (10, 1, 3, False),
        (None, 3, 5, False),
        (10, 5, None, True),
    ]


def test_running_metrics_hand_case(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("s", t0 + dt.timedelta(hours=i), float(lab), float(p)) for i, (lab, p) in enumerate([(10, 12), (20, 18), (30, 33)])],
        "split string, timestamp timestamp, label double, prediction double",
    )
    rows = sorted(
        metrics.cumulative_curves(df, "split", ["timestamp", "label", "prediction"]).collect(),
        key=lambda r: r["row_number"],
    )
    assert [r["row_number"] for r in rows] == [1, 2, 3]
    assert [round(r["cumulative_rmse"], 4) for r in rows] == [2.0, 2.0, 2.3805]
    assert [round(r["cumulative_mae"], 4) for r in rows] == [2.0, 2.0, 2.3333]
    assert [round(r["cumulative_r2"], 4) for r in rows] == [0.98, 0.96, 0.915]
    final = metrics.holdout_metrics(df, "split").first()
    assert final["sst"] == pytest.approx(200.0)
    assert final["r2"] == pytest.approx(rows[-1]["cumulative_r2"])


def test_running_totals_cross_day_buckets(spark):
    t0 = dt.datetime(2024, 1, 1, 22, tzinfo=dt.timezone.utc)
    data = [("s", t0 + dt.timedelta(hours=i), float(i), float(i) + 1.0) for i in range(30)]
    df = spark.createDataFrame(data, "split string, timestamp timestamp, label double, prediction double")
    rows = sorted(
        metrics.cumulative_curves(df, "split", ["timestamp", "label", "prediction"]).collect(),
        key=lambda r: r["row_number"],
    )
    assert [r["row_number"] for r in rows] == list(range(1, 31))
    assert all(r["cumulative_mae"] == pytest.approx(1.0) for r in rows)
    mean = sum(d[2] for d in data) / 30
    sst = sum((d[2] - mean) ** 2 for d in data)
    assert rows[-1]["cumulative_r2"] == pytest.approx(1 - 30 / sst)


def test_calendar_hand_case(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 5, 23, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 1, 6, 0, 0, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 1, 7, 12, 0, 0, tzinfo=dt.timezone.utc),),
        ],
        "timestamp timestamp",
    )
    rows = sorted(with_calendar(df).collect(), key=lambda r: r["timestamp"])
    assert [(r["hour_of_day"], r["day_of_week"], r["is_weekend"]) for r in rows] == [(23, 6, 0), (0, 7, 1), (12, 1, 1)]


def test_local_calendar_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc), "Europe/Berlin"),
            (dt.datetime(2024, 7, 15, 12, 0, tzinfo=dt.timezone.utc), "Europe/Berlin"),
        ],
        "timestamp timestamp, tz string",
    )
    rows = sorted(with_calendar(df, zone=F.col("tz")).collect(), key=lambda r: r["timestamp"])
    assert [r["hour_of_day"] for r in rows] == [13, 14]


def test_density_integrates_to_one(spark):
    from velocast.operators import profiling

    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 7, 8, 8, 9]], "temperature double")
    curve = sorted(profiling.density(df, ("temperature",)).collect(), key=lambda r: r["point_index"])
    assert len(curve) == 200
    step = curve[1]["x"] - curve[0]["x"]
    xs = [1, 2, 2, 3, 7, 8, 8, 9]
    m = len(xs)
    mean = sum(xs) / m
    s = math.sqrt(sum((v - mean) ** 2 for v in xs) / (m - 1))
    h = s * m ** (-0.2)
    x0 = curve[57]["x"]
    brute = sum(math.exp(-(((x0 - v) / h) ** 2) / 2) for v in xs) / (m * h * math.sqrt(2 * math.pi))
    assert curve[57]["density"] == pytest.approx(brute)
    assert sum(r["density"] for r in curve) * step < 1.0


def test_histogram_constant_column_and_max_value(spark):
    from velocast.operators import profiling

    df = spark.createDataFrame([(5.0, float(x)) for x in range(8)], "temperature double, wind_speed double")
    rows = profiling.histogram(df, ("temperature", "wind_speed")).collect()
    temp = sorted((r for r in rows if r["column_name"] == "temperature"), key=lambda r: r["bin"])
    assert len(temp) == 4 and temp[0]["rows"] == 8 and sum(r["rows"] for r in temp) == 8
    wind = sorted((r for r in rows if r["column_name"] == "wind_speed"), key=lambda r: r["bin"])
    assert [r["rows"] for r in wind] == [2, 2, 2, 2]
    assert wind[-1]["bin_high"] == pytest.approx(7.0)


def test_capacity_history_across_days(spark):
    snaps = frames.snapshots(
        spark,
        [
            ("A", 1, 10, frames.at(1, 0, day=1)),
            ("A", 1, 10, frames.at(23, 0, day=1)),
            ("A", 1, None, frames.at(4, 0, day=3)),
            ("A", 1, None, frames.at(1, 0, day=5)),
            ("A", 1, 10, frames.at(2, 0, day=5)),
            ("A", 1, 12, frames.at(3, 0, day=9)),
            ("B", 1, 5, frames.at(3, 0, day=9)),
        ],
    )
    rows = sorted(st.capacity_history(snaps).collect(), key=lambda r: (r["station_id"], r["valid_from"]))
    got = [
        (r["station_id"], r["capacity"], r["valid_from"].day, r["valid_to"] and (r["valid_to"].day, r["valid_to"].hour))
        for r in rows
    ]
    assert got == [
        ("A", 10, 1, (3, 4)),
        ("A", None, 3, (5, 2)),
        ("A", 10, 5, (9, 3)),
        ("A", 12, 9, None),
        ("B", 5, 9, None),
    ]


def test_rate_moments_equal_direct_statistics(spark):
    import random

    rng = random.Random(7)
    caps = {"A": 10, "B": 0, "C": None, "D": -5, "E": 3, "F": 25}
    rows = []
    for i in range(600):
        station = rng.choice(list(caps))
        bikes = None if rng.random() < 0.05 else rng.randint(-3, 40)
        rows.append((i, station, bikes, frames.at(rng.randint(0, 5), rng.randint(0, 59))))
    reads = frames.readings(spark, rows)
    dim = spark.createDataFrame([(s, c, "Town") for s, c in caps.items()], "station_id string, capacity int, city_name string")
    direct = {
        r["window_start"]: r
        for r in ut.hourly_stats(ut.with_utilisation(reads.join(dim, "station_id")), ["city_name"]).collect()
    }
    hourly = reads.withColumn("window", F.window("received_at", "60 minutes"))
    moments = ut.bike_moments(hourly, ["station_id", "window"]).join(dim, "station_id")
    merged = {r["window_start"]: r for r in ut.merge_moments(ut.rate_moments(moments), ["city_name"]).collect()}
    assert set(merged) == set(direct)
    for k, d in direct.items():
        m = merged[k]
        for col in ("avg_utilisation", "max_utilisation", "min_utilisation", "stddev_utilisation"):
            if d[col] is None:
                assert m[col] is None, col
            else:
                assert m[col] == pytest.approx(d[col], rel=1e-9, abs=1e-9), col


def test_only_whole_json_texts_are_documents(spark):
    from velocast.functions import json_checks

    # Made-up records: the first three are JSON, the others have something after or around the value.
    texts = ['{"a": 1}', " [1, 2] ", '"x"', '{"a": 1} xyz', '{"a": 1}}', '{"a": 1},{"b": 2}', '{"a": 1}\0', "", "{"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    parsed = rows.where(json_checks.parse(F.col("text")).isNotNull()).select("id").collect()
    assert sorted(r.id for r in parsed) == [0, 1, 2]
    broken = spark.sql("SELECT cast(X'7B2261223A2022FF227D' AS string) AS text")
    assert broken.where(json_checks.parse(F.col("text")).isNotNull()).count() == 0


def test_a_number_with_a_line_break_is_no_number(spark):
    from velocast.functions import cells

    rows = spark.createDataFrame([("12",), ("12\n",), (" 1.5 ",)], "cell string")
    assert [r[0] for r in rows.select(cells.parse_decimal(F.col("cell"))).collect()] == [12.0, None, 1.5]
