"""Feed contracts on made-up payloads: every accepted and rejected case."""

from __future__ import annotations

import json

import pytest

from velocast.operators import feeds as fd
from velocast.operators import validation as va

from . import frames

# All payloads below are made up for the test.
STATION = {"station_id": "t-0001", "name": "Gate", "lat": 1.5, "lon": 2, "capacity": 10}
STATUS_ITEM = {"station_id": "t-0001", "num_bikes_available": 3, "num_docks_available": 7}
WEATHER = {
    "weather": [{"description": "haze", "id": 1}],
    "main": {"temp": 290.5, "humidity": 40},
    "wind": {"speed": 3},
    "clouds": {"all": 20},
    "rain": {"1h": 0.25},
    "name": "Town",
    "extra": {"nested": [1, 2]},
}


def info(stations, **extra):
    return {"last_updated": 1748896546, "ttl": 300, "data": {"stations": stations}, **extra}


def status(stations, **extra):
    return {"last_updated": 1748896546, "data": {"stations": stations}, **extra}


def _without(d, *path):
    d = json.loads(json.dumps(d))
    cur = d
    for p in path[:-1]:
        cur = cur[p]
    del cur[path[-1]]
    return d


CASES = [
    ("weather_topic", WEATHER, None),
    ("weather_topic", _without(WEATHER, "name"), None),
    ("weather_topic", _without(_without(WEATHER, "clouds"), "rain"), None),
    ("weather_topic", {**WEATHER, "main": {"temp": "290", "humidity": 40}}, "contract"),
    ("weather_topic", {**WEATHER, "main": {"temp": True, "humidity": 40}}, "contract"),
    ("weather_topic", {**WEATHER, "main": {"temp": None, "humidity": 40}}, "contract"),
    ("weather_topic", _without(WEATHER, "main", "humidity"), "contract"),
    ("weather_topic", {**WEATHER, "weather": []}, "contract"),
    ("weather_topic", {**WEATHER, "weather": [{"description": "a"}, {"id": 2}]}, "contract"),
    ("weather_topic", [WEATHER], "contract"),
    ("station_information_topic", info([STATION]), None),
    ("station_information_topic", info([_without(STATION, "capacity")]), None),
    ("station_information_topic", info([STATION, {**STATION, "station_id": 7}]), "contract"),
    ("station_information_topic", info([STATION, _without(STATION, "lat")]), "contract"),
    ("station_information_topic", info([]), "contract"),
    ("station_information_topic", _without(info([STATION]), "last_updated"), "contract"),
    ("station_status_topic", status([STATUS_ITEM, {**STATUS_ITEM, "num_bikes_available": -2}]), None),
    ("station_status_topic", status([{**STATUS_ITEM, "num_bikes_available": 3.5}]), None),
    ("station_status_topic", status([{**STATUS_ITEM, "num_docks_available": "7"}]), "contract"),
    ("station_status_topic", status([]), "contract"),
]
RAW = [
    ("weather_topic", b'{"main": {"temp": 1', "bad_json"),
    ("station_status_topic", b"", "bad_json"),
    ("station_status_topic", b"\x00\x01\xffgarbage", "bad_json"),
    ("station_alerts_topic", json.dumps(WEATHER).encode(), "unknown_topic"),
]


@pytest.fixture(scope="module")
def routed(spark):
    rows = []
    for i, (topic, doc, _) in enumerate(CASES):
        text = json.dumps(doc, indent=2 if i % 3 == 0 else None)
        rows.append((topic, 0, i, frames.at(1, i), b"town", text.encode()))
    for j, (topic, value, _) in enumerate(RAW):
        rows.append((topic, 1, j, frames.at(2, j), None, value))
    df = spark.createDataFrame(rows, frames.FEED)
    return {(r["partition"], r["offset"]): r for r in va.route(df).collect()}


def test_every_case_is_routed_as_the_contract_says(routed):
    for i, (_, _, reason) in enumerate(CASES):
        assert routed[(0, i)]["reject_reason"] == reason, CASES[i]
        assert routed[(0, i)]["accepted"] == (reason is None)
    for j, (_, _, reason) in enumerate(RAW):
        assert routed[(1, j)]["reject_reason"] == reason


def test_flattening_types_counts_and_capacity(spark):
    rows = [
        ("station_status_topic", 0, 0, frames.at(1, 0), b"town",
         json.dumps(status([STATUS_ITEM, {**STATUS_ITEM, "num_bikes_available": 3.5}, {**STATUS_ITEM, "num_bikes_available": 2**40}])).encode()),
        ("station_information_topic", 0, 1, frames.at(1, 0), b"town",
         json.dumps(info([STATION, _without(STATION, "capacity"), {**STATION, "capacity": 1.5}])).encode()),
        ("weather_topic", 0, 2, frames.at(1, 0), b"town", json.dumps({**WEATHER, "clouds": {"all": 20.0}}).encode()),
    ]
    df = spark.createDataFrame(rows, frames.FEED)
    city = frames.cities(spark, [(1, "Town", "town", "UTC")])
    st_rows = fd.flatten_station_status(va.accepted(df, va.STATUS_TOPIC)).collect()
    assert [r["num_bikes_available"] for r in st_rows] == [3, None, None]
    info_rows = fd.flatten_station_info(va.accepted(df, va.INFO_TOPIC), city).collect()
    assert [r["capacity"] for r in info_rows] == [10, None, None]
    assert {r["city_name"] for r in info_rows} == {"Town"}
    w = fd.extract_weather(va.accepted(df, va.WEATHER_TOPIC)).first()
    assert (w["city_name"], w["temperature"], w["wind_speed"], w["cloudiness"], w["precipitation"]) == ("Town", 290.5, 3.0, 20, 0.25)


def test_routing_a_feed_without_rejects(spark):
    import tempfile

    from velocast.plans.feed import routing_outcome, write_routed

    good = [("weather_topic", 0, 0, frames.at(1, 0), b"town", json.dumps(WEATHER).encode())]
    routed = va.route(spark.createDataFrame(good, frames.FEED))
    ok, bad = write_routed(routed, tempfile.mkdtemp(prefix="velocast-routes-") + "/routes")
    assert ok.count() == 1 and bad.count() == 0
    assert [r["accepted"] for r in routing_outcome(ok, bad).collect()] == [True]
