"""Property tests: the Spark parsers and feed contracts against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from velocast.functions import cells
from velocast.operators import validation as va

from . import frames

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

cell_text = st.one_of(
    st.text(alphabet="0123456789.+-, eNUL", max_size=8),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{1,3})? ?\Z"),
    st.sampled_from(["NULL", " NULL", "", "  ", "n/a", "12,5", "1e3", ".5", "5.", "+7", "-0.0"]),
    st.none(),
)


def expected_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t in ("", "NULL") or not DECIMAL.fullmatch(t):
        return None
    return float(t)


@SETTINGS
@given(st.lists(cell_text, min_size=40, max_size=60))
def test_decimal_cells_parse_as_plain_decimals(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", cells.parse_decimal(df["t"]).alias("v")).collect()}
    assert got == {i: expected_decimal(t) for i, t in enumerate(texts)}


time_text = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(2020, 2026), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
    st.sampled_from(["2024-06-03T23:00:00Z", "04/07/2025 13:42", "tomorrow 9am", "", "NULL", " 2024-06-03 01:02:03 "]),
)


def expected_time(text):
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@SETTINGS
@given(st.lists(time_text, min_size=40, max_size=60))
def test_time_cells_parse_only_in_the_one_format(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", cells.parse_time(df["t"]).alias("v")).collect()
    got = {r["i"]: (r["v"].astimezone(dt.timezone.utc).replace(tzinfo=None) if r["v"] else None) for r in rows}
    assert got == {i: expected_time(t) for i, t in enumerate(texts)}


# Feed documents below are made up for the test; fields are mutated at random.
scalar = st.one_of(
    st.integers(-1000, 1000), st.floats(-1e6, 1e6, allow_nan=False), st.text(max_size=3), st.booleans(), st.none()
)


def mostly(good, bad):
    """``good`` nine times in ten, else ``bad``."""
    return st.integers(0, 9).flatmap(lambda k: good if k < 9 else bad)


def maybe(value_strategy):
    """Usually a well-typed field value; sometimes a wrong type or absent."""
    return mostly(value_strategy, st.one_of(scalar, st.just("<absent>")))


def obj(**fields):
    def build(values):
        return {k: v for k, v in values.items() if not (isinstance(v, str) and v == "<absent>")}

    return st.fixed_dictionaries(fields).map(build)


number = st.one_of(st.integers(-100, 400), st.floats(-100, 400, allow_nan=False))
weather_doc = obj(
    main=maybe(obj(temp=maybe(number), humidity=maybe(number))),
    wind=maybe(obj(speed=maybe(number))),
    weather=maybe(st.lists(mostly(obj(description=maybe(st.text(max_size=4))), scalar), max_size=3)),
    name=maybe(st.text(max_size=4)),
)
station_info_item = mostly(
    obj(station_id=maybe(st.text(max_size=4)), name=maybe(st.text(max_size=4)), lat=maybe(number), lon=maybe(number)),
    scalar,
)
status_item = mostly(
    obj(station_id=maybe(st.text(max_size=4)), num_bikes_available=maybe(number), num_docks_available=maybe(number)),
    scalar,
)
info_doc = obj(last_updated=maybe(number), data=maybe(obj(stations=maybe(st.lists(station_info_item, max_size=3)))))
status_doc = obj(last_updated=maybe(number), data=maybe(obj(stations=maybe(st.lists(status_item, max_size=3)))))


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def every(items, check):
    return isinstance(items, list) and len(items) >= 1 and all(isinstance(x, dict) and check(x) for x in items)


def meets(topic, doc):
    if not isinstance(doc, dict):
        return False
    if topic == va.WEATHER_TOPIC:
        return (
            is_number(get(doc, "main", "temp"))
            and is_number(get(doc, "main", "humidity"))
            and is_number(get(doc, "wind", "speed"))
            and every(doc.get("weather"), lambda w: isinstance(w.get("description"), str))
        )
    station_ok = (
        (lambda s: isinstance(s.get("station_id"), str) and isinstance(s.get("name"), str)
         and is_number(s.get("lat")) and is_number(s.get("lon")))
        if topic == va.INFO_TOPIC
        else (lambda s: isinstance(s.get("station_id"), str) and is_number(s.get("num_bikes_available"))
              and is_number(s.get("num_docks_available")))
    )
    return is_number(doc.get("last_updated")) and every(get(doc, "data", "stations"), station_ok)


record = st.one_of(
    st.tuples(st.just(va.WEATHER_TOPIC), weather_doc),
    st.tuples(st.just(va.INFO_TOPIC), info_doc),
    st.tuples(st.just(va.STATUS_TOPIC), status_doc),
)


@SETTINGS
@given(st.lists(record, min_size=40, max_size=60))
def test_routing_matches_the_contracts_in_python(spark, records):
    rows = [
        (topic, 0, i, frames.at(1, 0), None, json.dumps(doc).encode("utf-8"))
        for i, (topic, doc) in enumerate(records)
    ]
    routed = {r["offset"]: r["reject_reason"] for r in va.route(spark.createDataFrame(rows, frames.FEED)).collect()}
    expected = {i: (None if meets(topic, doc) else "contract") for i, (topic, doc) in enumerate(records)}
    assert routed == expected
