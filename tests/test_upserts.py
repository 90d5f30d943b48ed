"""Upserts: order independence, replays, removal of keys no longer produced."""

from __future__ import annotations

import datetime as dt

from velocast.operators import stations as st
from velocast.plans.upserts import merge_summary
from velocast.sources import history as hist

from . import frames


def _dimension_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_station_dimension_upsert_any_order_and_replay(spark):
    rows = [
        ("A", 1, 10, frames.at(1, 0, day=1)),
        ("A", 1, 12, frames.at(1, 0, day=5)),
        ("B", 1, 7, frames.at(1, 0, day=3)),
        ("A", 2, 15, frames.at(1, 0, day=9)),
    ]
    batches = [frames.snapshots(spark, [r]) for r in rows]
    forward = None
    for b in batches:
        forward = st.merge_station_dimension(forward, b)
    backward = None
    for b in reversed(batches + batches[:1]):
        backward = st.merge_station_dimension(backward, b)
    assert _dimension_rows(forward) == _dimension_rows(backward)
    a = [r for r in forward.collect() if r["station_id"] == "A"][0]
    assert (a["city_id"], a["capacity"]) == (2, 15)
    assert a["first_seen"].day == 1 and a["last_seen"].day == 9


def test_merge_replaces_touched_hours_only(spark):
    schema = "timestamp timestamp, city_name string, obs_id long, v double"
    t10 = dt.datetime(2025, 6, 2, 10, tzinfo=dt.timezone.utc)
    t11 = t10 + dt.timedelta(hours=1)
    stored = spark.createDataFrame([(t10, "Town", 1, 1.0), (t10, "Town", 2, 1.0), (t11, "Town", 3, 5.0)], schema)
    recomputed = spark.createDataFrame([(t10, "Town", 1, 2.0), (t10, "Town", 4, 2.0)], schema)
    touched = spark.createDataFrame([(t10,)], "window_start timestamp")
    merged = sorted((r["timestamp"].hour, r["obs_id"], r["v"]) for r in merge_summary(stored, recomputed, touched).collect())
    assert merged == [(10, 1, 2.0), (10, 4, 2.0), (11, 3, 5.0)]


def test_history_flags_unparsable_cells(spark):
    # Text cells made up for the test, including dirty ones.
    raw = spark.createDataFrame(
        [
            ("2024-06-03 23:00:00", "Town", "301.33", " 2.31", "NULL", "20.0", "32.5", "62.5", "0", "20.4"),
            ("2024-06-03T23:00:00Z", "Town", "12,5", "", " NULL", "12.5", "n/a", "1", "0", "1"),
            ("2024-02-30 18:00:00", " Town ", "-3", "+4", "1e3", "0", "NULL", "1", "0", "1"),
        ],
        ", ".join(f"{c} string" for c in hist.HISTORY_COLUMNS),
    )
    typed = hist.type_history(raw).collect()
    assert typed[0]["timestamp"] is not None and typed[0]["wind_speed"] == 2.31 and typed[0]["precipitation"] is None
    assert typed[1]["timestamp"] is None and typed[1]["temperature"] is None and typed[1]["cloudiness"] == 12.5
    assert typed[2]["timestamp"] is None and typed[2]["temperature"] == -3.0 and typed[2]["precipitation"] is None
    assert typed[2]["city_name"] == "Town"
    flags = [sorted(r["bad_cells"]) for r in hist.with_parse_flags(raw).collect()]
    assert flags[0] == []
    assert flags[1] == ["average_docking_station_utilisation", "temperature", "timestamp"]
    assert flags[2] == ["precipitation", "timestamp"]
    report = {r["column_name"]: r for r in hist.parse_report(raw).collect()}
    assert report["precipitation"]["missing"] == 2 and report["precipitation"]["unparsable"] == 1
    assert report["wind_speed"]["missing"] == 1
    assert report["city_name"]["unparsable"] == 0


def test_deliveries_land_every_row_once_plus_a_replay(spark):
    import tempfile

    from velocast.plans.upserts import WEEK, arrival_batches, land_deliveries

    rows = [("A", 1, 10, frames.at(h, 0, day=d)) for d in (1, 2, 9, 10, 20) for h in (0, 12)]
    snaps = frames.snapshots(spark, rows)
    labels = arrival_batches(snaps, "snapshot_at", WEEK)
    landed = land_deliveries(snaps, "snapshot_at", labels, tempfile.mkdtemp(prefix="velocast-land-") + "/landed")
    counts = {r["delivery"]: r["count"] for r in landed.groupBy("delivery").count().collect()}
    assert sorted(counts) == list(range(len(labels) + 1))
    assert sum(counts[n] for n in range(len(labels))) == len(rows)
    assert counts[len(labels)] == counts[len(labels) - 1]
