"""Streaming jobs: late data across runs, restarts on one checkpoint."""

from __future__ import annotations

import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from velocast.operators import feeds
from velocast.plans import readings as batch_readings
from velocast.sources import streams, versions
from velocast.streaming import jobs

from . import frames
from .compare import assert_same_rows, spark_rows
from .conftest import scale_dir


def _land(spark, folder, name, df):
    df.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_late_rows_across_three_runs(spark):
    data = tempfile.mkdtemp(prefix="velocast-late-")
    out = tempfile.mkdtemp(prefix="velocast-late-out-")
    frames.snapshots(spark, [("A", 1, 100, frames.at(0, 0))]).write.parquet(f"{data}/station_snapshots.parquet")
    frames.cities(spark, [(1, "Town", "town", "UTC")]).write.parquet(f"{data}/cities.parquet")
    runs = [
        [(1, "A", 2, frames.at(1, 5)), (2, "A", 4, frames.at(1, 50)), (3, "A", 9, frames.at(2, 5))],
        [(4, "A", 6, frames.at(1, 1)), (5, "A", 1, frames.at(2, 30))],
        [(6, "A", 100, frames.at(1, 30)), (7, "A", 1, frames.at(4, 0))],
    ]
    emitted, dropped = [], []
    for rows in runs:
        _land(spark, data, "status_readings", frames.readings(spark, rows))
        query = jobs.run_city_hourly_stats(spark, data, f"{out}/sink", f"{out}/checkpoint")
        dropped.append(streams.dropped_late_rows(query))
        try:
            got = spark.read.parquet(f"{out}/sink").select("window_start", "avg_utilisation").collect()
        except AnalysisException:
            got = []
        emitted.append(sorted((r["window_start"].hour, r["avg_utilisation"]) for r in got))
    assert emitted == [[], [(1, 4.0)], [(1, 4.0), (2, 5.0)]]
    assert dropped[0] == 0 and dropped[1] == 0 and dropped[2] >= 1


def test_restart_routes_every_record_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="velocast-route-")
    for _ in range(2):
        jobs.run_validate_route(spark, sf001, f"{out}/routes", f"{out}/checkpoint")
    routes = jobs.read_routes(spark, f"{out}/routes", sf001)
    total = spark.read.parquet(f"{sf001}/feed_messages.parquet").count()
    assert routes.count() == total
    assert routes.select("topic", "partition", "offset").distinct().count() == total


def test_restart_keeps_closed_hours_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="velocast-restart-")
    jobs.run_city_hourly_stats(spark, sf001, f"{out}/sink", f"{out}/checkpoint")
    first = spark.read.parquet(f"{out}/sink").count()
    jobs.run_city_hourly_stats(spark, sf001, f"{out}/sink", f"{out}/checkpoint")
    assert spark.read.parquet(f"{out}/sink").count() == first


def test_station_dimension_stream_equals_batch(spark, sf001):
    stream = jobs.stream_latest_station_info(spark, sf001)
    batch = batch_readings.latest_station_info(spark, sf001)
    cols = batch.columns
    assert_same_rows(spark_rows(stream, cols), spark_rows(batch, cols))


def test_stream_predictions_equal_batch(spark):
    from velocast.plans import modelling

    data_dir = scale_dir("sf0.001")
    stream = jobs.stream_predict_requests(spark, data_dir)
    batch = modelling.predict_utilisation(spark, data_dir)
    cols = ["request_id", "valid", "prediction"]
    assert_same_rows(spark_rows(stream, cols), spark_rows(batch, cols), digits=9)
    assert stream.filter(~F.col("valid") & F.col("prediction").isNotNull()).count() == 0


def test_feed_transport_files_reads_one_topic(spark, sf001):
    from velocast.sources.feed import publish_feed, read_feed

    batch = read_feed(spark, "weather_topic", data_dir=sf001, stream=False)
    assert batch.count() == batch.filter("topic = 'weather_topic'").count() > 0
    out = tempfile.mkdtemp(prefix="velocast-publish-")
    publish_feed(batch, out)
    assert spark.read.parquet(out).count() == batch.count()
    streamed = read_feed(spark, "weather_topic", data_dir=sf001)
    assert streamed.isStreaming


def test_a_continuous_stream_takes_files_as_they_arrive(spark):
    data = tempfile.mkdtemp(prefix="velocast-running-")
    out = tempfile.mkdtemp(prefix="velocast-running-out-")
    frames.snapshots(spark, [("A", 1, 100, frames.at(0, 0))]).write.parquet(f"{data}/station_snapshots.parquet")
    frames.cities(spark, [(1, "Town", "town", "UTC")]).write.parquet(f"{data}/cities.parquet")
    _land(spark, data, "status_readings", frames.readings(spark, [(1, "A", 2, frames.at(1, 5))]))
    query = jobs.run_city_hourly_stats(spark, data, f"{out}/sink", f"{out}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
        _land(spark, data, "status_readings", frames.readings(spark, [(2, "A", 4, frames.at(3, 0))]))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [r["avg_utilisation"] for r in spark.read.parquet(f"{out}/sink").collect()] == [2.0]


def test_station_table_keeps_one_row_per_station_over_batches(spark):
    data = tempfile.mkdtemp(prefix="velocast-stations-")
    out = tempfile.mkdtemp(prefix="velocast-stations-out-")
    frames.cities(spark, [(1, "Town", "town", "UTC")]).write.parquet(f"{data}/cities.parquet")
    batches = [[("A", 1, 10, frames.at(2, 0)), ("B", 1, 5, frames.at(1, 0))], [("A", 1, 99, frames.at(1, 0))], [("B", 1, 7, frames.at(3, 0))]]
    for rows in batches:
        _land(spark, data, "station_snapshots", frames.snapshots(spark, rows))
        jobs.run_latest_station_info(spark, data, f"{out}/table", f"{out}/checkpoint")
    schema = batch_readings.latest_station_info(spark, data).schema
    found = versions.newest_version(spark, f"{out}/table", schema).collect()
    assert sorted((r["station_id"], r["capacity"]) for r in found) == [("A", 10), ("B", 7)]


def test_a_resent_copy_does_not_win_a_tie(spark):
    time = frames.at(1, 0)
    schema = "document long, partition int, offset long, station_id string, capacity int, city_name string, snapshot_time timestamp"
    rows = [(1, 0, 1, "A", 10, "Town", time), (2, 0, 2, "A", 12, "Town", time), (1, 0, 3, "A", 10, "Town", time)]
    newest = None
    for row in rows:
        one = spark.createDataFrame([row], schema)
        newest = feeds.newest_info_rows(one if newest is None else newest.unionByName(one))
    assert [r["capacity"] for r in feeds.latest_feed_station_info(newest).collect()] == [12]


def _crowded_hour(spark, rows):
    """Two stations that send ``rows`` readings in one hour, each of them twice, and one
    reading later that closes the hour."""
    data = tempfile.mkdtemp(prefix="velocast-crowded-")
    frames.snapshots(spark, [("A", 1, 100, frames.at(0, 0)), ("B", 1, 50, frames.at(0, 0))]).write.parquet(f"{data}/station_snapshots.parquet")
    frames.cities(spark, [(1, "Town", "town", "UTC")]).write.parquet(f"{data}/cities.parquet")
    frames.weather(spark, [(1, "Town", frames.at(1, 30)), (2, "Town", frames.at(4, 0))]).write.parquet(f"{data}/weather_obs.parquet")
    sent = [(k, "AB"[k % 2], k % 10, frames.at(1, k % 60)) for k in range(rows)]
    _land(spark, data, "status_readings", frames.readings(spark, sent + sent + [(rows, "A", 1, frames.at(4, 0))]))
    return data, tempfile.mkdtemp(prefix="velocast-crowded-out-")


def _most_state_rows(query):
    return max(op["numRowsTotal"] for progress in query.recentProgress for op in progress["stateOperators"])


def test_station_stream_keeps_no_state_row_per_reading(spark):
    data, out = _crowded_hour(spark, 3000)
    query = jobs.run_station_hourly_stats(spark, data, f"{out}/sink", f"{out}/checkpoint")
    assert _most_state_rows(query) <= jobs.STATE_GROUPS + 1
    found = spark.read.parquet(f"{out}/sink").select("station_id", "readings", "avg_utilisation").collect()
    assert sorted(map(tuple, found)) == [("A", 1500, 4.0), ("B", 1500, 10.0)]


def test_landed_summary_keeps_no_state_row_per_reading(spark):
    data, out = _crowded_hour(spark, 3000)
    query = jobs.run_landed_summary(spark, data, f"{out}/sink", f"{out}/checkpoint")
    assert _most_state_rows(query) <= jobs.STATE_GROUPS + 1
    found = spark.read.parquet(f"{out}/sink").select("obs_id", "average_docking_station_utilisation").collect()
    assert [tuple(r) for r in found] == [(1, 7.0)]


def test_city_stream_keeps_no_state_row_per_reading(spark):
    data, out = _crowded_hour(spark, 3000)
    query = jobs.run_city_hourly_stats(spark, data, f"{out}/sink", f"{out}/checkpoint")
    assert _most_state_rows(query) <= jobs.STATE_GROUPS + 1
    found = spark.read.parquet(f"{out}/sink").select("readings", "avg_utilisation").collect()
    assert [tuple(r) for r in found] == [(3000, 7.0)]
