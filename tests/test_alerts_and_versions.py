"""Live alerts over restarts, versioned tables, and the broker's options without a broker."""

from __future__ import annotations

import json
import tempfile
from unittest.mock import MagicMock

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from velocast.plans import feed as feed_jobs
from velocast.sources import feed, versions
from velocast.streaming import alerts, jobs

from . import frames


def status(minute: int, offset: int, **stations) -> tuple:
    """An invented status record; each station has (bikes, docks)."""
    listed = [{"station_id": name, "num_bikes_available": b, "num_docks_available": d} for name, (b, d) in stations.items()]
    value = json.dumps({"last_updated": 1, "data": {"stations": listed}}).encode()
    return ("station_status_topic", 0, offset, frames.at(minute // 60, minute % 60), b"town", value)


RUNS = [
    [status(0, 1, A=(0, 9), B=(3, 3)), status(5, 2, A=(2, 7), B=(3, 0)), status(30, 3, A=(0, 9), B=(3, 0))],
    # A re-sent copy, a late record of a time that is still open, and one of a closed time.
    [status(30, 4, A=(0, 9), B=(3, 0)), status(25, 5, A=(4, 5)), status(1, 6, A=(0, 9)), status(45, 7, A=(0, 9), B=(1, 1))],
    [status(90, 8, A=(1, 1), B=(0, 4), C=(0, 4))],
]


def test_alerts_over_restarts(spark):
    data, out = tempfile.mkdtemp(prefix="velocast-alerts-"), tempfile.mkdtemp(prefix="velocast-alerts-out-")
    found = []
    for rows in RUNS:
        spark.createDataFrame(rows, frames.FEED).coalesce(1).write.mode("append").parquet(f"{data}/feed_messages.parquet")
        alerts.run_station_alerts(spark, data, f"{out}/sink", f"{out}/checkpoint")
        rows = alerts.read_alerts(spark, f"{out}/sink").collect()
        found.append(sorted((r.station_id, r.changed_at.minute, r.previous_state, r.state) for r in rows))
    first = [("A", 0, None, "empty"), ("A", 5, "empty", "available"), ("B", 5, "available", "full")]
    assert found == [first, sorted([*first, ("A", 30, "available", "empty")]),
                     sorted([*first, ("A", 30, "available", "empty"), ("B", 45, "full", "available")])]
    before = len(found[-1])
    alerts.run_station_alerts(spark, data, f"{out}/sink", f"{out}/checkpoint")
    assert alerts.read_alerts(spark, f"{out}/sink").count() == before


def test_a_half_written_version_is_never_read(spark):
    root, schema = tempfile.mkdtemp(prefix="velocast-versions-"), "station_id string, n int"
    assert versions.newest_version(spark, root, spark.createDataFrame([], schema).schema).count() == 0
    writer = versions.VersionWriter(root)
    for batch in range(6):
        writer.write(spark.createDataFrame([(f"s{batch}", batch)], schema), batch, lambda rows: rows)
    assert versions.finished_versions(spark, root) == [3, 4, 5]
    rows = spark.createDataFrame([("half", 0)], schema)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/batch=6")
    newest = versions.newest_version(spark, root, rows.schema)
    assert sorted(r.station_id for r in newest.collect()) == [f"s{k}" for k in range(6)]
    # The batch that was stopped is run again, by a new process that removes nothing of the old one.
    again = versions.VersionWriter(root)
    again.write(spark.createDataFrame([("s6", 6)], schema), 6, lambda rows: rows)
    assert versions.newest_version(spark, root, rows.schema).count() == 7
    assert versions.finished_versions(spark, root) == [3, 4, 5, 6]


def test_broker_options_for_reading():
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    jobs.feed_stream(session, "unused", servers="one:9092,two:9092")
    session.readStream.format.assert_called_once_with("kafka")
    assert dict(call.args for call in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "one:9092,two:9092", "startingOffsets": "earliest",
        "subscribe": "station_status_topic,station_information_topic,weather_topic",
    }
    reader.load.return_value.select.assert_called_once_with(*feed.RECORD_COLUMNS)


@pytest.fixture
def sent(spark, monkeypatch):
    """What would go to the broker: options, columns and topics."""
    calls = []

    def save(writer, *args, **kwargs):
        rows = writer._df
        calls.append((rows.columns, {r.topic for r in rows.select("topic").distinct().collect()}))

    monkeypatch.setattr(DataFrameWriter, "save", save)
    spark.conf.set(feed.BROKER_SETTING, "one:9092")
    yield calls
    spark.conf.unset(feed.BROKER_SETTING)


def test_accepted_records_are_published_to_the_broker_that_the_session_names(spark, sf0001, sent):
    stored = feed_jobs.publish_accepted_feed(spark, sf0001)
    topics = {f"accepted_{r.topic}" for r in stored.select("topic").distinct().collect()}
    assert sent == [(["topic", "key", "value"], topics)]
