"""Round trips: published JSON, the payload archive and the summary store."""

from __future__ import annotations

import json
import tempfile

from velocast.plans import feed, readings
from velocast.sources import archive, summary_store

from . import frames
from .compare import assert_same_rows, spark_rows
from .conftest import scale_dir


def test_published_documents_parse_to_the_originals(spark):
    data_dir = scale_dir("sf0.01")
    published = {(r["topic"], r["partition"], r["offset"]): r for r in feed.publish_accepted_feed(spark, data_dir).collect()}
    routes = {(r["topic"], r["partition"], r["offset"]): r for r in feed.feed_validate_route(spark, data_dir).collect()}
    raw = spark.read.parquet(f"{data_dir}/feed_messages.parquet").collect()
    accepted = [r for r in raw if routes[(r["topic"], r["partition"], r["offset"])]["accepted"]]
    assert len(published) == len(accepted)
    for r in accepted:
        p = published[(r["topic"], r["partition"], r["offset"])]
        assert json.loads(p["value"]) == json.loads(bytes(r["value"]).decode("utf-8"))
        assert "\n" not in p["value"]
        assert p["key"] == r["key"]


def test_archive_reads_back_every_payload_whole(spark):
    data_dir = scale_dir("sf0.01")
    back = feed.feed_archive_backfill(spark, data_dir).collect()
    raw = spark.read.parquet(f"{data_dir}/feed_messages.parquet").collect()
    texts = []
    for r in raw:
        try:
            texts.append((r["topic"], bytes(r["value"]).decode("utf-8")))
        except UnicodeDecodeError:
            continue
    assert sorted((r["topic"], r["json"]) for r in back) == sorted(texts)
    assert any("\n" in t for _, t in texts)


def test_summary_store_rewrite_replaces_days(spark):
    data_dir = scale_dir("sf0.001")
    rows = readings.hourly_summary_rows(spark, data_dir)
    path = tempfile.mkdtemp(prefix="velocast-store-") + "/store"
    summary_store.write_summary_csv(rows, path)
    summary_store.write_summary_csv(rows, path)
    back = summary_store.read_summary_csv(spark, path)
    cols = [c for c in rows.columns]
    assert_same_rows(spark_rows(back, cols), spark_rows(rows, cols), digits=9)
    assert back.schema["cloudiness"].dataType.typeName() == "integer"


def test_summary_store_keeps_every_text(spark):
    # City names made up to hold what a CSV file could change.
    names = [" Town ", "NULL", "two\nlines", 'a "b", c', "", "back\\slash", "cr\r\nlf", None]
    start = "timestamp'2025-06-02 10:00:00.000001'"
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "city_name string, obs_id long").selectExpr(
        f"{start} timestamp", "city_name", "obs_id", "1.5D temperature", "cast(null as double) wind_speed",
        "0D precipitation", "cast(null as int) cloudiness", *(
            f"0.1D {c}_docking_station_utilisation" for c in ("average", "max", "min", "std_dev")
        ),
    )
    path = tempfile.mkdtemp(prefix="velocast-store-") + "/store"
    summary_store.write_summary_csv(rows, path)
    back = {r["obs_id"]: r for r in summary_store.read_summary_csv(spark, path).collect()}
    assert [back[i]["city_name"] for i in range(len(names))] == names
    assert back[0]["wind_speed"] is None and back[0]["cloudiness"] is None and back[0]["temperature"] == 1.5


def test_a_record_without_a_topic_name_is_routed(spark):
    # Records made up for the test: an empty topic, and an object that repeats a key.
    weather = b'{"main":{"temp":1,"temp":2,"humidity":3},"wind":{"speed":1},"weather":[{"description":"x"}]}'
    rows = [("", 0, 1, frames.at(1, 0), b"k", b"{}"), ("weather_topic", 0, 1, frames.at(1, 0), b"k", weather)]
    folder = tempfile.mkdtemp(prefix="velocast-topics-")
    spark.createDataFrame(rows, frames.FEED).write.parquet(f"{folder}/feed_messages.parquet")
    found = {r["topic"]: (r["accepted"], r["reject_reason"]) for r in feed.feed_validate_route(spark, folder).collect()}
    assert found == {"": (False, "unknown_topic"), "weather_topic": (True, None)}


def test_a_log_in_one_piece_is_archived_by_many_tasks(spark):
    path = tempfile.mkdtemp(prefix="velocast-one-piece-") + "/archive"
    rows = spark.range(200, numPartitions=1).selectExpr("'t' AS topic", "DATE'2025-06-02' AS event_date", "string(id) AS json")
    archive.archive_snapshots(rows, path)
    files = spark.read.text(path, wholetext=True).selectExpr("split(input_file_name(), 'part-')[1] AS name").collect()
    assert len(files) == 200
    assert len({r["name"].split("-")[0] for r in files}) > 1
