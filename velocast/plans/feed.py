"""Batch jobs over the raw feed log: validation, routing, flattening, archive.

The log holds the records of the three feed topics as a stream reader sees
them (topic, partition, offset, timestamp, key, value). Jobs that route or
publish write their outputs under a fresh folder of the session's work root
and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators import dedupe as dd
from velocast.operators import feeds as fd
from velocast.operators import validation as va
from velocast.session import accept_repeated_keys, run_folder, use_utc
from velocast.sources import archive, stored, summary_store, tables
from velocast.sources.feed import broker, publish_feed


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    accept_repeated_keys(spark)
    return tables.feed_messages(spark, data_dir)


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of each weather-topic record under the weather contract."""
    return va.validate_topic(_messages(spark, data_dir), va.WEATHER_TOPIC)


def validate_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of each station-information record under its contract."""
    return va.validate_topic(_messages(spark, data_dir), va.INFO_TOPIC)


def validate_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of each station-status record under its contract."""
    return va.validate_topic(_messages(spark, data_dir), va.STATUS_TOPIC)


RECORD = ["topic", "partition", "offset", "timestamp", "key", "value"]


def write_routed(routed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Accepted records to one table per topic, rejects to a quarantine with
    their reason; returns both stored tables.

    One write partitioned by outcome and topic, so every document is parsed
    and checked once: ``routing=accepted/topic_folder=...`` holds the accepted
    tables and ``routing=quarantine/topic_folder=...`` the quarantine. The topic
    is a column too, since a folder can't be named by an empty one.
    """
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("quarantine"))
    routed.select(*RECORD, "reject_reason", outcome.alias("routing"), F.col("topic").alias("topic_folder")).write.mode("overwrite").partitionBy(
        "routing", "topic_folder"
    ).parquet(path)
    schema = stored.with_fields(
        routed.select(*RECORD).schema,
        T.StructField("reject_reason", T.StringType()),
        T.StructField("routing", T.StringType()),
    )
    both = stored.read_stored(routed.sparkSession, path, schema)
    ok = both.filter(F.col("routing") == "accepted").select(*RECORD)
    bad = both.filter(F.col("routing") == "quarantine").select(*RECORD, "reject_reason")
    return ok, bad


def routing_outcome(ok: DataFrame, bad: DataFrame) -> DataFrame:
    """The routing outcome of every stored record."""
    accepted = ok.select(
        "topic", "partition", "offset", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reject_reason")
    )
    rejected = bad.select("topic", "partition", "offset", F.lit(False).alias("accepted"), "reject_reason")
    return accepted.unionByName(rejected)


def feed_validate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every record to its topic's accepted table or the quarantine."""
    routed = va.route(_messages(spark, data_dir))
    return routing_outcome(*write_routed(routed, run_folder(spark, "feed_routes")))


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and validation outcome."""
    return va.reject_summary(va.route(_messages(spark, data_dir)))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as text documents with their record time as event time."""
    return fd.decode_messages(_messages(spark, data_dir))


def dedupe_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed log without re-sent copies, first copy kept."""
    return dd.dedupe_feed_messages(_messages(spark, data_dir))


def flatten_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station listed in accepted station-information records."""
    docs = va.accepted(_messages(spark, data_dir), va.INFO_TOPIC)
    return fd.flatten_station_info(docs, tables.cities(spark, data_dir))


def flatten_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station reading in accepted station-status records."""
    return fd.flatten_station_status(va.accepted(_messages(spark, data_dir), va.STATUS_TOPIC))


def extract_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather values of accepted weather records."""
    return fd.extract_weather(va.accepted(_messages(spark, data_dir), va.WEATHER_TOPIC))


def publish_accepted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted documents as compact keyed JSON, stored in a folder per topic. If the
    session names a broker, they also go there, to topics named ``accepted_...``."""
    published = fd.publish_documents(va.accepted(_messages(spark, data_dir)))
    path = run_folder(spark, "published_feed")
    publish_feed(published, path)
    if servers := broker(spark):
        publish_feed(published.withColumn("topic", F.concat(F.lit("accepted_"), "topic")), transport="kafka", servers=servers)
    return stored.read_stored(spark, path, published.schema).select("topic", "partition", "offset", "key", "value", "event_time")


def feed_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every UTF-8 payload as a file per record, then read it back."""
    path = run_folder(spark, "feed_archive")
    archive.archive_snapshots(archive.archivable(_messages(spark, data_dir)), path)
    return archive.read_snapshots(spark, path)


def hourly_summary_from_feed_rows(spark: SparkSession, data_dir: str, routes_path: str) -> DataFrame:
    """Hourly summary from the feed log: route first, keep the first copy of
    each accepted record, then flatten, attach station info and weather."""
    routed = va.route(_messages(spark, data_dir))
    accepted_records, _ = write_routed(routed, routes_path)
    first = va.with_document(dd.dedupe_feed_messages(accepted_records))
    status = fd.flatten_station_status(first.filter(F.col("topic") == va.STATUS_TOPIC))
    info = fd.latest_feed_station_info(
        fd.flatten_station_info(first.filter(F.col("topic") == va.INFO_TOPIC), tables.cities(spark, data_dir))
    )
    weather = fd.extract_weather(first.filter(F.col("topic") == va.WEATHER_TOPIC))
    return fd.feed_hourly_summary(status, info, weather)


def hourly_summary_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the hourly summary from the raw feed log, stored by UTC date."""
    base = run_folder(spark, "feed_summary")
    rows = hourly_summary_from_feed_rows(spark, data_dir, f"{base}/routes")
    path = f"{base}/summary"
    summary_store.write_parquet_by_date(rows, path)
    schema = stored.with_fields(rows.schema, T.StructField("date", T.StringType()))
    return stored.read_stored(spark, path, schema).drop("date")
