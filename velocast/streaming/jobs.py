"""Structured Streaming jobs.

Every job reads its input as a stream in arrival order, puts a 10-minute
watermark on the event time, and appends each closed hour once to a sink
with a checkpoint, so a restart resumes without loss or duplicates. The
functions taking explicit folders run one pass over everything available
(``availableNow``) and can be called again on the same checkpoint; with
``every`` they run at that interval until stopped. The feed is read from the
landed log, or from a Kafka broker if ``servers`` names one. The
``(spark, data_dir)`` jobs use fresh folders under the session's work root and
return what the sink holds.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velocast.functions.rates import HOUR, hour_window
from velocast.operators import feeds as fd
from velocast.operators import model as md
from velocast.operators import stations as st
from velocast.operators import validation as va
from velocast.operators import utilisation as ut
from velocast.operators.utilisation import rate_statistics, summary_columns
from velocast.plans.modelling import saved_model
from velocast.session import run_folder, use_utc
from velocast.sources import requests as rq
from velocast.sources import stored, streams, tables
from velocast.sources.feed import broker, read_feed
from velocast.sources.versions import VersionWriter, newest_version

DELAY = "10 minutes"
BATCH = T.StructField("batch", T.IntegerType())
STATION_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("avg_utilisation", T.DoubleType()),
        T.StructField("max_utilisation", T.DoubleType()),
        T.StructField("min_utilisation", T.DoubleType()),
        T.StructField("stddev_utilisation", T.DoubleType()),
        T.StructField("date", T.StringType()),
        BATCH,
    ]
)


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    dimension = st.station_dimension(tables.station_snapshots(spark, data_dir), tables.cities(spark, data_dir))
    return stored.store(dimension, run_folder(spark, "station-dimension"))


def once_per_hour(df: DataFrame, ts: str, keys: list[str], values: list) -> DataFrame:
    """Collapse copies of a key inside the hour of ``ts``.

    A stateful aggregate on (hour, key) keeps one row per key until the hour
    closes, so a copy or a late row is absorbed as long as its hour is open,
    and dropped exactly when the hour's statistics are final. The output
    carries the hour as ``window``.
    """
    return df.groupBy(hour_window(ts, HOUR).alias("window"), *keys).agg(*values)


def readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as a stream with a 10-minute watermark on ``received_at``."""
    raw = streams.stream_table(spark, data_dir, "status_readings")
    return raw.select("reading_id", "station_id", "num_bikes_available", "received_at").withWatermark(
        "received_at", DELAY
    )


STATE_GROUPS = 256
"""State rows that the readings of an hour are spread over."""


def closed_readings(readings: DataFrame) -> DataFrame:
    """The readings of every closed hour (``window``), one row per reading_id.

    The state keeps an hour's readings in :data:`STATE_GROUPS` rows instead of one row
    per reading, so its keys grow with the hours and not with the readings. A late row
    is absorbed as long as its hour is open.
    """
    values = ("reading_id", "station_id", "num_bikes_available")
    group = F.pmod(F.xxhash64("reading_id"), F.lit(STATE_GROUPS)).alias("group")
    hours = once_per_hour(readings, "received_at", [group], [F.collect_set(F.struct(*values)).alias("held")])
    ordered = hours.select("window", F.array_sort("held").alias("held"))
    first = F.filter("held", lambda row, k: (k == 0) | ~row["reading_id"].eqNullSafe(F.col("held")[k - 1]["reading_id"]))
    return ordered.select("window", F.inline(first))


def rated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading of a closed hour with its station's city and rate.

    The stations are named as the side to broadcast: when hours close without new input,
    Spark takes the readings that leave the state for the smaller side.
    """
    closed = closed_readings(readings_stream(spark, data_dir))
    return ut.with_utilisation(closed.join(F.broadcast(_dimension(spark, data_dir)), "station_id"))


def weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather observations as a watermarked stream, one row per obs_id and hour."""
    raw = streams.stream_table(spark, data_dir, "weather_obs").withWatermark("observed_at", DELAY)
    values = ("city_name", "temperature", "wind_speed", "precipitation", "cloudiness")
    return once_per_hour(raw, "observed_at", ["obs_id"], [F.first(c).alias(c) for c in values])


def streaming_hourly_stats(rated: DataFrame, keys: list[str]) -> DataFrame:
    """Stateful hourly statistics over rows already keyed by hour (``window``).

    A window is emitted once its end passes the watermark. Partial aggregation
    before the state shuffle keeps a hot key to one partial row per task.
    """
    hour = hour_window(F.window_time("window"), HOUR)
    return rated.groupBy(*keys, hour.alias("window")).agg(*rate_statistics())


def _dated(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("date", F.date_format(F.col(ts), "yyyyMMdd"))


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a sink holds, read with the stream's schema (empty if nothing closed)."""
    return stored.read_stored(spark, path, schema).drop("date")


def _sink_and_read(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    streams.append_files(stream, f"{base}/sink", f"{base}/checkpoint", ["date"])
    return _read_sink(spark, f"{base}/sink", stream.schema)


def city_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed city-hours of the readings stream, with their date folder."""
    stats = streaming_hourly_stats(rated_readings(spark, data_dir), ["city_name"]).select(
        "city_name",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "readings",
        "avg_utilisation",
        "max_utilisation",
        "min_utilisation",
        "stddev_utilisation",
    )
    return _dated(stats, "window_start")


def run_city_hourly_stats(
    spark: SparkSession, data_dir: str, sink: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    return streams.append_files(city_hourly_stream(spark, data_dir), sink, checkpoint, ["date"], every)


def stream_city_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly city statistics from the readings stream, one append per closed hour."""
    use_utc(spark)
    base = run_folder(spark, "stream_city_hourly_stats")
    return _sink_and_read(spark, city_hourly_stream(spark, data_dir), base)


def station_hours(closed: DataFrame) -> DataFrame:
    """Station statistics of the closed hours in ``closed``, with their date folder."""
    stats = closed.groupBy("station_id", "city_name", "window").agg(*rate_statistics()).select(
        "station_id",
        "city_name",
        F.col("window.start").alias("window_start"),
        "readings",
        "avg_utilisation",
        "max_utilisation",
        "min_utilisation",
        "stddev_utilisation",
    )
    return _dated(stats, "window_start")


def run_station_hourly_stats(
    spark: SparkSession, data_dir: str, sink: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the statistics of every station and closed hour.

    All readings of an hour leave the state in one micro-batch, which sums them up
    itself, so no state is kept per station. Each batch overwrites its own folder, so a
    replayed batch is written once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        station_hours(batch).write.mode("overwrite").partitionBy("date").parquet(streams.batch_folder(sink, batch_id))

    return streams.per_batch(rated_readings(spark, data_dir), checkpoint, handle, every=every)


def stream_station_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station statistics from the readings stream, one append per closed hour."""
    use_utc(spark)
    base = run_folder(spark, "stream_station_hourly_stats")
    run_station_hourly_stats(spark, data_dir, f"{base}/sink", f"{base}/checkpoint")
    return stored.read_stored(spark, f"{base}/sink", STATION_HOURS_SCHEMA).drop("date", "batch")


def summary_stream(stats: DataFrame, weather: DataFrame, weather_key: list[str]) -> DataFrame:
    """Join closed city-hours to the weather of the hour, stream to stream.

    Both sides carry their hour as ``window``; the join keys include it, so
    the join state of an hour is dropped once the watermark passes it.
    """
    w = weather.withColumnRenamed("city_name", "weather_city")
    joined = stats.join(
        w, (stats["city_name"] == w["weather_city"]) & (stats["window"] == w["window"]), "inner"
    ).select(
        stats["city_name"],
        stats["window"]["start"].alias("window_start"),
        *weather_key,
        "temperature",
        "wind_speed",
        "precipitation",
        "cloudiness",
        "avg_utilisation",
        "max_utilisation",
        "min_utilisation",
        "stddev_utilisation",
    )
    return summary_columns(joined, weather_key)


def landed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed city-hours of the readings stream joined to the weather stream."""
    stats = streaming_hourly_stats(rated_readings(spark, data_dir), ["city_name"])
    return _dated(summary_stream(stats, weather_stream(spark, data_dir), ["obs_id"]), "timestamp")


def run_landed_summary(
    spark: SparkSession, data_dir: str, sink: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    return streams.append_files(landed_summary(spark, data_dir), sink, checkpoint, ["date"], every)


def landed_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly summary over the landed readings and weather."""
    use_utc(spark)
    base = run_folder(spark, "landed_summary_stream")
    return _sink_and_read(spark, landed_summary(spark, data_dir), base)


RECORD = ["topic", "partition", "offset", "timestamp", "key", "value"]


def route_schemas(spark: SparkSession, data_dir: str) -> dict[str, T.StructType]:
    """Schemas of the router's accepted, quarantine and station-info tables."""
    record = tables.feed_messages(spark, data_dir).select(*RECORD).schema
    info = T.StructType(
        [
            T.StructField("document", T.LongType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("station_id", T.StringType()),
            T.StructField("capacity", T.IntegerType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("snapshot_time", T.TimestampType()),
        ]
    )
    return {
        "accepted": stored.with_fields(record, BATCH),
        "quarantine": stored.with_fields(record, T.StructField("reject_reason", T.StringType()), BATCH),
        "station_info": info,
    }


def feed_stream(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """The feed as a stream: the landed log, or the broker at ``servers``."""
    if servers:
        return read_feed(spark, ",".join(va.FEED_TOPICS), "kafka", servers=servers)
    return read_feed(spark, None, data_dir=data_dir)


def run_validate_route(
    spark: SparkSession, data_dir: str, out: str, checkpoint: str, every: str | None = None, servers: str | None = None
) -> StreamingQuery:
    """Route the feed stream: accepted records to a table per topic, rejects to
    a quarantine with their reason, and each station's newest info to a table.

    Routing is stateless; each batch overwrites its own folders, so a batch
    replayed after a restart is routed exactly once.
    """
    routed = va.route(feed_stream(spark, data_dir, servers))
    cities, station_info = tables.cities(spark, data_dir), VersionWriter(f"{out}/station_info")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter("accepted").select(*RECORD).write.mode("overwrite").partitionBy("topic").parquet(
                streams.batch_folder(f"{out}/accepted", batch_id)
            )
            batch.filter("NOT accepted").select(*RECORD, "reject_reason").write.mode("overwrite").parquet(
                streams.batch_folder(f"{out}/quarantine", batch_id)
            )
            info = batch.filter(F.col("accepted") & (F.col("topic") == va.INFO_TOPIC))
            info = info.withColumn("document", F.xxhash64("key", "value"))
            rows = fd.flatten_station_info(info, cities, carry=("document",))
            station_info.write(rows, batch_id, fd.newest_info_rows)
        finally:
            batch.unpersist()

    return streams.per_batch(routed, checkpoint, handle, every=every)


def read_routes(spark: SparkSession, out: str, data_dir: str) -> DataFrame:
    schemas = route_schemas(spark, data_dir)
    ok = stored.read_stored(spark, f"{out}/accepted", schemas["accepted"]).select(
        "topic", "partition", "offset", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reject_reason")
    )
    bad = stored.read_stored(spark, f"{out}/quarantine", schemas["quarantine"]).select(
        "topic", "partition", "offset", F.lit(False).alias("accepted"), "reject_reason"
    )
    return ok.unionByName(bad)


def stream_validate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous validation and routing of the feed, exactly once per record."""
    use_utc(spark)
    base = run_folder(spark, "stream_validate_route")
    run_validate_route(spark, data_dir, f"{base}/out", f"{base}/checkpoint", servers=broker(spark))
    return read_routes(spark, f"{base}/out", data_dir)


def feed_hour_parts(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """Closed hours of the feed stream, as one stream of two kinds of rows.

    ``kind = 's'``: per station and hour, the moments of its bike counts;
    ``kind = 'w'``: one row per weather record of the hour. Status and weather
    records are split by topic, each with its own watermark, so the query's
    watermark is the smaller of the two, and re-sent copies are collapsed
    inside their hour. Both kinds of an hour close in the same micro-batch.
    """
    feed = feed_stream(spark, data_dir, servers)

    def first_copies(topic: str, values) -> DataFrame:
        """What ``values`` takes from the accepted records of ``topic``, re-sent copies
        collapsed to the one with the smallest (partition, offset) inside the record's
        hour. The state holds a digest of each document instead of its text. The record
        time enters the key as microseconds, so the hour stays the only event-time key.
        Rejected records never move the watermark."""
        accepted = va.accepted(feed, topic).withWatermark("timestamp", DELAY)
        accepted = accepted.withColumn("_micros", F.unix_micros("timestamp")).withColumn("digest", F.sha2("value", 256))
        first = once_per_hour(
            values(accepted), "timestamp", ["key", "digest", "_micros"],
            [F.min(F.struct("partition", "offset")).alias("first"), F.first("values").alias("values")],
        )
        return first.select("window", "first.partition", "first.offset", "values")

    status = first_copies(va.STATUS_TOPIC, lambda docs: docs.withColumn("values", fd.station_counts(F.col("doc"))))
    readings = status.withColumn("hour", hour_window(F.window_time("window"), HOUR)).select("hour", F.inline("values"))
    moments = ut.bike_moments(readings, ["station_id", "hour"]).select(
        F.lit("s").alias("kind"), F.col("hour").alias("window"), "station_id", "bn", "bm", "bm2", "bhi", "blo"
    )
    columns = ["city_name", "temperature", "wind_speed", "precipitation", "cloudiness"]
    record = ("key", "digest", "_micros", "timestamp")
    weather = first_copies(
        va.WEATHER_TOPIC, lambda docs: fd.extract_weather(docs, carry=record).withColumn("values", F.struct(*columns))
    ).select(
        F.lit("w").alias("kind"), "window", F.col("partition").alias("weather_partition"),
        F.col("offset").alias("weather_offset"), "values.*",
    )
    return moments.unionByName(weather, allowMissingColumns=True)


FEED_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("weather_partition", T.IntegerType()),
        T.StructField("weather_offset", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("cloudiness", T.IntegerType()),
        T.StructField("average_docking_station_utilisation", T.DoubleType()),
        T.StructField("max_docking_station_utilisation", T.DoubleType()),
        T.StructField("min_docking_station_utilisation", T.DoubleType()),
        T.StructField("std_dev_docking_station_utilisation", T.DoubleType()),
        T.StructField("date", T.StringType()),
        BATCH,
    ]
)


def finish_hours(parts: DataFrame, info: DataFrame) -> DataFrame:
    """Summary rows of the closed hours in ``parts`` with the given station info.

    Bike moments become rate moments with the station's capacity, merge per
    city and hour, and join the hour's weather records of the same city.
    """
    stations = parts.filter(F.col("kind") == "s").select("station_id", "window", "bn", "bm", "bm2", "bhi", "blo")
    stats = ut.merge_moments(ut.rate_moments(stations.join(info, "station_id")), ["city_name"])
    weather = parts.filter(F.col("kind") == "w").select(
        F.col("window.start").alias("window_start"),
        "weather_partition",
        "weather_offset",
        "city_name",
        "temperature",
        "wind_speed",
        "precipitation",
        "cloudiness",
    )
    joined = stats.join(weather, ["city_name", "window_start"], "inner")
    return _dated(summary_columns(joined, ["weather_partition", "weather_offset"]), "timestamp")


def run_feed_summary(
    spark: SparkSession,
    data_dir: str,
    routes: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    servers: str | None = None,
) -> StreamingQuery:
    """Append the summary of every closed hour of the feed stream.

    Each micro-batch reads the router's newest station-info table afresh, which
    holds about one row per station, so stations and capacities announced while the
    stream runs are used for the hours that close after them. Each batch
    overwrites its own folder, so a replayed batch is written once.
    """
    info_schema = route_schemas(spark, data_dir)["station_info"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        stations = newest_version(batch.sparkSession, f"{routes}/station_info", info_schema)
        info = fd.latest_feed_station_info(stations).filter(F.col("city_name").isNotNull())
        rows = finish_hours(batch, info)
        rows.write.mode("overwrite").partitionBy("date").parquet(streams.batch_folder(sink, batch_id))

    return streams.per_batch(feed_hour_parts(spark, data_dir, servers), checkpoint, handle, every=every)


def hourly_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original streaming job: feed in, validated and routed (quarantine in
    the same run), hourly city utilisation joined to weather per closed hour."""
    use_utc(spark)
    base, servers = run_folder(spark, "hourly_summary_stream"), broker(spark)
    run_validate_route(spark, data_dir, f"{base}/routes", f"{base}/route_checkpoint", servers=servers)
    run_feed_summary(spark, data_dir, f"{base}/routes", f"{base}/sink", f"{base}/checkpoint", servers=servers)
    return stored.read_stored(spark, f"{base}/sink", FEED_SUMMARY_SCHEMA).drop("date", "batch")


DIMENSION_FIELDS = ("city_id", "name", "capacity", "snapshot_at")


def run_latest_station_info(
    spark: SparkSession, data_dir: str, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the station dimension from the snapshot stream.

    The stream keeps each station's newest snapshot in its state (update
    mode). Each batch merges its changed stations into a new version of the
    table, the newest row per station, so an older snapshot never replaces a
    newer one, whatever the arrival order.
    """
    snaps = streams.stream_table(spark, data_dir, "station_snapshots")
    newest = snaps.groupBy("station_id").agg(
        F.max_by(F.struct(*DIMENSION_FIELDS), "snapshot_at").alias("v")
    )
    cities, versions = tables.cities(spark, data_dir).select("city_id", "city_name"), VersionWriter(table)

    def newest_of_both(rows: DataFrame) -> DataFrame:
        return st.latest_snapshot(rows, (*DIMENSION_FIELDS, "city_name"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("station_id", *[F.col(f"v.{c}").alias(c) for c in DIMENSION_FIELDS])
        named = st.with_city_name(changes, cities).select(
            "station_id", "city_id", "city_name", "name", "capacity", "snapshot_at"
        )
        versions.write(named, batch_id, newest_of_both)

    return streams.per_batch(newest, checkpoint, handle, output_mode="update", every=every)


def stream_latest_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension kept current from the snapshot stream."""
    use_utc(spark)
    base = run_folder(spark, "stream_latest_station_info")
    run_latest_station_info(spark, data_dir, f"{base}/dimension", f"{base}/checkpoint")
    schema = st.latest_station_info(tables.station_snapshots(spark, data_dir), tables.cities(spark, data_dir)).schema
    return newest_version(spark, f"{base}/dimension", schema)


def scored_requests(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """The request stream scored with the model saved at ``model_path``,
    loaded once when the query is built."""
    model = PipelineModel.load(model_path)
    parsed = rq.parse_requests(streams.stream_table(spark, data_dir, "prediction_requests"))
    return md.predict_requests(model, parsed)


def run_predict_requests(
    spark: SparkSession, data_dir: str, model_path: str, sink: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    return streams.append_files(scored_requests(spark, data_dir, model_path), sink, checkpoint, every=every)


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction requests scored as they arrive with the fitted model."""
    path, _ = saved_model(spark, data_dir)
    base = run_folder(spark, "stream_predict_requests")
    scored = scored_requests(spark, data_dir, path)
    streams.append_files(scored, f"{base}/sink", f"{base}/checkpoint")
    return stored.read_stored(spark, f"{base}/sink", scored.schema)
