"""Live alerts from the station-status feed.

The stream's state holds the readings of the last minutes only, one per station and
time, so re-sent copies and late records fall into place. A micro-batch gets the
readings that the watermark has passed, compares them with each station's last reading
before, and publishes the changes. The last readings are a small table with a version
per batch, so after a stop a batch finds just what it found the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velocast.operators import alerts as al
from velocast.operators import feeds as fd
from velocast.operators import validation as va
from velocast.session import run_folder, use_utc
from velocast.sources import stored, streams
from velocast.sources.feed import broker, publish_feed
from velocast.sources.versions import VersionWriter
from velocast.streaming.jobs import DELAY, feed_stream, run_validate_route

ALERT_TOPIC = "station_alerts"
ALERT = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("state", T.StringType()), T.StructField("previous_state", T.StringType()),
    *[T.StructField(count, T.IntegerType()) for count in al.COUNTS],
])
MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def settled_readings(feed: DataFrame) -> DataFrame:
    """One reading per station and time, once no record of that time can come any more.
    Of several, the last one in the log counts."""
    documents = va.accepted(feed, va.STATUS_TOPIC).withWatermark("timestamp", DELAY)
    readings = fd.flatten_station_status(documents, with_place=True).dropna(subset=list(al.COUNTS))
    last = F.max_by(F.struct(*al.COUNTS), F.struct("partition", "offset", "place")).alias("last")
    settled = readings.groupBy("station_id", F.col("status_timestamp").alias("changed_at")).agg(last)
    return settled.select("station_id", "changed_at", "last.*").withColumn("state", al.station_state())


def run_station_alerts(
    spark: SparkSession, data_dir: str, sink: str, checkpoint: str, every: str | None = None, servers: str | None = None
) -> StreamingQuery:
    """Publish every change of a station's state as a JSON record keyed by station_id.

    Records go to files under ``sink``, where a batch that is run again after a stop
    replaces its own. With ``servers`` the feed is read from that broker, and the alerts
    also go to its topic ALERT_TOPIC; there such a batch sends equal records again.
    ``every`` is the time between batches, ten minutes for instance.
    """
    last = VersionWriter(f"{checkpoint}-last-readings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            changes = al.state_changes(batch, last.before(batch.sparkSession, batch_id, batch.schema))
            value = F.to_json(F.struct(*ALERT.fieldNames()), MICROSECONDS)
            records = changes.select(F.lit(ALERT_TOPIC).alias("topic"), F.col("station_id").alias("key"), value.alias("value"))
            publish_feed(records, streams.batch_folder(sink, batch_id))
            if servers:
                publish_feed(records, transport="kafka", servers=servers)
            last.write(batch, batch_id, al.last_readings)
        finally:
            batch.unpersist()

    return streams.per_batch(settled_readings(feed_stream(spark, data_dir, servers)), checkpoint, handle, every=every)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts published to files, as typed columns."""
    records = stored.read_stored(spark, sink, T.StructType([T.StructField("value", T.StringType())]))
    return records.select(F.from_json("value", ALERT, MICROSECONDS).alias("alert")).select("alert.*")


def station_availability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for every station that ran empty, filled up or recovered, from the feed
    stream. Bad records go to a quarantine beside them."""
    use_utc(spark)
    base, servers = run_folder(spark, "station_alerts"), broker(spark)
    run_validate_route(spark, data_dir, f"{base}/routes", f"{base}/route-checkpoint", servers=servers)
    run_station_alerts(spark, data_dir, f"{base}/alerts", f"{base}/checkpoint", servers=servers)
    return read_alerts(spark, f"{base}/alerts")
