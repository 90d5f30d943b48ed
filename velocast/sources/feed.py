"""Feed transports: read feed topics and publish keyed records.

A feed record has the columns a broker record has: ``topic, partition,
offset, timestamp, key, value``. Two transports carry them:

* ``"kafka"``: a Kafka topic read with ``readStream.format("kafka")`` (the
  connector must be on the classpath), published with ``format("kafka")``;
* ``"files"``: a landed feed log (Parquet with the same columns), read as a
  file stream or a table, published as Parquet folders per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.session import accept_repeated_keys
from velocast.sources import streams, tables

BROKER_SETTING = "velocast.feed.servers"
"""Session setting with the broker's addresses (``host:port,...``). Jobs that read or
publish feeds use files while it isn't set."""

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def broker(spark: SparkSession) -> str | None:
    """The broker that the session names, if any."""
    return spark.conf.get(BROKER_SETTING, None) or None


def read_feed(
    spark: SparkSession,
    topic: str | None,
    transport: str = "files",
    *,
    data_dir: str | None = None,
    stream: bool = True,
    servers: str | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The records of ``topic`` (all topics when ``None``) in arrival order."""
    accept_repeated_keys(spark)
    if transport == "kafka":
        reader = (spark.readStream if stream else spark.read).format("kafka")
        reader = reader.option("kafka.bootstrap.servers", servers).option("startingOffsets", starting_offsets)
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        return reader.load().select(*RECORD_COLUMNS)
    if transport != "files":
        raise ValueError(f"unknown feed transport {transport!r}")
    if data_dir is None:
        raise ValueError("the files transport needs data_dir")
    log = (
        streams.stream_table(spark, data_dir, "feed_messages")
        if stream
        else tables.feed_messages(spark, data_dir)
    )
    log = log.select(*RECORD_COLUMNS)
    return log if topic is None else log.filter(F.col("topic") == F.lit(topic))


def publish_feed(
    records: DataFrame,
    target: str | None = None,
    transport: str = "files",
    *,
    servers: str | None = None,
) -> None:
    """Write keyed records (``topic, key, value`` at least) in batch.

    ``target`` is a folder for the files transport (one sub-folder per topic)
    or unused for Kafka, where each record goes to its own ``topic``.
    """
    out = records.select("topic", "key", F.col("value").cast("string").alias("value"), *[
        c for c in ("partition", "offset", "event_time") if c in records.columns
    ])
    if transport == "kafka":
        out.select("topic", "key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", servers
        ).save()
        return
    if transport != "files":
        raise ValueError(f"unknown feed transport {transport!r}")
    out.write.mode("overwrite").partitionBy("topic").parquet(target)
