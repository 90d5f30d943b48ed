"""Incremental jobs: tables kept correct as input arrives in batches.

Both jobs land each arriving batch and recompute only what the batch touches.
The hourly summary is date-partitioned: a batch reads only the days it
touches, stages their merged rows in a folder of its own and then replaces
exactly those day partitions, so no job reads and overwrites the same files
and a replayed batch yields the same table. The station dimension (one row
per station) is merged into a new version per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.rates import hour_window
from velocast.operators import stations as st
from velocast.operators import utilisation as ut
from velocast.session import run_folder, use_utc
from velocast.sources import stored, summary_store, tables

WEEK = "7 days"


def arrival_batches(df: DataFrame, ts: str, width: str = WEEK) -> list:
    """The batch labels (window starts of ``ts``) in arrival order.

    One label per ``width`` of arrival time, so their number grows with the
    time span covered, not with the row count.
    """
    labels = df.select(F.window(ts, width).start.alias("b")).distinct().orderBy("b")
    return [r["b"] for r in labels.collect()]


def in_batch(df: DataFrame, ts: str, label, width: str = WEEK) -> DataFrame:
    return df.filter(F.window(ts, width).start == F.lit(label))


def merge_summary(previous: DataFrame | None, recomputed: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace every touched hour of the stored summary with its recomputed rows.

    Matching keys are replaced, new keys inserted, and keys of a touched hour
    that are no longer produced disappear.
    """
    if previous is None:
        return recomputed
    kept = previous.join(touched.withColumnRenamed("window_start", "timestamp"), "timestamp", "left_anti")
    return kept.unionByName(recomputed)


def land_deliveries(df: DataFrame, ts: str, labels: list, path: str, width: str = WEEK) -> DataFrame:
    """Land every arriving batch of ``df`` as its own ``delivery=n`` partition,
    with a folder per UTC day of ``ts`` inside, in one pass over ``df``; the last
    batch is delivered a second time, as a replay. Returns the landed table (with
    ``delivery`` and ``date``)."""
    index = F.create_map(*[x for n, label in enumerate(labels) for x in (F.lit(label), F.lit(n))])
    landed = summary_store.with_date_folder(df, ts).withColumn("delivery", index[F.window(ts, width).start])
    replay = landed.filter(F.col("delivery") == len(labels) - 1).withColumn("delivery", F.lit(len(labels)))
    landed.unionByName(replay).write.mode("overwrite").partitionBy("delivery", "date").parquet(path)
    schema = stored.with_fields(df.schema, T.StructField("delivery", T.IntegerType()), T.StructField("date", T.StringType()))
    return stored.read_stored(df.sparkSession, path, schema)


def hourly_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary maintained by upserts as readings and weather arrive in
    weekly batches (the last batch delivered twice); the final table."""
    use_utc(spark)
    base = run_folder(spark, "hourly_summary_merge")
    readings = tables.status_readings(spark, data_dir).select(
        "reading_id", "station_id", "num_bikes_available", "received_at"
    )
    weather = tables.weather_obs(spark, data_dir)
    dimension = st.station_dimension(tables.station_snapshots(spark, data_dir), tables.cities(spark, data_dir))
    dimension = stored.store(dimension, run_folder(spark, "station-dimension"))
    labels = sorted(set(arrival_batches(readings, "received_at")) | set(arrival_batches(weather, "observed_at")))
    landed_readings = land_deliveries(readings, "received_at", labels, f"{base}/landed/readings")
    landed_weather = land_deliveries(weather, "observed_at", labels, f"{base}/landed/weather")
    table = f"{base}/table"
    for n in range(len(labels) + 1):
        delivered = F.col("delivery") == n
        dates = landed_readings.filter(delivered).select("date").union(landed_weather.filter(delivered).select("date"))
        days = F.col("date").isin([row["date"] for row in dates.distinct().collect()])
        so_far = (F.col("delivery") <= n) & days
        touched = (
            landed_readings.filter(delivered).select(hour_window("received_at").start.alias("window_start"))
            .union(landed_weather.filter(delivered).select(hour_window("observed_at").start.alias("window_start")))
            .distinct()
        )
        hours = (
            landed_readings.filter(so_far)
            .drop("delivery", "date")
            .withColumn("window_start", hour_window("received_at").start)
            .join(touched, "window_start", "left_semi")
        )
        recomputed = ut.hourly_summary(hours.drop("window_start"), dimension, landed_weather.filter(so_far).drop("delivery", "date"))
        if n == 0:
            summary_store.write_parquet_by_date(recomputed, table)
            continue
        previous = summary_store.read_parquet_by_date(spark, table).filter(days).drop("date")
        staging = f"{base}/staging/delivery={n}"
        summary_store.write_parquet_by_date(merge_summary(previous, recomputed, touched), staging)
        summary_store.write_parquet_by_date(summary_store.read_parquet_by_date(spark, staging), table)
    return summary_store.read_parquet_by_date(spark, table).drop("date")


def station_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension built by upserting snapshot batches, newest week
    first, so older snapshots arrive after newer ones and must not win; the
    newest batch is delivered once more at the end, as a replay."""
    use_utc(spark)
    base = run_folder(spark, "station_dimension")
    snapshots = tables.station_snapshots(spark, data_dir)
    labels = list(reversed(arrival_batches(snapshots, "snapshot_at")))
    landed = land_deliveries(snapshots, "snapshot_at", labels, f"{base}/landed")
    current = None
    for n in range(len(labels) + 1):
        batch = landed.filter(F.col("delivery") == n).drop("delivery", "date")
        current = stored.store(st.merge_station_dimension(current, batch), f"{base}/v={n}")
    return current
