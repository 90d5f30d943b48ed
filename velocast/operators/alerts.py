"""Stations that run empty, fill up or recover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators.ordered import with_next

COUNTS = ("num_bikes_available", "num_docks_available")


def station_state() -> Column:
    """``empty`` without a bike, else ``full`` without a free dock, else ``available``."""
    bikes, docks = (F.col(count) for count in COUNTS)
    return F.when(bikes <= 0, F.lit("empty")).when(docks <= 0, F.lit("full")).otherwise(F.lit("available"))


def last_readings(readings: DataFrame) -> DataFrame:
    """Each station's latest row; the result can be merged with newer rows again."""
    latest = readings.groupBy("station_id").agg(F.max_by(F.struct(*readings.columns), "changed_at").alias("last"))
    return latest.select("last.*")


def state_changes(readings: DataFrame, before: DataFrame) -> DataFrame:
    """The readings whose state differs from that of the station's reading before.

    ``before`` has each station's last reading so far, in the columns of ``readings``:
    station_id, changed_at, state and the counts. A station without one is taken to
    have been available, and its first change has no previous_state.
    """
    known = before.join(readings.select("station_id"), "station_id", "left_semi")
    new = readings.select("station_id").distinct().join(before, "station_id", "left_anti")
    start = new.withColumn("changed_at", F.timestamp_seconds(F.lit(0)))
    rows = readings.unionByName(known).unionByName(start, allowMissingColumns=True)
    pairs = with_next(rows, "station_id", "changed_at", ["state", *COUNTS]).where("next is not null")
    changed = pairs.where(F.col("next.state") != F.coalesce("state", F.lit("available")))
    return changed.select(
        "station_id", "next.changed_at", "next.state", F.col("state").alias("previous_state"), *[f"next.{count}" for count in COUNTS]
    )
