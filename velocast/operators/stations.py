"""The station dimension: current rows, capacity history and upserts.

Station information is republished with every snapshot, so the raw table
holds each station many times. Joining readings to it directly multiplies
every reading by the number of snapshots; these operators reduce it to one
current row per station, or to validity intervals for point-in-time joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_FIELDS = ("city_id", "name", "address", "lat", "lon", "capacity", "snapshot_at")


def latest_snapshot(snapshots: DataFrame, fields: tuple[str, ...] = SNAPSHOT_FIELDS) -> DataFrame:
    """Per ``station_id`` the ``fields`` of its row with the greatest ``snapshot_at``.

    ``max_by`` is a partial aggregate, so a station listed in very many
    snapshots is reduced inside each map task before the shuffle. Rows equal in
    ``(station_id, snapshot_at)`` are copies, so ties cannot disagree.
    """
    fields = [c for c in fields if c in snapshots.columns]
    latest = snapshots.groupBy("station_id").agg(
        F.max_by(F.struct(*fields), "snapshot_at").alias("s")
    )
    return latest.select("station_id", *[F.col(f"s.{c}").alias(c) for c in fields])


def with_city_name(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach ``city_name`` by ``city_id``; NULL when the city is unknown."""
    names = cities.select("city_id", "city_name")
    return stations.join(names, "city_id", "left")


def latest_station_info(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """One current row per station with its city name."""
    current = with_city_name(latest_snapshot(snapshots), cities)
    return current.select("station_id", "city_id", "city_name", "name", "capacity", "snapshot_at")


def station_dimension(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """The station dimension the reading joins use: id, capacity and city."""
    current = with_city_name(latest_snapshot(snapshots, ("city_id", "capacity")), cities)
    return current.select("station_id", "capacity", "city_name")


def capacity_history(snapshots: DataFrame, change_columns: tuple[str, ...] = ("capacity",)) -> DataFrame:
    """Validity intervals of a station's capacity.

    The distinct snapshot times of each station are ordered; consecutive
    snapshots with equal ``change_columns`` (NULL equal to NULL) form one
    interval from its first snapshot to the first snapshot of the next one.
    A value that returns to an earlier one opens a new interval.

    Neighbours are found inside (station, UTC day) buckets; the neighbour
    across a day boundary comes from a per-station-day table (one row per
    station and day), so a station with a very long snapshot history is
    still spread over many tasks.
    """
    cols = list(change_columns)
    day = "_day"
    rows = (
        snapshots.select("station_id", "snapshot_at", *cols)
        .dropDuplicates(["station_id", "snapshot_at"])
        .withColumn(day, F.unix_date(F.to_date("snapshot_at")))
    )
    in_day = Window.partitionBy("station_id", day).orderBy("snapshot_at")
    values = F.struct(*[F.col(c) for c in cols])
    rows = rows.withColumn("_prev", F.lag(values).over(in_day)).withColumn(
        "_first_in_day", F.lag("snapshot_at").over(in_day).isNull()
    )
    last_of_day = rows.groupBy("station_id", day).agg(F.max_by(values, "snapshot_at").alias("_last"))
    by_day = Window.partitionBy("station_id").orderBy(day)
    before = last_of_day.select("station_id", day, F.lag("_last").over(by_day).alias("_prev_day"))
    rows = rows.join(before, ["station_id", day], "inner")
    prev = F.when(F.col("_first_in_day"), F.col("_prev_day")).otherwise(F.col("_prev"))
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~prev[c].eqNullSafe(F.col(c))
    starts = rows.filter(prev.isNull() | changed).select("station_id", day, "snapshot_at", *cols)
    next_in_day = Window.partitionBy("station_id", day).orderBy("snapshot_at")
    starts = starts.withColumn("_next", F.lead("snapshot_at").over(next_in_day))
    first_start = starts.groupBy("station_id", day).agg(F.min("snapshot_at").alias("_first"))
    after = first_start.select("station_id", day, F.lead("_first").over(by_day).alias("_next_day"))
    return starts.join(after, ["station_id", day], "inner").select(
        "station_id",
        *cols,
        F.col("snapshot_at").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_day")).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_station_dimension(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into the station dimension.

    ``current`` holds one row per station with its newest values and the first
    and last time seen (``None`` for an empty dimension). The result keeps, per
    station, the values of the newest snapshot across both inputs, so an older
    snapshot never overwrites newer values whatever the arrival order, and
    widens ``first_seen``/``last_seen``. Replaying a batch changes nothing.
    """
    incoming = batch.select(
        "station_id",
        "city_id",
        "name",
        "address",
        "capacity",
        F.col("snapshot_at").alias("first_seen"),
        F.col("snapshot_at").alias("last_seen"),
    )
    both = incoming if current is None else current.unionByName(incoming)
    merged = both.groupBy("station_id").agg(
        F.max_by(F.struct("city_id", "name", "address", "capacity"), "last_seen").alias("v"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(
        "station_id",
        F.col("v.city_id").alias("city_id"),
        F.col("v.name").alias("name"),
        F.col("v.address").alias("address"),
        F.col("v.capacity").alias("capacity"),
        "first_seen",
        "last_seen",
    )
