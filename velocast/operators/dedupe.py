"""Removal of replayed and re-sent copies.

All three feeds deliver at-least-once. Copies of a landed row share its key
and values, so one hash aggregate per key is enough: Spark combines the copies
inside each map task before the shuffle, and a key that is copied very often
never reaches the reducers as more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType,
)


def dedupe_on_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; the rows of a key are copies of each other.

    Variable-width columns (text, bytes) join the grouping keys and
    fixed-width ones are carried with ``first``: since copies agree on every
    column this changes no result, and it keeps the aggregate a hash
    aggregate with fixed-width buffers instead of a sort-based one.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    group = list(keys) + [c for c in df.columns if c not in keys and not isinstance(fields[c], FIXED_WIDTH)]
    carried = [c for c in df.columns if c not in group]
    if not carried:
        return df.select(*group).distinct().select(*df.columns)
    return df.groupBy(*group).agg(*[F.first(c).alias(c) for c in carried]).select(*df.columns)


def dedupe_status_readings(readings: DataFrame) -> DataFrame:
    """One landed reading per ``reading_id``."""
    return dedupe_on_key(readings, ["reading_id"])


def dedupe_weather_obs(weather: DataFrame) -> DataFrame:
    """One landed weather observation per ``obs_id``."""
    return dedupe_on_key(weather, ["obs_id"])


def dedupe_feed_messages(messages: DataFrame) -> DataFrame:
    """Drop re-sent feed records, keeping the first copy of each.

    Records are copies when topic, key, value and timestamp are equal (NULL
    keys equal each other, since grouping treats NULLs as one value). From each
    group the record with the smallest ``(partition, offset)`` survives,
    unchanged.
    """
    first = (
        messages.groupBy("topic", "key", "value", "timestamp")
        .agg(F.min(F.struct("partition", "offset")).alias("first"))
    )
    return first.select(
        "topic",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "timestamp",
        "key",
        "value",
    )
