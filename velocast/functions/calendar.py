"""Calendar features of an instant: hour of day, day of week, weekend flag.

Day of week runs from 1 = Sunday to 7 = Saturday; the weekend is days 1 and
7. Without a zone the fields are those of the session zone (UTC); with a zone
column they are the local clock fields there, daylight saving included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def local_time(ts: Column, zone: Column | None) -> Column:
    return ts if zone is None else F.from_utc_timestamp(ts, zone)


def hour_of_day(ts: Column, zone: Column | None = None) -> Column:
    return F.hour(local_time(ts, zone)).cast("int")


def day_of_week(ts: Column, zone: Column | None = None) -> Column:
    return F.dayofweek(local_time(ts, zone)).cast("int")


def is_weekend(day: Column) -> Column:
    return F.when(day.isNull(), F.lit(None).cast("int")).when(day.isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def with_calendar(df: DataFrame, ts: str = "timestamp", zone: Column | None = None) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week`` and ``is_weekend`` of ``ts``."""
    t = F.col(ts)
    return (
        df.withColumn("hour_of_day", hour_of_day(t, zone))
        .withColumn("day_of_week", day_of_week(t, zone))
        .withColumn("is_weekend", is_weekend(F.col("day_of_week")))
    )
