"""The value that was last known at a point in time.

Readings are many and observations few. So the observations are laid out by hour,
each hour with the ones made in it and the last one before it, and a reading finds its
own by an equality join on the hour. No ranges are compared across the join, and the
readings are neither sorted nor sent anywhere when the observations can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.rates import hour_window

ONE_HOUR = "INTERVAL 1 HOUR"


def known_by_hour(observations: DataFrame, group: str, order: list[str], until: Column) -> DataFrame:
    """Per ``group`` and hour up to ``until``, the observations a moment of that hour
    can need, oldest first, as the array ``known``.

    ``order`` names the time of an observation and what decides between equal times.
    """
    others = [c for c in observations.columns if c not in (group, *order)]
    hours = observations.where(F.col(group).isNotNull()).groupBy(group, hour_window(order[0]).start.alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct(*order, *others))).alias("inside")
    )
    by_hour = Window.partitionBy(group).orderBy("hour")
    hours = hours.select(
        group, "hour", "inside", F.lag(F.element_at("inside", -1)).over(by_hour).alias("before"),
        F.coalesce(F.lead("hour").over(by_hour) - F.expr(ONE_HOUR), F.greatest("hour", F.date_trunc("hour", until))).alias("last"),
    )
    spread = hours.withColumn("at", F.explode(F.sequence("hour", "last", F.expr(ONE_HOUR))))
    first = F.array_compact(F.concat(F.array("before"), "inside"))
    later = F.array(F.element_at("inside", -1))
    return spread.select(group, F.col("at").alias("hour"), F.when(F.col("at") == F.col("hour"), first).otherwise(later).alias("known"))


def join_as_of(rows: DataFrame, known: DataFrame, group: str, ts: str, time: str, values: list[str]) -> DataFrame:
    """Each row with the ``values`` of the newest of :func:`known_by_hour` whose ``time``
    isn't after ``ts``; NULLs if there is none."""
    joined = rows.withColumn("hour", hour_window(ts).start).join(known, [group, "hour"], "left")
    past = F.filter("known", lambda o: o[time] <= F.col(ts))
    joined = joined.withColumn("_seen", F.try_element_at(past, F.lit(-1)))
    return joined.select(*rows.columns, *[F.col(f"_seen.{c}").alias(c) for c in values])
