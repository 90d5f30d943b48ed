"""Running aggregates along an ordered key without one task per group.

A window ``partitionBy(group).orderBy(key)`` puts a whole group in one task;
an ingest stream or a feed partition can hold a large share of all rows. The
operators here cut each group into fixed-width buckets of the order key,
aggregate every bucket, carry the aggregate of all earlier buckets over the
small per-bucket table, and finish inside each bucket. A bucket holds at most
``width`` distinct keys, so no task sees more than that, and the result is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(key: Column | str, width: int) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.floor(key / F.lit(width)).cast("long")


def max_before(
    df: DataFrame,
    groups: list[str],
    key: str,
    value: str,
    out: str,
    width: int = 1 << 20,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``groups``
    whose ``key`` is smaller (NULL for the first row of a group).

    Keys must be unique within a group.
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket_of(key, width))
    inside = Window.partitionBy(*groups, b).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups, b)
    local = with_bucket.withColumn("_local", F.max(value).over(inside)).withColumn(
        "_bucket_max", F.max(value).over(whole)
    )
    # The bucket table comes from the same partitioned rows, so the input is
    # read and shuffled once and both branches reuse that exchange.
    per_bucket = local.groupBy(*groups, b).agg(F.max("_bucket_max").alias("_bucket_max"))
    earlier = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*groups, b, F.max("_bucket_max").over(earlier).alias("_carried"))
    return (
        local.join(carried, [*groups, b], "inner")
        .withColumn(out, F.greatest("_carried", "_local"))
        .drop(b, "_carried", "_local", "_bucket_max")
    )


def running_totals(
    df: DataFrame,
    groups: list[str],
    bucket: Column,
    order: list[Column | str],
    sums: dict[str, Column],
) -> DataFrame:
    """Add ``row_number`` and running sums along ``order`` within ``groups``.

    ``bucket`` must be a non-decreasing function of ``order`` (for instance the
    day of a timestamp that leads the order). ``sums`` maps output names to the
    per-row values to add up; every output includes the current row.
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    inside = Window.partitionBy(*groups, b).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups, b)
    local = with_bucket.withColumn("_rn", F.row_number().over(inside)).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    for k, v in sums.items():
        local = local.withColumn(f"_l_{k}", F.sum(v).over(upto)).withColumn(f"_t_{k}", F.sum(v).over(whole))
    # Bucket totals come from the same partitioned rows (one shuffle, reused).
    per_bucket = local.groupBy(*groups, b).agg(
        F.first("_n").alias("_n"), *[F.first(f"_t_{k}").alias(f"_s_{k}") for k in sums]
    )
    earlier = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *groups,
        b,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        *[F.coalesce(F.sum(f"_s_{k}").over(earlier), F.lit(0.0)).alias(f"_c_{k}") for k in sums],
    )
    out = local.join(carried, [*groups, b], "inner").withColumn(
        "row_number", (F.col("_n0") + F.col("_rn")).cast("long")
    )
    for k in sums:
        out = out.withColumn(k, F.col(f"_c_{k}") + F.col(f"_l_{k}"))
    drop = [b, "_rn", "_n", "_n0"] + [f"_{p}_{k}" for k in sums for p in ("l", "t", "c")]
    return out.drop(*drop)


def with_next(df: DataFrame, group: str, ts: str, values: list[str], out: str = "next") -> DataFrame:
    """Add ``out``, a struct of ``ts`` and ``values`` of the row that follows in time
    within ``group``; NULL for the last row.

    Times must be unique within a group. Neighbours are found inside UTC days, and
    the first row of the next day with rows is carried over a table of one row per
    group and day.
    """
    day = "_day"
    row = F.struct(ts, *values)
    in_day = Window.partitionBy(group, day).orderBy(ts)
    rows = df.withColumn(day, F.unix_date(F.to_date(ts))).withColumn("_inside", F.lead(row).over(in_day))
    firsts = rows.groupBy(group, day).agg(F.min(row).alias("_first"))
    later = firsts.select(group, day, F.lead("_first").over(Window.partitionBy(group).orderBy(day)).alias("_later"))
    return rows.join(later, [group, day]).withColumn(out, F.coalesce("_inside", "_later")).drop(day, "_inside", "_later")
