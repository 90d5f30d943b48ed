"""Distribution profiles of the cleaned history: histograms, densities,
correlations.

Each profile first computes a handful of per-column statistics in one
aggregate (a few rows), then works value by value with native expressions and
finishes with a partial aggregate, so the shuffle carries a few hundred rows
per task however large the history is. The statistics hold one row per profiled
column, so they are always broadcast and the values stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.sources.history import LABEL

PROFILED_COLUMNS = ("temperature", "wind_speed", "precipitation", LABEL)
WEATHER_VARIABLES = ("temperature", "wind_speed", "precipitation", "cloudiness")
GRID_POINTS = 200


def long_values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, x)``, dropping NULLs."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    return df.select(F.inline(pairs)).filter(F.col("x").isNotNull())


def _ceil_log2(n):
    """ceil(log2 n) for a positive integer column, exactly: the bit length of n - 1."""
    return F.when(n <= 1, F.lit(0)).otherwise(F.length(F.bin(n - 1)))


def histogram(df: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS) -> DataFrame:
    """Equal-width histograms with Sturges' bin count, empty bins included.

    Per column over its m values: n = ceil(log2 m) + 1 bins between min and
    max; a value goes to bin min(n, floor((x - min) / w) + 1); when min = max
    every value is in bin 1.
    """
    values = long_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("m"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    stats = stats.withColumn("n", (_ceil_log2(F.col("m")) + 1).cast("int")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.col("n")
    )
    binned = values.join(F.broadcast(stats), "column_name").select(
        "column_name",
        F.when(F.col("w") == 0, F.lit(1))
        .otherwise(F.least(F.col("n"), (F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int")))
        .alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    bins = stats.select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin")
    )
    return bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def density(df: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max.

    Bandwidth by Scott's rule, h = s * m^(-1/5). Every value adds its kernel
    at each grid point inside its own task and the partial sums are combined
    per (column, point), so no value list is ever gathered in one place.
    The density is NULL when m < 2 or s = 0.
    """
    values = long_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("m"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.stddev_samp("x").alias("s"),
    )
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    contributions = (
        values.join(F.broadcast(stats.filter((F.col("m") >= 2) & (F.col("s") > 0))), "column_name")
        .select("column_name", "x", "lo", "h", step.alias("step"), F.explode(grid).alias("point_index"))
        .withColumn("gx", F.col("lo") + F.col("point_index") * F.col("step"))
        .withColumn("k", F.exp(-F.pow((F.col("gx") - F.col("x")) / F.col("h"), 2) / 2))
    )
    sums = contributions.groupBy("column_name", "point_index").agg(F.sum("k").alias("ksum"))
    norm = F.col("m") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    curve = stats.select(
        "column_name", "m", "h", "lo", step.alias("step"), F.explode(grid).alias("point_index")
    )
    return curve.join(sums, ["column_name", "point_index"], "left").select(
        "column_name",
        F.col("point_index").cast("int").alias("point_index"),
        (F.col("lo") + F.col("point_index") * F.col("step")).alias("x"),
        (F.col("ksum") / norm).alias("density"),
    )


def _pearson(x: str, y: str):
    """Sample Pearson correlation; NULL with fewer than two rows or no spread."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def correlation_matrix(df: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS) -> DataFrame:
    """Long-form Pearson matrix over all rows: one row per ordered pair.

    One aggregate computes each unordered pair once; the matrix is mirrored
    and the diagonal is exactly 1 for a column with spread.
    """
    aggs = []
    for i, a in enumerate(columns):
        aggs.append(F.when(F.stddev_samp(a) > 0, F.lit(1.0)).alias(f"c_{i}_{i}"))
        for j in range(i + 1, len(columns)):
            aggs.append(_pearson(a, columns[j]).alias(f"c_{i}_{j}"))
    one = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            src = f"c_{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"), F.col(src).alias("correlation")))
    return one.select(F.inline(F.array(*cells)))


def correlation_by_city(
    df: DataFrame, variables: tuple[str, ...] = WEATHER_VARIABLES, target: str = LABEL
) -> DataFrame:
    """Per city, the Pearson correlation of the target with each variable."""
    per_city = df.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("rows"), *[_pearson(v, target).alias(f"r_{v}") for v in variables]
    )
    cells = F.array(
        *[F.struct(F.lit(v).alias("weather_column"), F.col(f"r_{v}").alias("correlation")) for v in variables]
    )
    return per_city.select("city_name", "rows", F.inline(cells)).select(
        "city_name", "weather_column", "rows", "correlation"
    )
