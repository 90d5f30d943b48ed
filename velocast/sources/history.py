"""The stored utilisation history: text cells typed into columns.

The history is the training input: one row per city and hour with the weather
and the four utilisation statistics, all held as text. Typing never fails:
cells that do not parse become NULL and are counted by :func:`parse_report`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions import cells

NUMERIC_COLUMNS = (
    "temperature",
    "wind_speed",
    "precipitation",
    "cloudiness",
    "average_docking_station_utilisation",
    "max_docking_station_utilisation",
    "min_docking_station_utilisation",
    "std_dev_docking_station_utilisation",
)
HISTORY_COLUMNS = ("timestamp", "city_name") + NUMERIC_COLUMNS
LABEL = "average_docking_station_utilisation"
WEATHER_COLUMNS = ("temperature", "wind_speed", "precipitation", "cloudiness")


def type_history(raw: DataFrame) -> DataFrame:
    """Typed history: TIMESTAMP time, trimmed city, DOUBLE numbers; repeats kept."""
    return raw.select(
        cells.parse_time(F.col("timestamp")).alias("timestamp"),
        F.trim(F.col("city_name")).alias("city_name"),
        *[cells.parse_decimal(F.col(c)).alias(c) for c in NUMERIC_COLUMNS],
    )


def _unparsable(name: str) -> F.Column:
    c = F.col(name)
    if name == "city_name":
        return F.lit(False)
    parsed = cells.parse_time(c) if name == "timestamp" else cells.parse_decimal(c)
    return ~cells.is_missing(c) & parsed.isNull()


def with_parse_flags(raw: DataFrame) -> DataFrame:
    """The raw rows with ``bad_cells``, the names of cells that failed to parse."""
    flags = [F.when(_unparsable(c), F.lit(c)) for c in HISTORY_COLUMNS]
    return raw.withColumn("bad_cells", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def parse_report(raw: DataFrame) -> DataFrame:
    """Per column: cells, missing cells and cells that fail to parse.

    One aggregate pass computes all thirty counts; the single result row is then
    unpivoted to one row per column.
    """
    aggs = []
    for c in HISTORY_COLUMNS:
        aggs.append(F.sum(F.when(cells.is_missing(F.col(c)), 1).otherwise(0)).alias(f"{c}__missing"))
        aggs.append(F.sum(F.when(_unparsable(c), 1).otherwise(0)).alias(f"{c}__unparsable"))
    counts = raw.agg(F.count(F.lit(1)).alias("cells"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("cells").cast("long").alias("cells"),
                F.coalesce(F.col(f"{c}__missing"), F.lit(0)).cast("long").alias("missing"),
                F.coalesce(F.col(f"{c}__unparsable"), F.lit(0)).cast("long").alias("unparsable"),
            )
            for c in HISTORY_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))
