"""Prediction requests as typed by users, parsed without failing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions import cells

REQUEST_NUMBERS = ("temperature", "wind_speed", "precipitation", "cloudiness")


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed requests with ``valid`` set when the time and all four numbers parse.

    An unknown city does not invalidate a request: city is not a feature.
    """
    typed = raw.select(
        "request_id",
        F.trim(F.col("city_name")).alias("city_name"),
        cells.parse_time(F.col("requested_time")).alias("requested_at"),
        *[cells.parse_decimal(F.col(c)).alias(c) for c in REQUEST_NUMBERS],
    )
    ok = F.col("requested_at").isNotNull()
    for c in REQUEST_NUMBERS:
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("valid", ok)
