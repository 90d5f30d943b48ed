"""Utilisation rate and hour-window expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = "60 minutes"


def utilisation_rate(bikes: Column | str, capacity: Column | str) -> Column:
    """Bikes present as a percentage of capacity, unclamped.

    NULL when either input is NULL or the capacity is 0; values above 100 and
    below 0 are kept as computed.
    """
    bikes = F.col(bikes) if isinstance(bikes, str) else bikes
    capacity = F.col(capacity) if isinstance(capacity, str) else capacity
    return F.try_divide(bikes, capacity) * F.lit(100.0)


def hour_window(ts: Column | str, width: str = HOUR) -> Column:
    """Epoch-aligned, half-open tumbling window struct ``{start, end}``."""
    return F.window(F.col(ts) if isinstance(ts, str) else ts, width)
