"""Strict parsing of text cells typed by people or stored as CSV text.

A cell is trimmed of surrounding spaces; an empty cell or the token ``NULL``
is missing. Numbers parse only as plain decimals (optional sign, digits,
optional fraction), so ``12,5``, ``n/a`` or ``1e3`` give NULL instead of a
guess. Times parse only as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC);
other forms and impossible dates give NULL. Every parser is a native
expression, so a bad cell never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TOKEN = "NULL"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def cleaned(cell: Column) -> Column:
    """The trimmed cell, NULL when empty or the missing token."""
    t = F.trim(cell)
    return F.when((t == F.lit("")) | (t == F.lit(MISSING_TOKEN)), F.lit(None).cast("string")).otherwise(t)


def is_missing(cell: Column) -> Column:
    return cleaned(cell).isNull()


def parse_decimal(cell: Column) -> Column:
    """A plain decimal number as DOUBLE, else NULL."""
    t = cleaned(cell)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_time(cell: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` time as TIMESTAMP, else NULL."""
    t = cleaned(cell)
    return F.when(t.rlike(TIME_PATTERN), F.try_to_timestamp(t, F.lit(TIME_FORMAT)))
