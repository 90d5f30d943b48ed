"""Cleaning of the typed history before training: means, imputation, drops.

Imputation follows the fit/transform split of Spark ML's ``Imputer``: one
aggregate over the rows it is fitted on yields the column means (a single
row), and applying them is a projection with literals, so the transform adds
no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.sources.history import LABEL, WEATHER_COLUMNS

# Value used for a column that has no value at all when filling it.
ZERO_FILL = {"precipitation": 0.0}


def column_means(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row: the mean of the non-NULL values of each column (NULL if none)."""
    return df.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])


def fit_means(df: DataFrame, columns: tuple[str, ...] = WEATHER_COLUMNS) -> dict[str, float | None]:
    """The per-column means of ``df`` (a one-row aggregate)."""
    row = column_means(df, columns).first()
    return {c: row[f"mean_{c}"] for c in columns}


def impute(df: DataFrame, means: dict[str, float | None], defaults: dict[str, float] | None = None) -> DataFrame:
    """Fill NULLs of each column with its mean, or its default when the mean is
    NULL (no value at all); columns without either stay NULL. Values stay DOUBLE."""
    defaults = ZERO_FILL if defaults is None else defaults
    out = df
    for c, mean in means.items():
        fill = mean if mean is not None else defaults.get(c)
        if fill is not None:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(fill))))
    return out


def impute_weather_means(typed: DataFrame) -> DataFrame:
    """Weather NULLs filled with column means; precipitation falls back to 0.0."""
    return impute(typed, fit_means(typed, WEATHER_COLUMNS))


def impute_precipitation_default(typed: DataFrame) -> DataFrame:
    """Precipitation NULLs filled with its mean, or 0.0 when no hour had rain."""
    return impute(typed, fit_means(typed, ("precipitation",)))


REQUIRED = ("timestamp",) + WEATHER_COLUMNS + (LABEL,)


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Keep rows whose time, weather values and label are neither NULL nor NaN."""
    cond = F.lit(True)
    for c in columns:
        col = F.col(c)
        ok = col.isNotNull()
        if c != "timestamp":
            ok = ok & ~F.isnan(col)
        cond = cond & ok
    return df.filter(cond)


def cleaned_history(typed: DataFrame) -> DataFrame:
    """The training rows: global-mean imputation, then incomplete rows dropped."""
    return drop_incomplete(impute_weather_means(typed))
