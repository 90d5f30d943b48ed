"""Feature rows of the utilisation model, the scaler fit and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.calendar import with_calendar
from velocast.sources.history import LABEL

FEATURES = (
    "temperature",
    "wind_speed",
    "precipitation",
    "cloudiness",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
)
VALIDATION_SHARE = 0.2
SPLIT_SEED = 42


def feature_array(columns: tuple[str, ...] = FEATURES):
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble(cleaned: DataFrame) -> DataFrame:
    """``city_name, timestamp, features`` (7 doubles) and ``label``."""
    rows = with_calendar(cleaned)
    return rows.select("city_name", "timestamp", feature_array().alias("features"), F.col(LABEL).alias("label"))


def scaler_fit(assembled: DataFrame) -> DataFrame:
    """One row per feature: index, name and sample standard deviation.

    0 for a constant feature, NULL with fewer than two rows.
    """
    one = assembled.agg(*[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(len(FEATURES))])
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("feature_index"), F.lit(name).alias("feature_name"), F.col(f"s{i}").alias("stddev"))
            for i, name in enumerate(FEATURES)
        ]
    )
    return one.select(F.inline(cells))


def fitted_deviations(assembled: DataFrame) -> list[float | None]:
    """The seven deviations of :func:`scaler_fit` (one small aggregate)."""
    rows = sorted(scaler_fit(assembled).collect(), key=lambda r: r["feature_index"])
    return [r["stddev"] for r in rows]


def scale(assembled: DataFrame, deviations: list[float | None]) -> DataFrame:
    """Divide each feature by its deviation without centring; a zero (or
    undefined) deviation gives 0.0, as Spark ML's StandardScaler does."""
    scaled = [
        (F.col("features")[i] / F.lit(float(s))) if s else F.lit(0.0)
        for i, s in enumerate(deviations)
    ]
    return assembled.select("city_name", "timestamp", F.array(*scaled).alias("scaled_features"), "label")


def split_of(keys: list[str], share: float = VALIDATION_SHARE, seed: int = SPLIT_SEED):
    """'validation' or 'train' from a hash of ``keys``.

    Rows with equal keys share a split, and the split depends on the values
    only, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    unit = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return F.when(unit < share, F.lit("validation")).otherwise(F.lit("train"))


def with_split(df: DataFrame, keys: tuple[str, ...] = ("city_name", "timestamp")) -> DataFrame:
    return df.withColumn("split", split_of(list(keys)))
