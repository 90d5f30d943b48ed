"""Batch jobs over the stored utilisation history: typing, cleaning, features,
profiles and evaluation of stand-in predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.calendar import with_calendar
from velocast.operators import cleaning, features, metrics, profiling
from velocast.session import run_folder, use_utc
from velocast.sources import history as hist
from velocast.sources import tables

EVAL_ORDER = ["timestamp", "label", "prediction"]


def typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return hist.type_history(tables.usage_history(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaned_history(typed_history(spark, data_dir))


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history; rows with cells that failed to parse are also written to
    a quarantine table with the names of those cells."""
    use_utc(spark)
    raw = tables.usage_history(spark, data_dir)
    flagged = hist.with_parse_flags(raw)
    flagged.filter(F.size("bad_cells") > 0).write.mode("overwrite").parquet(
        run_folder(spark, "history_quarantine")
    )
    return hist.type_history(raw)


def history_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history column: cells, missing cells and unparsable cells."""
    use_utc(spark)
    return hist.parse_report(tables.usage_history(spark, data_dir))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global means of the weather columns and the label over the typed history."""
    cols = hist.WEATHER_COLUMNS + (hist.LABEL,)
    means = cleaning.column_means(typed_history(spark, data_dir), cols)
    return means.withColumnRenamed(f"mean_{hist.LABEL}", "mean_label")


def impute_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history with weather NULLs filled by column means."""
    return cleaning.impute_weather_means(typed_history(spark, data_dir))


def impute_precipitation_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history with precipitation NULLs filled by its mean or 0.0."""
    return cleaning.impute_precipitation_default(typed_history(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training rows."""
    return cleaned(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, day of week and weekend flag of each cleaned row, in UTC."""
    rows = with_calendar(cleaned(spark, data_dir))
    return rows.select("city_name", "timestamp", "hour_of_day", "day_of_week", "is_weekend")


def calendar_features_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features in each city's own time zone (NULL for unknown cities)."""
    zones = tables.cities(spark, data_dir).select("city_name", "time_zone")
    rows = cleaned(spark, data_dir).join(zones, "city_name", "left")
    local = with_calendar(rows, zone=F.col("time_zone"))
    return local.select("city_name", "timestamp", "hour_of_day", "day_of_week", "is_weekend")


def utilisation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the four profiled columns."""
    return profiling.histogram(cleaned(spark, data_dir))


def utilisation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of the four profiled columns."""
    return profiling.density(cleaned(spark, data_dir))


def weather_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the four profiled columns."""
    return profiling.correlation_matrix(cleaned(spark, data_dir))


def weather_correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, correlation of mean utilisation with each weather variable."""
    return profiling.correlation_by_city(cleaned(spark, data_dir))


def next_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city-hour's mean label paired with the same city's value one hour
    later; an equi-join on the shifted hour, so gaps are never bridged."""
    typed = typed_history(spark, data_dir).filter(
        F.col("timestamp").isNotNull() & F.col(hist.LABEL).isNotNull()
    )
    hours = typed.groupBy("city_name", "timestamp").agg(F.avg(hist.LABEL).alias("label"))
    later = hours.select(
        "city_name",
        (F.col("timestamp") - F.expr("INTERVAL 1 HOUR")).alias("timestamp"),
        F.col("label").alias("next_hour_label"),
    )
    return hours.join(later, ["city_name", "timestamp"], "left")


def weather_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city-hour's mean label with the weather and calendar features of the
    hour before, as training rows for a forecast of the next hour. A gap in the
    history leaves the features NULL."""
    filled = impute_weather_means(spark, data_dir).where("timestamp is not null")
    hours = filled.groupBy("city_name", "timestamp").agg(
        F.avg(hist.LABEL).alias("label"), *[F.avg(c).alias(f"previous_{c}") for c in hist.WEATHER_COLUMNS]
    )
    calendar = ("hour_of_day", "day_of_week", "is_weekend")
    weather = [f"previous_{c}" for c in hist.WEATHER_COLUMNS]
    previous = with_calendar(hours).select(
        "city_name", (F.col("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("timestamp"), *weather,
        *[F.col(c).alias(f"previous_{c}") for c in calendar],
    )
    labelled = hours.where("label is not null").select("city_name", "timestamp", "label")
    return labelled.join(previous, ["city_name", "timestamp"], "left")


def baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions: each cleaned row predicted by its city's mean label
    at the same UTC hour of day."""
    rows = with_calendar(cleaned(spark, data_dir)).select(
        "city_name", "timestamp", "hour_of_day", F.col(hist.LABEL).alias("label")
    )
    means = rows.groupBy("city_name", "hour_of_day").agg(F.avg("label").alias("prediction"))
    return rows.join(means, ["city_name", "hour_of_day"]).select("city_name", "timestamp", "label", "prediction")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_rows(spark, data_dir)


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and squared error of each stand-in prediction."""
    return metrics.residuals(baseline_rows(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, SST and R squared per city of the stand-in predictions."""
    return metrics.holdout_metrics(baseline_rows(spark, data_dir), "city_name")


def _curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cumulative_curves(baseline_rows(spark, data_dir), "city_name", EVAL_ORDER)


CURVE_COLUMNS = ["city_name", "row_number", "timestamp", "label", "prediction"]


def cumulative_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running RMSE along each city's rows."""
    return _curves(spark, data_dir).select(*CURVE_COLUMNS, "cumulative_rmse")


def cumulative_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running MAE along each city's rows."""
    return _curves(spark, data_dir).select(*CURVE_COLUMNS, "cumulative_mae")


def cumulative_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running R squared along each city's rows, over the city's whole SST."""
    return _curves(spark, data_dir).select(*CURVE_COLUMNS, "cumulative_r2")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-element feature array and label of each cleaned row."""
    return features.assemble(cleaned(spark, data_dir))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each feature over all cleaned rows."""
    return features.scaler_fit(assemble_features(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature array divided by the fitted deviations, not centred."""
    assembled = assemble_features(spark, data_dir)
    return features.scale(assembled, features.fitted_deviations(assembled))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows assigned to 'train' or 'validation' by a hash of city and hour."""
    rows = features.with_split(cleaned(spark, data_dir))
    return rows.select("city_name", "timestamp", F.col(hist.LABEL).alias("label"), "split")
