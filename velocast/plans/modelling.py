"""Model jobs: training, scoring, persistence and request prediction.

The fitted pipeline is saved under the session's work root, with an entry under
the digest of the history it was fitted on. Jobs that only apply the model load
the one saved for the current history, and train it if there is none.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.calendar import with_calendar
from velocast.operators import backtest, cleaning, metrics
from velocast.operators import model as md
from velocast.operators import utilisation as ut
from velocast.plans import readings
from velocast.session import run_folder, use_utc, work_root
from velocast.sources import history as hist
from velocast.sources import requests as rq
from velocast.sources import stored, summary_store, tables


def train_and_save(spark: SparkSession, typed: DataFrame, name: str = "utilisation_model") -> tuple[str, md.TrainedModel]:
    """Fit the pipeline on ``typed`` history rows and save it; returns the folder."""
    trained = md.train(typed)
    path = run_folder(spark, name)
    trained.model.write().overwrite().save(path)
    return path, trained


MODEL_ENTRY = "path string, " + ", ".join(f"{c} double" for c in hist.WEATHER_COLUMNS)


def _entry_folder(typed: DataFrame) -> str:
    """Where the entry of the model for these history rows lies, whatever their order."""
    digest = F.sum(F.xxhash64(*typed.columns).cast("decimal(38,0)"))
    rows, total = typed.agg(F.count(F.lit(1)), digest).first()
    return f"{work_root(typed.sparkSession)}/utilisation-models/{rows}_{total}"


def _train_and_enter(spark: SparkSession, typed: DataFrame) -> tuple[str, md.TrainedModel]:
    """Train, save, and only then enter the model, so an entry names a whole one."""
    path, trained = train_and_save(spark, typed)
    row = (path, *[trained.means[c] for c in hist.WEATHER_COLUMNS])
    spark.createDataFrame([row], MODEL_ENTRY).write.mode("append").parquet(_entry_folder(typed))
    return path, trained


def saved_model(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, float | None]]:
    """The folder of the model fitted on the history as it is now, and the weather
    means fitted with it. It is trained if none was saved."""
    use_utc(spark)
    typed = hist.type_history(tables.usage_history(spark, data_dir))
    try:
        entry = spark.read.schema(MODEL_ENTRY).parquet(_entry_folder(typed)).orderBy("path").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        entry = None
    if entry:
        return entry["path"], {c: entry[c] for c in hist.WEATHER_COLUMNS}
    path, trained = _train_and_enter(spark, typed)
    return path, trained.means


def train_utilisation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: type, split, impute, features, scale, forest; the
    model is saved, and its error metrics on both splits are returned (saved
    and in-memory models predict identically; see model_persist_reload)."""
    use_utc(spark)
    typed = hist.type_history(tables.usage_history(spark, data_dir))
    _, trained = _train_and_enter(spark, typed)
    return md.split_metrics(md.score(trained.model, trained.rows))


def score_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of the fitted model for every training and validation row."""
    path, means = saved_model(spark, data_dir)
    rows = md.prepared_rows(hist.type_history(tables.usage_history(spark, data_dir)), means)
    scored = md.score(PipelineModel.load(path), rows)
    return scored.select("city_name", "timestamp", "split", "label", "prediction")


def model_error_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running errors of the fitted model along its training and validation rows."""
    scored = stored.store(score_splits(spark, data_dir), run_folder(spark, "scored-splits"))
    curves = metrics.cumulative_curves(scored, "split", ["timestamp", "city_name", "label", "prediction"])
    return curves.select(
        "split", "row_number", "city_name", "timestamp", "label", "prediction",
        "cumulative_rmse", "cumulative_mae", "cumulative_r2",
    )


def live_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the saved model on the live hourly summary, per city and day, to
    show when it should be trained again. The report is stored as a table."""
    path, means = saved_model(spark, data_dir)
    live = readings.hourly_summary_rows(spark, data_dir).where(F.col(hist.LABEL).isNotNull())
    rows = with_calendar(cleaning.impute(live, means)).withColumn("label", F.col(hist.LABEL))
    scored = md.score(PipelineModel.load(path), rows).withColumn("date", F.to_date("timestamp"))
    error = F.col("prediction") - F.col("label")
    report = scored.groupBy("city_name", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean_actual"), F.avg("prediction").alias("mean_predicted"),
        F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
    )
    return stored.store(report, run_folder(spark, "live-model-report"))


def live_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's forecast of each city's next hour, for every live hour.

    The next hour's weather isn't known yet, so the last observation of the live hour
    stands for it. The forecasts are stored as a table, next to what then happened.
    """
    path, means = saved_model(spark, data_dir)
    stats = stored.store(readings.city_hourly_stats(spark, data_dir), run_folder(spark, "city-hours"))
    weather = ut.weather_by_hour(tables.weather_obs(spark, data_dir)).groupBy("city_name", "window_start").agg(
        F.max_by(F.struct(*hist.WEATHER_COLUMNS), F.struct("observed_at", "obs_id")).alias("last")
    )
    coming = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    hours = stats.join(weather, ["city_name", "window_start"]).select("city_name", coming.alias("timestamp"), "last.*")
    scored = md.score(PipelineModel.load(path), with_calendar(cleaning.impute(hours, means)))
    actual = stats.select("city_name", F.col("window_start").alias("timestamp"), F.col("avg_utilisation").alias("actual_utilisation"))
    forecasts = scored.join(actual, ["city_name", "timestamp"], "left").select(
        "city_name", "timestamp", F.col("prediction").alias("predicted_utilisation"), "actual_utilisation"
    )
    return stored.store(forecasts, run_folder(spark, "next-hour-forecasts"))


def monthly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model on every month, had it been trained on the months before it."""
    use_utc(spark)
    typed = hist.type_history(tables.usage_history(spark, data_dir))
    return backtest.monthly_backtest(typed, run_folder(spark, "backtest-history"))


def parse_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, flagged valid when the time and all numbers parse."""
    use_utc(spark)
    return rq.parse_requests(tables.prediction_requests(spark, data_dir))


def predict_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved model for every request, stored as a table."""
    path, _ = saved_model(spark, data_dir)
    model = PipelineModel.load(path)
    predictions = md.predict_requests(model, parse_prediction_requests(spark, data_dir))
    return stored.store(predictions, run_folder(spark, "request_predictions"))


def model_persist_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model; the reloaded model's predictions for
    every request, after checking they equal the in-memory model's exactly."""
    use_utc(spark)
    typed = hist.type_history(tables.usage_history(spark, data_dir))
    path, trained = train_and_save(spark, typed, "persisted_model")
    reloaded = PipelineModel.load(path)
    parsed = parse_prediction_requests(spark, data_dir)
    before = md.predict_requests(trained.model, parsed).withColumnRenamed("prediction", "in_memory")
    after = md.predict_requests(reloaded, parsed)
    both = after.join(before.select("request_id", "in_memory"), "request_id")
    differ = both.filter(~F.col("prediction").eqNullSafe(F.col("in_memory"))).count()
    if differ:
        raise AssertionError(f"{differ} predictions changed after reloading the model")
    return after


def train_from_summary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the model on the stored hourly summary folders."""
    use_utc(spark)
    store = run_folder(spark, "summary_store")
    summary_store.write_summary_csv(readings.hourly_summary_rows(spark, data_dir), store)
    summary = summary_store.read_summary_csv(spark, store).select(
        *[F.col(c).cast("double").alias(c) if c == "cloudiness" else F.col(c) for c in hist.HISTORY_COLUMNS]
    )
    _, trained = train_and_save(spark, summary, "summary_model")
    return md.split_metrics(md.score(trained.model, trained.rows))


def next_hour_targets(typed: DataFrame) -> DataFrame:
    """Per city and hour, the mean label of the same city one hour later.

    An equi-join on the shifted hour, so a gap in the history is never bridged.
    """
    hours = typed.filter(F.col("timestamp").isNotNull() & F.col(hist.LABEL).isNotNull()).groupBy(
        "city_name", "timestamp"
    ).agg(F.avg(hist.LABEL).alias("label"))
    return hours.select("city_name", (F.col("timestamp") - F.expr("INTERVAL 1 HOUR")).alias("timestamp"), "label")


def train_next_hour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A true next-hour forecast: the same features and forest, trained on the
    mean utilisation of the following hour. Per split, the model's errors next
    to those of a persistence forecast (the next hour equals this hour)."""
    use_utc(spark)
    typed = hist.type_history(tables.usage_history(spark, data_dir))
    trained = md.train(typed, next_hour_targets(typed))
    path = run_folder(spark, "next_hour_model")
    trained.model.write().overwrite().save(path)
    scored = md.score(trained.model, trained.rows)
    metrics = md.split_metrics(scored)
    persistence = scored.groupBy("split").agg(
        F.sqrt(F.avg(F.pow(F.col("current_label") - F.col("label"), 2))).alias("persistence_rmse")
    )
    return metrics.join(persistence, "split")
