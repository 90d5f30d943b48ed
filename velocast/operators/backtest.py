"""Backtest of the utilisation model: each month predicted from the months before it."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.operators import cleaning
from velocast.operators import model as md
from velocast.operators.metrics import holdout_metrics
from velocast.sources.history import HISTORY_COLUMNS, LABEL, WEATHER_COLUMNS
from velocast.sources.stored import store

MODELS_AT_ONCE = 4
"""Months whose models are fitted side by side."""

ROWS_PER_PARTITION = 200_000
REPORT = "month date, training_rows long, rows long, rmse double, mae double, r2 double, baseline_rmse double"


def _in_fixed_order(rows: DataFrame, count: int) -> DataFrame:
    """The rows in partitions and an order that depend on nothing but the rows. The
    forest draws its samples by position, so equal rows then give equal trees."""
    parts = 1 + count // ROWS_PER_PARTITION
    return rows.repartition(parts, "timestamp", "city_name").sortWithinPartitions(*HISTORY_COLUMNS)


def _month_errors(history: DataFrame, month) -> tuple:
    """One row of the report: a model fitted on all before ``month``, judged on it."""
    past, now = history.where(F.col("month") < month), history.where(F.col("month") == month)
    means = cleaning.fit_means(past, WEATHER_COLUMNS)
    count, usual = past.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
    zeros = dict.fromkeys(WEATHER_COLUMNS, 0.0)
    training = md.model_rows(cleaning.impute(_in_fixed_order(past, count), means, zeros)).persist()
    try:
        model = md.forest_pipeline().fit(training)
    finally:
        training.unpersist()
    scored = md.score(model, md.model_rows(cleaning.impute(now, means, zeros)))
    errors = holdout_metrics(scored, "month").first()
    baseline = now.agg(F.sqrt(F.avg(F.pow(F.col(LABEL) - usual, 2)))).first()[0]
    return month, count, errors["rows"], errors["rmse"], errors["mae"], errors["r2"], baseline


def monthly_backtest(typed: DataFrame, folder: str) -> DataFrame:
    """Per UTC month but the first: rows fitted on and predicted, RMSE, MAE and R squared,
    and the RMSE of always predicting the mean of the rows fitted on.

    Typed history rows without a time or label are left out. Missing weather takes
    the mean of the earlier months, or 0. The rows are stored in ``folder`` by month, so
    a model reads only the months it may know.
    """
    usable = typed.where(F.col("timestamp").isNotNull() & F.col(LABEL).isNotNull())
    history = store(usable.withColumn("month", F.trunc("timestamp", "month")), folder, ["month"])
    months = sorted(row["month"] for row in history.select("month").distinct().collect())
    with ThreadPool(MODELS_AT_ONCE) as pool:
        report = pool.map(inheritable_thread_target(typed.sparkSession)(lambda month: _month_errors(history, month)), months[1:])
    return typed.sparkSession.createDataFrame(report, REPORT)
