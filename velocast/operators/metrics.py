"""Evaluation of predictions: residuals, hold-out metrics and running curves.

A split is any grouping column (a city, or train/validation). Running curves
are computed per split along a unique order with bucketed prefix sums (see
``velocast.operators.ordered``), so a split holding most of the rows is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.operators.ordered import running_totals


def residuals(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Add ``absolute_error`` and ``squared_error`` per row."""
    diff = F.col(prediction) - F.col(label)
    return df.withColumn("absolute_error", F.abs(diff)).withColumn("squared_error", diff * diff)


def holdout_metrics(df: DataFrame, split: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per split: rows, RMSE, MAE, total sum of squares and R squared.

    SST is the population variance times the count (Spark's stable central
    moment), and R squared is NULL when SST is 0.
    """
    r = residuals(df, label, prediction)
    n = F.count(F.lit(1))
    sst = F.var_pop(label) * n
    sse = F.sum("squared_error")
    return r.groupBy(split).agg(
        n.alias("rows"),
        F.sqrt(F.avg("squared_error")).alias("rmse"),
        F.avg("absolute_error").alias("mae"),
        sst.alias("sst"),
        F.when(sst != 0, 1 - sse / sst).alias("r2"),
    )


def running_errors(df: DataFrame, split: str, order: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows of each split with ``row_number`` and running SSE and absolute error.

    ``order`` must lead with a timestamp; its UTC day buckets the prefix sums.
    """
    r = residuals(df, label, prediction)
    day = F.unix_date(F.to_date(F.col(order[0]))).cast("long")
    return running_totals(
        r,
        [split],
        day,
        order,
        {"running_sse": F.col("squared_error"), "running_ae": F.col("absolute_error")},
    )


def cumulative_curves(df: DataFrame, split: str, order: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Running RMSE, MAE and R squared along each split.

    R squared divides the running SSE by the whole split's SST, as the
    original validation plot does, so it never rises and its last value is the
    split's R squared.
    """
    running = running_errors(df, split, order, label, prediction)
    sst = df.groupBy(split).agg((F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    k = F.col("row_number")
    return running.join(sst, split).select(
        "*",
        F.sqrt(F.col("running_sse") / k).alias("cumulative_rmse"),
        (F.col("running_ae") / k).alias("cumulative_mae"),
        F.when(F.col("_sst") != 0, 1 - F.col("running_sse") / F.col("_sst")).alias("cumulative_r2"),
    ).drop("_sst")
