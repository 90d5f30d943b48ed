"""The utilisation model: a regression forest on scaled weather and time.

Training follows the original job, with two corrections: the imputation
means and the scaler are fitted on training rows only, and the forest is
seeded. The split is a hash of city and hour, so it does not depend on
partitioning and keeps repeated hours together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.calendar import with_calendar
from velocast.operators import cleaning
from velocast.operators.features import FEATURES, with_split
from velocast.operators.metrics import holdout_metrics
from velocast.sources.history import LABEL, WEATHER_COLUMNS

FOREST_PARAMS = dict(
    numTrees=100,
    maxDepth=10,
    minInstancesPerNode=5,
    maxBins=32,
    featureSubsetStrategy="auto",
    subsamplingRate=0.8,
    seed=42,
)


# Execution settings of the forest fit: more tree nodes split per pass over
# the data and node ids cached between passes. They change how the trees are
# grown, not which trees are grown.
FOREST_EXECUTION = dict(maxMemoryInMB=1024, cacheNodeIds=True)


def forest_pipeline(**overrides) -> Pipeline:
    """Assemble the seven features, scale them without centring, fit a forest."""
    params = {**FOREST_PARAMS, **FOREST_EXECUTION, **overrides}
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="feature_vector"),
            StandardScaler(inputCol="feature_vector", outputCol="scaled_vector", withMean=False, withStd=True),
            RandomForestRegressor(featuresCol="scaled_vector", labelCol="label", **params),
        ]
    )


def model_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with calendar features (UTC) and ``label``."""
    return with_calendar(cleaned).withColumn("label", F.col(LABEL))


@dataclass
class TrainedModel:
    model: PipelineModel
    rows: DataFrame  # every cleaned row with ``split``
    means: dict


def prepared_rows(typed: DataFrame, means: dict) -> DataFrame:
    """Every usable history row with its split and features, imputed with ``means``."""
    return model_rows(cleaning.drop_incomplete(cleaning.impute(with_split(typed), means)))


def train(typed: DataFrame, target: DataFrame | None = None) -> TrainedModel:
    """Split, impute with training means, clean, and fit the pipeline on the
    training rows. The training rows are cached during the fit, which scans
    them once per tree level.

    ``target`` (``city_name, timestamp, label``) replaces the same-hour label,
    for instance with the next hour's; rows without a target drop out.
    """
    means = cleaning.fit_means(with_split(typed).filter(F.col("split") == "train"), WEATHER_COLUMNS)
    rows = prepared_rows(typed, means)
    if target is not None:
        rows = rows.withColumnRenamed("label", "current_label").join(target, ["city_name", "timestamp"], "inner")
    training = rows.filter(F.col("split") == "train").persist()
    try:
        model = forest_pipeline().fit(training)
    finally:
        training.unpersist()
    return TrainedModel(model=model, rows=rows, means=means)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's ``prediction``."""
    return model.transform(rows).drop("feature_vector", "scaled_vector")


def split_metrics(scored: DataFrame) -> DataFrame:
    """Rows, RMSE, MAE and R squared per split."""
    return holdout_metrics(scored, "split").select("split", "rows", "rmse", "mae", "r2")


def predict_requests(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """``request_id, valid, prediction`` for parsed requests.

    Valid requests get calendar features of ``requested_at`` (UTC) and are
    scored; the others keep a NULL prediction. The two parts are unioned, so
    no join is needed.
    """
    valid = with_calendar(parsed.filter("valid"), "requested_at")
    scored = model.transform(valid).select("request_id", "valid", F.col("prediction"))
    rest = parsed.filter("NOT valid").select("request_id", "valid", F.lit(None).cast("double").alias("prediction"))
    return scored.unionByName(rest)
