"""Laws of the model jobs, which have no SQL statement of their result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from velocast.plans import history, modelling

from .conftest import scale_dir


@pytest.fixture(scope="module")
def data_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def metrics(spark, data_dir):
    return {r["split"]: r for r in modelling.train_utilisation_model(spark, data_dir).collect()}


def test_training_metrics_laws(spark, data_dir, metrics):
    cleaned = history.drop_incomplete_rows(spark, data_dir).count()
    assert sum(r["rows"] for r in metrics.values()) == cleaned
    for r in metrics.values():
        assert 0 <= r["mae"] <= r["rmse"]
        assert r["r2"] <= 1
    assert metrics["validation"]["r2"] > 0


def test_scores_stay_in_training_label_range(spark, data_dir):
    scored = modelling.score_splits(spark, data_dir)
    bounds = scored.filter("split = 'train'").agg(F.min("label"), F.max("label")).first()
    outside = scored.filter((F.col("prediction") < bounds[0]) | (F.col("prediction") > bounds[1])).count()
    assert outside == 0
    again = modelling.score_splits(spark, data_dir)
    a = sorted((r["city_name"], r["timestamp"], r["label"], r["prediction"]) for r in scored.collect())
    b = sorted((r["city_name"], r["timestamp"], r["label"], r["prediction"]) for r in again.collect())
    assert a == b


def test_requests_predictions(spark, data_dir):
    parsed = modelling.parse_prediction_requests(spark, data_dir)
    preds = modelling.predict_utilisation(spark, data_dir)
    assert preds.count() == parsed.count()
    assert preds.filter(~F.col("valid") & F.col("prediction").isNotNull()).count() == 0
    assert preds.filter(F.col("valid") & F.col("prediction").isNull()).count() == 0
    reloaded = modelling.model_persist_reload(spark, data_dir)
    assert reloaded.count() == parsed.count()


def test_request_parsing_rules(spark):
    from velocast.sources.requests import parse_requests

    # Requests made up for the test, typed the way users type them.
    raw = spark.createDataFrame(
        [
            (1, " Town ", "2025-07-01 04:26:58", " 291.75", "3.08", "0.00", "41"),
            (2, "TOWN", "04/07/2025 13:42", "290", "1", "0", "1"),
            (3, "Town", "2025-07-01 04:26:58", "12,5", "1", "0", "1"),
            (4, "Town", "2025-02-30 10:00:00", "290", "1", "0", "1"),
            (5, "Town", None, "n/a", "", None, "1"),
        ],
        "request_id long, city_name string, requested_time string, temperature string, wind_speed string, precipitation string, cloudiness string",
    )
    rows = {r["request_id"]: r for r in parse_requests(raw).collect()}
    assert rows[1]["valid"] and rows[1]["city_name"] == "Town" and rows[1]["temperature"] == 291.75
    assert [rows[i]["valid"] for i in (2, 3, 4, 5)] == [False, False, False, False]
    assert rows[3]["temperature"] is None and rows[4]["requested_at"] is None


def test_summary_store_training_laws(spark):
    out = {r["split"]: r for r in modelling.train_from_summary_store(spark, scale_dir("sf0.001")).collect()}
    for r in out.values():
        assert 0 <= r["mae"] <= r["rmse"] and r["r2"] <= 1


def test_next_hour_model_laws(spark, data_dir):
    out = {r["split"]: r for r in modelling.train_next_hour_model(spark, data_dir).collect()}
    typed = history.history_load(spark, data_dir)
    pairs = modelling.next_hour_targets(typed)
    cleaned = history.drop_incomplete_rows(spark, data_dir).select("city_name", "timestamp").distinct()
    assert set(out) <= {"train", "validation"}
    for r in out.values():
        assert 0 <= r["mae"] <= r["rmse"] and r["persistence_rmse"] >= 0
        assert r["r2"] is None or r["r2"] <= 1
    with_target = history.drop_incomplete_rows(spark, data_dir).join(pairs, ["city_name", "timestamp"]).count()
    assert sum(r["rows"] for r in out.values()) == with_target
    assert cleaned.count() > 0
