"""Split laws and error bounds of the approximate aggregates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from velocast.operators.features import with_split
from velocast.plans import history, readings

from .conftest import duck_connection, scale_dir


def test_split_is_by_key_and_independent_of_partitioning(spark):
    data_dir = scale_dir("sf0.1")
    split = history.train_validation_split(spark, data_dir)
    per_key = split.groupBy("city_name", "timestamp").agg(F.countDistinct("split").alias("k"))
    assert per_key.filter("k > 1").count() == 0
    share = split.filter("split = 'validation'").count() / split.count()
    assert 0.17 <= share <= 0.23
    shuffled = with_split(history.drop_incomplete_rows(spark, data_dir).repartition(13)).select(
        "city_name", "timestamp", "split"
    )
    a = sorted(set((r[0], r[1], r[2]) for r in split.select("city_name", "timestamp", "split").collect()))
    b = sorted(set((r[0], r[1], r[2]) for r in shuffled.collect()))
    assert a == b


def test_quantiles_within_rank_tolerance(spark):
    data_dir = scale_dir("sf0.01")
    approx = {r["city_name"]: r for r in readings.utilisation_quantiles_approx(spark, data_dir).collect()}
    rates = readings.reading_utilisation(spark, data_dir).filter(F.col("utilisation_rate").isNotNull())
    exact = {}
    for r in rates.groupBy("city_name").agg(F.sort_array(F.collect_list("utilisation_rate")).alias("v")).collect():
        exact[r["city_name"]] = r["v"]
    assert set(approx) == set(exact)
    for city, values in exact.items():
        n = len(values)
        assert approx[city]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = approx[city][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (city, col)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_distinct_stations_within_bounds(spark):
    data_dir = scale_dir("sf0.01")
    approx = readings.distinct_reporting_stations_approx(spark, data_dir)
    exact_sql = """
      WITH r AS (SELECT DISTINCT ON (reading_id) * FROM status_readings),
      latest AS (SELECT station_id, city_id FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) rn FROM station_snapshots) WHERE rn = 1)
      SELECT c.city_name, to_timestamp(floor(epoch(r.received_at) / 3600) * 3600) AS ws, count(*) AS readings, count(DISTINCT r.station_id) AS stations
      FROM r JOIN latest l USING (station_id) LEFT JOIN cities c USING (city_id) GROUP BY ALL
    """
    exact = {(r[0], r[1].replace(tzinfo=None)): (r[2], r[3]) for r in duck_connection(data_dir).sql(exact_sql).fetchall()}
    got = approx.collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, k = exact[(r["city_name"], r["window_start"].replace(tzinfo=None))]
        assert r["readings"] == n
        assert abs(r["stations"] - k) <= 0.15 * k
        close += abs(r["stations"] - k) <= 0.05 * k
    assert close >= 0.95 * len(got)
