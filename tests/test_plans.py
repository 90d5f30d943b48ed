"""Shape of the flagship plan: pruned scans, broadcast dimension, partial aggregates."""

from __future__ import annotations

import re

from velocast.plans import readings

from .conftest import scale_dir


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_plan_prunes_columns_and_pre_aggregates(spark, capsys):
    plan = _plan(readings.hourly_summary_rows(spark, scale_dir("sf0.01")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    readings_scan = [s for s in schemas if "reading_id" in s]
    assert readings_scan == ["struct<reading_id:bigint,station_id:string,num_bikes_available:int,received_at:timestamp>"]
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_avg" in plan and "partial_stddev_samp" in plan
    sections = plan.split("\n(")
    replay_removal = [sec for sec in sections if re.search(r"Keys \[\d+\]: \[reading_id", sec)]
    assert replay_removal and all(sec.split(")", 1)[1].strip().startswith("HashAggregate") for sec in replay_removal)


def test_point_in_time_join_stays_an_equi_join_on_station(spark, capsys):
    plan = _plan(readings.hourly_summary_point_in_time(spark, scale_dir("sf0.01")), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_the_dimension_is_broadcast_and_not_the_readings(spark, capsys):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "200k")  # above the dimension, below the readings
    try:
        plan = _plan(readings.city_hourly_stats(spark, scale_dir("sf0.01")), capsys)
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 2  # replay removal, then the hours


def test_the_fan_out_meets_one_row_per_station_and_hour(spark):
    plan = readings.hourly_summary_all_snapshots(spark, scale_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[station_id#\d+, window#\d+\]", plan)
    assert not re.search(r"Aggregate \[[^\]]*station_id#\d+, capacity#\d+, copies#\d+\]", plan)
