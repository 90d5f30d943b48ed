"""Session side effects: where jobs write, and settings a stream leaves alone."""

from __future__ import annotations

from velocast.session import run_folder, work_root
from velocast.streaming import jobs


def test_run_folders_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert work_root(spark) == root.rstrip("/")
    assert a.startswith(root.rstrip("/") + "/job-") and b.startswith(root.rstrip("/") + "/job-") and a != b


def test_stream_start_restores_the_shuffle_width(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.stream_latest_station_info(spark, sf001)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
