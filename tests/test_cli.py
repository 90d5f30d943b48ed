"""The command line runs a job by name on a data folder."""

from __future__ import annotations

import tempfile

from velocast.__main__ import main

from .conftest import scale_dir


def test_command_line_writes_a_job_result(spark):
    out = tempfile.mkdtemp(prefix="velocast-cli-") + "/latest"
    main(["latest_station_info", scale_dir("sf0.001"), "--out", out])
    stored = spark.read.parquet(out)
    assert stored.count() == spark.read.parquet(f"{scale_dir('sf0.001')}/station_snapshots.parquet").select("station_id").distinct().count()
