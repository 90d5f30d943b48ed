"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Hours, dates and calendar fields of the feeds are defined in UTC, and text
    times are read as UTC, so every job fixes the zone before it plans.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def accept_repeated_keys(spark: SparkSession) -> None:
    """Parse JSON objects that repeat a key, which is valid JSON; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and models a job writes.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private folder of its own; on a cluster an
    unset value is an error, since a machine-local folder would not be seen
    by the other executors or survive their loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="velocast-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of the job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
