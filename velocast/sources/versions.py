"""Small tables that a stream keeps current while other jobs read them.

Every micro-batch writes the table anew into a folder of its own, and Spark puts a
success marker there when all of it is written. Readers take the newest folder with a
marker, found by its name alone. So nobody sees half a table, a stop during the write
loses nothing, and a batch that is run again starts from the same rows as before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velocast.sources.stored import read_stored

MARKER = "_SUCCESS"
PREFIX = "batch="
KEPT = 3
"""Finished versions that stay for readers that have just chosen one."""


def _path(spark: SparkSession, name: str):
    """A path and its file system, whatever store it is in."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the versions that are whole, oldest first."""
    path, files = _path(spark, root)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    numbers = sorted(int(name.removeprefix(PREFIX)) for name in names if name.startswith(PREFIX))
    return [n for n in numbers if files.exists(_path(spark, f"{root}/{PREFIX}{n}/{MARKER}")[0])]


def newest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest whole version of the table at ``root``; no rows if there is none."""
    numbers = finished_versions(spark, root)
    if not numbers:
        return spark.createDataFrame([], schema)
    return read_stored(spark, f"{root}/{PREFIX}{numbers[-1]}", schema)


class VersionWriter:
    """Writes the versions of one table from the micro-batches of one stream.

    It removes versions that it wrote itself once KEPT newer ones are whole. Those of
    an earlier run of the stream are left alone.
    """

    def __init__(self, root: str):
        self.root = root
        self.written: list[int] = []

    def before(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        """The table as the batch before left it."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return read_stored(spark, f"{self.root}/{PREFIX}{batch_id - 1}", schema)

    def write(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``merge`` makes of the version before and ``changes``."""
        spark = changes.sparkSession
        rows = self.before(spark, batch_id, changes.schema).unionByName(changes)
        merge(rows).select(changes.columns).write.mode("overwrite").parquet(f"{self.root}/{PREFIX}{batch_id}")
        self.written = [n for n in self.written if n != batch_id] + [batch_id]
        while len(self.written) > KEPT:
            path, files = _path(spark, f"{self.root}/{PREFIX}{self.written.pop(0)}")
            files.delete(path, True)
