"""Raw payload archive: one text file per feed record.

Payloads are written under ``topic=<topic>/event_date=<yyyy-MM-dd>`` folders,
one file per record (``maxRecordsPerFile=1``), so an indented, multi-line
document stays whole and can be read back with ``wholetext``. The text writer
ends each file with one line separator, which the reader removes again, so a
read-back payload equals the archived text byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\n"
TASKS_PER_CORE = 4


def archivable(messages: DataFrame) -> DataFrame:
    """Records whose value is valid UTF-8 text, as ``topic, event_date, json``."""
    text = F.col("value").cast("string")
    return messages.filter(F.is_valid_utf8(text)).select(
        "topic",
        F.to_date(F.col("timestamp")).alias("event_date"),
        text.alias("json"),
    )


def archive_snapshots(payloads: DataFrame, path: str) -> None:
    """Write each payload as its own text file under topic and date folders.

    The work is in creating files, not in reading the log, which may be one large file.
    So the payloads are dealt evenly over all cores first.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    (
        payloads.select("json", "topic", "event_date")
        .repartition(TASKS_PER_CORE * cores)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        .option("lineSep", LINE_END)
        .partitionBy("topic", "event_date")
        .text(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read every archived file back as one row: ``topic, event_date, json``."""
    raw = spark.read.schema("value string, topic string, event_date date").text(path, wholetext=True)
    body = F.expr(f"substr(value, 1, char_length(value) - {len(LINE_END)})")
    return raw.select("topic", "event_date", body.alias("json"))
