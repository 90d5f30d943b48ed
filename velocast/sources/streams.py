"""Streaming readers and sinks for the landed tables and the feed log.

A landed table is read as a file stream over its data folder, restricted to
the table's files; its schema is taken from the table itself, so no
inference happens at stream start. Sinks are file sinks or ``foreachBatch``
writers that overwrite a folder per batch id, so a batch replayed after a
restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from velocast.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a stream, in file and row order.

    A table stored as a folder of files is streamed as that folder, so files
    added later arrive as new micro-batches; a table stored as one file is
    streamed from its data folder restricted to that file name.
    """
    path = table_path(data_dir, name)
    static = spark.read.parquet(path)
    single_file = any(f.rstrip("/").endswith(path.rstrip("/")) for f in static.inputFiles())
    reader = spark.readStream.schema(static.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)


STATE_PARTITIONS_SETTING = "velocast.streaming.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """Partitions of the stateful operators of a new streaming query.

    Taken from the ``velocast.streaming.statePartitions`` setting, else the
    cluster's total cores. Each partition holds one state store, so the
    count should follow the cores rather than a batch job's shuffle width; it
    is fixed in the checkpoint when the query first starts.
    """
    configured = spark.conf.get(STATE_PARTITIONS_SETTING, None)
    return int(configured) if configured else max(1, spark.sparkContext.defaultParallelism)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, spark: SparkSession) -> StreamingQuery:
    """Start ``writer`` with :func:`state_partitions` as its shuffle width and its state
    on disk (RocksDB), so that open hours need not fit into the executors' memory.

    A state store that the session names is kept. The query copies the session settings
    when it starts, so the session's own values are restored right after.
    """
    width = "spark.sql.shuffle.partitions"
    before, store = spark.conf.get(width), spark.conf.get(STATE_STORE, None)
    spark.conf.set(width, str(state_partitions(spark)))
    if store is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(width, before)
        if store is None:
            spark.conf.unset(STATE_STORE)


def run_available(writer, spark: SparkSession, every: str | None = None) -> StreamingQuery:
    """Start ``writer``.

    Without ``every`` the query processes everything available now and this
    call waits for it to finish. With ``every`` (for instance ``"10 minutes"``)
    it runs a micro-batch at that processing-time interval until stopped, and
    the running query is returned; call ``awaitTermination`` to block on it.
    """
    if every:
        return _start(writer.trigger(processingTime=every), spark)
    query = _start(writer.trigger(availableNow=True), spark)
    query.awaitTermination()
    return query


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent batches."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet file sink (exactly once with its checkpoint)."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, df.sparkSession, every)


def per_batch(
    df: DataFrame, checkpoint: str, handler, output_mode: str = "append", every: str | None = None
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` on every micro-batch of ``df``."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    return run_available(writer, df.sparkSession, every)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"
