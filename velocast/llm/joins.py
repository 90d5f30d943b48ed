"""Joins that pick or drop the texts of few rows without shuffling all texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNTIME_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1b",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
}


@contextmanager
def runtime_filter(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter the larger side of a join by a Bloom filter of the keys of
    the smaller one, whatever their sizes, for what is run inside. The filter has
    a fixed size; with very many keys it lets more rows through to the join."""
    before = {key: spark.conf.get(key, None) for key in RUNTIME_FILTER}
    for key, value in RUNTIME_FILTER.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


MARK_BITS = 1 << 26
"""Bits of the marks that tell rows without a key from the others: 8 MB in all."""


def split_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is surely not in ``keys``, and all others.

    Keys are hashed to a fixed number of bits, which are small enough to be sent to
    every task. So only the second part, which holds the rows with a key and a few
    more, has to be joined to ``keys`` by a shuffle. A null key counts as a value.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARK_BITS))
    marks = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")
    )
    marked = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_part", "left")
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~found).select(rows.columns), marked.where(found).select(rows.columns)
