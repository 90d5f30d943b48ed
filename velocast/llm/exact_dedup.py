"""Exact copies of whole texts, found by fingerprints that can be put together.

The fingerprint of a text is a polynomial in its bytes. That of two parts in a
row is the first one shifted by the length of the second, plus the second, so
the chunks of a text are hashed independently, many at once. Texts with equal
fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.joins import runtime_filter
from velocast.llm.texts import SLICE_BYTES
from velocast.session import run_folder
from velocast.sources.stored import store

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_069_069)
HASHED_BYTES = 1024
"""Bytes of the chunks that are hashed at once: their sums stay exact in a double."""

COMPARED_BYTES = 1 << 16
"""Bytes of the chunks in which texts with equal fingerprints are compared."""


def combined(left: int, right: int, right_bytes: int, base: int) -> int:
    """The fingerprint of two parts in a row, from the fingerprint of each."""
    return (left * pow(base, right_bytes, PRIME) + right) % PRIME


def fingerprints(texts: list[bytes]) -> list[int]:
    """A 62-bit fingerprint of each text: two polynomials modulo a prime.

    Texts are padded in front with zero bytes, which add nothing to the
    polynomial; other bytes count one more than their value.
    """
    chunks = [-(-len(text) // HASHED_BYTES) for text in texts]
    padded = np.zeros(sum(chunks) * HASHED_BYTES, np.uint8)
    present = np.zeros(len(padded), bool)
    end = 0
    for text, count in zip(texts, chunks):
        end += count * HASHED_BYTES
        padded[end - len(text) : end] = np.frombuffer(text, np.uint8)
        present[end - len(text) : end] = True
    powers = np.array([[pow(base, k, PRIME) for k in range(HASHED_BYTES)][::-1] for base in BASES], float).T
    values = (padded + present.astype(np.uint16)).astype(float).reshape(-1, HASHED_BYTES)
    hashed = (np.rint(values @ powers).astype(np.int64) % PRIME).tolist()
    out, at = [], 0
    for count in chunks:
        first = second = 0
        for a, b in hashed[at : at + count]:
            first = (first * SHIFTS[0] + a) % PRIME
            second = (second * SHIFTS[1] + b) % PRIME
        out.append(first << 31 | second)
        at += count
    return out


SHIFTS = tuple(pow(base, HASHED_BYTES, PRIME) for base in BASES)


@F.pandas_udf(T.LongType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        out, part, size = [], [], 0
        for text in batch:
            part.append(text.encode())
            size += len(part[-1])
            if size >= SLICE_BYTES:
                out += fingerprints(part)
                part, size = [], 0
        yield pd.Series(out + fingerprints(part), dtype="int64")


def _chunks(texts: DataFrame, *keys: str) -> DataFrame:
    """The bytes of each text in chunks of COMPARED_BYTES."""
    data = F.col("text").cast("binary")
    numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.length(data) - 1, F.lit(0)) / COMPARED_BYTES).cast("int"))
    return texts.select(*keys, data.alias("data"), F.explode(numbers).alias("chunk")).select(
        *keys, "chunk", F.substring("data", F.col("chunk") * COMPARED_BYTES + 1, F.lit(COMPARED_BYTES)).alias("data")
    )


def _unlike_first(docs: DataFrame, hashed: DataFrame) -> DataFrame:
    """The texts whose fingerprint equals that of another text though they differ
    from the text that stands for the fingerprint. There are hardly ever any."""
    spark = docs.sparkSession
    groups = hashed.groupBy("print", "n_bytes").agg(F.count(F.lit(1)).alias("n"), F.max("text_sha256").alias("first"))
    shared = groups.where("n > 1").drop("n")
    members = hashed.where("doc_id is not null").distinct().join(shared, ["print", "n_bytes"])
    members = store(members, run_folder(spark, "equal-fingerprints")).where("n_bytes > 0")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256)).join(members, ["doc_id", "text_sha256"])
    with runtime_filter(spark):
        texts = store(texts, run_folder(spark, "texts-to-compare"))
    firsts = texts.where("text_sha256 = first").groupBy("print", "n_bytes").agg(F.max("doc_id").alias("doc_id"))
    firsts = texts.where("text_sha256 = first").join(firsts, ["print", "n_bytes", "doc_id"]).dropDuplicates(["print", "n_bytes"])
    other = store(_chunks(firsts, "print", "n_bytes").withColumnRenamed("data", "other"), run_folder(spark, "first-texts"))
    compared = _chunks(texts, "doc_id", "text_sha256", "print", "n_bytes").join(other, ["print", "n_bytes", "chunk"])
    return compared.where("data != other").select("text_sha256").distinct()


def find_copies(docs: DataFrame) -> DataFrame:
    """Group the rows whose texts are equal, byte for byte.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of its
    group), group_size, kept and text_sha256. Exactly one row of a group is
    kept, one of those with the largest doc_id.

    A null text counts as empty, so null and empty texts are copies of each
    other. A null doc_id is smaller than any other; a group of null ids alone
    has a null keep_id. Other columns are not looked at.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = docs.select(
        "doc_id", fingerprint(text).alias("print"), F.octet_length(text).alias("n_bytes"), F.sha2(text, 256).alias("text_sha256")
    )
    hashed = store(hashed, run_folder(spark, "fingerprints"))
    unlike = _unlike_first(docs, hashed).withColumn("apart", F.col("text_sha256"))
    keyed = hashed.join(F.broadcast(unlike) if unlike.isEmpty() else unlike, "text_sha256", "left")
    keyed = keyed.withColumn("apart", F.coalesce("apart", F.lit("")))
    key = ["print", "n_bytes", "apart"]
    groups = keyed.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = store(groups, run_folder(spark, "copy-groups"))
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("n_bytes")
    return (
        keyed.withColumn("repeat", F.row_number().over(repeats))
        .join(groups, key)
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )
