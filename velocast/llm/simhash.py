"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are split into blocks. Two that differ in at most MOST_DIFFERENT bits
agree in at least one of MOST_DIFFERENT + 1 blocks, so only fingerprints that share a
block are compared. Where very many share one, their other bits are split into blocks
again, until few enough are left. So a common block never means comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from velocast.llm.components import components
from velocast.llm.texts import slices
from velocast.session import run_folder
from velocast.sources.stored import store

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_DIFFERENT = 3
"""Fingerprints are linked when at most this many bits differ."""

MOST_COMPARED = 128
"""Fingerprints that share a block and are compared with each other. If there are
more, they are split further; 8 is the least, as three free bits can't be split."""

HASHES_AT_ONCE = 1 << 17


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """In how many of the hashes each bit is set, from the highest bit down."""
    rows = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, BITS // 8), axis=1)
    return rows.sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text: each bit as most of its shingles' hashes have it.

    Words are runs of characters other than ASCII white space, with A to Z in lower
    case; repeated shingles count each time. A text of one or two words is one
    shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(SHINGLE_WORDS))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    total, sums = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        total, sums = total + len(part), sums + _bit_sums(part)
    return int.from_bytes(np.packbits(2 * sums > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = np.array([fingerprint(text.as_py()) for text in part.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
                )

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def block_masks(fixed: int) -> list[int]:
    """``fixed`` together with each block of the bits outside it, as signed numbers."""
    free = [bit for bit in range(BITS) if not (fixed >> bit) & 1]
    masks = [fixed | sum(1 << bit for bit in free[k :: MOST_DIFFERENT + 1]) for k in range(MOST_DIFFERENT + 1)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct values in ``fingerprint`` that differ in at most
    MOST_DIFFERENT bits. A pair may be returned more than once.

    Each turn gives a fingerprint the bits it shares with others of its block, and
    splits only the blocks that hold more than MOST_COMPARED. The free bits shrink
    by a quarter each time, and a block never holds more than they can tell apart.
    """
    folder = run_folder(prints.sparkSession, "fingerprint-blocks")
    links, fixed, turn = None, [0], 0
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while fixed:
        masks = {old: block_masks(old % (1 << BITS)) for old in fixed}
        choices = F.create_map(*[F.lit(x) for old, new in masks.items() for x in (old, F.array(*map(F.lit, new)))])
        rows = rows.withColumn("mask", F.explode(choices[F.col("mask")]))
        rows = store(rows.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask"))), f"{folder}/{turn}")
        sizes = rows.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sizes = store(sizes, f"{folder}/{turn}-sizes")
        few = rows.join(sizes.where(F.col("size") <= MOST_COMPARED), ["mask", "block"])
        few = store(few, f"{folder}/{turn}-few")
        a, b = (few.select("mask", "block", F.col("fingerprint").alias(side)) for side in "ab")
        close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_DIFFERENT
        found = store(a.join(b, ["mask", "block"]).where((F.col("a") < F.col("b")) & close).select("a", "b"), f"{folder}/{turn}-links")
        links = found if links is None else links.unionByName(found)
        many = sizes.where(F.col("size") > MOST_COMPARED)
        fixed = [row["mask"] for row in many.select("mask").distinct().collect()]
        rows = rows.join(many, ["mask", "block"], "left_semi").select("fingerprint", "mask")
        turn += 1
    return links


def find_similar(docs: DataFrame) -> DataFrame:
    """Group texts by SimHash, directly or by way of others.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id (the smallest doc_id of the group, its own included).

    Null and empty texts have fingerprint 0, which is linked like any other. Equal
    fingerprints are compared once for all their texts. A doc_id that repeats with
    different texts joins the groups of all of them. A null doc_id is in the group of
    its fingerprint; it never names a group, unless there are only null ones. Other
    columns are not looked at.
    """
    spark = docs.sparkSession
    hashed = store(with_fingerprints(docs), run_folder(spark, "fingerprints"))
    firsts = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    firsts = store(firsts, run_folder(spark, "distinct-fingerprints"))
    links = similar_fingerprints(firsts.select("fingerprint"))

    # Groups are made of the distinct fingerprints, and of doc_ids with several texts.
    repeated = hashed.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    ).where("a != b").select("doc_id", "a")
    repeated = hashed.join(repeated, "doc_id").select("a", F.col("fingerprint").alias("b"))
    groups = components(links.unionByName(repeated)).select(F.col("id").alias("fingerprint"), F.col("component_id").alias("group"))
    grouped = firsts.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    grouped = store(grouped, run_folder(spark, "fingerprint-groups"))
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = store(grouped.join(names, "group").select("fingerprint", "component_id"), run_folder(spark, "named-fingerprints"))
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
