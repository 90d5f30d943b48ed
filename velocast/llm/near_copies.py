"""Near copies: texts whose sets of five-word shingles have a Jaccard similarity
of at least 0.75, found by a grouped prefix join.

Two such sets share one of their rarest shingles, whatever the order, as long as
enough of them are looked at (the prefix). So texts are candidates only if their
prefixes meet. Texts with the same prefix and size are handled as one group, and a
group is compared with one centre per shingle instead of with all others. What a
text shares with the centre bounds what two texts of the same centre can share,
and only pairs within that bound are verified one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.components import components
from velocast.llm.joins import runtime_filter
from velocast.llm.texts import mixed, shingle_sets, slices
from velocast.session import run_folder
from velocast.sources.stored import store

SIMILAR_PERCENT = 75
EXTRA_PART = 12
"""The first filter looks at a twelfth of a set more than the prefix, and asks for
as many shared shingles more. That leaves out texts that only quote the same passage."""


def least_shared(size: Column) -> Column:
    """How many shingles a set must share with a similar one, at least."""
    return F.ceil(size * SIMILAR_PERCENT / 100).cast("int")


def are_similar(shared: Column, size: Column, other_size: Column) -> Column:
    return 100 * shared >= SIMILAR_PERCENT * (size + other_size - shared)


def _first_shingles(docs: DataFrame) -> DataFrame:
    """The first shingles of each set in the order of their hashes, and one row
    with the size of each set (n).

    Shingles that several texts of one slice have are counted there (hits) and
    leave it as a single row without a doc_id, so a shingle of very many texts
    sends few rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                sizes = np.array([len(s) for s in sets])
                takes = sizes - -(-sizes * SIMILAR_PERCENT // 100) + sizes // EXTRA_PART + 1
                rows = np.repeat(np.arange(len(sets)), np.minimum(takes, sizes))
                shingles = np.concatenate([s[:take] for s, take in zip(sets, takes)])
                found, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
                common = counts[place] > 1
                hits = np.bincount(rows[common], minlength=len(sets))
                names = part.column("doc_id")
                alone = pa.array(rows[~common])
                marks = mixed(np.arange(len(sets), dtype=np.uint64) + (found[:1].sum() if len(found) else np.uint64(0)))
                shared = int((counts > 1).sum())
                blank = pa.nulls(len(alone) + shared, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([shingles[~common], found[counts > 1], marks]).view(np.int64)),
                        pa.concat_arrays([names.take(alone), pa.nulls(shared, names.type), names]),
                        pa.concat_arrays([blank, pa.array(sizes, pa.int32())]),
                        pa.concat_arrays([blank, pa.array(hits, pa.int32())]),
                    ],
                    names=["shingle", "doc_id", "n", "hits"],
                )

    schema = T.StructType([
        T.StructField("shingle", T.LongType()), T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n", T.IntegerType()), T.StructField("hits", T.IntegerType()),
    ])
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _set_sizes(docs: DataFrame) -> DataFrame:
    """For each doc_id the size of its largest set (n) and of its smallest that isn't
    empty (least_n), and how many of the first shingles other texts have."""
    rows = _first_shingles(docs).withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    rows = rows.where("n is not null or (texts > 1 and doc_id is not null)")
    return rows.groupBy("doc_id").agg(
        F.max("n").alias("n"), F.min(F.when(F.col("n") > 0, F.col("n"))).alias("least_n"),
        F.sum(F.coalesce("hits", F.lit(1))).alias("hits"),
    )


def _whole_sets(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
                )

    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _candidates(sets: DataFrame) -> DataFrame:
    """The sets that can have a similar one: set_id, n, their shared shingles, and
    the prefix, rarest first. ``weight`` is high for a set whose shingles many have."""
    kinds = sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    postings = kinds.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counted = postings.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("texts > 1")
    shared = counted.groupBy("set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared"), F.sum(F.log("texts")).alias("weight")
    )
    length = F.size("shared") - least_shared(F.col("n")) + 1
    return shared.where(length > 0).select(
        "set_id", "n", (F.col("weight") / F.col("n")).alias("weight"), F.col("shared.shingle").alias("shingles"),
        F.slice("shared.shingle", F.lit(1), length).alias("prefix"),
    )


def _similar_sets(candidates: DataFrame) -> DataFrame:
    """Links (a, b) between sets that connect all sets that are similar."""
    spark = candidates.sparkSession
    grouped = candidates.withColumn("group_id", F.xxhash64("n", "prefix"))
    groups = grouped.groupBy("group_id").agg(
        F.first("prefix").alias("prefix"), F.max(F.struct("weight", "set_id")).alias("best")
    )
    lists = store(groups.select("group_id", "best", F.explode("prefix").alias("shingle")), run_folder(spark, "prefix-lists"))
    centres = lists.groupBy("shingle").agg(F.max("best").alias("centre"))
    stars = lists.join(centres, "shingle").select(F.col("centre.set_id").alias("centre"), "group_id").distinct()

    members = grouped.select("group_id", "set_id", "n", "shingles")
    middle = candidates.select(F.col("set_id").alias("centre"), F.col("n").alias("centre_n"), F.col("shingles").alias("centre_shingles"))
    near = stars.join(members, "group_id").where("set_id != centre").join(middle, "centre").select(
        "centre", "set_id", "n", "centre_n", F.size(F.array_intersect("shingles", "centre_shingles")).alias("inside"),
        F.size("shingles").alias("known"),
    )
    near = near.withColumn("linked", are_similar(F.col("inside"), F.col("n"), F.col("centre_n")))
    near = store(near.drop("centre_n"), run_folder(spark, "centre-overlaps"))

    a, b = near.where("not linked").alias("a"), near.alias("b")
    most = F.least("a.inside", "b.inside") + F.least(F.expr("a.known - a.inside"), F.expr("b.known - b.inside"))
    apart = F.expr("a.centre = b.centre and a.set_id != b.set_id and (b.linked or a.set_id < b.set_id)")
    pairs = a.join(b, apart & are_similar(most, F.col("a.n"), F.col("b.n"))).select(
        F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")
    ).distinct()
    one = candidates.select(F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("shingles").alias("a_shingles"))
    two = candidates.select(F.col("set_id").alias("b"), F.col("n").alias("b_n"), F.col("shingles").alias("b_shingles"))
    verified = pairs.join(one, "a").join(two, "b").where(
        are_similar(F.size(F.array_intersect("a_shingles", "b_shingles")), F.col("a_n"), F.col("b_n"))
    )
    return near.where("linked").select(F.col("centre").alias("a"), F.col("set_id").alias("b")).unionByName(verified.select("a", "b"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Group texts that are near copies of each other, directly or by way of others.

    Returns one row per doc_id: doc_id, n_shingles (distinct shingles of the
    text) and component_id (the smallest doc_id of the group). No link between
    different texts is lost; equal sets are compared once for all their texts.

    A text without words, an empty or null one included, has no shingles and
    is linked with nothing. Rows that repeat a doc_id count as one document
    with the links of each of its texts and the size of the largest set. Rows
    with a null doc_id are one row with a null component_id. Other columns are
    not looked at.
    """
    spark = docs.sparkSession
    sizes = store(_set_sizes(docs), run_folder(spark, "shingle-counts"))
    needed = F.floor(least_shared(F.col("least_n")) / EXTRA_PART) + 1
    likely = sizes.where(F.col("doc_id").isNotNull() & (F.col("n") > 0) & (F.col("hits") >= needed)).select("doc_id")
    sets = _whole_sets(docs.select("doc_id", "text").join(likely, "doc_id")).where(F.size("shingles") > 0)
    with runtime_filter(spark):
        sets = store(sets.withColumn("set_id", F.xxhash64("shingles")), run_folder(spark, "shingle-sets"))
    candidates = store(_candidates(sets), run_folder(spark, "prefixes"))
    links = store(_similar_sets(candidates), run_folder(spark, "set-links"))

    members = sets.select("set_id", "doc_id")
    firsts = store(members.groupBy("set_id").agg(F.min("doc_id").alias("first")), run_folder(spark, "first-members"))
    same = members.join(firsts, "set_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    one, two = (firsts.select(F.col("set_id").alias(side), F.col("first").alias(f"doc_{side}")) for side in "ab")
    alike = links.join(one, "a").join(two, "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    found = components(same.unionByName(alike)).withColumnRenamed("id", "doc_id")
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
