"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm import decontamination, exact_dedup, near_copies, packing, quality
from velocast.llm.joins import split_by_key
from velocast.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS, word_tokenizer
from velocast.session import run_folder
from velocast.sources.stored import store
from velocast.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_on(docs, load_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= quality.KEEP_FROM).drop("quality_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts. A document whose whole row
    is repeated is kept once."""
    found = exact_dedup.find_copies(docs)
    dropped = found.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    changed = store(dropped.where("not kept or rows > 1"), run_folder(spark, "dropped-copies"))
    unique, others = split_by_key(docs, changed, "doc_id")
    text_sha256 = F.sha2(F.coalesce(others["text"], F.lit("")), 256)
    same = others["doc_id"].eqNullSafe(changed["doc_id"]) & (text_sha256 == changed["text_sha256"])
    once = others.join(changed.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return unique.unionByName(others.join(changed, same, "left_anti")).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.
    Documents without a doc_id are in no group."""
    found = near_copies.find_near_copies(docs)
    dropped = store(found.where("doc_id != component_id").select("doc_id"), run_folder(spark, "dropped-near-copies"))
    alone, others = split_by_key(docs, dropped, "doc_id")
    return alone.unionByName(others.join(dropped, "doc_id", "left_anti").select(docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    marked = decontamination.with_benchmark_items(docs, load_table(spark, data_dir, "benchmark"))
    return marked.where(F.size("benchmark_items") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, word_tokenizer(), SEQUENCE_TOKENS, END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one returns."""
    docs = load_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
