"""The operators of this package over the tables of a data folder.

Each function takes (spark, data_dir) and works on a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    html_text,
    lexical_search,
    near_copies as near,
    packing,
    quality,
    secrets,
    simhash,
    token_counts,
    toxicity,
    whitening,
)
from velocast.sources.tables import load_table

TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_dedup.find_copies(load_table(spark, data_dir, "documents"))


def transcripts(conversations: DataFrame) -> DataFrame:
    """Format conversations as training text, read it back, and digest it."""
    return chat_format.transcript_digests(chat_format.format_turns(conversations))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, from the labelled documents most like it."""
    documents = load_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, load_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near.find_near_copies(load_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_overlaps(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds TOKEN_LIMIT."""
    counted = token_counts.token_prefixes(load_table(spark, data_dir, "documents"), word_tokenizer())
    n_tokens = token_counts.total_tokens(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of SEQUENCE_TOKENS tokens."""
    return packing.pack(load_table(spark, data_dir, "documents"), word_tokenizer(), SEQUENCE_TOKENS, END_OF_TEXT)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold secrets: counts by kind, a digest of the known
    shapes, and all spans."""
    found = secrets.find_secrets(load_table(spark, data_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.SHAPES
    ]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.span_list(F.col("base")), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(load_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the text of each document is, as labels mark quality."""
    return quality.quality_scores(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading principal components, each with variance 1."""
    return whitening.whiten(load_table(spark, data_dir, "embeddings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have nearly the same SimHash."""
    return simhash.find_similar(load_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best by their words."""
    return lexical_search.search(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
