"""Ranked lexical search: the documents that match each query item best.

A document's score for an item is a dot product: the weights of the item's terms
times what their occurrences count for in the document. So the scores of many items
and documents at once are a matrix product. Items that are alike in their terms form
a tile with a compact vocabulary of its own, and each of its products is taken in
float64 over so few terms that no sum reaches 2 ** 53. All sums are whole numbers, so
they are exact, and equal scores are really equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.texts import NO_LETTERS, flat, slices, word_bounds, word_hashes
from velocast.session import run_folder
from velocast.sources.stored import store

BEST = 50
"""Documents returned for each item."""

WEIGHT_UNIT = 1000
IMPACT_UNIT = 10**9
SATURATION = 20
LENGTH_PERCENT = 50
"""How much the length of a document counts, in percent."""

TILE_ITEMS = 64
TILE_TERMS = 2048
EXACT = 1 << 53

PASS_BYTES = 16 << 20
"""Items are searched for in passes over the documents, each with item texts of about
this many bytes. Only their terms are sent to the executors."""

MERGE_ROWS = 200_000
SHARES = 64


def distinct_terms(text: str) -> np.ndarray:
    """The sorted hashes of the terms of a text: runs of letters, digits and all
    characters beyond ASCII, with A to Z in lower case."""
    data, starts = flat(pa.array([text]))
    begins, ends, _ = word_bounds(data, starts, NO_LETTERS)
    return np.unique(word_hashes(data, begins, ends))


class DocumentTerms:
    """The terms of a slice of documents that are in a sorted vocabulary."""

    def __init__(self, column: pa.Array, vocabulary: np.ndarray):
        data, starts = flat(column)
        begins, ends, first = word_bounds(data, starts, NO_LETTERS)
        self.lengths = np.diff(first)
        hashes = word_hashes(data, begins, ends)
        place = np.searchsorted(vocabulary, hashes)
        place[place == len(vocabulary)] = 0
        known = np.flatnonzero(vocabulary[place] == hashes) if len(vocabulary) else np.zeros(0, int)
        rows = np.repeat(np.arange(len(column)), self.lengths)[known]
        pairs, self.counts = np.unique(rows * max(len(vocabulary), 1) + place[known], return_counts=True)
        self.rows, self.terms = np.divmod(pairs, max(len(vocabulary), 1))


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all terms with repeats, and for each term of the
    vocabulary the number of documents that hold it. Each task sums up its own
    documents first."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, found = shared.value, np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                terms = DocumentTerms(part.column("text"), vocabulary)
                found[:-2] += np.bincount(terms.terms, minlength=len(vocabulary))
                found[-2:] += (terms.lengths > 0).sum(), terms.lengths.sum()
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], names=["place", "found"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    summed = docs.select("text").mapInArrow(count, "place long, found long").groupBy("place").agg(F.sum("found").alias("found"))
    for place, found in summed.toPandas().itertuples(index=False):
        totals[place] = found
    shared.unpersist()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def term_weight(documents: int, found: int) -> int:
    """The weight of a term that ``found`` of all ``documents`` hold."""
    return math.floor(WEIGHT_UNIT * math.log((2 * documents + 2) / (2 * found + 1)))


class ItemTiles:
    """Items in tiles, each with the matrix of its terms' weights."""

    def __init__(self, items: list[np.ndarray], weights: dict[int, int], documents: int, all_terms: int):
        """``items`` has the term hashes of each item."""
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
        self.documents, self.all_terms = documents, max(all_terms, 1)
        highest = max(weights.values(), default=0) * (IMPACT_UNIT // WEIGHT_UNIT)
        width = max(1, min(TILE_TERMS, (EXACT - 1) // max(highest, 1)))
        alike = sorted((i for i in range(len(items)) if len(items[i])), key=lambda i: (int(items[i][0]), i))
        self.tiles = []
        for begin in range(0, len(alike), TILE_ITEMS):
            members = alike[begin : begin + TILE_ITEMS]
            terms = np.unique(np.concatenate([items[i] for i in members]))
            for at in range(0, len(terms), width):
                part = terms[at : at + width]
                matrix = np.zeros((len(part), len(members)))
                for column, i in enumerate(members):
                    rows = np.flatnonzero(np.isin(part, items[i], assume_unique=True))
                    matrix[rows, column] = [weights[term] for term in part[rows].tolist()]
                self.tiles.append((np.array(members), np.searchsorted(self.vocabulary, part), matrix, at == 0))

    def scores(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tile its items and their scores, one row per document."""
        found = DocumentTerms(column, self.vocabulary)
        length = 100 - LENGTH_PERCENT + np.array(
            [LENGTH_PERCENT * n * self.documents // self.all_terms for n in found.lengths.tolist()], np.int64
        )
        impact = IMPACT_UNIT * found.counts // (WEIGHT_UNIT * found.counts + SATURATION * length[found.rows])
        order = np.argsort(found.terms, kind="stable")
        terms, rows, impact = found.terms[order], found.rows[order], impact[order].astype(float)
        members, total = None, None
        for items, vocabulary, matrix, first in self.tiles:
            if first and members is not None:
                yield members, total
            if first:
                members, total = items, np.zeros((len(column), len(items)), np.int64)
            begins, ends = np.searchsorted(terms, vocabulary), np.searchsorted(terms, vocabulary, "right")
            sizes = ends - begins
            picked = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            dense = np.zeros((len(column), len(vocabulary)))
            dense[rows[picked], np.repeat(np.arange(len(vocabulary)), sizes)] = impact[picked]
            total += (dense @ matrix).astype(np.int64)
        if members is not None:
            yield members, total


def _best_rows(rows: pa.Table, best: int) -> pa.Table:
    """The first ``best`` rows of each item, by falling score and rising doc_id."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    item = rows.column("item").to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < best))


def _ranked(rows: DataFrame, best: int, *keys: str) -> DataFrame:
    """The first ``best`` rows per ``keys`` with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_pass(docs: DataFrame, items: list[np.ndarray], best: int) -> DataFrame:
    """The best documents of each task for each of a bounded number of items."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
    documents, all_terms, found = corpus_counts(docs, vocabulary)
    weights = {term: term_weight(documents, n) for term, n in zip(vocabulary.tolist(), found.tolist())}
    shared = spark.sparkContext.broadcast(ItemTiles(items, weights, documents, all_terms))
    n_items = len(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, kept, waiting = shared.value, [], 0
        least = np.ones(n_items, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for members, scores in tiles.scores(part.column("text")):
                    rows, columns = np.nonzero(scores >= least[members])
                    kept.append(pa.table({
                        "item": pa.array(members[columns], pa.int64()), "score": pa.array(scores[rows, columns]),
                        "doc_id": part.column("doc_id").take(pa.array(rows)),
                    }))
                    waiting += len(rows)
                if waiting > MERGE_ROWS:
                    merged = _best_rows(pa.concat_tables(kept), best)
                    item, score = merged.column("item").to_numpy(), merged.column("score").to_numpy()
                    full = np.flatnonzero(np.arange(len(item)) - np.searchsorted(item, item) == best - 1)
                    least[item[full]] = score[full]
                    kept, waiting = [merged], 0
        if kept:
            yield from _best_rows(pa.concat_tables(kept), best).combine_chunks().to_batches()

    schema = T.StructType([
        T.StructField("item", T.LongType()), T.StructField("score", T.LongType()), docs.schema["doc_id"],
    ])
    rows = docs.select("doc_id", "text").mapInArrow(search, schema)
    # In two steps, so that one item's rows from all tasks never meet in a single task.
    rows = _ranked(rows.withColumn("share", F.spark_partition_id() % SHARES), best, "item", "share")
    rows = _ranked(rows, best, "item")
    stored = store(rows.select("item", "rank", "doc_id", "score"), run_folder(spark, "search-results"))
    shared.unpersist()
    return stored


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Rank all documents for each item.

    Returns item_id, rank (from 1), doc_id and score for the ``best`` documents of each
    item that have a score above 0, equal scores by rising doc_id. Every document is
    read whole, and counts for the statistics of the corpus.

    A null text has no terms, and an item without terms finds nothing. Rows that repeat
    an item_id are one item with the terms of all of them. Rows that repeat a doc_id are
    documents of their own; those without a doc_id come last among equal scores. Other
    columns are not looked at. Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    texts = store(texts.where("text != ''"), run_folder(spark, "search-items"))
    names, terms, size, passes = [], [], 0, []

    def run_pass() -> None:
        schema = T.StructType([T.StructField("item", T.LongType()), texts.schema["item_id"]])
        found = _search_pass(docs, terms, best).join(F.broadcast(spark.createDataFrame(list(enumerate(names)), schema)), "item")
        passes.append(found.select("item_id", "rank", "doc_id", "score"))

    for row in texts.toLocalIterator():
        names.append(row["item_id"])
        terms.append(distinct_terms(row["text"]))
        size += len(row["text"])
        if size >= PASS_BYTES:
            run_pass()
            names, terms, size = [], [], 0
    if names or not passes:
        run_pass()
    out = passes[0]
    for more in passes[1:]:
        out = out.unionByName(more)
    return out
