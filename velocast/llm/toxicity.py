"""Toxicity of a text from the labelled examples most like it.

Texts are compared by the cosine of their TF-IDF vectors over all terms that any
example has. A term counts for more if it tells toxic examples from others. An
inverted index lists, for every term, the examples that hold it, and its highest
weight in each block of examples. These bound the cosines of a whole block, so
blocks that can't matter are never looked into, and the nearest examples are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.labels import held_out, fit_on_sample
from velocast.llm.texts import NO_LETTERS, flat, slices, word_bounds, word_hashes

SAMPLE_PER_LABEL = 2000
"""Texts of each label that serve as examples."""

NEIGHBOURS = 15
BLOCK = 64
COMMON_TERMS = 256
"""The terms found in most examples have a whole row each instead of a list."""

QUERY_TEXTS = 256
"""Texts that are compared with the rows of common terms at a time."""

LEAST_DEVIATION = 0.001
"""Keeps the weight of every term above 0."""

PRIOR_VOTES = 1.0
"""Weight of the overall share of toxic examples, against that of one identical example."""


def text_terms(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each text as sorted hashes, and how often each is found."""
    data, starts = flat(column)
    begins, ends, first = word_bounds(data, starts, NO_LETTERS)
    words = word_hashes(data, begins, ends)
    return [np.unique(words[a:b], return_counts=True) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``begins`` up to ``ends``, one after another."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


class ExampleIndex:
    """Labelled examples that can be searched for those nearest to a text."""

    def __init__(self, texts: list[str], labels: np.ndarray, toxic_share: float):
        """``toxic_share`` is the part of toxic texts among all: the examples may
        hold more of them, so the votes of each label are weighted to match it."""
        labels = labels.astype(float)
        found = [text_terms(pa.array([text], pa.string()))[0] for text in texts]
        rows = np.repeat(np.arange(len(texts)), [len(terms) for terms, _ in found])
        hashes = np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in found)])
        counts = np.concatenate([np.zeros(0, int), *(counts for _, counts in found)])
        self.terms, term = np.unique(hashes, return_inverse=True)
        share = labels.mean() if len(labels) else 0.5
        self.weights = self._term_weights(np.bincount(term), np.bincount(term, labels[rows]), len(texts), share)

        values = (1 + np.log(counts)) * self.weights[term]
        values /= np.sqrt(np.bincount(rows, values**2, len(texts)))[rows]
        blank = np.bincount(rows, minlength=len(texts)) == 0
        self.blank_score = float((labels[blank].sum() + toxic_share) / (blank.sum() + 1))

        # Examples with the same strongest term lie side by side, which keeps the bounds of blocks tight.
        strongest = np.zeros(len(texts), int)
        by_value = np.argsort(values, kind="stable")
        strongest[rows[by_value]] = term[by_value]
        self.origin = np.argsort(strongest, kind="stable")
        place = np.argsort(self.origin)[rows]
        self.labels, self.share = labels[self.origin], toxic_share
        toxic_vote = toxic_share / share if share else 1.0
        clean_vote = (1 - toxic_share) / (1 - share) if share < 1 else 1.0
        self.votes = np.where(self.labels == 1, toxic_vote, clean_vote)

        common = np.argsort(-np.bincount(term), kind="stable")[:COMMON_TERMS]
        self.row = np.full(len(self.terms), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(texts)))
        listed = self.row[term] < 0
        self.common[self.row[term[~listed]], place[~listed]] = values[~listed]
        term, place, values = term[listed], place[listed], values[listed]

        order = np.lexsort((place, term))
        self.places, self.values, term = place[order].astype(np.int32), values[order], term[order]
        block = self.places // BLOCK
        new = np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]))[: len(term)]
        starts = np.flatnonzero(new)
        self.highest = np.maximum.reduceat(self.values, starts) if len(starts) else self.values
        self.blocks = block[starts]
        self.postings = np.append(starts, len(term)).astype(np.int32)
        self.lists = np.searchsorted(term[starts], np.arange(len(self.terms) + 1)).astype(np.int32)

    @staticmethod
    def _term_weights(found: np.ndarray, toxic: np.ndarray, texts: int, share: float) -> np.ndarray:
        """The inverse document frequency of each term, times how many standard deviations
        the number of toxic examples with it is away from what chance would give."""
        deviations = np.abs(toxic - found * share) / np.sqrt(np.maximum(found * share * (1 - share), 1e-9))
        return (np.log((1 + texts) / (1 + found)) + 1) * (LEAST_DEVIATION + deviations)

    def vectors(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """The TF-IDF vector of each text: the terms that some example has, and
        their weights, of length 1 together."""
        out = []
        for hashes, counts in text_terms(column):
            term = np.searchsorted(self.terms, hashes)
            known = term < len(self.terms)
            known[known] = self.terms[term[known]] == hashes[known]
            weights = (1 + np.log(counts[known])) * self.weights[term[known]]
            out.append((term[known], weights / max(np.sqrt((weights**2).sum()), 1e-300)))
        return out

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nearest examples of each text and their cosines, ties in the order of the index."""
        for begin in range(0, len(vectors), QUERY_TEXTS):
            part = vectors[begin : begin + QUERY_TEXTS]
            weights = np.zeros((len(part), len(self.common)))
            rows = [self.row[terms] for terms, _ in part]
            for i, (row, (_, values)) in enumerate(zip(rows, part)):
                weights[i, row[row >= 0]] = values[row >= 0]
            for row, (terms, values), cosines in zip(rows, part, weights @ self.common):
                yield self._nearest(terms[row < 0], values[row < 0], cosines)

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As above for one text, given what the common terms add to its cosines.

        The block with the highest bound is read first. Then all others are read
        whose bound reaches the last of the nearest examples known by then.
        """
        if not len(cosines):
            return np.zeros(0, int), cosines
        begins, ends = self.lists[terms], self.lists[terms + 1]
        entries, weights = _ranges(begins, ends), np.repeat(weights, ends - begins)
        bounds = np.maximum.reduceat(cosines, np.arange(0, len(cosines), BLOCK))
        bounds = bounds + np.bincount(self.blocks[entries], self.highest[entries] * weights, len(bounds))
        first = np.arange(len(bounds)) == bounds.argmax()
        cosines = cosines + self._cosines(entries, weights, first)
        last = max(len(cosines) - NEIGHBOURS, 0)
        rest = ~first & (bounds >= np.partition(cosines, last)[last] - 1e-9)
        cosines = (cosines + self._cosines(entries, weights, rest)).round(12)
        places = np.flatnonzero((cosines >= np.partition(cosines, last)[last]) & (cosines > 0))
        places = places[np.argsort(-cosines[places], kind="stable")][:NEIGHBOURS]
        return places, cosines[places]

    def _cosines(self, entries: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """What the listed terms add to the cosines of the examples in the marked blocks."""
        read = blocks[self.blocks[entries]]
        begins, ends = self.postings[entries[read]], self.postings[entries[read] + 1]
        found = _ranges(begins, ends)
        return np.bincount(self.places[found], self.values[found] * np.repeat(weights[read], ends - begins), len(self.labels))

    def scores(self, column: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """For each text the weighted vote of its nearest examples, and which they are."""
        vectors = self.vectors(column)
        for (terms, _), (places, cosines) in zip(vectors, self.nearest(vectors)):
            votes = cosines * self.votes[places]
            prior = PRIOR_VOTES * self.votes.min(initial=1.0)
            toxic = (votes * self.labels[places]).sum() + prior * self.share
            yield (float(toxic / (votes.sum() + prior)) if len(terms) else self.blank_score), self.origin[places].tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """How likely each text is toxic, with the examples that say so.

    Returns one row per input row: doc_id, held_out, score, predicted (1 from a
    score of 0.5) and ``evidence`` (doc_ids of the nearest examples, nearest
    first). At most ``per_label`` texts of each label are examples; every text
    is scored whole, and from its words alone.

    A text without any term of the examples, an empty or null one included, gets the
    share of toxic texts among the examples without one.
    """

    def fit(sample: pd.DataFrame, share: float) -> tuple[ExampleIndex, list]:
        return ExampleIndex(sample["text"].tolist(), sample["label"].to_numpy(int), share), sample["doc_id"].tolist()

    shared = docs.sparkSession.sparkContext.broadcast(fit_on_sample(docs, labels, "toxic", per_label, fit))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                scored = list(index.scores(part.column("text")))
                evidence = [[names[place] for place in places] for _, places in scored]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()), pa.array(evidence, pa.list_(part.column("doc_id").type))],
                    names=["doc_id", "score", "evidence"],
                )

    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(kind))
    ])
    scored = docs.select("doc_id", "text").mapInArrow(score, schema)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )
