"""A text quality classifier on averaged subword embeddings.

Each word and each run of four bytes has a learned vector, found by hashing. The
vectors of a text are averaged and a softmax layer turns the average into a
probability. Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.labels import held_out, fit_on_sample
from velocast.llm.texts import flat, slices, word_bounds, word_hashes

BUCKET_BITS = 18
"""Words and byte runs share 2 ** BUCKET_BITS vectors."""

DIMENSIONS = 8
SAMPLE_PER_LABEL = 3000
"""Texts of each label that a model is trained on."""

EPOCHS = 12
RATE = 0.5
BATCH = 16
KEEP_FROM = 0.3
"""Texts with at least this probability of label 1 are good."""

REPEATED = 0
"""The bucket of every word that equals the word before it."""


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and four-byte runs of each text, text by text,
    and where each text begins among them (with a last end)."""
    data, starts = flat(column)
    begins, ends, first = word_bounds(data, starts)
    words = word_hashes(data, begins, ends)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = False
    words = np.where(again, REPEATED, words >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    runs = np.zeros(0, np.int32)
    if len(data) >= 4:
        quads = np.ndarray(len(data) - 3, "<u4", np.ascontiguousarray(data).tobytes(), strides=(1,))
        runs = (quads * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    out, counts = [], []
    for a, b, v, w in zip(starts[:-1].tolist(), starts[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
        parts = (words[v:w], runs[a : max(b - 3, a)])
        out += parts
        counts.append(len(parts[0]) + len(parts[1]))
    return np.concatenate([*out, np.zeros(0, np.int32)]), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


@dataclass
class Model:
    """What a feature adds to the score: the difference of the two softmax inputs
    is linear in the averaged vectors, so one number per bucket holds it all."""

    effects: np.ndarray
    bias: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        buckets, starts = features(column)
        sums = np.concatenate([[0.0], np.cumsum(self.effects[buckets], dtype=np.float64)])
        score = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def train(texts: list[str], labels: np.ndarray, share: float, seed: int = 7) -> Model:
    """Fit vectors and softmax layer. ``share`` is the part of label 1 among all
    texts, which the sample may not have. Without texts, that is every answer."""
    share = min(max(share, 0.001), 0.999)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(1 << BUCKET_BITS), float(np.log(share / (1 - share))))
    layer += random.normal(0, 0.1, layer.shape).astype(np.float32)
    rows = []
    for text in texts:
        buckets, _ = features(pa.array([text]))
        found, counts = np.unique(buckets, return_counts=True)
        rows.append((found, (counts / max(len(buckets), 1)).astype(np.float32)[:, None]))
    goal = np.eye(2, dtype=np.float32)[labels]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = random.permutation(len(rows))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            means = np.stack([(vectors[rows[i][0]] * rows[i][1]).sum(axis=0) for i in batch])
            inputs = means @ layer + bias
            chances = np.exp(inputs - inputs.max(axis=1, keepdims=True))
            error = chances / chances.sum(axis=1, keepdims=True) - goal[batch]
            back = error @ layer.T
            layer -= rate * means.T @ error
            bias -= rate * error.sum(axis=0)
            for i, step in zip(batch, back):
                vectors[rows[i][0]] -= rate * 20 * rows[i][1] * step
    sampled = labels.mean()
    prior = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0] + prior))


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Train on the texts of ``docs`` that ``labels`` marks with a quality of 0 or 1."""

    def fit(sample: pd.DataFrame, share: float) -> Model:
        return train(sample["text"].tolist(), sample["label"].to_numpy(int), share)

    return fit_on_sample(docs, labels, "quality", per_label, fit)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """The probability of good quality of every text, read from the text alone.

    Returns one row per input row: all columns of ``docs``, and ``quality_score``
    in place of any column of that name. Null and empty texts get what the
    labels have on average. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [shared.value.probabilities(part.column("text")) for part in slices(batch, "text")]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return docs.withColumn("quality_score", score("text"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled texts and score all: doc_id, held_out, score and
    predicted (1 from a score of KEEP_FROM)."""
    scored = score_quality(docs.select("doc_id", "text"), train_on(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
