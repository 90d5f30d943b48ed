"""Whitening of embeddings: projections on the principal components, each with
variance 1 and uncorrelated with the others.

The covariance matrix is never formed, as that would square the errors. Tasks reduce
their centred rows to triangular factors by QR, block by block, and the factors are
reduced together in the same way. The singular vectors of the last one are the
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.singular import EPS, leading_right_singular
from velocast.session import run_folder
from velocast.sources.stored import store

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
LARGEST = 1 << 40
COMPONENTS = 32
BLOCK_ROWS = 4096
FACTORS_AT_ONCE = 16
LONG_MAX = (1 << 63) - 1


def grid_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The usable vectors by their number of dimensions: their rows, and their entries
    as whole numbers, in steps of 1 / STEPS_PER_UNIT from an offset. Null and empty
    vectors and those with a null or non-finite entry are left out."""
    rows = np.flatnonzero(np.asarray(column.is_valid()))
    sizes = np.asarray(column.value_lengths().fill_null(0)).astype(int)[rows]
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    begins = np.cumsum(sizes) - sizes
    out = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        some = np.flatnonzero(sizes == size)
        vectors = values[begins[some, None] + np.arange(size)]
        good = np.isfinite(vectors).all(axis=1)
        steps = np.clip(np.floor(STEPS_PER_UNIT * vectors[good]), -LARGEST, LARGEST).astype(np.int64)
        out[size] = rows[some[good]], steps + OFFSET
    return out


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows with a usable vector of ``dimensions`` entries, in bounded blocks."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(begin, BLOCK_ROWS)
            rows, vectors = grid_vectors(block.column("embedding")).get(dimensions, ((), ()))
            if len(rows):
                yield block.take(pa.array(rows)), vectors


def _totals(parts: DataFrame, *keys: str) -> pd.DataFrame:
    """The sums of arrays, place by place; tasks have summed up their own rows."""
    places = parts.select(*keys, F.posexplode("sums").alias("place", "value"))
    return places.groupBy(*keys, "place").agg(F.sum("value").alias("value")).toPandas()


def vector_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many usable vectors there are, and their sum in each dimension. If their
    lengths differ, only those of the most frequent one are usable."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, (rows, found) in grid_vectors(batch.column("embedding")).items():
                sums[size] = sums.get(size, 0) + np.append(found.sum(axis=0), len(rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.int64()))], names=["dimensions", "sums"]
        )

    found = _totals(vectors.select("embedding").mapInArrow(read, "dimensions int, sums array<long>"), "dimensions")
    best = (0, [])
    for _, part in found.groupby("dimensions"):
        *sums, n = part.sort_values("place")["value"].tolist()
        best = max(best, (n, sums), key=lambda x: (x[0], len(x[1])))
    return best


class Centring:
    """Takes the mean from vectors on the grid without rounding it first."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, np.array(sums, np.int64)
        self.whole, rest = self.sums // n, self.sums % n
        self.part = rest / n

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.part

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The sum of (n * x - sum) ** 2 over the dimensions of each vector, exact;
        nothing where it exceeds a 64-bit number."""
        rough = ((self.n * self(vectors)) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            out = ((self.n * vectors - self.sums) ** 2).sum(axis=1).tolist()
        for row in np.flatnonzero(rough > LONG_MAX / 4).tolist():
            exact = sum((self.n * x - s) ** 2 for x, s in zip(vectors[row].tolist(), self.sums.tolist()))
            out[row] = exact if exact <= LONG_MAX else None
        return out


def _triangle(rows: np.ndarray) -> np.ndarray:
    """A square matrix R with R'R = rows' rows."""
    factor = np.linalg.qr(rows, mode="r")
    return np.concatenate([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])


def triangular_factor(vectors: DataFrame, centring: Centring) -> np.ndarray:
    """R of a QR factorisation of all centred vectors."""
    spark, size = vectors.sparkSession, len(centring.sums)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((size, size))
        for _, found in _blocks(batches, size):
            factor = _triangle(np.concatenate([factor, centring(found)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([factor.tobytes()])], names=["part", "factor"]
        )

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(factor).reshape(size, size) for factor in parts["factor"]])
        return pd.DataFrame({"part": parts["part"].iloc[:1] // FACTORS_AT_ONCE, "factor": [_triangle(rows).tobytes()]})

    schema, folder, turn = "part long, factor binary", run_folder(spark, "factors"), 0
    factors = store(vectors.select("embedding").mapInArrow(read, schema), f"{folder}/0")
    while factors.count() > FACTORS_AT_ONCE:
        turn += 1
        merged = factors.groupBy(F.floor(F.col("part") / FACTORS_AT_ONCE)).applyInPandas(merge, schema)
        factors = store(merged, f"{folder}/{turn}")
    return np.frombuffer(merge(factors.toPandas())["factor"].iloc[0]).reshape(size, size)


def _covariance(vectors: DataFrame, centring: Centring, directions: np.ndarray) -> np.ndarray:
    """The covariance of the projections, which have mean 0."""
    count = directions.shape[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, count))
        for _, found in _blocks(batches, len(centring.sums)):
            projected = centring(found) @ directions
            sums += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], names=["sums"])

    sums = _totals(vectors.select("embedding").mapInArrow(read, "sums array<double>"))
    return sums.sort_values("place")["value"].to_numpy().reshape(count, count) / centring.n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, scaled to variance 1.

    Returns a row for each usable vector and each of the first ``components``: vec_id,
    component (from 1, by falling variance), n (usable vectors), deviation (the squared
    distance from the mean, times n squared, exact), whitened, explained (the
    component's share of the variance) and identity_error (how far the covariance of
    all whitened values is from the identity).

    Entries count in steps of 1/64. Null and empty vectors and those with a null or
    non-finite entry are left out, and so are vectors of another length than most.
    Components without any variance aren't returned, so equal vectors alone give no
    rows. A null or repeated vec_id changes nothing. Other columns are not looked at.
    Entries are held at 2 ** 34, and a deviation beyond 64 bits is null.
    """
    spark, name = vectors.sparkSession, vectors.schema["vec_id"]
    schema = T.StructType([
        name, T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType()),
    ])
    n, sums = vector_sums(vectors)
    if not n:
        return spark.createDataFrame([], schema)
    centring = Centring(n, sums)
    squares, found = leading_right_singular(triangular_factor(vectors, centring), components)
    used = min(components, int((squares > len(sums) * EPS * squares[0]).sum()))
    if not used:
        return spark.createDataFrame([], schema)
    directions = found[:, :used] / np.sqrt(squares[:used] / n)
    explained = squares[:used] / squares.sum()
    error = float(np.abs(_covariance(vectors, centring, directions) - np.eye(used)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _blocks(batches, len(sums)):
            rows = np.repeat(np.arange(len(found)), used)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(found))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(centring.deviations(found), pa.int64()).take(pa.array(rows)),
                    pa.array((centring(found) @ directions).ravel()),
                    pa.array(np.tile(explained, len(found))), pa.array(np.full(len(rows), error)),
                ],
                names=schema.fieldNames(),
            )

    return vectors.select("vec_id", "embedding").mapInArrow(project, schema)
