"""Packing of token sequences into training rows of a fixed length.

Texts become pieces of at most one row. How pieces share rows is a cutting-stock
problem: a linear program chooses how often each pattern of piece lengths is
used, and a knapsack finds the next pattern worth having. The program sees only
the histogram of lengths, so it takes the same time for any number of texts;
Spark then deals the pieces, ranked within their length, to the chosen patterns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.texts import slices
from velocast.llm.tokens import encoder
from velocast.session import run_folder
from velocast.sources.stored import store

GRID = 8
"""Lengths are rounded up to multiples of this many tokens in the program."""

GAP = 0.002
"""The program ends when no pattern could save a larger part of the rows."""

RANK_BUCKETS = 512
"""Pieces of one length are ranked in so many parts, since one length may be
that of a third of all texts."""


def token_pieces(docs: DataFrame, tokenizer: str, row_tokens: int, end_id: int) -> DataFrame:
    """Encode every text, add ``end_id``, and cut it into pieces of ``row_tokens``.

    Returns doc_id, start, length, ids_crc32 (of the little-endian 32-bit ids)
    and doc_tokens per piece; only the last piece of a text can be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                rows = []
                for doc, ids in zip(part.column("id").to_pylist(), encode.ids(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, row_tokens):
                        piece = ids[4 * start : 4 * (start + row_tokens)]
                        rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), [part.column("id").type] + [pa.int64()] * 4)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)] + [
        T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32", "doc_tokens")
    ])
    return docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(cut, schema)


def best_pattern(values: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill one row: an unbounded knapsack in which an
    item of k + 1 units is worth ``values[k]``. Returns its worth and the number
    of items of each size."""
    units = len(values)
    best, choice = np.zeros(units + 1), np.zeros(units + 1, int)
    for room in range(1, units + 1):
        worth = values[:room] + best[room - 1 :: -1][:room]
        k = int(worth.argmax())
        if worth[k] > best[room - 1]:
            best[room], choice[room] = worth[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(units, int), units
    while room > 0:
        if choice[room]:
            pattern[choice[room] - 1] += 1
        room -= max(choice[room], 1)
    return float(best[units]), pattern


def cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that they hold ``demand[k]`` items
    of k + 1 units exactly, in rows of ``len(demand)`` units.

    The program starts from rows of one size each and exchanges one pattern of
    its basis at a time (column generation). Its shares are rounded down, and
    the few items that remain are packed largest first.
    """
    units, sizes = len(demand), np.flatnonzero(demand)
    if not len(sizes):
        return []
    fits = units // (sizes + 1)
    basis, inverse, used = np.diag(fits).astype(float), np.diag(1.0 / fits), demand[sizes] / fits
    for _ in range(20 * len(sizes)):
        prices = np.zeros(units)
        prices[sizes] = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices)
        if worth <= 1 + GAP:
            break
        entering = pattern[sizes].astype(float)
        rate = inverse @ entering
        room = np.where(rate > 1e-9, used / np.where(rate > 1e-9, rate, 1), np.inf)
        out = int(room.argmin())
        used = np.maximum(used - room[out] * rate, 0)
        used[out] = room[out]
        basis[:, out] = entering
        row = inverse[out] / rate[out]
        inverse -= np.outer(rate, row)
        inverse[out] = row
    plan, left = [], demand.copy()
    for column, share in zip(basis.T, np.floor(used + 1e-9).astype(np.int64)):
        pattern = np.zeros(units, int)
        pattern[sizes] = column.round().astype(int)
        share = min([int(share), *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if share > 0:
            plan.append((pattern, share))
            left -= share * pattern
    while left.any():
        pattern, room = np.zeros(units, int), units
        for size in np.flatnonzero(left)[::-1]:
            count = min(int(left[size]), room // (size + 1))
            pattern[size] = count
            room -= count * (size + 1)
        share = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, share))
        left -= share * pattern
    return plan


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each rounded length from 0, without a gap."""
    parts = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    return (
        parts.withColumn("inside", F.row_number().over(inside) - 1)
        .join(sizes, ["size", "part"])
        .withColumn("rank", F.col("inside") + F.col("before"))
        .drop("part", "inside", "before")
    )


def pack(docs: DataFrame, tokenizer: str, row_tokens: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all texts into rows of at most ``row_tokens`` tokens.

    Returns one row per piece: doc_id, start (tokens of its text before it),
    length, ids_crc32, doc_tokens, sequence_id and offset (its place in the
    row, without gaps from 0). Each token of each text, its end token
    included, lies in exactly one piece.

    A null or empty text is the end token alone. Repeated rows and null ids
    are packed like any other row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer, row_tokens, end_id)
    pieces = store(pieces.withColumn("size", F.ceil(F.col("length") / GRID).cast("int")), run_folder(spark, "token-pieces"))
    demand = np.zeros(-(-row_tokens // GRID), np.int64)
    for size, count in pieces.groupBy("size").count().collect():
        demand[size - 1] = count

    begins, first_rows, counts, slots = [], [], [], []
    filled, rows = np.concatenate([[0], np.cumsum(demand)]), 0
    for pattern, share in cutting_stock(demand):
        slot = 0
        for size in np.flatnonzero(pattern)[::-1]:
            begins.append(filled[size])
            first_rows.append(rows)
            counts.append(pattern[size])
            slots.append(slot)
            filled[size] += share * pattern[size]
            slot += pattern[size]
        rows += share
    order = np.argsort(begins)
    begins, first_rows, counts, slots = (np.array(x, np.int64)[order] for x in (begins, first_rows, counts, slots))
    firsts = np.concatenate([[0], np.cumsum(demand)])

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        item = firsts[size.to_numpy() - 1] + rank.to_numpy()
        run = np.searchsorted(begins, item, "right") - 1
        row, slot = np.divmod(item - begins[run], counts[run])
        return pd.DataFrame({"sequence_id": first_rows[run] + row, "slot": slots[run] + slot})

    placed = _rank_within_length(pieces).withColumn("place", place("size", "rank"))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.slot"
    ).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot")
