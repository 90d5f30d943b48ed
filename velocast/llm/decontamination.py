"""Benchmark items that occur in texts, also with small changes.

An item within a few edits of a passage shares many runs of eight characters (six
for short items) with it, all on nearly the same diagonal: text position minus item position (the q-gram
lemma). Shared runs are counted in overlapping bands of diagonals; the bands that
hold enough of them are aligned with the item. The shortest items are searched for
as they are, between word ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from velocast.llm.texts import slices

GRAM, SHORT_GRAM = 8, 6
SHORT = 72
"""Shorter items share too few runs of GRAM bytes with a passage that is edited."""

EXACT = 16
"""Shorter items are found without edits only."""

EDIT_SHARE = 10
"""One edit is allowed for so many bytes of an item."""

BAND = 64
"""Least number of diagonals between the starts of two bands. An item with more
edits has that many. Each band is twice as wide, so a passage with all edits
allowed lies whole in one of them."""

BANDS_BEFORE = EDIT_SHARE + 2
"""Bands of diagonals below 0, where an item begins before the text."""

ITEMS_PER_PASS = 20_000
"""Items that are sent to all tasks at once; more are searched for in several passes."""

TABLE_BITS = 22
IN_WORD = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
"""Bytes of letters and digits."""


def plain(text: str | None) -> bytes:
    """A text in lower case with single spaces."""
    return " ".join((text or "").lower().split()).encode()


def gram_codes(data: bytes, gram: int = GRAM) -> np.ndarray:
    """Every run of ``gram`` bytes, eight at most, as one number."""
    if len(data) < gram:
        return np.zeros(0, np.uint64)
    codes = np.ndarray(len(data) - gram + 1, "<u8", data + bytes(8 - gram), strides=(1,))
    return codes if gram == 8 else codes & np.uint64((1 << 8 * gram) - 1)


def edits_within(item: bytes, window: bytes, budget: int) -> int:
    """The fewest edits that turn the item into some part of ``window``: an
    alignment with free ends, in the band of diagonals on which the item fits
    with up to ``budget`` edits."""
    if item in window:
        return 0
    band = max(len(window) - len(item), 0) + 1 + 2 * budget
    text = np.zeros(len(item) + band + budget, np.uint8)
    text[budget : budget + len(window)] = np.frombuffer(window, np.uint8)
    places = np.arange(band)
    cost = np.zeros(band, int)
    for row, byte in enumerate(item):
        step = cost + (text[row : row + band] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - places) + places
    return int(cost.min())


class EditedItems:
    """Items that are found with edits, by the runs of ``gram`` bytes they share with a text."""

    def __init__(self, texts: list[bytes], gram: int):
        self.texts, self.gram = texts, gram
        sizes = np.array([len(text) for text in self.texts], int)
        self.longest = int(sizes.max(initial=1))
        self.budget = sizes // EDIT_SHARE
        self.width = np.maximum(self.budget, BAND)
        self.needed = sizes - gram + 1 - self.budget * gram
        codes = [gram_codes(text, gram) for text in self.texts]
        everything = np.concatenate([*codes, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([*(np.arange(len(c)) for c in codes), np.zeros(0, int)])
        order = np.argsort(everything, kind="stable")
        self.codes, self.first, self.count = np.unique(everything[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        self.hint = np.zeros(1 << TABLE_BITS, bool)
        self.hint[self._slots(self.codes)] = True

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)

    def search(self, data: bytes, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for the items in each of the texts that ``data`` holds
        with a line break between them."""
        found: dict[tuple[int, int], int] = {}
        last = len(starts) - 1
        codes = gram_codes(data, self.gram)
        at = np.flatnonzero(self.hint[self._slots(codes)])
        known = np.searchsorted(self.codes, codes[at])
        known[known == len(self.codes)] = 0
        same = self.codes[known] == codes[at] if len(self.codes) else np.zeros(len(at), bool)
        at, known = at[same], known[same]
        counts = self.count[known]
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        posting = np.repeat(self.first[known], counts) + inner
        item, diagonal = self.owner[posting], np.repeat(at, counts) - self.place[posting]
        band = np.floor_divide(diagonal, self.width[item]) + BANDS_BEFORE
        span = len(data) // BAND + 2 * BANDS_BEFORE
        keys = np.concatenate([item * span + band, item * span + band - 1])
        # Bands are first counted by a part of their number: that can only be too many.
        slots = keys & ((1 << TABLE_BITS) - 1)
        likely = np.bincount(slots)[slots] >= np.tile(self.needed[item], 2)
        # A run that a text repeats counts once: it can stand for one place of the item only.
        once = np.unique(keys[likely] * self.longest + np.tile(self.place[posting], 2)[likely]) // self.longest
        keys, shared = np.unique(once, return_counts=True)
        item, band = np.divmod(keys, span)
        enough = shared >= self.needed[item]
        firsts = (band[enough] - BANDS_BEFORE) * self.width[item[enough]]
        for i, first in zip(item[enough].tolist(), firsts.tolist()):
            size, budget = len(self.texts[i]), int(self.budget[i])
            end = first + 2 * int(self.width[i]) + size
            texts_here = range(
                max(int(np.searchsorted(starts, first, "right")) - 1, 0),
                min(int(np.searchsorted(starts, end, "right")), last),
            )
            for t in texts_here:
                window = data[max(first - budget, int(starts[t])) : min(end + budget, int(starts[t + 1]) - 1)]
                if len(window) >= size - budget and found.get((t, i), size):
                    edits = edits_within(self.texts[i], window, budget)
                    if edits <= budget:
                        found[t, i] = min(edits, found.get((t, i), size))
        return ((t, i, edits) for (t, i), edits in found.items())


class ExactItems:
    """Items of fewer than EXACT bytes, which are found as whole words."""

    def __init__(self, texts: list[bytes]):
        self.by_size: dict[int, dict[bytes, list[int]]] = {}
        for i, text in enumerate(texts):
            self.by_size.setdefault(len(text), {}).setdefault(text, []).append(i)
        self.beginnings = {
            size: np.unique(np.concatenate([gram_codes(text[:GRAM], min(size, GRAM)) for text in items]))
            for size, items in self.by_size.items()
        }

    def search(self, data: bytes, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """As in EditedItems; there are never edits."""
        apart = np.append(~IN_WORD[np.frombuffer(data, np.uint8)], True)
        begins = np.flatnonzero(np.append(True, apart[:-1]))
        found = set()
        for size, items in self.by_size.items():
            at = begins[begins + size <= len(data)]
            at = at[apart[at + size]]
            at = at[np.isin(gram_codes(data, min(size, GRAM))[at], self.beginnings[size])]
            for t, place in zip((np.searchsorted(starts, at, "right") - 1).tolist(), at.tolist()):
                found.update((t, i, 0) for i in items.get(data[place : place + size], ()))
        return iter(found)


class Benchmark:
    """Benchmark items, ready to be searched for in many texts."""

    def __init__(self, items: list[tuple[object, str]]):
        texts = [(name, plain(text)) for name, text in items]
        self.groups = []
        for least, below, group in (
            (1, EXACT, ExactItems),
            (EXACT, SHORT, lambda found: EditedItems(found, SHORT_GRAM)),
            (SHORT, math.inf, lambda found: EditedItems(found, GRAM)),
        ):
            kept = [(name, text) for name, text in texts if least <= len(text) < below]
            if kept:
                self.groups.append(([name for name, _ in kept], group([text for _, text in kept])))

    def search(self, texts: list[bytes]) -> list[list[tuple[object, int]]]:
        """For each text the items in it, with the number of edits."""
        data = b"\n".join(texts)
        starts = np.cumsum([0] + [len(text) + 1 for text in texts])
        found: list[list[tuple[object, int]]] = [[] for _ in texts]
        for names, group in self.groups:
            for t, i, edits in sorted(group.search(data, starts)):
                found[t].append((names[i], edits))
        return found


def _searcher(shared: Broadcast, kind: T.DataType) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = pa.list_(pa.struct([("item_id", to_arrow_type(kind)), ("edits", pa.int32())]))
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            rows = []
            for piece in slices(batch, "text"):
                rows += shared.value.search([plain(text) for text in piece.column("text").to_pylist()])
            yield pa.array([[{"item_id": i, "edits": e} for i, e in row] for row in rows], arrow_type)

    return search


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``benchmark_items``, the items that occur in each text, to ``docs``:
    an array of item_id and edits, empty for a clean text.

    Letter case and the kind and length of white space make no difference. An item
    may differ by one edit for each ten bytes of it. One of fewer than 16 bytes
    is found only without edits and as whole words; null and blank ones are left out. A null or empty text is clean. Repeated rows and
    null ids are kept, and a column named ``benchmark_items`` is replaced.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    passes = items.count() // ITEMS_PER_PASS + 1
    kind = benchmark.schema["item_id"].dataType
    result = T.ArrayType(T.StructType([T.StructField("item_id", kind), T.StructField("edits", T.IntegerType())]))
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark([tuple(row) for row in part.collect()]))
        found.append(F.arrow_udf(_searcher(shared, kind), result)("text"))
    return docs.withColumn("benchmark_items", F.concat(*found) if passes > 1 else found[0])


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item in each text: doc_id, item_id and edits."""
    marked = with_benchmark_items(docs.select("doc_id", "text"), benchmark)
    return marked.select("doc_id", F.explode("benchmark_items").alias("item")).select("doc_id", "item.item_id", "item.edits")
