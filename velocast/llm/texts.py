"""Vectorised helpers over the UTF-8 bytes of an Arrow text column.

The helpers look at a column the way Arrow stores it: one byte array holding
every text, and the position at which each text begins. Word and shingle hashes
are then array arithmetic over megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
"""Texts are worked on in runs of whole texts of about this many bytes. The arrays of
a run take up to 75 times its size, and each Python process keeps that memory."""

MULTIPLIER = 0x9E3779B97F4A7C15
SHINGLE_WORDS = 5


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, length: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for every i below ``length``."""
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_values() -> np.ndarray:
    """A 64-bit value per byte; A to Z share the values of a to z."""
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    return mixed(letters + np.uint64(MULTIPLIER))


BYTE_VALUES = _byte_values()
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NO_LETTERS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
STEPS = _powers(MULTIPLIER, SHINGLE_WORDS + 1)[1:]
_tables: dict[str, np.ndarray] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for texts of ``length`` bytes."""
    if len(_tables.get("up", ())) < length:
        size = max(length, SLICE_BYTES + SLICE_BYTES // 4)
        _tables["up"] = _powers(MULTIPLIER, size)
        _tables["down"] = _powers(pow(MULTIPLIER, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins (with a last end).
    A null text counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about SLICE_BYTES."""
    if not batch.num_rows:
        return
    _, starts = flat(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_bounds(
    data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every run of bytes that aren't in ``gaps``, and the number
    of the first word of each text (with a last end). Words never cross texts."""
    inside = ~gaps[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, starts)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A to Z read as a to z."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * down[begins])


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of the five-word shingles of each text. A text
    of one to four words has its whole sequence as one shingle; a text without
    words has none."""
    data, starts = flat(column)
    begins, ends, first = word_bounds(data, starts)
    words = word_hashes(data, begins, ends)
    runs = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k, step in enumerate(STEPS):
        runs += words[k : k + len(runs)] * step
    runs = mixed(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            out.append(mixed((words[a:b] * STEPS[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out
