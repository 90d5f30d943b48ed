"""Chat transcripts as training text that reads back exactly.

A turn is written as ``### role: text``, a line break and ``</turn>``. Whatever
in a text could be taken for the begin or end of a turn is escaped with a backslash.
Each turn is read back as soon as it is written, and escaped further until the
reader finds what was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "\n</turn>\n"
MARKS = re.compile(r"(\\*)(###|</turn>|: )")
ESCAPED = re.compile(r"\\(\\*)(###|</turn>|: )")
TURN = re.compile(r"### ((?:(?!(?<!\\): ).)*): (.*?)\n(?<!\\)</turn>\n", re.S)
OPEN_END = re.compile(r"\\\|*\Z")
GUARDED_END = re.compile(r"(\\\|*)\|\Z")
"""A role that ends in a backslash, which would hide the colon behind it, gets a bar at
its end; and one more if bars follow the backslash already."""

TRAINED_ROLE = "assistant"


def escaped(text: str) -> str:
    """Put one more backslash before every mark, however many stand there."""
    return MARKS.sub(r"\\\1\2", text) if "###" in text or "</turn>" in text or ": " in text else text


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text) if "\\" in text else text


def read_turns(transcript: str) -> list[tuple[str, str, int, int]]:
    """The turns of a transcript: role, text, and where the written text begins
    and ends. A transcript that isn't wholly made of turns is refused."""
    turns, at = [], 0
    while at < len(transcript):
        turn = TURN.match(transcript, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((GUARDED_END.sub(r"\1", unescaped(turn[1])), unescaped(turn[2]), turn.start(2), turn.end(2)))
        at = turn.end()
    return turns


def reads_as(written: str, role: str, text: str) -> bool:
    try:
        turns = read_turns(written)
    except ValueError:
        return False
    return [turn[:2] for turn in turns] == [(role, text)]


def write_turn(role: str, text: str) -> str:
    """One turn. Marks of a turn's begin or end are always escaped, and a colon only
    where the reader needs it."""

    def ways(part: str) -> tuple[str, ...]:
        return (escaped(part),) if "###" in part or "</turn>" in part else (part, escaped(part))

    for inside in ways(text):
        for name in ways(f"{role}|" if OPEN_END.search(role) else role):
            written = f"{OPEN}{name}: {inside}{CLOSE}"
            if reads_as(written, role, text):
                return written
    raise ValueError(f"a turn of {role!r} doesn't read back")


def format_turns(turns: DataFrame) -> DataFrame:
    """Write every turn of every conversation.

    Returns one row per input row: conv_id, turn, ``formatted``, and the part of
    it that the loss covers (loss_start, loss_end, in code points; both 0 but for
    the assistant's turns). The transcript of a conversation is the ``formatted``
    of its rows in the order of turn, role and text.

    Null roles and texts count as empty. Repeated rows are turns of their own,
    and rows with a null conv_id make up one conversation. Other columns are
    not looked at.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            written = [write_turn(role, text) for role, text in zip(roles, texts)]
            masks = [read_turns(w)[0][2:] if role == TRAINED_ROLE else (0, 0) for w, role in zip(written, roles)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(written, pa.string()),
                 pa.array([m[0] for m in masks], pa.int64()), pa.array([m[1] for m in masks], pa.int64())],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    kinds = dict(turns.dtypes)
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(
        write, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long"
    )


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read transcripts back and digest what they hold.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role, line
    break, text, line break per turn), loss_chars and loss_sha256 (of all text
    under the loss mask, unescaped) and formatted_chars. Turns pass through in
    order, one at a time, so a conversation of any length needs no more memory
    than its longest turn.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def finished() -> pa.RecordBatch:
            turns, everything, chars, loss, written = state
            row = {"conv_id": current, "n_turns": turns, "turns_sha256": everything.hexdigest(), "loss_chars": chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": written}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()),
                                ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                ("formatted_chars", pa.int64())])
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state is not None:
                        yield finished()
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in read_turns(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                masked = unescaped(row["formatted"][row["loss_start"] : row["loss_end"]])
                state[2] += len(masked)
                state[3].update(masked.encode())
                state[4] += len(row["formatted"])
        if state is not None:
            yield finished()

    kind = dict(formatted.dtypes)["conv_id"]
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
