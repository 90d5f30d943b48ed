"""Secrets in texts: known shapes, and strings too random to be words.

Everything is a column expression, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHAPES = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
"""What each kind of known secret looks like, in the order in which they are listed."""

ASSIGNED_CHARACTERS = 6
"""An assigned value that is shorter is no secret."""

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
RUN = r"[A-Za-z0-9]{20,}"
LEAST_BITS = {
    "digits": (r"^[0-9]+$", 9.0),
    "hex": (r"^[0-9a-fA-F-]+$", 2.9),
    "lower case and digits": (r"^[0-9a-z]+$", 3.4),
    "upper case and digits": (r"^[0-9A-Z]+$", 3.3),
    "one case and marks": (r"^([^A-Z]+|[^a-z]+)$", 3.8),
    "all": (r".", 3.6),
}
"""Character classes of candidates, first match first, with the entropy per
character from which a window counts as random. Of random strings of WINDOW
characters from that alphabet 99 in 100 reach it (base32 for upper case). Plain
numbers never do. One case with marks is mostly paths and names, so it needs
more; a key between the marks is judged by itself."""

ALLOWED = (r"(?i)example", r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^[^0-9]*$", r"^[^A-Za-z]*$")
"""Candidates that are no secrets: documented samples, UUIDs, and strings
without a digit or without a letter."""

SPAN = "array<struct<start:int,place:int,kind:string,end:int>>"


def _located(text: Column, matches: Column, pattern: str, kind: str, place: int, keep) -> Column:
    """The positions of ``matches``, all matches of ``pattern`` in ``text``, in
    code points. The text between two matches tells how far apart they are."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(pair["match"].isNotNull() & keep(pair["match"]), F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(found, state["found"]).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    found = F.aggregate(pairs, begin, step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(SPAN))


def highest_window_entropy(token: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width``
    characters in a row of an ASCII string; 0 for a shorter string.

    The counts of the characters in the window change by one as it moves, and
    with them the sum of n log n.
    """
    weight = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(width + 2)))
    codes = F.transform(F.split(token, ""), F.ascii)
    before = F.slice(F.concat(F.array_repeat(F.lit(-1), width), codes), F.lit(1), F.size(codes))
    moves = F.arrays_zip(codes.alias("enters"), before.alias("leaves"))

    def step(state: Column, move: Column) -> Column:
        enters, leaves, length = move["enters"], move["leaves"], state["length"] + 1
        counts = F.transform(
            state["counts"],
            lambda n, code: n + F.when(code == enters, 1).otherwise(0) - F.when(code == leaves, 1).otherwise(0),
        )
        more, fewer = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        change = F.get(weight, more + 1) - F.get(weight, more)
        change = change + F.when(leaves >= 0, F.get(weight, fewer - 1) - F.get(weight, fewer)).otherwise(0.0)
        total = state["total"] + F.when(enters == leaves, 0.0).otherwise(change)
        bits = F.when(length >= width, F.lit(math.log2(width)) - total / width).otherwise(0.0)
        return F.struct(
            counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"), length.alias("length")
        )

    begin = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("length")
    )
    return F.aggregate(moves, begin, step, lambda state: state["best"])


def looks_random(token: Column) -> Column:
    """Whether a string, or a run of letters and digits in it, is random enough for
    its character class and not allowed."""

    def allowed(string: Column) -> Column:
        return reduce(or_, (string.rlike(pattern) for pattern in ALLOWED))

    def random(string: Column) -> Column:
        bits = F.coalesce(*(F.when(string.rlike(pattern), least) for pattern, least in LEAST_BITS.values()))
        return F.when(allowed(string), False).otherwise(highest_window_entropy(string) >= bits)

    strings = F.array_union(F.array(token), F.regexp_extract_all(token, F.lit(RUN), F.lit(0)))
    return F.when(allowed(token), False).otherwise(F.exists(strings, random))


def find_secrets(docs: DataFrame) -> DataFrame:
    """All spans of secrets in each text.

    Returns one row per input row: doc_id, ``base`` (spans of the known shapes)
    and ``spans`` (those and the random strings outside them, kind "entropy").
    A span is (start, place, kind, end) in code points with the end exclusive,
    ordered by start and then by kind in the order of SHAPES.

    Null and empty texts have no spans. Repeated rows and null ids are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id", text.alias("text"),
        *(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in SHAPES.items()),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("strings"),
    )

    def long_enough(match: Column) -> Column:
        return F.length(F.regexp_extract(match, SHAPES["assign"], 2)) >= ASSIGNED_CHARACTERS

    def always(match: Column) -> Column:
        return F.lit(True)

    known = [
        _located(F.col("text"), F.col(kind), pattern, kind, place, long_enough if kind == "assign" else always)
        for place, (kind, pattern) in enumerate(SHAPES.items())
    ]
    random = _located(F.col("text"), F.col("strings"), CANDIDATE, "entropy", len(SHAPES), looks_random)
    located = found.select("doc_id", F.array_sort(F.concat(*known)).alias("base"), random.alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return located.select("doc_id", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
