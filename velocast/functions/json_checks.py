"""Typed access to JSON documents held as Spark variants.

``from_json`` with a schema cannot tell a wrong type from a missing key (it
reads the number 3 into a string field as ``"3"``), so the feed contracts are
checked on variants: ``try_parse_json`` gives NULL for text that is not JSON,
and ``schema_of_variant`` names the JSON type of a value (``BIGINT`` for an
integer literal, ``DECIMAL(p,s)`` or ``DOUBLE`` for other numbers, ``STRING``,
``BOOLEAN``, ``VOID`` for JSON null, NULL when the path is absent).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def parse(text: Column) -> Column:
    """The document as a variant, NULL when the text isn't one whole JSON value.

    The parser stops after the first value and ignores what follows. So the text
    is parsed as the first item of an array whose second item is its own hash:
    the hash is found there only if nothing but the value stands before it. Text
    that isn't valid UTF-8 is no JSON either.
    """
    digest = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    whole = F.is_valid_utf8(text) & (F.try_variant_get(pair, "$[1]", "bigint") == digest)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def field(doc: Column, path: str) -> Column:
    """The value at ``path`` as a variant, NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def items(doc: Column, path: str) -> Column:
    """The array at ``path`` as ``ARRAY<VARIANT>``, NULL when absent or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    """True for a JSON number, integral or fractional; false otherwise or absent."""
    t = json_type(value)
    return F.coalesce(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def is_string(value: Column) -> Column:
    """True for a JSON string; false for other types or when absent."""
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def is_integer_literal(value: Column) -> Column:
    """True for a JSON integer written without fraction or exponent."""
    return F.coalesce(json_type(value) == F.lit("BIGINT"), F.lit(False))


def int_if_integer(value: Column) -> Column:
    """The value as INT when it is a JSON integer within INT range, else NULL."""
    as_long = F.try_variant_get(value, "$", "bigint")
    ok = is_integer_literal(value) & as_long.between(INT_MIN, INT_MAX)
    return F.when(ok, as_long.cast("int"))


def whole_part(value: Column) -> Column:
    """A number as INT with any fraction dropped (``20.7`` gives 20), NULL for
    another type or outside INT range."""
    as_double = F.try_variant_get(value, "$", "double")
    ok = is_number(value) & (as_double > INT_MIN - 1) & (as_double < INT_MAX + 1)
    return F.when(ok, as_double.cast("int"))


def string_of(value: Column) -> Column:
    """The value's text when it is a JSON string, else NULL."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def every(array: Column, predicate) -> Column:
    """True when ``array`` has at least one item and all satisfy ``predicate``."""
    return F.coalesce((F.size(array) >= 1) & F.forall(array, predicate), F.lit(False))
