"""Lenient JSON access built on Spark's Variant type, with every digit kept.

Messages are parsed once with ``try_parse_json``; fields are then read from the
binary Variant.  Variant keeps plain decimals of up to 38 digits exactly, but
rounds longer numbers and all with an exponent through a double.  The rare
texts that hold such a number are rewritten first: ``1e-15`` becomes a plain
decimal, and a number that is too long becomes a marked string, which the
functions here read and write as the number it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
# Chosen anew by each session, so no message can hold them.
_END, _NUMBER = uuid.uuid4().hex, uuid.uuid4().hex + ":"
_LONGEST_EXPONENT = 10_000

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRICT_NUMBER = (r"(?<![\w.+-])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![\w.+-]|\s*+:)")
_TOKENS = rf'(?s){_STRING}|{_STRICT_NUMBER}|[^"0-9-]++|.'
_MAY_ROUND = r"[0-9](?:[eE][+-]?[0-9]|[0-9.]{37})"  # also true for some strings, which are then only read in vain
_ROUNDS = r"^-?(?:[0-9.]{38}|[0-9.]++[eE])"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that it reads several times; the value's expression then stands in the plan once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def plain_decimal(number: Column) -> Column:
    """A JSON number's text without exponent and needless zeros: ``1.50e-3`` gives ``0.0015``.

    An exponent beyond 10,000 stays as written.
    """
    part = lambda i: F.regexp_extract(number, r"^(-?[0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z", i)
    exponent = F.when(part(3) == "", 0).otherwise(F.coalesce(part(3).try_cast("int"), F.lit(_LONGEST_EXPONENT + 1)))
    parts = F.struct(part(1).alias("whole"), part(2).alias("fraction"), exponent.alias("exponent"))

    def moved(x: Column) -> Column:
        """The digits, filled up with zeros on the side to which the point moves, and the point in its new place."""
        right, left = F.greatest(x["exponent"], F.lit(0)), F.greatest(-x["exponent"], F.lit(0))
        digits = F.concat(F.regexp_replace(x["whole"], "[0-9]+", F.concat(F.repeat(F.lit("0"), left), F.ltrim(x["whole"], F.lit("-")))),
                          x["fraction"], F.repeat(F.lit("0"), right))
        point = F.length(x["whole"]) + right
        return F.regexp_replace(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))),
                                r"(?<![0-9.])0+(?=[0-9])|\.?0*\z", "")

    return _named(parts, lambda x: F.when(F.abs(x["exponent"]) <= _LONGEST_EXPONENT, moved(x)).otherwise(number))


def _without_rounding(text: Column) -> Column:
    """JSON text in which every number that Variant would round is written in a way that it keeps."""

    def written(plain: Column) -> Column:
        # The point tells a number written with an exponent from an integer.
        short = F.concat(plain, F.when(plain.contains("."), "").otherwise(".0"))
        return F.when((F.length(plain) < 37) & ~plain.rlike("[eE]"), short).otherwise(F.concat(F.lit(f'"{_NUMBER}'), plain, F.lit('"')))

    exact = lambda token: F.when(token.rlike(_ROUNDS), _named(plain_decimal(token), written)).otherwise(token)
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)), exact), "")


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is a well-formed JSON object and nothing else, else null.

    The parser stops behind the first value.  Read as the first element of an
    array whose end cannot be guessed, text behind the object shows.
    """
    kept = F.when(text.rlike(_MAY_ROUND), _without_rounding(text)).otherwise(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), kept, F.lit(f',"{_END}"]')))
    alone = F.try_variant_get(parsed, "$[1]", "string") == _END
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & alone, F.try_variant_get(parsed, "$[0]", "variant"))


def member(obj: Column, name: str) -> Column:
    """A member of a Variant object as a Variant (null when absent)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """Type name of a Variant value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def text(value: Column) -> Column:
    """Variant value as text: strings as given, anything else as its JSON text."""
    return F.try_variant_get(value, "$", "string")


def string_text(value: Column) -> Column:
    """The text of a JSON string; null for anything else."""
    t = text(value)
    return F.when((kind(value) == "STRING") & ~t.startswith(_NUMBER), t)


def _unmarked(t: Column) -> Column:
    return F.when(t.startswith(_NUMBER), F.substring(t, len(_NUMBER) + 1, 2**31 - 1)).otherwise(t)


def scalar_text(value: Column) -> Column:
    """Strings as given and numbers as their decimal text; null for anything else."""
    k = kind(value)
    return F.when((k == "STRING") | k.rlike(_NUMERIC_KIND), _unmarked(text(value)))


def object_or_embedded(value: Column) -> Column:
    """A Variant object, or the object held as JSON text in a string; else null.

    Only a string is parsed again, so an ordinary object costs one type check.
    """
    k = kind(value)
    embedded = parse_object(text(value))
    return F.when(k.startswith("OBJECT"), value).when(k == "STRING", embedded)


def integer_or_digits(value: Column) -> Column:
    """BIGINT of a JSON integer or of a string of digits; null otherwise."""
    k = kind(value)
    t = text(value)
    is_int = (k == "BIGINT") | ((k == "STRING") & t.rlike(r"^[0-9]+\z"))
    return F.when(is_int, t.try_cast("bigint"))


def number_or_numeric(value: Column) -> Column:
    """DOUBLE of a JSON number or of a numeric string; null otherwise."""
    k = kind(value)
    t = _unmarked(text(value))
    ok = k.rlike(_NUMERIC_KIND) | ((k == "STRING") & t.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"))
    return F.when(ok, t.try_cast("double"))


def json_text(value: Column) -> Column:
    """JSON text of a Variant value; null for an absent member or JSON null.

    Members come in order of their names and numbers without needless zeros,
    so values that are equal as JSON have equal texts.
    """
    written = F.to_json(value)
    exact = F.when(written.contains(_NUMBER), F.regexp_replace(written, f'"{_NUMBER}([^"]*)"', "$1")).otherwise(written)
    return F.when(value.isNotNull() & ~F.is_variant_null(value), exact)


def member_types(obj: Column, written: Column) -> Column:
    """(member, json_type) of each member of a Variant object.

    Types are string, integer, decimal, boolean, object, array and null.
    Variant drops needless zeros, so whether a number has a point or an
    exponent is read from ``written``, the entries of the object as text; of a
    repeated name the last one counts.
    """

    def json_type(name: Column, value: Column) -> Column:
        k = kind(value)
        number = F.element_at(F.filter(written, lambda e: e["key"] == name), -1)["value"]
        return (F.when(value.isNull() | (k == "VOID"), "null").when(k.startswith("OBJECT"), "object").when(k.startswith("ARRAY"), "array")
                .when(k == "BOOLEAN", "boolean").when((k == "STRING") & ~text(value).startswith(_NUMBER), "string")
                .when(number.rlike("[.eE]"), "decimal").otherwise("integer"))

    return F.transform(F.map_entries(obj.cast("map<string,variant>")),
                       lambda e: F.struct(e["key"].alias("member"), json_type(e["key"], e["value"]).alias("json_type")))
