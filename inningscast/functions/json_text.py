"""Strict parsing of flat JSON objects with ``from_json``.

Parsing an object as a map of strings preserves duplicate keys, but cannot distinguish ``"7"`` from
``7`` and ignores text after the closing brace. Two preprocessing steps fix this: every string is
prefixed with a marker, and the text is wrapped in an array that ends with a sentinel object. The
sentinel's key is the only unprefixed string, so no input can spoof it.

``from_json`` rejects valid JSON with very long numbers or keys, or very deep nesting. Long inputs
that it rejects therefore fall back to a Python parser.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from inningscast.functions.json_scan import parse_marked_members
from inningscast.functions.numbers import finite_or_null

_STRING_MARKER = "~"
_END_KEY = "end"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Inputs shorter than this many bytes cannot hit any ``from_json`` limit.
_LONG_TEXT_THRESHOLD = 500


def parse_marked_json(text: Column) -> Column:
    """Parse ``text`` into the intermediate form expected by :func:`object_members`.

    Store the result in its own column so that the text is parsed only once.
    """
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(f',{{"{_END_KEY}":0}}]'))
    return F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def object_members(parsed: Column) -> Column:
    """Return the members as a map of tokens; null unless the input was exactly one object."""
    is_single_object = (F.size(parsed) == 2) & F.map_contains_key(
        F.get(parsed, 1), _END_KEY
    )
    return F.when(is_single_object, F.get(parsed, 0))


def with_fallback_parse(members: Column, text: Column) -> Column:
    """Return ``members``, falling back to a Python UDF for long inputs ``from_json`` rejected."""

    @F.arrow_udf("map<string, string>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        parsed = [
            text and parse_marked_members(text, _STRING_MARKER)
            for text in texts.to_pylist()
        ]
        return pa.array(parsed, pa.map_(pa.string(), pa.string()))

    needs_fallback = members.isNull() & (F.octet_length(text) >= _LONG_TEXT_THRESHOLD)
    return F.coalesce(
        members, parse_batch(F.when(needs_fallback, F.make_valid_utf8(text)))
    )


def has_member(members: Column, key: str) -> Column:
    """Check whether the object contains ``key``, even if its value is JSON null."""
    return F.map_contains_key(members, _STRING_MARKER + key)


def member_value(members: Column, key: str, value_type: type) -> Column:
    """Return the value for ``key`` if it matches ``value_type``, otherwise null.

    ``str`` matches a JSON string, ``float`` any finite number, and ``int`` a 32-bit integer with
    no decimal point or exponent.
    """
    token = members[_STRING_MARKER + key]
    if value_type is str:
        return F.when(
            token.startswith(_STRING_MARKER),
            F.substr(token, F.lit(len(_STRING_MARKER) + 1)),
        )
    if value_type is float:
        return finite_or_null(token.try_cast("double"))
    return token.try_cast("int")
