"""JSON object parser with no limits on number length, key length or nesting depth.

This module is pickled by value for executors, so it must not import anything else from the package.
"""

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_BARE_VALUE = re.compile(
    r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|true|false|null"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_STRING, _BARE = "string", "bare"
_VALUE_TOKEN_KINDS = (_STRING, _BARE, *_CLOSING_BRACKETS)


def parse_marked_members(text: str, marker: str) -> list[tuple[str, str]] | None:
    """Return the top-level key-value pairs, or ``None`` unless ``text`` is one valid JSON object.

    Strings are prefixed with ``marker``, nested values are reduced to their opening bracket, and
    other values are returned verbatim.
    """
    tokens = []
    bracket_stack = []
    expected = ("{",)
    expects_key = False
    for kind, token in _tokenize(text, marker):
        if kind not in expected:
            return None
        if len(bracket_stack) == 1 and kind in _VALUE_TOKEN_KINDS:
            tokens.append(token)
        if kind in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[kind])
        elif kind in _CLOSING_BRACKETS.values():
            bracket_stack.pop()

        if kind in (",", *_CLOSING_BRACKETS):
            expects_key = bracket_stack[-1] == "}"
            expected = ((_STRING,) if expects_key else _VALUE_TOKEN_KINDS) + (
                (bracket_stack[-1],) if kind != "," else ()
            )
        elif kind == ":":
            expected = _VALUE_TOKEN_KINDS
        elif kind == _STRING and expects_key:
            expected, expects_key = (":",), False
        else:
            expected = (",", bracket_stack[-1]) if bracket_stack else ()
            expects_key = False
    return None if expected else list(zip(tokens[::2], tokens[1::2]))


def _tokenize(text: str, marker: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, text)`` per token. For punctuation or invalid input, both are the character."""
    decoder, position = json.JSONDecoder(), 0
    while (position := _WHITESPACE.match(text, position).end()) < len(text):
        if literal_match := _BARE_VALUE.match(text, position):
            yield _BARE, literal_match[0]
            position = literal_match.end()
        elif text[position] == '"':
            try:
                content, position = decoder.raw_decode(text, position)
            except ValueError:
                yield '"', '"'
                return
            yield _STRING, marker + content.encode(errors="replace").decode()
        else:
            yield text[position], text[position]
            position += 1
