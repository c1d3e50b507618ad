"""Strict JSON parser with no limit on document size, nesting depth or numeric precision.

This is a fallback for the rare documents that Spark's parser would reject or round. Values are
represented as spans of the source text and decoded lazily.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(
        [][{}:,]
      | "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
      | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+
      | true | false | null | \Z
    )""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_JSON_TYPE_BY_FIRST_CHAR = {
    "[": "array",
    "{": "object",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


@dataclass(frozen=True)
class JsonSpan:
    """A well-formed JSON value located at ``source[start:end]``."""

    source: str
    start: int
    end: int

    @classmethod
    def parse(cls, source: str) -> "JsonSpan | None":
        """Parse ``source`` as a single JSON value, returning None if it is malformed."""
        try:
            value = _scan_value(source, 0)
            return None if _read_token(source, value.end)[1] else value
        except ValueError:
            return None

    @property
    def text(self) -> str:
        """The raw source text of the value."""
        return self.source[self.start : self.end]

    @property
    def kind(self) -> str:
        """The JSON type: null, boolean, integer, float, string, array or object."""
        json_type = _JSON_TYPE_BY_FIRST_CHAR.get(self.source[self.start])
        return json_type or ("integer" if self.text.lstrip("-").isdigit() else "float")

    def children(self) -> Iterator["JsonSpan"]:
        """Yield an array's elements, or an object's alternating keys and values."""
        position = self.start + 1
        while (
            position < self.end and _read_token(self.source, position).end() < self.end
        ):
            child = _scan_value(self.source, position)
            yield child
            position = _read_token(self.source, child.end).end()

    @cached_property
    def members(self) -> dict[str, "JsonSpan"]:
        """Object members by key, keeping the last value for duplicates. Empty for non-objects."""
        child_iter = self.children() if self.kind == "object" else iter(())
        return {key.content(): value for key, value in zip(child_iter, child_iter)}

    def at(self, keys: Sequence[str]) -> "JsonSpan | None":
        """Return the value at a nested key path, or None if the path does not exist."""
        value = self
        for key in keys:
            value = value and value.members.get(key)
        return value

    def content(self) -> str | None:
        """Decode a string value, replacing unpaired surrogates with '?' as Spark does."""
        if self.kind != "string":
            return None
        return json.loads(self.text).encode(errors="replace").decode()

    def describe(self) -> dict[str, Any]:
        """Return the ``kind``, plus the ``text`` of a scalar or the string ``items`` of an array."""
        if self.kind == "array":
            return {
                "kind": "array",
                "items": [child.content() for child in self.children()],
            }
        text = self.content() if self.kind in ("string", "object") else self.text
        return {"kind": self.kind, "text": text}


def _scan_value(source: str, position: int) -> JsonSpan:
    """Validate the value at ``position`` and return its span. Uses a stack to avoid recursion."""
    token = _read_token(source, position)
    bracket_stack = []
    start = token.start(1)
    while True:
        if bracket_stack[-1:] == ["}"]:
            colon = _read_token(source, token.end())
            _require_valid_json(token[1].startswith('"') and colon[1] == ":")
            token = _read_token(source, colon.end())
        if token[1] in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token[1]])
            token = _read_token(source, token.end())
            if token[1] != bracket_stack[-1]:
                continue
            bracket_stack.pop()
        else:
            _require_valid_json(token[1] not in ("", "]", "}", ":", ","))
        while bracket_stack and (token := _read_token(source, token.end()))[1] != ",":
            _require_valid_json(token[1] == bracket_stack.pop())
        if not bracket_stack:
            return JsonSpan(source, start, token.end())
        token = _read_token(source, token.end())


def _read_token(source: str, position: int) -> re.Match:
    token = _TOKEN_PATTERN.match(source, position)
    _require_valid_json(token is not None)
    return token


def _require_valid_json(condition: bool) -> None:
    if not condition:
        raise ValueError("The text is not JSON")
