"""Per-document operations that Spark's built-in JSON functions do not support.

Spark sorts keys, reformats numbers and cannot traverse arbitrarily nested values. Extracts must
preserve the original key order and number formatting, so these helpers run in Arrow batches.
"""

import base64
import json
import re
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from quayside.functions.dates import ISO_INSTANT_PATTERN

# Keys that identify a database type in extended JSON, in order of precedence.
TYPE_KEYS = ("$ref", "$oid", "$date", "$timestamp", "$binary")

_INSTANT_PATTERN = re.compile(ISO_INSTANT_PATTERN)
_SURROGATE = re.compile("[\ud800-\udfff]")


@dataclass(slots=True)
class Number:
    """A JSON number that preserves its source text."""

    text: str


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number)
_NUMBER_MARKER = uuid.uuid4().hex
_ENCODER = json.JSONEncoder(
    ensure_ascii=False,
    check_circular=False,
    separators=(",", ":"),
    default=lambda number: _NUMBER_MARKER + number.text + _NUMBER_MARKER,
)
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    Number: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def load(text: str):
    return _DECODER.decode(text)


def _replace_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON escapes allow them, but UTF-8 cannot encode them."""
    return text if text.isascii() else _SURROGATE.sub("\ufffd", text)


def to_compact_json(value) -> str:
    """Serialize a value as compact JSON. Numbers pass through the encoder as marker-wrapped strings."""
    return _replace_surrogates(
        _ENCODER.encode(value)
        .replace(f'"{_NUMBER_MARKER}', "")
        .replace(f'{_NUMBER_MARKER}"', "")
    )


def _format_instant(text: str, separator: str) -> str | None:
    try:
        return (
            datetime.fromisoformat(text[:-1]).isoformat(separator)
            if _INSTANT_PATTERN.fullmatch(text)
            else None
        )
    except ValueError:
        return None


def _unwrap_extended_json(value: dict):
    """Convert an extended JSON value to text. Other objects and malformed values are returned unchanged."""
    match value:
        case {"$ref": _, "$id": Number(number)}:
            return {**value, "$id": number}
        case _ if len(value) != 1:
            return value
        case {"$oid": str(text)}:
            return text
        case {"$date": str(text)}:
            return _format_instant(text, "T") or value
        case {"$timestamp": {"t": Number(seconds), "i": Number(increment)}}:
            return f"Timestamp({seconds}, {increment})"
        case {"$binary": {"base64": str(encoded)}}:
            try:
                return base64.b64decode(encoded).decode(errors="ignore")
            except ValueError:
                return value
    return value


_PLAIN_DECODER = json.JSONDecoder(
    parse_int=Number, parse_float=Number, object_hook=_unwrap_extended_json
)


def plain_json(text: str) -> str:
    """Convert a document to plain JSON, unwrapping extended JSON types at any depth."""
    return to_compact_json(_PLAIN_DECODER.decode(text))


def _format_cell(value) -> str:
    match value:
        case None:
            return ""
        case bool() | str():
            return _replace_surrogates(str(value))
        case {"$oid": str(text)} if len(value) == 1:
            return _replace_surrogates(text)
        case {"$date": str(text)} if len(value) == 1:
            return _format_instant(text, " ") or to_compact_json(value)
    return to_compact_json(value)


def cells(text: str, field_names: Sequence[str]) -> list[str]:
    """Return the given top-level fields as strings, unwrapping ``$oid`` and ``$date`` values."""
    document = load(text)
    return [_format_cell(document.get(name)) for name in field_names]


def _members(pointer: str, value: dict) -> list[tuple[str, object]]:
    return [
        (f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}", item)
        for key, item in value.items()
    ]


def instant_fields(text: str) -> list[tuple[str, str]]:
    """Return the JSON Pointer and value of each object field that matches the ISO instant pattern."""
    matches, stack = [], _members("", load(text))
    while stack:
        pointer, value = stack.pop()
        if type(value) is dict:
            stack += _members(pointer, value)
        elif type(value) is list:
            stack += [
                (f"{pointer}/{index}", item)
                for index, item in enumerate(value)
                if type(item) is dict
            ]
        elif type(value) is str and _INSTANT_PATTERN.fullmatch(value):
            matches.append((_replace_surrogates(pointer), value))
    return matches


def path_types(text: str) -> list[tuple[str, str, int]]:
    """Count a document's values by path and type. Array indices become ``*``; extended JSON values are leaves."""
    counts = Counter()
    stack = _members("", load(text))
    while stack:
        pointer, value = stack.pop()
        value_type = _TYPE_NAMES[type(value)]
        if value_type == "object":
            value_type = next(
                (key[1:] for key in TYPE_KEYS if key in value), value_type
            )
        if value_type == "object":
            stack += _members(pointer, value)
        elif value_type == "array":
            stack += [(f"{pointer}/*", item) for item in value]
        counts[pointer, value_type] += 1
    return [
        (_replace_surrogates(pointer), value_type, count)
        for (pointer, value_type), count in counts.items()
    ]
