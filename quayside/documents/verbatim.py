"""Column functions for JSON that preserve key order and the exact text of numbers.

``from_json`` preserves key order, but reformats numbers and cannot distinguish the string ``"[]"`` from an array.
To avoid this, every string, number and null is encoded before parsing: ``"a"`` becomes ``":a"`` and ``1.50``
becomes ``"1.50:"``. Values are parsed and built in this encoding, where SQL null means the value is missing.
Individual values match the output of ``from_json``: encoded scalars are unquoted, and anything else is JSON text.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.binding import let

_STRICT_OPTIONS = {"mode": "FAILFAST"}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def encode_json(text: Column) -> Column:
    """Encode the strings, numbers and nulls in a valid JSON object or array."""
    return F.regexp_replace(
        text, rf'"({_STRING_CONTENT_PATTERN})"|(-?\d[\d.eE+-]*+|null)', '"$2:$1"'
    )


def decode_json(encoded: Column) -> Column:
    return F.regexp_replace(
        encoded, rf'("):({_STRING_CONTENT_PATTERN}")|"([^":]++):"', "$1$2$3"
    )


def json_literal(text: str) -> Column:
    """Parse literal JSON text into an encoded value."""
    return elements(encode_json(F.lit(f"[{text}]")))[0]


def _as_json(value: Column) -> Column:
    quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    return F.when(value.startswith(":") | value.endswith(":"), quoted).otherwise(value)


def select_members(value: Column, names: Collection[str]) -> Column:
    """Parse the named members for :func:`get_member`; null for non-objects. Duplicate keys use the last value."""
    schema = StructType(
        [StructField(f":{name}", StringType()) for name in dict.fromkeys(names)]
    )
    return F.from_json(F.when(value.rlike(r"\A\s*\{"), value), schema, _STRICT_OPTIONS)


def get_member(members: Column, name: str) -> Column:
    return members.getField(f":{name}")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return F.from_json(
        F.when(value.startswith("["), value), "array<string>", _STRICT_OPTIONS
    )


def string_or_null(value: Column) -> Column:
    return let(value, lambda encoded: F.when(encoded.startswith(":"), encoded))


def build_array(values: Column) -> Column:
    """Build a JSON array, skipping SQL nulls."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(values, _as_json), ","), F.lit("]")
    )


def build_object(fields: Mapping[str, Column], base: Column | None = None) -> Column:
    """Build a JSON object by appending ``fields`` to ``base``. A SQL null field drops that key from the result.

    A key present in both is written twice, so parsers keep its original position and use the new value.
    """

    def format_member(key: Column, value: Column) -> Column:
        return F.concat(_as_json(key), F.lit(":"), _as_json(value))

    members = [
        format_member(F.lit(f":{name}"), value) for name, value in fields.items()
    ]
    if base is not None:
        drop_keys = F.array_compact(
            F.array(
                *(F.when(value.isNull(), f":{name}") for name, value in fields.items())
            )
        )
        entries = F.map_entries(
            F.from_json(base, "map<string, string>", _STRICT_OPTIONS)
        )
        retained = F.filter(
            entries,
            lambda entry: ~F.array_contains(
                drop_keys.cast("array<string>"), entry["key"]
            ),
        )
        members.insert(
            0,
            F.transform(
                retained, lambda entry: format_member(entry["key"], entry["value"])
            ),
        )
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
