"""Strictly typed JSON access via Spark's variant type: ``"7"`` is not a number, and ``7`` is not a string."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayside.functions.binding import let

# Spark's parser limits nesting to 1,000 levels and numbers to 1,000 digits; key and string limits are much higher.
_MIN_OVER_LIMIT_LENGTH = 1000
_END_MARKER = uuid.uuid4().hex

# JSON grammar, with ``\x01`` as the placeholder for a string and ``\x02`` for any other value.
_STRING_PATTERN = r'''"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'''
_SCALAR_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_FLAT_CONTAINER_PATTERN = r"\{(?:\x01:[\x01\x02](?:,\x01:[\x01\x02])*+)?\}|\[(?:[\x01\x02](?:,[\x01\x02])*+)?\]"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key, as most JSON parsers do. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_within_limits(text: Column) -> Column:
    """Parse JSON wrapped in an array with a sentinel, to detect trailing content that Spark's parser would ignore."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))

    def unwrap_single_value(items: Column) -> Column:
        return F.when(
            F.try_variant_get(items, "$[1]", "string") == _END_MARKER,
            F.variant_get(items, "$[0]", "variant"),
        )

    return let(wrapped, unwrap_single_value)


def _is_json(text: Column) -> Column:
    """Validate JSON of any size and depth by collapsing its innermost objects and arrays until one value remains."""

    def collapse_innermost(acc: Column, _: Column) -> Column:
        return F.when(
            acc.rlike(_FLAT_CONTAINER_PATTERN),
            F.regexp_replace(acc, _FLAT_CONTAINER_PATTERN, "\x02"),
        ).when(acc == "\x02", acc)

    tokens = F.regexp_replace(
        F.regexp_replace(text, _STRING_PATTERN, "\x01"), _SCALAR_PATTERN, "\x02"
    )
    passes = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"[\]}]")))
    return ~text.rlike(r"[\x01\x02]") & (
        F.aggregate(passes, F.translate(tokens, " \t\r\n", ""), collapse_innermost)
        == "\x02"
    )


def parse_object_as_array(text: Column) -> Column:
    """Return a single-element variant array if the text is exactly one JSON object, otherwise null.

    The element is null if the object is valid but exceeds Spark's parser limits; see :func:`within_limits`.
    """

    def wrap_if_valid(parsed: Column) -> Column:
        is_oversized = (F.octet_length(text) >= _MIN_OVER_LIMIT_LENGTH) & _is_json(text)
        return F.when(parsed.isNotNull() | is_oversized, F.array(parsed))

    return F.when(
        text.rlike(r"\A[ \t\r\n]*\{"), let(_parse_within_limits(text), wrap_if_valid)
    )


def within_limits(parsed: Column) -> Column:
    """Raise an error if a valid object exceeded Spark's parser limits, so it is not mistaken for malformed JSON."""
    return F.coalesce(
        parsed,
        F.raise_error(
            F.lit("a valid JSON object exceeds the limits of Spark's parser")
        ),
    )


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object, returning null for any other input."""
    return F.transform(parse_object_as_array(text), within_limits)[0]


def get_nested_field(value: Column, *keys: str) -> Column:
    """Return the value at a nested key path, or null if any key is missing."""
    json_path = "".join(f'["{key}"]' if "'" in key else f"['{key}']" for key in keys)
    return F.try_variant_get(value, f"${json_path}", "variant")


def _cast_if_type(value: Column, type_pattern: str, type_name: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(rf"\A(?:{type_pattern})"),
        value.try_cast(type_name),
    )


def as_string(value: Column) -> Column:
    """Extract a JSON string. Other types return null because only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def as_boolean(value: Column) -> Column:
    return _cast_if_type(value, "BOOLEAN", "boolean")


def as_integer(value: Column) -> Column:
    """Extract a JSON number that has no decimal point or exponent and fits in 64 bits."""
    return _cast_if_type(value, "BIGINT", "bigint")


def as_number(value: Column, type_name: str) -> Column:
    """Extract any JSON number that fits the target type. Excess decimal places are rounded half up."""
    return _cast_if_type(value, "BIGINT|DECIMAL|DOUBLE", type_name)
