"""Strict parsing, decoding and masking of text."""

import codecs
import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.errors import ConfigError

REPLACEMENT_CHAR = "\ufffd"


def full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def trim(text: Column, characters: str = " \t") -> Column:
    return F.btrim(text, F.lit(characters))


def trim_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def replace(text: Column | str, old: str, new: Column | str) -> Column:
    """Replace a literal substring. A string passed as ``new`` is also a literal, not a column name."""
    return F.replace(text, F.lit(old), F.lit(new))


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse digits with an optional sign, returning null for invalid input or on overflow."""
    return F.when(full_match(text, r"[+-]?\d+"), text.try_cast(type_name))


def decode(raw: Column, charset: str = "utf-8") -> Column:
    """Decode UTF-8 or any single-byte character set; undefined bytes become U+FFFD.

    Spark supports few character sets. Latin-1 preserves every byte, so single-byte encodings are
    decoded as Latin-1 and then mapped through a translation table.
    """
    codec = codecs.lookup(charset)
    if codec.name == "utf-8":
        return F.make_valid_utf8(raw.cast("string"))
    char_map = {
        chr(byte): codec.incrementaldecoder("replace").decode(bytes([byte]))
        for byte in range(256)
    }
    if not all(char_map.values()):
        raise ConfigError(f"{charset} is neither UTF-8 nor a single-byte character set")
    remapped = {
        source: target for source, target in char_map.items() if source != target
    }
    latin1_text = F.decode(raw, "ISO-8859-1")
    translated = (
        F.translate(latin1_text, "".join(remapped), "".join(remapped.values()))
        if remapped
        else latin1_text
    )
    if any(map(str.isascii, remapped)):
        return translated
    # Fast path: decoding is slow, and most text is plain ASCII (valid UTF-8 with one byte per character).
    utf8_text = raw.cast("string")
    return F.when(
        F.is_valid_utf8(utf8_text) & (F.length(utf8_text) == F.length(raw)), utf8_text
    ).otherwise(translated)


def decode_base64(encoded: Column) -> Column:
    """Decode base64 to a string and trim surrounding whitespace. Returns null for invalid base64."""
    return trim_white_space(decode(F.try_to_binary(encoded, F.lit("base64"))))


def pad_zeros(text: Column, width: int) -> Column:
    """Left-pad with zeros without truncating. Spaces are also replaced with zeros."""
    return F.translate(
        F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0"), " ", "0"
    )


def mask(text: Column, pattern: str) -> Column:
    """Apply a mask: ``%`` keeps the next character, ``*`` masks it, and other characters are inserted literally."""
    parts, position = [], 1
    for symbol, group in itertools.groupby(pattern):
        length = len(list(group))
        parts.append(
            F.substring(text, position, length)
            if symbol == "%"
            else F.lit(symbol * length)
        )
        if symbol in "%*":
            position += length
    return F.when(text.isNotNull(), F.concat(*parts))


def concat_sorted(names: Column | str) -> Column:
    """Aggregate names into a comma-separated string, sorted by code point."""
    return F.array_join(F.sort_array(F.collect_list(names)), ",")
