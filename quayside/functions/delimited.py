"""Column expressions for serializing and parsing delimited records.

Downstream consumers compare these files byte for byte, and Spark's CSV writer has its own handling of
backslashes, booleans, empty strings and embedded line breaks. These expressions follow
Python's ``csv`` module instead.
"""

import codecs
import csv
import dataclasses
import io
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import ConfigError
from quayside.functions.dates import format_timestamp
from quayside.functions.text import replace
from quayside.operators.per_row import apply_values

QUOTING_MODES = {
    "minimal": csv.QUOTE_MINIMAL,
    "all": csv.QUOTE_ALL,
    "nonnumeric": csv.QUOTE_NONNUMERIC,
    "none": csv.QUOTE_NONE,
}


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    return F.col(quote_identifier(name))


def _format_double(number: Column) -> Column:
    """Format a double as its shortest round-trip string. Runs in Python because Java 17 differs for some values."""
    return apply_values(
        lambda value: None if value is None else repr(value), "string", number
    )


def _format_cell(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType | FloatType):
        return _format_double(value.cast("double"))
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return format_timestamp(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(value)
    return value.cast("string")


def _escape_regex(characters: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)


@dataclasses.dataclass(frozen=True)
class Dialect:
    """Format options for delimited records. Quote and escape characters inside a field are doubled."""

    delimiter: str = ","
    quote: str = '"'
    quoting: str = "minimal"
    escape: str | None = None
    header: bool = True
    encoding: str = "utf-8"
    line_end: str = "\r\n"

    def __post_init__(self):
        chars = [self.delimiter, self.quote] + (
            [] if self.escape is None else [self.escape]
        )
        if len(set(chars)) < len(chars) or any(
            len(char) != 1 or char.isalnum() or char in "\r\n" for char in chars
        ):
            raise ConfigError(
                "delimiter, quote and escape must be different single signs"
            )
        if self.quoting not in QUOTING_MODES:
            raise ConfigError(
                f"quoting must be one of {', '.join(QUOTING_MODES)}, not {self.quoting!r}"
            )
        try:
            codecs.lookup(self.encoding)
        except LookupError:
            raise ConfigError(f"unknown encoding {self.encoding!r}") from None

    def record(self, schema: StructType) -> Column:
        """Serialize the schema's columns as one record, without a line terminator. Nulls become empty strings."""
        return self._joined(
            F.array(
                *(
                    self._field(column_named(field.name), field.dataType)
                    for field in schema
                )
            )
        )

    def record_of_texts(self, values: Column) -> Column:
        """Serialize an array of strings as one record, without a line terminator."""
        return self._joined(F.transform(values, self._protected))

    def header_line(self, names: Sequence[str]) -> str:
        """Return the header with its line terminator, or an empty string if the dialect has no header."""
        line = io.StringIO()
        if self.header and names:
            options = {
                "delimiter": self.delimiter,
                "quotechar": self.quote,
                "escapechar": self.escape,
            }
            csv.writer(
                line,
                quoting=QUOTING_MODES[self.quoting],
                lineterminator=self.line_end,
                **options,
            ).writerow(names)
        return line.getvalue()

    def split(self, record: Column) -> Column:
        """Split a record on unquoted delimiters. Fields keep their quotes."""
        pattern = f"{_escape_regex(self.delimiter)}({self._field_pattern})"
        return F.regexp_extract_all(
            F.concat(F.lit(self.delimiter), record), F.lit(pattern)
        )

    def unquote(self, field: Column) -> Column:
        """Strip a field's enclosing quotes and unescape doubled quote and escape characters."""
        quote = _escape_regex(self.quote)
        text = F.regexp_replace(field, rf"(?s)\A{quote}(.*){quote}\z", "$1")
        text = replace(text, self.quote * 2, self.quote)
        return replace(text, self.escape * 2, self.escape) if self.escape else text

    def field_at(self, record: Column, index: int) -> Column:
        """Extract the field at a zero-based index without parsing the rest of the record."""
        pattern = rf"\A(?:{self._field_pattern}{_escape_regex(self.delimiter)}){{{index}}}({self._field_pattern})"
        return self.unquote(F.regexp_extract(record, pattern, 1))

    @property
    def _special(self) -> str:
        return self.delimiter + self.quote + "\r\n"

    @property
    def _field_pattern(self) -> str:
        delimiter = _escape_regex(self.delimiter)
        quote = _escape_regex(self.quote)
        return f"(?:[^{delimiter}{quote}]++|{quote}[^{quote}]*+{quote}?+)*+"

    def _enclosed(self, text: Column) -> Column:
        quote = F.lit(self.quote)
        return F.concat(quote, text, quote)

    def _joined(self, fields: Column) -> Column:
        """Join escaped fields. When every field is quoted, it is cheapest to add the quotes to the separator."""
        if self.quoting == "all":
            return self._enclosed(
                F.array_join(fields, self.quote + self.delimiter + self.quote, "")
            )
        record = F.array_join(
            fields,
            self.delimiter,
            self.quote * 2 if self.quoting == "nonnumeric" else "",
        )
        # Quote a single empty field; otherwise it would be a blank line, which readers skip.
        return (
            F.regexp_replace(record, r"\A\z", f"\\{self.quote}" * 2)
            if self.quoting == "minimal"
            else record
        )

    def _protected(self, text: Column) -> Column:
        special_pattern = f"[{_escape_regex(self._special)}]"
        if self.escape:
            text = replace(text, self.escape, self.escape * 2)
        if self.quoting == "none":
            if self.escape:
                return F.regexp_replace(text, special_pattern, f"\\{self.escape}$0")
            error = F.raise_error(
                F.lit(
                    "a field needs quotes or an escape character, and the dialect has neither"
                )
            )
            return F.when(text.rlike(special_pattern), error).otherwise(text)
        escaped = replace(text, self.quote, self.quote * 2)
        if self.quoting == "minimal":
            return F.when(
                text.rlike(special_pattern), self._enclosed(escaped)
            ).otherwise(text)
        return escaped if self.quoting == "all" else self._enclosed(escaped)

    def _field(self, value: Column, data_type: DataType) -> Column:
        is_numeric = isinstance(data_type, NumericType | BooleanType)
        is_temporal = isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        if self.quoting == "nonnumeric" and is_numeric:
            return dataclasses.replace(self, quoting="minimal")._field(value, data_type)
        can_skip_escaping = (is_numeric or is_temporal) and set("+-.: ").isdisjoint(
            self._special + (self.escape or "")
        )
        text = _format_cell(value, data_type)
        return (
            text
            if can_skip_escaping and self.quoting != "nonnumeric"
            else self._protected(text)
        )


QUOTED_PIPE_DIALECT = Dialect(delimiter="|", quoting="all", escape="\\")
PLAIN_PIPE_DIALECT = Dialect(delimiter="|")
