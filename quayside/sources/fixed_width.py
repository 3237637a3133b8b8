"""Parse fixed-width files using a declared layout."""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

from quayside.errors import ConfigError
from quayside.functions.dates import parse_compact_date
from quayside.functions.text import decode, trim
from quayside.functions.typed import parse_value
from quayside.sources.records import read_records

# Strings that pandas and spreadsheet programs use for missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Field:
    """A field of ``size`` characters at the 1-based ``offset``. Dates use YYYYMMDD; booleans use Y or N."""

    name: str
    offset: int
    size: int
    type: str = "string"

    def __post_init__(self):
        if self.offset < 1 or self.size < 1:
            raise ConfigError(f"offset and size of {self.name} must be at least 1")

    def text(self, line: Column, charset: str) -> Column:
        """Extract and decode the field from a line's bytes. A short line gives a truncated or empty value."""
        if codecs.lookup(charset).name == "utf-8":
            return F.substring(decode(line), self.offset, self.size)
        return decode(F.substring(line, self.offset, self.size), charset)

    def value(self, text: Column) -> Column:
        data_type = DataType.fromDDL(self.type)
        if isinstance(data_type, BooleanType):
            return F.when(text.isin("Y", "N"), text == "Y")
        return parse_value(text, data_type, parse_compact_date)


@dataclass(frozen=True)
class Layout:
    """The fields of a fixed-width file and the number of header and footer lines to skip.

    With ``crlf``, a carriage return before the line feed is treated as part of the line terminator.
    """

    fields: tuple[Field, ...]
    charset: str = "utf-8"
    header_lines: int = 0
    footer_lines: int = 0
    missing_words: tuple[str, ...] = NULL_MARKERS
    crlf: bool = False

    def _used_bytes(self) -> range:
        """Return the byte range of a line that can contain fields, allowing up to four bytes per UTF-8 character."""
        end = max(field.offset + field.size - 1 for field in self.fields)
        if codecs.lookup(self.charset).name == "utf-8":
            return range(4 * end)
        return range(min(field.offset for field in self.fields) - 1, end)

    def read(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Parse the listed files into the ``keep`` columns, ``line_no``, the typed fields and ``bad_fields``.

        Fields are trimmed. Empty strings and null markers become null. Values that fail to parse
        also become null and are counted in ``bad_fields``. Lines are never shuffled.
        """
        byte_range = self._used_bytes()
        lines_df = read_records(files, keep, strip_cr=self.crlf, part=byte_range).where(
            (F.col("record_no") > self.header_lines)
            & (F.col("records_after") >= self.footer_lines)
        )
        shifted_fields = (
            replace(field, offset=field.offset - byte_range.start)
            for field in self.fields
        )
        extracted_df = lines_df.select(
            *keep,
            F.col("record_no").alias("line_no"),
            *(
                trim(field.text(F.col("raw"), self.charset)).alias(field.name)
                for field in shifted_fields
            ),
        )
        columns = {field: F.col(field.name) for field in self.fields}
        null_markers = F.lit(["", *self.missing_words])
        normalized_df = extracted_df.withColumns(
            {
                field.name: F.when(~F.array_contains(null_markers, text), text)
                for field, text in columns.items()
            }
        )
        # Count parse failures: fields that are non-null before type conversion but null after it.
        non_null_count = reduce(
            add, (column.isNotNull().cast("int") for column in columns.values())
        )
        typed_df = normalized_df.withColumn("bad_fields", non_null_count).withColumns(
            {field.name: field.value(text) for field, text in columns.items()}
        )
        return typed_df.withColumn("bad_fields", F.col("bad_fields") - non_null_count)
