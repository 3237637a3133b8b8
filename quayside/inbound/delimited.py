"""Validation and schema-based parsing of landed delimited files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.cluster import pin
from quayside.functions.delimited import QUOTED_PIPE_DIALECT, Dialect
from quayside.functions.text import decode, empty_to_null, trim
from quayside.functions.typed import parse_value
from quayside.operators.per_row import flat_map_rows
from quayside.sources.records import (
    iter_records,
    read_records,
    with_record_at,
    with_record_count,
)

BYTE_ORDER_MARK = "\ufeff"


def check_files(
    files: DataFrame, expected_header: Sequence[str], column: str, delimiter: str = "|"
) -> DataFrame:
    """Return ``header_ok``, ``row_count`` (header included) and a column's ``first_value`` for each unquoted file.

    The column is located using the file's own header, so it is found even if the columns are out of order.
    """

    def read_first_lines(path, size):
        lines = iter_records(path, size)
        yield next(lines, None), next(filter(None, lines), None)

    counted = with_record_count(
        files.select("file_path", "path", "size_bytes"), header_records=0
    )
    first_lines = flat_map_rows(
        counted,
        read_first_lines,
        ["path", "size_bytes"],
        "header binary, first_line binary",
    ).withColumns(
        {line_col: decode(F.col(line_col)) for line_col in ("header", "first_line")}
    )
    names, fields = (
        F.split(line_col, re.escape(delimiter)) for line_col in ("header", "first_line")
    )
    position_from_end = F.array_position(F.reverse(names), column).cast("int")
    return first_lines.select(
        "file_path",
        F.col("header").eqNullSafe(delimiter.join(expected_header)).alias("header_ok"),
        F.col("record_count").alias("row_count"),
        F.when(
            position_from_end > 0, F.get(fields, F.size(names) - position_from_end)
        ).alias("first_value"),
    )


def _apply_schema(
    records: DataFrame,
    schema: StructType,
    fields: Column,
    clean_field,
    error_status: Column,
    *extra_cols: str,
) -> DataFrame:
    """Parse ``fields`` using a schema. A non-null ``error_status`` overrides ``status``; only ``ok`` rows keep values."""
    split_records = records.select(
        "file_path",
        "record_no",
        "text",
        *extra_cols,
        error_status.alias("fault"),
        fields.alias("fields"),
    )
    cleaned = split_records.withColumns(
        {
            f"_{name}": clean_field(F.get("fields", index))
            for index, name in enumerate(schema.names)
        }
    )
    parsed = cleaned.withColumns(
        {
            field.name: parse_value(
                empty_to_null(F.col(f"_{field.name}")), field.dataType
            )
            for field in schema
        }
    )
    parse_failed = " OR ".join(
        f"(`_{name}` <> '' AND `{name}` IS NULL)" for name in schema.names
    )
    status = F.expr(f"""CASE WHEN fault IS NOT NULL THEN fault
                             WHEN size(fields) <> {len(schema)} THEN 'bad_field_count'
                             WHEN {parse_failed} THEN 'bad_value'
                             ELSE 'ok' END""")
    is_ok = F.col("status") == "ok"
    return parsed.withColumn("status", status).select(
        "file_path",
        "record_no",
        *(F.when(is_ok, F.col(name)).alias(name) for name in schema.names),
        "status",
        F.when(~is_ok, F.col("text")).alias("text"),
        *extra_cols,
    )


def parse_plain_files(
    files: DataFrame, schema: StructType, delimiter: str = "|"
) -> DataFrame:
    """Parse the non-empty data lines of unquoted files into typed columns; rejected lines keep their ``text``.

    Headers are validated up front and the result is attached to each file's byte ranges, to avoid shuffling lines.
    """
    header = delimiter.join(schema.names)
    header_ok = decode(F.col("raw")).isin(header, BYTE_ORDER_MARK + header)
    checked_files = pin(
        with_record_at(files, 1).withColumn("header_ok", header_ok).drop("raw")
    )
    lines = read_records(checked_files, ["file_path", "header_ok"]).filter(
        "record_no > 1 AND length(raw) > 0"
    )
    return _apply_schema(
        lines.withColumn("text", decode(F.col("raw"))),
        schema,
        F.split("text", re.escape(delimiter)),
        lambda field: trim(field, " "),
        F.when(~F.col("header_ok"), "bad_header"),
    )


def parse_quoted_files(
    files: DataFrame, schema: StructType, dialect: Dialect = QUOTED_PIPE_DIALECT
) -> DataFrame:
    """Parse quoted files into typed columns. Fields may contain delimiters and line breaks.

    Records that are too long to read (e.g. after an unbalanced quote) are rejected. Instead of ``text`` they have
    ``oversized``, which holds the file's ``path`` and the record's ``begin`` and ``end`` byte offsets.
    """
    records = read_records(
        files, ["file_path"], dialect.quote, oversized_as_null=True
    ).select(
        "file_path",
        (F.col("record_no") - int(dialect.header)).alias("record_no"),
        decode(F.col("raw"), dialect.encoding).alias("text"),
        "oversized",
    )
    oversized_status = F.when(F.col("text").isNull(), "bad_field_count")
    fields = dialect.split(F.col("text"))
    return _apply_schema(
        records.filter("record_no > 0"),
        schema,
        fields,
        dialect.unquote,
        oversized_status,
        "oversized",
    )
