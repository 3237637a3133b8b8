"""File-level validation and delivery-level encoding conversion for stored card lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cards import layout
from quayside.cards.layout import (
    CHARSET,
    DELIVERY_COLUMNS,
    FILE,
    TRAILER_COUNT,
    starts_with,
)
from quayside.cluster import pin
from quayside.functions.paths import safe_join, segment
from quayside.functions.text import REPLACEMENT_CHAR, decode, replace, full_match
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import number_rows
from quayside.sinks.parts import LINES, write_parts


def check_trailers(lines_df: DataFrame) -> DataFrame:
    """Validate that each file has a header, a trailer and the detail line count declared in the trailer."""
    is_header, is_detail, is_trailer = map(
        starts_with, (layout.HEADER, layout.DETAIL, layout.TRAILER)
    )
    digits = TRAILER_COUNT.text(F.col("raw_bytes"), "latin-1")
    declared_count = F.when(
        is_trailer & full_match(digits, rf"\d{{{TRAILER_COUNT.size}}}"),
        digits.try_cast("bigint"),
    )
    file_stats_df = lines_df.groupBy(*FILE).agg(
        F.min_by(is_header, "line_no").alias("has_header"),
        F.count_if(is_detail).alias("detail_count"),
        F.count_if(~(is_header | is_detail | is_trailer)).alias("other_count"),
        F.max_by(declared_count, "line_no").alias("declared_count"),
    )
    return file_stats_df.selectExpr(
        "*",
        """CASE WHEN NOT has_header THEN 'no_header'
                WHEN declared_count IS NULL THEN 'no_trailer'
                WHEN declared_count <> detail_count THEN 'mismatch'
                WHEN other_count > 0 THEN 'stray_lines'
                ELSE 'ok' END AS verdict""",
    )


def convert_to_utf8(
    lines_df: DataFrame, output_dir: str, charset: str = CHARSET
) -> DataFrame:
    """Concatenate each delivery's files, minus their first and last lines, into one UTF-8 file in ``output_dir``."""
    bounds_df = pin(
        lines_df.groupBy(*FILE).agg(
            F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
        )
    )
    body_df = lookup_join(lines_df, bounds_df, FILE, "inner").filter(
        "line_no > first_line AND line_no < last_line"
    )
    numbered_df = number_rows(
        body_df.drop("first_line", "last_line"),
        DELIVERY_COLUMNS,
        ["file_no", "line_no"],
    )
    decoded_df = numbered_df.withColumn("text", decode(F.col("raw_bytes"), charset))

    path = safe_join(
        output_dir, segment(F.concat(layout.delivery_name(), F.lit(".txt")))
    )
    files_df = write_parts(
        decoded_df, DELIVERY_COLUMNS, path, F.col("text"), LINES, expected=bounds_df
    )
    non_ascii_df = decoded_df.filter("octet_length(text) > length(raw_bytes)").select(
        *DELIVERY_COLUMNS, F.regexp_replace("text", r"\p{ASCII}+", "").alias("foreign")
    )
    char_counts_df = non_ascii_df.groupBy(*DELIVERY_COLUMNS).agg(
        F.sum(F.length("foreign")).alias("non_ascii_chars"),
        F.sum(
            F.length("foreign") - F.length(replace("foreign", REPLACEMENT_CHAR, ""))
        ).alias("replaced_chars"),
    )
    return (
        files_df.join(char_counts_df, DELIVERY_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *DELIVERY_COLUMNS,
            "record_count AS line_count",
            "non_ascii_chars",
            "replaced_chars",
            "size_bytes",
            "sha256",
        )
    )
