"""Document collections: DataFrames with ``doc_seq`` (cursor order) and ``doc_json`` (extended JSON)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import parse_iso_instant
from quayside.functions.json_values import (
    allow_duplicate_keys,
    as_string,
    get_nested_field,
    parse_object_as_array,
    within_limits,
)
from quayside.functions.text import decode
from quayside.operators.ordering import first_per_key, number_rows
from quayside.sources.listing import find_files
from quayside.sources.records import read_records


def read_json_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read exported JSON Lines files as a collection, ordered by file path and line number."""
    lines_df = read_records(find_files(spark, pattern), ["file_path"]).filter(
        "length(raw) > 0"
    )
    numbered_df = number_rows(lines_df, [], ["file_path", "record_no"])
    return numbered_df.select(
        F.col("_row_no").alias("doc_seq"), decode(F.col("raw")).alias("doc_json")
    )


def parse_documents(df: DataFrame) -> DataFrame:
    """Parse JSON objects into the variant column ``doc`` and flag their rows with ``is_document``.

    A document that exceeds Spark's parser limits fails only the jobs that evaluate its ``doc``.
    """
    allow_duplicate_keys(df.sparkSession)
    # Use a generator to parse once per row; Catalyst would inline a plain expression into every filter on it.
    parsed_df = df.select(
        "*",
        F.posexplode_outer(parse_object_as_array(F.col("doc_json"))).alias(
            "is_document", "doc"
        ),
    )
    is_document = F.col("is_document").isNotNull()
    return parsed_df.withColumns(
        {
            "is_document": is_document,
            "doc": F.when(is_document, within_limits(F.col("doc"))),
        }
    )


def documents(df: DataFrame) -> DataFrame:
    """Return the rows that contain a JSON object, parsed into the variant column ``doc``."""
    return parse_documents(df).filter("is_document").drop("is_document")


def filter_non_documents(df: DataFrame) -> DataFrame:
    return parse_documents(df).filter("NOT is_document").select(*df.columns)


def extract_object_id(*path: str) -> Column:
    """Return the ``$oid`` string at the given path in ``doc``."""
    return as_string(get_nested_field(F.col("doc"), *path, "$oid"))


def extract_timestamp(*path: str) -> Column:
    """Return the ``$date`` at the given path in ``doc`` as a UTC timestamp, or null if it is invalid."""
    return parse_iso_instant(
        get_nested_field(F.col("doc"), *path, "$date").try_cast("string")
    )


def get_latest_documents(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``doc_id`` and the given ``doc`` expressions for the latest version of each document with an ID."""
    keyed_df = documents(df).select(
        extract_object_id("_id").alias("doc_id"), "doc_seq", *columns
    )
    return first_per_key(
        keyed_df.filter("doc_id IS NOT NULL"), ["doc_id"], [F.desc("doc_seq")]
    ).drop("doc_seq")
