"""Collection profiling: fields, value types, timestamps and daily counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.documents import values
from quayside.documents.collection import parse_documents, documents, extract_timestamp
from quayside.functions.dates import parse_iso_instant
from quayside.functions.json_values import within_limits
from quayside.operators.ordering import number_rows
from quayside.operators.per_row import apply_values


def _top_level_fields(docs_df: DataFrame, *columns) -> DataFrame:
    keys = F.posexplode(F.array_distinct(within_limits(F.json_object_keys("doc_json"))))
    return docs_df.select("doc_seq", keys.alias("place", "field_name"), *columns)


_FIRST_SEEN = "min(struct(doc_seq, place)) AS first_seen"


def field_names(docs_df: DataFrame) -> list[str]:
    """Return the top-level field names in first-seen order, for use as the extract header."""
    fields_df = (
        _top_level_fields(docs_df).groupBy("field_name").agg(F.expr(_FIRST_SEEN))
    )
    return fields_df.selectExpr(
        "sort_array(collect_list(struct(first_seen, field_name))).field_name"
    ).first()[0]


def field_order(df: DataFrame) -> DataFrame:
    """Number the top-level fields in first-seen order, and count the occurrences and nulls of each."""
    null_fields_expr = "map_keys(map_filter(CAST(doc AS map<string, variant>), (name, value) -> is_variant_null(value)))"
    fields_df = (
        _top_level_fields(
            documents(df).withColumn("null_fields", F.expr(null_fields_expr)),
            "null_fields",
        )
        .groupBy("field_name")
        .agg(
            F.expr(_FIRST_SEEN),
            F.count("*").alias("doc_count"),
            F.count_if(F.array_contains("null_fields", F.col("field_name"))).alias(
                "null_count"
            ),
        )
    )
    return number_rows(fields_df, [], ["first_seen"]).selectExpr(
        "field_name",
        "CAST(_row_no AS int) AS column_no",
        "first_seen.doc_seq AS first_doc_seq",
        "doc_count",
        "null_count",
    )


def extract_iso_timestamps(df: DataFrame) -> DataFrame:
    """Parse ISO-8601 UTC strings in object fields at any depth into timestamps, each with its JSON Pointer."""
    timestamp_fields = apply_values(
        values.instant_fields,
        "array<struct<field_path: string, text: string>>",
        "doc_json",
    )
    candidates_df = (
        documents(df)
        .select("doc_seq", timestamp_fields.alias("found"))
        .select("doc_seq", F.inline("found"))
    )
    timestamps_df = candidates_df.select(
        "doc_seq", "field_path", parse_iso_instant(F.col("text")).alias("value_utc")
    )
    return timestamps_df.filter("value_utc IS NOT NULL")


def detect_schema_drift(df: DataFrame) -> DataFrame:
    """List the types observed at each field path, with the first and last occurrence of each type."""
    path_types = apply_values(
        values.path_types,
        "array<struct<field_path: string, value_type: string, occurrences: bigint>>",
        "doc_json",
    )
    path_types_df = (
        documents(df)
        .select("doc_seq", path_types.alias("found"))
        .select("doc_seq", F.inline("found"))
    )
    type_stats_df = path_types_df.groupBy("field_path", "value_type").agg(
        F.sum("occurrences").alias("value_count"),
        F.count("*").alias("doc_count"),
        F.min("doc_seq").alias("first_doc_seq"),
        F.max("doc_seq").alias("last_doc_seq"),
    )
    non_null_type_count = F.count_if(F.col("value_type") != "null").over(
        Window.partitionBy("field_path")
    )
    return type_stats_df.withColumn("mixed", non_null_type_count > 1)


def daily_counts(df: DataFrame, time_field: str) -> DataFrame:
    """Count rows by the UTC date of a ``$date`` field; rows without one have a null ``pos_dt``."""
    pos_dt = extract_timestamp(time_field).cast("date").alias("pos_dt")
    return parse_documents(df).groupBy(pos_dt).agg(F.count("*").alias("record_count"))
