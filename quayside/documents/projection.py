"""Projection of top-level document fields using column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.documents import values, verbatim
from quayside.errors import ConfigError
from quayside.functions.binding import let

DOCUMENT = "_marked"


def _resolve_path(value: Column, path: Sequence[str]) -> Column:
    """Resolve a nested field path. For an array, return the values from the objects that contain the path."""
    if not path:
        return value

    def resolve_object(item: Column) -> Column:
        return _resolve_path(
            verbatim.get_member(verbatim.select_members(item, path[:1]), path[0]),
            path[1:],
        )

    def resolve_array_or_object(node: Column) -> Column:
        return F.coalesce(
            verbatim.build_array(F.transform(verbatim.elements(node), resolve_object)),
            resolve_object(node),
        )

    return let(value, resolve_array_or_object)


def compile_expression(expression) -> Column:
    """Compile a field path, ``$arrayElemAt``, ``$literal`` or scalar into a column expression on ``DOCUMENT``."""
    match expression:
        case str() if expression.startswith("$") and not expression.startswith("$$"):
            return _resolve_path(F.col(DOCUMENT), expression[1:].split("."))
        case {"$arrayElemAt": [array_expr, values.Number(index)]} if index.removeprefix(
            "-"
        ).isdigit():
            return F.try_element_at(
                let(compile_expression(array_expr), verbatim.elements),
                F.lit(int(index) + (int(index) >= 0)),
            )
        case {"$literal": constant}:
            return verbatim.json_literal(values.to_compact_json(constant))
        case str() | bool() | values.Number() | None if not str(expression).startswith(
            "$"
        ):
            return verbatim.json_literal(values.to_compact_json(expression))
    raise ConfigError(
        f"the expression {values.to_compact_json(expression)} is not supported"
    )


def encode_documents(df: DataFrame) -> DataFrame:
    """Return ``doc_seq`` and the marker-encoded JSON of each document in the ``DOCUMENT`` column."""
    return df.select("doc_seq", verbatim.encode_json(F.col("doc_json")).alias(DOCUMENT))


def project_documents(
    encoded_df: DataFrame, fields: Mapping[str, Column], keep_others: bool = False
) -> DataFrame:
    """Build a collection by projecting ``fields`` from encoded documents. Fields with missing values are omitted."""
    if any("." in name for name in fields):
        raise ConfigError("only top-level fields can be produced")
    field_columns = {
        f"_field_{index}": value for index, value in enumerate(fields.values())
    }
    document = verbatim.build_object(
        dict(zip(fields, map(F.col, field_columns))),
        F.col(DOCUMENT) if keep_others else None,
    )
    return encoded_df.withColumns(field_columns).select(
        "doc_seq", verbatim.decode_json(document).alias("doc_json")
    )
