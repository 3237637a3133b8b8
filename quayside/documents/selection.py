"""Stored document queries: a JSON list of ``$match``, ``$project``, ``$addFields`` and ``$limit`` stages.

Each stage compiles to a DataFrame transformation that takes and returns a collection. A comparison
matches only values of its literal's type, and an ISO timestamp literal matches only ``$date`` values.
Unlike projections, filters do not traverse arrays.
"""

import json
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.documents import values
from quayside.documents.collection import parse_documents, documents, extract_timestamp
from quayside.documents.projection import (
    encode_documents,
    project_documents,
    compile_expression,
)
from quayside.errors import ConfigError
from quayside.functions.dates import ISO_INSTANT_PATTERN, parse_iso_instant
from quayside.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_string,
    get_nested_field,
)
from quayside.operators.ordering import limit_rows

_COMPARISONS = {
    "$eq": operator.eq,
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}


def _all(conditions) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _any(conditions) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


class _FilterBuilder:
    """Builds predicates on ``doc``. Each compared timestamp is parsed once, in a column added by :meth:`prepare`."""

    def __init__(self):
        self._instants: dict[tuple[str, ...], str] = {}

    def of(self, conditions: dict) -> Column:
        return _all(self._condition(key, spec) for key, spec in conditions.items())

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: extract_timestamp(*path) for path, name in self._instants.items()}
        )

    def _condition(self, key: str, spec) -> Column:
        if key in ("$and", "$or") and isinstance(spec, list):
            return (_all if key == "$and" else _any)(map(self.of, spec))
        if key.startswith("$"):
            raise ConfigError(f"the condition {key} is not supported")
        operations = (
            spec if isinstance(spec, dict) and "$oid" not in spec else {"$eq": spec}
        )
        return _all(
            self._test(key.split("."), op, operand)
            for op, operand in operations.items()
        )

    def _test(self, path: list[str], op: str, operand) -> Column:
        match op, operand:
            case "$ne", _:
                return ~self._test(path, "$eq", operand)
            case "$in", list():
                return _any(self._test(path, "$eq", literal) for literal in operand)
            case "$nin", list():
                return ~self._test(path, "$in", operand)
            case "$exists", bool():
                return get_nested_field(F.col("doc"), *path).isNotNull() == operand
            case _ if op in _COMPARISONS:
                return self._compare(path, _COMPARISONS[op], operand)
        raise ConfigError(f"the condition {op} is not supported")

    def _compare(self, path: list[str], compare: Callable, literal) -> Column:
        value = get_nested_field(F.col("doc"), *path)
        match literal:
            case None if compare is operator.eq:
                predicate = value.isNull() | F.is_variant_null(value)
            case bool():
                predicate = compare(as_boolean(value), literal)
            case values.Number(number):
                integer_predicate = compare(
                    as_integer(value), F.lit(number).try_cast("bigint")
                )
                predicate = F.coalesce(
                    integer_predicate,
                    compare(as_number(value, "double"), float(number)),
                )
            case str() if re.fullmatch(ISO_INSTANT_PATTERN, literal):
                timestamp_col = self._instants.setdefault(
                    tuple(path), f"_instant_{len(self._instants)}"
                )
                predicate = compare(
                    F.col(timestamp_col), parse_iso_instant(F.lit(literal))
                )
            case str():
                predicate = compare(as_string(value), literal)
            case {"$oid": str(object_id)}:
                return self._compare([*path, "$oid"], compare, object_id)
            case _:
                raise ConfigError(
                    f"{'.'.join(path)} cannot be compared with {values.to_compact_json(literal)}"
                )
        return F.coalesce(predicate, F.lit(False))


def _split_stages(query: str) -> tuple[dict, list[dict]]:
    """Split a query into its leading ``$match`` conditions and the remaining stages."""
    try:
        stages = values.load(query)
    except json.JSONDecodeError as error:
        raise ConfigError(f"the document query is not valid JSON: {error}") from None
    if not isinstance(stages, list) or not all(
        isinstance(stage, dict) and len(stage) == 1 for stage in stages
    ):
        raise ConfigError("a document query is a list of stages with one key each")
    leading_conditions = []
    while stages and isinstance(stages[0].get("$match"), dict):
        leading_conditions.append(stages.pop(0)["$match"])
    return {"$and": leading_conditions}, stages


def _filter_matching(
    parsed_df: DataFrame, conditions: dict, also: Column | bool = False
) -> DataFrame:
    builder = _FilterBuilder()
    predicate = builder.of(conditions)
    return (
        builder.prepare(parsed_df)
        .filter(predicate | also)
        .select(*parsed_df.drop("doc").columns)
    )


def _parse_projection_flag(spec) -> bool | None:
    """Parse a projection flag (1, 0, true or false) as a boolean. Return None for an expression."""
    if isinstance(spec, values.Number):
        return float(spec.text) != 0
    return spec if isinstance(spec, bool) else None


@dataclass(frozen=True)
class Selection:
    """The documents selected by a query, and their field names if the query specifies them."""

    rows: DataFrame
    fields: list[str] | None = None

    @classmethod
    def of(cls, collection_df: DataFrame, query: str = "[]") -> "Selection":
        conditions, stages = _split_stages(query)
        return reduce(
            cls._then,
            stages,
            cls(_filter_matching(documents(collection_df), conditions)),
        )

    @classmethod
    def snapshot(
        cls, collection_df: DataFrame, query: str = "[]"
    ) -> tuple["Selection", DataFrame]:
        """Scan a collection once and return the query's selection and the rows that are not valid documents.

        This ensures the header, records, count and quarantine all come from the same snapshot.
        """
        conditions, stages = _split_stages(query)
        snapshot_df = pin(
            _filter_matching(
                parse_documents(collection_df), conditions, also=~F.col("is_document")
            )
        )
        selected_df, rejected_df = (
            snapshot_df.filter(F.col("is_document") == flag).drop("is_document")
            for flag in (True, False)
        )
        return reduce(cls._then, stages, cls(selected_df)), rejected_df

    def parsed(self) -> DataFrame:
        """Return the rows with the parsed variant column ``doc``."""
        return documents(self.rows)

    def _then(self, stage: dict) -> "Selection":
        match stage:
            case {"$match": dict(conditions)}:
                return Selection(
                    _filter_matching(self.parsed(), conditions), self.fields
                )
            case {"$project": dict(projection)}:
                return self._project(projection)
            case {"$addFields": dict(added_fields)} | {"$set": dict(added_fields)}:
                fields = (
                    None
                    if self.fields is None
                    else list(dict.fromkeys([*self.fields, *added_fields]))
                )
                added_columns = {
                    name: compile_expression(expression)
                    for name, expression in added_fields.items()
                }
                return Selection(
                    project_documents(
                        encode_documents(self.rows), added_columns, keep_others=True
                    ),
                    fields,
                )
            case {"$limit": values.Number(limit)} if limit.isdigit():
                return Selection(
                    limit_rows(self.rows, ["doc_seq"], int(limit)), self.fields
                )
        raise ConfigError(f"the stage {values.to_compact_json(stage)} is not supported")

    def _project(self, projection: dict) -> "Selection":
        excluded_fields = {
            name: F.lit(None).cast("string")
            for name, spec in projection.items()
            if _parse_projection_flag(spec) is False
        }
        if excluded_fields.keys() == projection.keys():
            fields = self.fields and [
                name for name in self.fields if name not in excluded_fields
            ]
            return Selection(
                project_documents(
                    encode_documents(self.rows), excluded_fields, keep_others=True
                ),
                fields,
            )
        included_fields = {
            name: compile_expression(
                f"${name}" if _parse_projection_flag(spec) else spec
            )
            for name, spec in {"_id": True, **projection}.items()
            if name not in excluded_fields
        }
        return Selection(
            project_documents(encode_documents(self.rows), included_fields),
            list(included_fields),
        )


def select_by_date(collection_df: DataFrame, queries: Mapping[date, str]) -> DataFrame:
    """Run one ``$match``-only query per business date in a single scan, tagging each match with its ``pos_dt``."""
    builder, date_exprs = _FilterBuilder(), []
    for day, query in queries.items():
        conditions, stages = _split_stages(query)
        if stages:
            raise ConfigError(
                "queries for many dates at once can only have $match stages"
            )
        date_exprs.append(F.when(builder.of(conditions), F.lit(day)))
    pos_dt = F.explode(F.array_compact(F.array(*date_exprs).cast("array<date>")))
    return builder.prepare(documents(collection_df)).select(
        "doc_seq", "doc_json", pos_dt.alias("pos_dt")
    )
