"""Declarative loads that map source columns to typed target columns."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from quayside import storage
from quayside.errors import ConfigError
from quayside.functions.delimited import column_named
from quayside.functions.text import parse_integer, trim
from quayside.schedule.placeholders import fill_placeholders
from quayside.settings import from_settings


@dataclass(frozen=True)
class MappedColumn:
    """A target column, populated from the SQL ``expression`` if set, otherwise from the ``source`` column."""

    target: str
    type: str
    source: str | None = None
    expression: str | None = None

    def __post_init__(self):
        if not self.source and not self.expression:
            raise ConfigError(f"{self.target} needs a source or an expression")

    def data_type(self) -> DataType:
        try:
            return DataType.fromDDL(self.type)
        except AnalysisException:
            raise ConfigError(
                f"{self.target} has the unknown type {self.type!r}"
            ) from None


@dataclass(frozen=True)
class ColumnMapping:
    """Target columns and a row filter. Column expressions and the filter may use date placeholders."""

    columns: tuple[MappedColumn, ...]
    filter: str = "true"

    @classmethod
    def read(cls, path: str) -> "ColumnMapping":
        return from_settings(cls, json.loads(storage.read_resource(path)), path)

    def apply(self, df: DataFrame, pos_dt: date) -> DataFrame:
        """Filter rows and map them to the target schema. Values that cannot be cast become null."""
        if unknown_columns := {
            column.source for column in self.columns if column.source
        }.difference(df.columns):
            raise ConfigError(
                f"unknown source columns: {', '.join(sorted(unknown_columns))}"
            )

        def build_expr(column):
            return (
                F.expr(fill_placeholders(column.expression, pos_dt))
                if column.expression
                else column_named(column.source)
            )

        try:
            filtered_df = df.filter(fill_placeholders(self.filter, pos_dt))
            mapped_df = filtered_df.select(
                *(build_expr(column).alias(column.target) for column in self.columns)
            )
        except AnalysisException as error:
            raise ConfigError(
                f"the mapping does not fit its source: {error.getMessage()}"
            ) from None
        return mapped_df.select(
            *(
                _cast_value(
                    column_named(field.name), field.dataType, column.data_type()
                ).alias(field.name)
                for field, column in zip(mapped_df.schema, self.columns)
            )
        )


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return parse_integer(trim(value, " "), target_type.simpleString())
    return value.try_cast(target_type)
