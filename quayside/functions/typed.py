"""Strict casting of string fields to their declared types."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from quayside.functions.dates import parse_date
from quayside.functions.text import parse_integer, full_match


def parse_value(
    text: Column,
    data_type: DataType,
    date_parser: Callable[[Column], Column] = parse_date,
) -> Column:
    """Parse a string as ``data_type``, returning null where a plain cast would coerce, lose precision or fail."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, data_type.simpleString())
        case DecimalType(scale=scale):
            fraction_pattern = rf"(\.\d{{1,{scale}}})?" if scale else ""
            return F.when(
                full_match(text, rf"[+-]?\d+{fraction_pattern}"),
                text.try_cast(data_type),
            )
        case FractionalType():
            return F.when(
                full_match(text, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
                text.try_cast(data_type),
            )
        case DateType():
            return date_parser(text)
        case ArrayType() | MapType() | StructType():
            return F.from_json(text, data_type)
    return text.try_cast(data_type)
