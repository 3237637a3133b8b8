"""Control files: one header and one record that tell the receiver how much data to expect."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import timestamp_ntz_literal, format_timestamp
from quayside.functions.delimited import QUOTED_PIPE_DIALECT, Dialect
from quayside.functions.text import decode, replace, full_match
from quayside.sources.records import with_record_at

EXTENSION = ".ctl"
COUNT_FIELDS = ("record_count", "timestamp", "pos_date")
DELIVERY_FIELDS = (
    "date_of_data",
    "date_of_generated_data",
    "number_of_records",
    "source_file_name",
)

QUOTED_LF_DIALECT = Dialect(delimiter="|", quoting="all", line_end="\n")
PLAIN_LF_DIALECT = Dialect(delimiter="|", line_end="\n")


def control_text(fields: Mapping[str, Column], dialect: Dialect) -> Column:
    record = dialect.record_of_texts(
        F.array(*(value.cast("string") for value in fields.values()))
    )
    return F.concat(
        F.lit(dialect.header_line(list(fields))), record, F.lit(dialect.line_end)
    )


def count_control_text(
    record_count: Column,
    counted_at: datetime,
    business_date: Column,
    header: Sequence[str] = COUNT_FIELDS,
) -> Column:
    """Build the control file content for an extract: record count, count timestamp and business date."""
    fields = zip(
        header,
        (
            record_count,
            format_timestamp(timestamp_ntz_literal(counted_at)),
            business_date,
        ),
        strict=True,
    )
    return control_text(dict(fields), QUOTED_PIPE_DIALECT)


def delivery_control_text(dialect: Dialect) -> Column:
    """Build the control file content for landed data from the columns named in ``DELIVERY_FIELDS``."""
    return control_text({name: F.col(name) for name in DELIVERY_FIELDS}, dialect)


def declared_count(record: Column) -> Column:
    """Parse the count from the first field of a control record; null unless it is 1 to 18 digits."""
    count_field = replace(F.substring_index(record, "|", 1), '"', "")
    return F.when(full_match(count_field, r"\d{1,18}"), count_field.try_cast("bigint"))


def with_declared_count(control_files_df: DataFrame) -> DataFrame:
    """Read the listed control files and add ``declared_count`` from the first record after each header."""
    first_records_df = with_record_at(control_files_df, 2, quote='"')
    return first_records_df.withColumn(
        "declared_count", declared_count(decode(F.col("raw")))
    ).drop("raw")
