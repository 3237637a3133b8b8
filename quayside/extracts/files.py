"""Naming conventions, discovery and readers for extract files."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.control import files as control
from quayside.errors import ConfigError
from quayside.functions import paths
from quayside.functions.dates import DATE_TOKEN, compact_date, parse_compact_date
from quayside.functions.delimited import Dialect
from quayside.functions.text import decode, replace
from quayside.sources.listing import list_files
from quayside.sources.records import read_records, with_record_count

DEFAULT_BATCH_SIZE = 10_000_000


@dataclass(frozen=True)
class FileSet:
    """File layout for each business date: ``<name>_part-<n>.<extension>`` and ``<name>.ctl``.

    YYYYMMDD in ``name`` is a date placeholder and may also appear in a leading subfolder. Without
    ``part_suffix``, each date has a single data file regardless of the batch size.
    """

    name: str
    extension: str = "csv"
    batch_size: int = DEFAULT_BATCH_SIZE
    part_suffix: str | None = "part"

    def __post_init__(self):
        if self.batch_size < 1:
            raise ConfigError("batch_size must be at least 1")
        if f".{self.extension}" == control.EXTENSION:
            raise ConfigError("data files cannot have the extension of control files")

    @property
    def records_per_file(self) -> int | None:
        return self.batch_size if self.part_suffix else None

    def data_file(self, pos_dt: Column, part_number: Column) -> Column:
        suffix = (
            [F.lit(f"_{self.part_suffix}-"), part_number.cast("string")]
            if self.part_suffix
            else []
        )
        return F.concat(self._stem(pos_dt), *suffix, F.lit(f".{self.extension}"))

    def control_file(self, pos_dt: Column) -> Column:
        return F.concat(self._stem(pos_dt), F.lit(control.EXTENSION))

    def find(self, spark: SparkSession, folder: str) -> DataFrame:
        """List the files in ``folder`` that match the name template, for any date, part number and extension.

        Adds ``file_name`` and ``is_control``, plus ``pos_dt`` and ``part_number`` (null if not in the path).
        """
        prefix, *rest = map(re.escape, self.name.split(DATE_TOKEN))
        stem = (
            prefix + r"(?<day>\d{8})" + r"\k<day>".join(rest) if rest else prefix + "()"
        )
        pattern = (
            rf"\A{stem}(?:_{re.escape(self.part_suffix or 'part')}-(\d+))?\.[^/]*\z"
        )
        files_df = list_files(spark, folder, recursive="/" in self.name).filter(
            F.col("file_path").rlike(pattern)
        )
        return files_df.withColumns(
            {
                "file_name": paths.file_name("file_path"),
                "is_control": F.col("file_path").endswith(control.EXTENSION),
                "pos_dt": parse_compact_date(F.regexp_extract("file_path", pattern, 1)),
                "part_number": F.regexp_extract("file_path", pattern, 2).try_cast(
                    "int"
                ),
            }
        )

    def _stem(self, pos_dt: Column) -> Column:
        return replace(F.lit(self.name), DATE_TOKEN, compact_date(pos_dt))


def read_delimited(
    files_df: DataFrame, keep_columns: list[str], with_header: bool = False
) -> DataFrame:
    """Read the data files in ``files_df`` as ``record_no`` and ``record``; the header is record 0.

    The files must be UTF-8, have a header and use double quotes.
    """
    raw_df = read_records(files_df.filter("NOT is_control"), keep_columns, quote='"')
    df = raw_df.select(
        *keep_columns,
        (F.col("record_no") - 1).alias("record_no"),
        decode(F.col("raw")).alias("record"),
    )
    return df if with_header else df.filter("record_no > 0")


def with_data_count(files_df: DataFrame, dialect: Dialect | None = None) -> DataFrame:
    """Add ``record_count`` to a listing of delimited files, or of JSON array files if ``dialect`` is None."""
    if dialect is None:
        # Each document and each array bracket is on its own line, so exclude the two bracket lines.
        return with_record_count(files_df, header_records=2)
    if (
        dialect.quoting == "none" and dialect.escape
    ) or b"\0" in dialect.line_end.encode(dialect.encoding):
        raise ConfigError(
            "records in this dialect can be counted only while they are written"
        )
    return with_record_count(files_df, dialect.quote, int(dialect.header))


def read_control_counts(files_df: DataFrame) -> DataFrame:
    """Read the control files in ``files_df`` as ``pos_dt`` and ``control_count``, one row per date."""
    return control.with_declared_count(files_df.filter("is_control")).selectExpr(
        "pos_dt", "declared_count AS control_count"
    )
