"""Control totals for landed data, stored as files or as a partitioned table."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin, repartition_across_cores
from quayside.control.files import (
    EXTENSION,
    PLAIN_LF_DIALECT,
    QUOTED_LF_DIALECT,
    delivery_control_text,
)
from quayside.errors import NoFilesError
from quayside.functions import paths
from quayside.functions.text import concat_sorted
from quayside.sinks.files import write_files
from quayside.sources.records import with_record_count
from quayside.workspace import Workspace

logger = logging.getLogger(__name__)

# Supported date columns, mapped to the slice of YYYY-MM-DD that each stores.
DATE_COLUMNS = {"pos_dt": slice(0, 10), "pos_yr": slice(0, 4), "pos_mo": slice(5, 7)}

_TWO_DATES_PATTERN = r"(?s)\A.*(\d{8})_\d+_(\d{8}).*\z"


def generation_date(workspace: Workspace) -> Column:
    return F.lit(f"{workspace.started_at:%Y%m%d}").alias("date_of_generated_data")


def date_of_data(file_name: Column, last_date_only: bool = False) -> Column:
    """Return ``A_B`` if the file name contains two dates as ``A_<number>_B``, otherwise its last date."""
    last_date = paths.last_eight_digits(file_name)
    if last_date_only:
        return last_date
    return F.when(
        file_name.rlike(_TWO_DATES_PATTERN),
        F.regexp_replace(file_name, _TWO_DATES_PATTERN, "$1_$2"),
    ).otherwise(last_date)


def write_file_controls(
    workspace: Workspace,
    files_df: DataFrame,
    folder: str,
    last_date_only: bool = False,
    only_date: date | None = None,
) -> DataFrame:
    """Write one control file per ``source_dir`` and date for listed files named ``<base>_<YYYYMMDD>*.csv``.

    ``files_df`` must have the columns ``source_dir`` (relative to ``folder``) and ``base``. If ``only_date``
    is set, only files with that date right after the base are counted, and ``NoFilesError`` is raised if none match.
    """
    file_name = paths.file_name("file_path")
    prefix = F.concat("base", F.lit("_"))
    date_pattern = f"{only_date:%Y%m%d}" if only_date else r"\d{8}"
    is_dated = file_name.startswith(prefix) & F.substr(
        file_name, F.length(prefix) + 1
    ).rlike(rf"\A{date_pattern}")
    counts_df = with_record_count(
        files_df.filter(is_dated & file_name.endswith(".csv"))
    )
    totals_df = counts_df.groupBy(
        "source_dir",
        "base",
        date_of_data(file_name, last_date_only).alias("date_of_data"),
    ).agg(
        F.sum("record_count").alias("number_of_records"),
        concat_sorted(file_name).alias("source_file_name"),
    )
    control_file = F.concat(prefix, "date_of_data", F.lit(EXTENSION)).alias(
        "control_file"
    )
    controls_df = pin(
        totals_df.select(
            "source_dir",
            "date_of_data",
            control_file,
            generation_date(workspace),
            "number_of_records",
            "source_file_name",
        )
    )
    if only_date and controls_df.isEmpty():
        raise NoFilesError(f"no delimited file of {only_date} has landed in {folder}")
    path = paths.safe_join(folder, "source_dir", "control_file")
    write_files(
        repartition_across_cores(controls_df, path),
        path,
        delivery_control_text(QUOTED_LF_DIALECT),
    )
    return controls_df


def count_by_date_columns(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count the rows whose date columns match each business date, or all rows if there are no date columns.

    Literals are cast to the column types, so a single partition-pruned scan covers all dates.
    """
    candidate_fields = [
        field for field in df.schema if field.name.lower().startswith("pos_")
    ]
    date_fields = [
        field for field in candidate_fields if field.name.lower() in DATE_COLUMNS
    ]
    if unsupported := [
        field.name for field in candidate_fields if field not in date_fields
    ]:
        logger.warning(
            "unsupported date columns are ignored: %s", ", ".join(unsupported)
        )

    def build_date_predicate(day: date) -> Column:
        date_parts = (
            (field, day.isoformat()[DATE_COLUMNS[field.name.lower()]])
            for field in date_fields
        )
        return reduce(
            and_,
            (
                F.col(field.name) == F.lit(part).cast(field.dataType)
                for field, part in date_parts
            ),
            F.lit(True),
        )

    predicates = {f"{day:%Y%m%d}": build_date_predicate(day) for day in dates}
    counts_df = df.filter(reduce(or_, predicates.values())).agg(
        *(F.count_if(predicate).alias(day) for day, predicate in predicates.items())
    )
    return counts_df.unpivot([], None, "date_of_data", "number_of_records")


def write_table_controls(
    workspace: Workspace, counts_df: DataFrame, folder: str
) -> DataFrame:
    """Write a control file for each date in ``counts_df``, named after its ``source_file_name``."""
    controls_df = pin(counts_df.select("*", generation_date(workspace)))
    file_name = F.concat(paths.without_extension("source_file_name"), F.lit(EXTENSION))
    write_files(
        controls_df,
        paths.safe_join(folder, file_name),
        delivery_control_text(PLAIN_LF_DIALECT),
    )
    return controls_df
