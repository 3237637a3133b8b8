"""Match landed files to catalog jobs by source folder and file name pattern."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.functions import paths
from quayside.functions.dates import date_array
from quayside.operators.joins import lookup_join
from quayside.operators.name_matching import match_patterns
from quayside.schedule.catalog import dated_pattern


def with_folder_and_name(files: DataFrame, folder_col: str) -> DataFrame:
    """Add ``file_name`` and the parent folder (as ``folder_col``) to a file listing."""
    return files.withColumns(
        {
            folder_col: paths.parent_folder("file_path"),
            "file_name": paths.file_name("file_path"),
        }
    )


def build_dated_rules(jobs: DataFrame, dates: list[date]) -> DataFrame:
    """Expand the catalog's file jobs to one row per business date, with the ``pattern`` resolved for that date."""
    file_jobs = jobs.filter("source_dir IS NOT NULL AND file_pattern IS NOT NULL")
    dated_jobs = file_jobs.withColumn("pos_dt", F.explode(date_array(dates)))
    return dated_jobs.select(
        "job_nm",
        "area_nm",
        "job_seq",
        "pos_dt",
        "source_dir",
        dated_pattern(F.col("pos_dt")).alias("pattern"),
    )


def select_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each rule to the files directly in its ``source_dir`` whose names fully match its ``pattern``."""
    return match_patterns(
        with_folder_and_name(files, "source_dir"), rules, "source_dir"
    )


def find_unmatched_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Find files that match no rule. ``reason`` is ``no_job`` if their folder has no rules, else ``no_pattern``."""
    unmatched = files.join(
        select_files(files, rules).select("file_path").distinct(),
        "file_path",
        "left_anti",
    )
    configured_dirs = pin(
        rules.selectExpr("source_dir", "'no_pattern' AS reason").distinct()
    )
    classified = lookup_join(
        with_folder_and_name(unmatched, "source_dir"), configured_dirs, ["source_dir"]
    ).fillna({"reason": "no_job"})
    return classified.select(*files.columns, "reason")
