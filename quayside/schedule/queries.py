"""Calendar queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.functions.paths import safe_join, segment
from quayside.operators.ordering import number_rows
from quayside.schedule import catalog, holidays
from quayside.schedule.holidays import BusinessCalendar
from quayside.schedule.period import PERIOD
from quayside.sinks.parts import LINES, write_parts
from quayside.sources.datasets import load_table
from quayside.workspace import Workspace

MATURITY_OFFSETS = {"minus_2": -2, "minus_1": -1, "plus_0": 0, "plus_1": 1, "plus_5": 5}


def load_calendar(spark: SparkSession, data_dir: str) -> BusinessCalendar:
    return BusinessCalendar.from_lines(
        holidays.filter_holiday_files(load_table(spark, data_dir, "holiday_lines"))
    )


def read_calendar_folder(workspace: Workspace, data_dir: str) -> DataFrame:
    """Rebuild the calendar directory from ``holiday_lines``, read its holiday files and report invalid lines."""
    calendar_dir = workspace.path("calendar")
    numbered_lines = number_rows(
        load_table(workspace.spark, data_dir, "holiday_lines"),
        ["file_name"],
        ["line_text"],
    )
    write_parts(
        numbered_lines,
        ["file_name"],
        safe_join(calendar_dir, segment(F.col("file_name"))),
        F.col("line_text"),
        LINES,
    )
    lines = pin(
        holidays.read_holiday_lines(
            workspace.spark, f"{calendar_dir}/{holidays.HOLIDAY_FILES}"
        )
    )
    workspace.report("invalid_holiday_lines", holidays.find_invalid_lines(lines))
    return lines


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping holiday files into one numbered calendar of distinct dates."""
    return holidays.merge_holidays(read_calendar_folder(Workspace(spark), data_dir))


def business_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift every maturity date by -2, -1, 0, 1 and 5 business days."""
    purchase_refs = load_table(spark, data_dir, "purchase_refs").select(
        "pur_ref_no", "version_no", "maturity_date"
    )
    return load_calendar(spark, data_dir).with_shifts(
        purchase_refs, "maturity_date", MATURITY_OFFSETS
    )


def job_date_context(
    spark: SparkSession, data_dir: str, run_dates: list[date] = PERIOD
) -> DataFrame:
    """Resolve the business date and file pattern for each job and scheduler date."""
    jobs = load_table(spark, data_dir, "job_configs")
    Workspace(spark).report("invalid_source_types", catalog.invalid_source_types(jobs))
    return catalog.build_date_contexts(jobs, load_calendar(spark, data_dir), run_dates)
