"""Resolve business dates and file patterns for the jobs in the catalog."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import DATE_TOKEN, date_array, date_parts, format_date
from quayside.functions.text import null_to_empty, replace
from quayside.schedule.holidays import BusinessCalendar

# Source type for systems whose data lags the scheduler date by one business day.
LAGGING_SOURCE = "lpm"


def dated_pattern(day: Column) -> Column:
    """Return a job's ``file_pattern`` with each date token replaced by ``day`` in the job's ``date_format``."""
    return replace("file_pattern", DATE_TOKEN, format_date(day, F.col("date_format")))


def dated_prefix(day: Column) -> Column:
    """Render ``file_pattern`` up to and including its first date token, or return it unchanged if it has none."""
    prefix = F.concat(
        F.substring_index("file_pattern", DATE_TOKEN, 1),
        format_date(day, F.col("date_format")),
    )
    return F.when(F.col("file_pattern").contains(DATE_TOKEN), prefix).otherwise(
        F.col("file_pattern")
    )


def invalid_source_types(jobs: DataFrame) -> DataFrame:
    return jobs.filter(~F.col("source_type").isin("", LAGGING_SOURCE)).select(
        "job_nm", "source_type"
    )


def build_date_contexts(
    jobs: DataFrame, calendar: BusinessCalendar, run_dates: list[date]
) -> DataFrame:
    """Return the business date, date parts and rendered file pattern for each job and scheduler date."""
    run_date = F.explode(date_array(run_dates)).alias("run_date")
    days = jobs.sparkSession.range(0, 1, 1, 1).select(run_date)
    previous_day_lookup = days.withColumn(
        "day_before", calendar.shift(F.col("run_date"), -1)
    )
    source_type = null_to_empty("source_type")
    pos_dt = F.when(source_type == "", F.col("run_date")).when(
        source_type == LAGGING_SOURCE, F.col("day_before")
    )
    date_part_columns = [
        part.alias(name) for name, part in date_parts(F.col("pos_dt")).items()
    ]
    return (
        jobs.select("*", run_date)
        .join(F.broadcast(previous_day_lookup), "run_date")
        .withColumn("pos_dt", pos_dt)
        .select(
            "job_nm",
            "run_date",
            "pos_dt",
            *date_part_columns,
            dated_pattern(F.col("pos_dt")).alias("dated_pattern")
        )
    )
