"""Holiday file parsing and business-day arithmetic."""

from collections.abc import Iterable, Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.functions.binding import let
from quayside.functions.dates import parse_date
from quayside.functions.paths import file_name
from quayside.functions.text import decode, trim_white_space
from quayside.operators.joins import lookup_join
from quayside.operators.name_matching import wildcard_match
from quayside.operators.ordering import number_rows
from quayside.sources.listing import find_files
from quayside.sources.records import read_records

HOLIDAY_FILES = "holiday_*.txt"

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def read_holiday_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching a path pattern into ``file_name`` and ``line_text`` columns."""
    lines = read_records(find_files(spark, pattern), ["file_path"])
    return lines.select(
        file_name("file_path").alias("file_name"),
        decode(F.col("raw")).alias("line_text"),
    )


def filter_holiday_files(lines: DataFrame) -> DataFrame:
    """Keep lines from holiday files, excluding drafts and other files in the calendar directory."""
    return lines.filter(wildcard_match(F.col("file_name"), F.lit(HOLIDAY_FILES)))


def _with_holiday_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("holiday", parse_date(trim_white_space(F.col("line_text"))))


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Find non-blank lines that cannot be parsed as a date."""
    return (
        _with_holiday_date(lines)
        .filter(
            F.col("holiday").isNull() & (trim_white_space(F.col("line_text")) != "")
        )
        .drop("holiday")
    )


def merge_holidays(lines: DataFrame) -> DataFrame:
    """Deduplicate holidays and number them in date order, with source file and line counts for each."""
    holidays = (
        _with_holiday_date(lines)
        .filter("holiday IS NOT NULL")
        .groupBy("holiday")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.count("*").alias("line_count"),
        )
    )
    return number_rows(holidays, [], ["holiday"]).selectExpr(
        "holiday", "CAST(_row_no AS int) AS holiday_no", "file_count", "line_count"
    )


class BusinessCalendar:
    """A Monday-to-Friday calendar that excludes holidays and supports years 1 to 9999.

    Dates are shifted by arithmetic on their weekday and business-day ranks, counted from
    0001-01-01 (a Monday). This avoids a date dimension table and its limited date range.
    """

    def __init__(self, holidays: Iterable[date] = ()):
        self.holidays = sorted({day for day in holidays if day.weekday() < 5})
        self._weekday_ranks = [
            5 * (day.toordinal() // 7) + day.isoweekday() for day in self.holidays
        ]

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "BusinessCalendar":
        """Build a calendar from holiday lines. Only distinct dates are collected, which bounds driver memory."""
        return cls(_with_holiday_date(lines).agg(F.collect_set("holiday")).first()[0])

    def business_days(self, days: Iterable[date]) -> list[date]:
        return sorted(
            {day for day in days if day.weekday() < 5}.difference(self.holidays)
        )

    def day_before(self, day: date) -> date:
        """Return the last business day before a scheduler date."""
        return np.busday_offset(day, -1, roll="forward", holidays=self.holidays).item()

    def shift(self, day: Column, offset: int) -> Column:
        """Shift a date by ``offset`` business days, moving backward if it is negative.

        An offset of 0 leaves a business day unchanged and rolls any other date forward to the next one.
        """
        ordinal = F.unix_date(day) + _EPOCH_ORDINAL
        rank = (
            self._rank(ordinal) + offset
            if offset > 0
            else self._rank(ordinal - 1) + 1 + offset
        )
        return let(let(rank, self._ordinal), _ordinal_to_date)

    def days_from(self, start: Column, end: Column) -> Column:
        """Count the business days in ``[start, end)``. The count is negative if ``end`` precedes ``start``."""
        return self._rank(F.unix_date(end) + (_EPOCH_ORDINAL - 1)) - self._rank(
            F.unix_date(start) + (_EPOCH_ORDINAL - 1)
        )

    def with_shifts(
        self, df: DataFrame, column: str, offsets: Mapping[str, int]
    ) -> DataFrame:
        """Add a shifted date column for each entry in ``offsets``, computed once per distinct date."""
        shifted_columns = [
            self.shift(F.col(column), offset).alias(name)
            for name, offset in offsets.items()
        ]
        distinct_dates = (
            df.select(column).filter(F.year(column).between(1, 9999)).distinct()
        )
        return lookup_join(
            df, pin(distinct_dates.select(column, *shifted_columns)), [column]
        ).select(*df.columns, *offsets)

    def _rank(self, ordinal: Column) -> Column:
        """Count the business days up to and including a date ordinal."""
        weekday_count = 5 * F.floor(ordinal / 7) + F.least(ordinal % 7, F.lit(5))
        return let(
            weekday_count,
            lambda count: count - _count_below(self._weekday_ranks, count + 1),
        )

    def _ordinal(self, rank: Column) -> Column:
        """Convert a business-day rank to a date ordinal."""
        ranks_at_holidays = [
            weekday_rank - holiday_count
            for holiday_count, weekday_rank in enumerate(self._weekday_ranks, 1)
        ]
        weekdays_before = rank + _count_below(ranks_at_holidays, rank) - 1
        return let(
            weekdays_before, lambda count: 7 * F.floor(count / 5) + F.pmod(count, 5) + 1
        )


def _count_below(numbers: list[int], limit: Column) -> Column:
    return F.size(
        F.filter(
            F.from_json(F.lit(str(numbers)), "array<bigint>"),
            lambda number: number < limit,
        )
    )


def _ordinal_to_date(ordinal: Column) -> Column:
    return F.when(
        ordinal.between(1, date.max.toordinal()),
        F.date_from_unix_date((ordinal - _EPOCH_ORDINAL).cast("int")),
    )
